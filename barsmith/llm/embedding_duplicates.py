"""Near-duplicate embeddings: exact pairs within a cosine threshold by cover trees.

Vectors of length one lie on a sphere, where a least cosine is a greatest distance, the
reach.  A cover tree nests them: the children of a node are centres at least half the
node's radius apart, and every vector belongs to its nearest centre.  Two nodes are
compared by their centres and covering radii.  If even their closest vectors must lie
beyond the reach, the pair is dropped; if even the farthest lie within it, all are linked
at once; otherwise the children are compared.

Spark builds the top levels, for nodes too large for one task, and drops pairs of these.
The remaining pairs are compared in tasks that build the lower levels in memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import if_small, numbered, stored, with_group_value
from barsmith.llm.components import components
from barsmith.sources.tables import read_table

BLOCK = 8192
"""Vectors that a task compares with as many others; larger nodes are split before."""
FAN = 32
"""Most children of a node."""
LEAF = 256
"""Vectors that are compared directly."""
SLACK = 1e-7
"""Bound on the rounding error of a distance."""


def distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between unit vectors ``x`` and ``y``."""
    return np.sqrt(np.maximum(0, 2 - 2 * (x @ y.T)))


def net(x: np.ndarray, apart: float, most: int = FAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among ``x`` that are more than ``apart`` from each other, each the farthest
    from those before it; then the nearest centre of every vector and its distance."""
    centres, owner, away = [0], np.zeros(len(x), int), distance(x, x[:1])[:, 0]
    while len(centres) < most and away.max() > apart:
        centres.append(int(away.argmax()))
        new = distance(x, x[centres[-1:]])[:, 0]
        closer = new < away
        owner[closer], away[closer] = len(centres) - 1, new[closer]
    return np.array(centres), owner, away


@dataclass
class Node:
    """Places ``start`` to ``end`` of the sorted vectors, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, clique: float) -> tuple[Node, np.ndarray]:
    """The cover tree of ``x`` and the order that puts every node's vectors side by side.

    A node isn't split if its radius is ``clique`` or less.
    """
    order = np.arange(len(x))
    root = Node(0, len(x), x[0], float(distance(x, x[:1]).max()))
    open_nodes = [root]
    while open_nodes:
        node = open_nodes.pop()
        if node.end - node.start <= LEAF or node.radius <= clique:
            continue
        own = order[node.start : node.end].copy()
        centres, owner, away = net(x[own], node.radius / 2)
        order[node.start : node.end] = own[np.argsort(owner, kind="stable")]
        start = node.start
        for i, centre in enumerate(centres):
            held = owner == i
            end = start + int(held.sum())
            node.children.append(Node(start, end, x[own[centre]], float(away[held].max())))
            start = end
        open_nodes += node.children
    return root, order


class Links:
    """Links between vectors in a cosine's reach: how many each has, and their components."""

    def __init__(self, left: np.ndarray, right: np.ndarray | None, sizes: np.ndarray, cosine: float) -> None:
        """``right`` is None for links within ``left``; ``sizes`` are the copies of each vector."""
        self.cosine, self.reach = cosine, math.sqrt(2 - 2 * cosine)
        clique = self.reach / 2 - SLACK
        tree, order = cover_tree(left, clique)
        trees = [tree, tree]
        if right is not None:
            trees[1], more = cover_tree(right, clique)
            self._shift(trees[1], len(left))
            order = np.r_[order, more + len(left)]
        self.x = (left if right is None else np.concatenate([left, right]))[order]
        self.sizes = sizes[order]
        self.count = np.zeros(len(order), np.int64)
        self.part = np.arange(len(order))
        self._compare(*trees)
        back = np.argsort(order)
        self.count, self.part = self.count[back], order[self.part[back]]

    def _shift(self, node: Node, by: int) -> None:
        node.start, node.end = node.start + by, node.end + by
        for child in node.children:
            self._shift(child, by)

    def _compare(self, one: Node, two: Node) -> None:
        waiting = [(one, two)]
        while waiting:
            a, b = waiting.pop()
            apart = 0.0 if a is b else float(distance(a.centre[None], b.centre[None])[0, 0])
            around = a.radius + b.radius
            if apart - around > self.reach + SLACK:
                continue
            if apart + around < self.reach - SLACK:
                self._link_all(a, b)
            elif a is b and a.children:
                waiting += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
            elif a.children and (a.radius >= b.radius or not b.children):
                waiting += [(x, b) for x in a.children]
            elif b.children:
                waiting += [(a, x) for x in b.children]
            else:
                self._link_near(a, b)

    def _link_all(self, a: Node, b: Node) -> None:
        own, other = slice(a.start, a.end), slice(b.start, b.end)
        if a is b:
            self.count[own] += self.sizes[own].sum() - self.sizes[own]
        else:
            self.count[own] += self.sizes[other].sum()
            self.count[other] += self.sizes[own].sum()
        joined = np.unique(np.r_[self.part[own], self.part[other]])
        if len(joined) > 1:
            self.part[np.isin(self.part, joined)] = joined[0]

    def _link_near(self, a: Node, b: Node) -> None:
        for start in range(a.start, a.end, LEAF):
            own, other = slice(start, min(start + LEAF, a.end)), slice(b.start, b.end)
            near = self.x[own] @ self.x[other].T >= self.cosine
            if a is b:
                near[np.arange(near.shape[0]), np.arange(start, own.stop) - a.start] = False
            if not near.any():
                continue
            self.count[own] += near @ self.sizes[other]
            if a is not b:
                self.count[other] += self.sizes[own] @ near
            while True:
                i, j = np.nonzero(near & (self.part[own][:, None] != self.part[other]))
                if not len(i):
                    break
                low, high = sorted((self.part[start + i[0]], self.part[b.start + j[0]]))
                self.part[self.part == high] = low


def unit(vectors: pd.Series, kind: type) -> np.ndarray:
    """Stored vectors of equal length as rows of length one."""
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def usable_vectors(rows: DataFrame, kind: type) -> DataFrame:
    """``place``, ``digest`` (of label and vector), ``node`` (label and length) and
    ``vector`` of the ``rows`` that can have links."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for place, label, values in zip(batch["place"], batch["label"], batch["vector"], strict=True):
                x = np.array(values, kind)
                if len(x) and np.isfinite(x).all() and x.any():
                    node, x = f"{len(x)}:{label}", (x + 0).tobytes()
                    found.append((place, hashlib.blake2b(node.encode() + b":" + x, digest_size=16).digest(), node, x))
            yield pd.DataFrame(found, columns=["place", "digest", "node", "vector"])

    return rows.mapInPandas(run, "place long, digest binary, node string, vector binary")


def split_large(nodes: DataFrame, kind: type, clique: float, block: int) -> tuple[DataFrame, list[DataFrame]]:
    """Top levels of the cover trees of ``nodes`` (``id``, ``size``, ``node``, ``vector``).

    Returned are the vectors, each with the name of its ``node``, and for every level its
    new nodes: ``parent``, ``node``, ``centre``, ``radius``.  No node has more than
    ``block`` vectors, unless all of them lie within ``clique`` of its centre.  Centres come
    from a sample of some ``2 * FAN`` vectors of each node; the radius covers all of them.
    """
    done, levels = [], []
    rows = nodes.withColumn("away", F.lit(2.0))
    while True:
        sizes = stored(
            rows.groupBy("node").agg(
                F.count("*").alias("n"), F.max("away").alias("radius"),
                F.max_by("vector", F.struct("away", "id")).alias("far"),
            ),
            "node-sizes",
        )
        large = sizes.where((F.col("n") > block) & (F.col("radius") > clique))
        if large.isEmpty():
            return union([*done, rows.drop("away")]), levels
        done.append(rows.join(if_small(large.select("node")), "node", "left_anti").drop("away"))

        def pick(batch: pd.DataFrame) -> pd.DataFrame:
            every = pd.concat([batch["far"].iloc[:1], batch["vector"]], ignore_index=True)
            centres, _, _ = net(unit(every, kind), batch["radius"].iloc[0] / 2)
            return pd.DataFrame({"node": batch["node"].iloc[0], "centres": [every[centres].tolist()]})

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, own in batch.groupby("node", sort=False):
                    centres = own["centres"].iloc[0]
                    away = distance(unit(own["vector"], kind), unit(pd.Series(list(centres)), kind))
                    nearest = away.argmin(1)
                    yield pd.DataFrame({
                        "id": own["id"], "size": own["size"], "parent": own["node"],
                        "node": [f"{n}/{i}" for n, i in zip(own["node"], nearest, strict=True)],
                        "vector": own["vector"], "centre": [centres[i] for i in nearest],
                        "away": away.min(1),
                    })

        mixed = rows.join(if_small(large.select("node", "n", "radius", "far")), "node")
        chance = F.pmod(F.xxhash64("id", F.lit(len(levels))), F.lit(1 << 30)) / (1 << 30)
        sample = mixed.where((chance < 2 * FAN / F.col("n")) | (F.col("vector") == F.col("far")))
        centres = sample.groupBy("node").applyInPandas(pick, "node string, centres array<binary>")
        rows = stored(
            mixed.select("id", "size", "node", "vector").join(if_small(stored(centres, "centres")), "node")
            .mapInPandas(deal, "id long, size long, parent string, node string, vector binary, centre binary, away double"),
            "tree-level",
        )
        levels.append(stored(
            rows.groupBy("parent", "node").agg(F.min("centre").alias("centre"), F.max("away").alias("radius")),
            "tree-nodes",
        ))
        rows = rows.drop("parent", "centre")


def union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def near_nodes(roots: DataFrame, levels: list[DataFrame], kind: type, reach: float) -> DataFrame:
    """Pairs of lowest nodes (``a``, ``b``, ``a`` = ``b`` included) that may hold links."""

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                split = batch["ca"].notna() & batch["cb"].notna()
                apart = np.zeros(len(batch))
                for _, own in batch[split].groupby(batch["ca"].map(len, na_action="ignore")):
                    one, two = unit(own["ca"], kind), unit(own["cb"], kind)
                    apart[own.index] = np.sqrt(np.maximum(0, 2 - 2 * (one * two).sum(1)))
                yield batch[apart - batch["ra"] - batch["rb"] <= reach + SLACK]

    side = "{0} string, c{0} binary, r{0} double"
    shape = f"{side.format('a')}, {side.format('b')}"
    pairs = roots.selectExpr(
        "node AS a", "CAST(NULL AS binary) AS ca", "2D AS ra", "node AS b", "CAST(NULL AS binary) AS cb", "2D AS rb"
    )
    for level in levels:
        for s in ("a", "b"):
            new = level.selectExpr(f"parent AS {s}", "node", "centre", "radius")
            pairs = pairs.withColumn("same", F.col("same") if s == "b" else F.col("a") == F.col("b"))
            pairs = pairs.join(if_small(new), s, "left").select(
                F.coalesce("node", s).alias(s), F.coalesce("centre", f"c{s}").alias(f"c{s}"),
                F.coalesce("radius", f"r{s}").alias(f"r{s}"),
                *(c for c in pairs.columns if c not in (s, f"c{s}", f"r{s}")),
            )
        pairs = pairs.where("NOT same OR a <= b").select("a", "ca", "ra", "b", "cb", "rb")
        pairs = stored(pairs.mapInPandas(near, shape), "node-pairs")
    return pairs.select("a", "b")


def links(nodes: DataFrame, kind: type, cosine: float, block: int = BLOCK) -> DataFrame:
    """``id``, ``n`` (links) and ``root`` (a member of the same component) of distinct
    vectors ``nodes`` (``id``, ``size``, ``node``, ``vector``); a row for each comparison."""
    reach = math.sqrt(2 - 2 * cosine)
    roots = nodes.select("node").distinct()
    rows, levels = split_large(nodes, kind, reach / 2 - SLACK, block)
    pairs = near_nodes(roots, levels, kind, reach)
    # Only nodes whose vectors are all linked can be larger than a block: they're cut up,
    # and their inner links are counted without comparing.
    sizes = stored(
        rows.groupBy("node").agg(
            F.ceil(F.count("*") / block).alias("cuts"), F.sum("size").alias("total"), F.min("id").alias("root")
        ),
        "leaves",
    )
    whole = rows.join(if_small(sizes.where("cuts > 1")), "node").selectExpr("id", "total - size AS n", "root")
    cut = sizes.select("node", "cuts", F.explode(F.expr("sequence(0L, cuts - 1)")).alias("cut"))
    one, two = (cut.select(F.col("node").alias(s), F.col("cuts").alias(f"n{s}"), F.col("cut").alias(f"cut_{s}")) for s in "ab")
    compared = pairs.join(one, "a").join(two, "b").where("a <> b OR na = 1")
    compared = stored(compared.withColumn("pair", F.monotonically_increasing_id()), "compared")
    sides = compared.selectExpr("pair", "a AS node", "cut_a AS cut", "0 AS side").unionAll(
        compared.where("a <> b").selectExpr("pair", "b", "cut_b", "1")
    )

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("side", kind="stable", ignore_index=True)
        x, n = unit(batch["vector"], kind), int((batch["side"] == 0).sum())
        found = Links(x[:n], x[n:] if n < len(x) else None, batch["size"].to_numpy(), cosine)
        ids = batch["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "n": found.count, "root": ids[found.part]})
        return out[found.count > 0]

    placed = rows.join(if_small(sizes.select("node", "cuts")), "node").withColumn(
        "cut", F.pmod(F.xxhash64("id"), F.col("cuts"))
    )
    dealt = placed.join(if_small(sides), ["node", "cut"]).select("pair", "side", "id", "size", "vector")
    return dealt.groupBy("pair").applyInPandas(compare, "id long, n long, root long").unionAll(whole)


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    cosine: float = 0.98, block: int = BLOCK,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Rows of equal ``label`` are linked if the cosine of their vectors is ``cosine`` or more
    (above 0).  ``component_id`` is the smallest key that links lead to, and its row is kept.
    A row links with nothing if its key, label or vector is NULL, or if the vector is empty,
    zero or has a NULL or non-finite component; vectors of different lengths never link.
    Rows that repeat a key are judged each by its own vector.
    """
    kind = np.float64 if "double" in vectors.schema[vector].dataType.simpleString() else np.float32
    source, place = numbered(vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")))
    source = source.withColumnRenamed(place, "place")
    asked = source.where("key IS NOT NULL AND label IS NOT NULL AND NOT exists(vector, v -> v IS NULL)")
    usable = stored(
        usable_vectors(asked.select("place", F.col("label").cast("string").alias("label"), "vector"), kind), "vectors"
    )
    nodes = stored(
        usable.groupBy("digest").agg(
            F.min("place").alias("id"), F.count("*").alias("size"),
            F.first("node").alias("node"), F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    found = stored(links(nodes.drop("digest"), kind, cosine, block), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("id").agg(F.sum("n").alias("n"))
    judged = stored(
        nodes.select("digest", "id", "size").join(counted, "id", "left").join(groups, "id", "left").select(
            "digest", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "judged",
    )
    placed = usable.select("place", "digest").join(judged, "digest").drop("digest")
    every = source.select("place", "key").join(placed, "place", "left").select(
        "key", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "place").alias("component"), F.col("key").alias("component_id"),
    )
    return with_group_value(every, "component", F.min("component_id"), "component_id").select(
        F.col("key").alias(key), "n_links", "component_id",
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored embedding."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
