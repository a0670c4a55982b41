"""Groups of near-duplicate documents: banded MinHash, Bayesian pruning, exact check.

Texts with equal shingle sets are one node from the start.  Nodes that agree in a
band of MinHash values are candidates.  A pair's signatures are compared batch by
batch, and the pair is dropped as soon as the posterior probability that it is
similar enough falls below the chosen miss probability.  Every survivor is
decided on the full shingle sets.

Each node of a bucket is first compared with the bucket's hub, the node that meets
others in the most buckets.  That links most copies of a text at the cost of one
pair for each.  Only nodes that are still apart from their hub are then compared
with the whole bucket, in blocks, and only survivors of the pruning leave a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, if_small, numbered, stored, texts, with_group_value
from barsmith.llm.components import components
from barsmith.llm.shingles import Shingler

BANDS, ROWS = 40, 5
"""A pair of similarity 0.75 shares a band with probability 1 - 2e-5."""
VALUES = 800
"""Signature values of a candidate."""
BATCH = 40
"""Signature values compared before each decision."""
MISS = 1e-6
"""Posterior probability of enough similarity below which a pair is dropped."""
BLOCK = 500
"""Nodes of a bucket that are compared at a time."""

_random = np.random.default_rng(11)
_TIMES = _random.integers(1, 1 << 32, VALUES, np.uint32) | np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, VALUES, np.uint32)
_BAND = _random.integers(1, 1 << 62, (ROWS, BANDS)).astype(np.uint64) | np.uint64(1)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The first ``size`` MinHash values of non-empty shingle sets, one row for each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), size), np.uint32)
    for i in range(size):
        out[:, i] = np.minimum.reduceat(values * _TIMES[i] + _PLUS[i], starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; keys of different bands don't meet."""
    rows = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    keys = np.full((len(signature), BANDS), np.arange(1, BANDS + 1), np.uint64)
    for r in range(ROWS):
        keys = (keys ^ rows[:, :, r]) * _BAND[r]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """For each number of compared batches the matches a pair needs to stay.

    Signature values are compared by their lowest byte, so unequal ones match in
    one case of 256.  The prior of the similarity is uniform.
    """
    similar = (np.arange(4000) + 0.5) / 4000
    match = similar + (1 - similar) / 256
    enough = similar >= percent / 100
    needed, hits = [], 0
    for n in range(BATCH, VALUES + 1, BATCH):
        while hits < n:
            log = hits * np.log(match) + (n - hits) * np.log(1 - match + 1e-300)
            weight = np.exp(log - log.max())
            if weight[enough].sum() >= miss * weight.sum():
                break
            hits += 1
        needed.append(hits)
    return needed


def alive(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray, needed: list[int]
) -> np.ndarray:
    """Places in ``i`` and ``j`` whose signatures ``left[i]``, ``right[j]`` may be similar enough."""
    stay, hits = np.arange(len(i)), np.zeros(len(i), int)
    for batch, least in enumerate(needed):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        hits[stay] += (left[i[stay], part] == right[j[stay], part]).sum(1)
        stay = stay[hits[stay] >= least]
        if not len(stay):
            break
    return stay


def shingle_features(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``node`` (a digest of the shingle set, NULL
    if it is empty) and ``bands``."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_shingles long, node binary, bands array<long>"

    def made(keys: list, sets: list[np.ndarray]) -> pd.DataFrame:
        full = [i for i, s in enumerate(sets) if len(s)]
        rows = [[k, len(s), None, None] for k, s in zip(keys, sets, strict=True)]
        if full:
            bands = band_keys(signatures([sets[i] for i in full], BANDS * ROWS))
            for i, own in zip(full, bands, strict=True):
                rows[i][2:] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest(), own
        return pd.DataFrame(rows, columns=["key", "n_shingles", "node", "bands"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            keys, sets, waiting = [], [], 0
            for k, own in zip(batch["key"], shingler.sets(list(texts(batch["text"]))), strict=True):
                keys.append(None if pd.isna(k) else k)
                sets.append(own)
                waiting += len(own)
                if waiting > 200_000:
                    yield made(keys, sets)
                    keys, sets, waiting = [], [], 0
            if keys:
                yield made(keys, sets)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema)


def shingle_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``id``, full shingle set and signature of ``nodes`` (``id``, ``doc``), from their ``doc``.

    The signature has the lowest byte of each MinHash value, then the band keys.
    """
    bodies = docs.join(if_small(nodes), "doc").select("id", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            found = shingler.sets(list(texts(batch["text"])))
            for at in range(0, len(batch), 100):
                ids = batch["id"].iloc[at : at + 100]
                sets = [next(found) for _ in ids]
                found_values = signatures(sets, VALUES)
                keys = band_keys(found_values[:, : BANDS * ROWS]).view(np.uint8)
                low = np.hstack([found_values.astype(np.uint8), keys])
                yield pd.DataFrame(
                    {
                        "id": ids,
                        "shingles": [s.tobytes() for s in sets],
                        "signature": [s.tobytes() for s in low],
                    }
                )

    return bodies.mapInPandas(run, "id long, shingles binary, signature binary")


def as_rows(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)


def first_shared(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first band key that the signatures ``left[i]`` and ``right[j]`` share."""
    one, two = (np.ascontiguousarray(x[:, VALUES:]).view(np.int64) for x in (left[i], right[j]))
    return one[np.arange(len(i)), np.argmax(one == two, 1)]


def prune(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose signatures leave enough similarity possible."""
    own = nodes.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    other = nodes.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    needed = least_matches(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.arange(len(batch))
                left, right = as_rows(batch["left"]), as_rows(batch["right"])
                yield batch[["a", "b"]].iloc[alive(left, own, right, own, needed)]

    return pairs.join(own, "a").join(other, "b").mapInPandas(run, "a long, b long")


def confirm(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                both = np.frombuffer(left + right, np.uint64).copy()
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= percent * (len(both) - shared))
            yield batch.loc[similar, ["a", "b"]]

    own = nodes.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    other = nodes.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(own, "a").join(other, "b").mapInPandas(run, "a long, b long")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Each node of a bucket with the bucket's hub."""
    pairs = members.where("id <> hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")
    )
    return pairs.distinct()


def rest_pairs(members: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that links don't join yet and whose signatures allow a link.

    Nodes outside the component of their bucket's hub are compared with all nodes of
    the bucket, block against block.
    """
    of_id = groups.withColumnRenamed("component", "own")
    of_hub = groups.select(F.col("id").alias("hub"), F.col("component").alias("main"))
    placed = (
        members.join(of_id, "id", "left").join(of_hub, "hub", "left")
        .select(
            "band", "id", F.coalesce("own", "id").alias("component"),
            (F.coalesce("own", "id") != F.coalesce("main", "hub")).alias("apart"),
        )
    )
    mixed = placed.groupBy("band").agg(F.count("*").alias("n"), F.max("apart").alias("any"))
    rows = (
        placed.join(mixed.where("any").select("band", "n"), "band")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)))
        .join(nodes.select("id", "signature"), "id")
    )

    def blocks(of: DataFrame, name: str) -> DataFrame:
        held = F.collect_list(F.struct("id", "component", "signature"))
        return of.groupBy("band", "part").agg(held.alias(name)).select(
            "band", *(F.col(f"{name}.{c}").alias(f"{name}_{c}") for c in ("id", "component", "signature"))
        )

    needed = least_matches(percent)

    def joined(batch: pd.DataFrame, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, of, signature = (
            np.concatenate(batch[f"{name}_{c}"].tolist()) for c in ("id", "component", "signature")
        )
        return ids, of, as_rows(signature)

    def compared(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        asked, of_asked, left = joined(batch, "ask")
        ids, of_id, right = joined(batch, "all")
        sizes = batch["all_id"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(batch)), batch["ask_id"].map(len))
        bands = batch["band"].to_numpy()
        # As many of the asking nodes at a time as make some 100,000 pairs.
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[row]) // 100_000)) + 1
        for own in np.split(np.arange(len(asked)), cuts):
            n = sizes[row[own]]
            i = np.repeat(own, n)
            j = np.arange(len(i)) + np.repeat(starts[row[own]] - (np.cumsum(n) - n), n)
            apart = of_asked[i] != of_id[j]
            i, j = i[apart], j[apart]
            stay = alive(left, i, right, j, needed)
            i, j = i[stay], j[stay]
            # A pair that meets in several buckets counts in the first of them.
            here = first_shared(left, i, right, j) == bands[row[i]]
            a, b = asked[i[here]], ids[j[here]]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                yield from compared(batch.iloc[at : at + 50])

    both = blocks(rows.where("apart"), "ask").join(blocks(rows, "all"), "band")
    return both.mapInPandas(run, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Rows are linked if ``100 * shared shingles >= percent * all shingles``; the
    component is the smallest key that links lead to, and its row is kept.  A row
    with NULL or empty text, or only white space, is linked with nothing.  Keys
    should be unique: rows that repeat a key are each judged by their own text and
    kept together.  A row with a NULL key is linked with nothing and kept.
    """
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    features = stored(shingle_features(docs, key, text), "features")
    nodes = stored(
        features.where(F.col("node").isNotNull() & F.col("key").isNotNull())
        .groupBy("node")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
        .withColumn("id", F.xxhash64("node", "key")),
        "nodes",
    )
    bands = nodes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    met = stored(bands.join(shared, "band"), "buckets")
    share = stored(met.groupBy("id").agg(F.count("*").alias("n_bands")), "shares")
    ranked = met.join(share, "id").withColumn(
        "rank", F.struct("n_bands", "id")
    )
    hubs = ranked.groupBy("band").agg(F.max("rank").alias("top")).select(
        "band", F.col("top.id").alias("hub")
    )
    members = stored(met.join(hubs, "band"), "members")
    chosen = stored(nodes.join(share, "id").select("id", F.col("key").alias("doc")), "chosen")
    candidates = stored(shingle_sets(chosen, source), "candidates")

    pairs = stored(prune(hub_pairs(members), candidates, percent), "pairs")
    links = stored(confirm(pairs, candidates, percent), "links")
    groups = stored(components(links), "groups")
    pairs = stored(rest_pairs(members, groups, candidates, percent), "pairs")
    more = stored(confirm(pairs, candidates, percent), "links")
    if not more.isEmpty():
        stars = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = stored(components(stars.unionAll(more)), "groups")

    placed = nodes.join(groups, "id", "left").select(
        "node", "key", F.coalesce("component", "id").alias("component")
    )
    least = with_group_value(placed.withColumn("component_id", F.col("key")), "component",
                             F.min("component_id"), "component_id")
    of_node = least.select("node", "component_id")
    return (
        features.join(of_node, "node", "left")
        .withColumn(
            "component_id", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
        )
        .select(
            F.col("key").alias(key),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate ``text``; all its columns.

    Rows are told apart by their place, so repeated and NULL ids don't matter.
    """
    rows, place = numbered(docs)
    copies = near_duplicate_groups(rows, place, "text", percent).where("NOT kept").select(place)
    return rows.join(if_small(stored(copies, "copies")), place, "left_anti").drop(place)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, tables_dir, "doc_id", "text"))
