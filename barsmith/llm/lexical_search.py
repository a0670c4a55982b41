"""Ranked search of documents by shared terms, stopped early by best positions.

Each term of the query items has an impact list: the documents that hold it, highest
impact first.  An item reads its lists from the top.  A document met in one list is looked
up in all others at once, which gives its whole score and its position in each list.  A
list's best position is the end of the unbroken run of seen positions at its top.  No
unseen document can score more than the impacts at the best positions add up to, so reading
stops as soon as that sum is below the last place of the ranking.

Every task ranks its own documents; the shared statistics come from all of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.common import documents, numbered, stored, texts
from barsmith.sources.tables import read_table

BLOCK_BYTES = 4 << 20
"""Text of query items that is searched for at a time."""
CHUNK = 1_000_000
"""List entries that a task ranks at a time."""
FIRST_READ = 64
"""Positions that an item reads of each list before its first decision; doubled each time."""

_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def term_counts(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc`` (its ``key``), ``n`` (its terms), ``ids`` and ``counts`` of those in
    ``vocabulary``, for every row of ``docs`` with a term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = known.value.get
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], texts(batch["text"]), strict=True):
                own = terms(text)
                if own:
                    held = Counter(map(find, own))
                    held.pop(None, None)
                    both = np.array([*held.items()], np.int32).reshape(-1, 2)
                    rows.append((doc, len(own), both[:, 0].tobytes(), both[:, 1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc", "n", "ids", "counts"])

    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return source.mapInPandas(run, f"doc {kind}, n long, ids binary, counts binary")


def statistics(postings: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents, their terms, and for each of ``size`` terms the documents that hold it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch["ids"]), np.int32), minlength=size)
        held = np.flatnonzero(found)
        yield pd.DataFrame({"id": held, "df": found[held]})

    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    out = np.zeros(size, np.int64)
    held = postings.select("ids").mapInPandas(run, "id int, df long")
    for row in held.groupBy("id").agg(F.sum("df").alias("df")).toLocalIterator():
        out[row["id"]] = row["df"]
    return n_docs, n_terms, out


class ImpactLists:
    """Impact lists of some documents, with direct access by document."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int) -> None:
        order = np.lexsort((docs, -impacts, ids))
        ids, self.docs, self.impacts = ids[order], docs[order], impacts[order]
        self.n_docs = n_docs
        self.places = np.argsort(ids * n_docs + self.docs)
        self.keys = (ids * n_docs + self.docs)[self.places]
        self.ids, starts = np.unique(ids, return_index=True)
        self.starts, self.ends = starts, np.r_[starts[1:], len(ids)]

    def best(self, item: dict[int, int], k: int, floor: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The highest-scoring documents for ``item`` (its terms and how often it has each).

        ``floor`` has scores found elsewhere.  Returned are the documents with a score that
        is above 0 and at least the ``k``-th highest of both, and these scores.
        """
        asked = np.array([*item], np.int64)
        at = np.searchsorted(self.ids, asked)
        held = (at < len(self.ids)) & (self.ids[np.minimum(at, len(self.ids) - 1)] == asked)
        own, at = asked[held], at[held]
        times = np.array([*item.values()], np.int64)[held]
        starts, ends = self.starts[at], self.ends[at]
        seen = [np.zeros(n + 1, bool) for n in ends - starts]
        best = np.zeros(len(own), np.int64)
        met = np.zeros(self.n_docs, bool)
        docs, scores = [np.zeros(0, np.int64)], [np.asarray(floor, np.int64)]
        read, upto = 0, FIRST_READ
        while True:
            ranges = [self.docs[s + read : min(s + upto, e)] for s, e in zip(starts, ends, strict=True)]
            new = np.unique(np.concatenate([np.zeros(0, np.int64), *ranges]))
            new = new[~met[new]]
            met[new] = True
            score = np.zeros(len(new), np.int64)
            bound = 0
            for i, term in enumerate(own):
                wanted = term * self.n_docs + new
                found = np.searchsorted(self.keys, wanted)
                hit = self.keys[np.minimum(found, len(self.keys) - 1)] == wanted
                places = self.places[found[hit]]
                score[hit] += times[i] * self.impacts[places]
                seen[i][places - starts[i]] = True
                best[i] += np.argmin(seen[i][best[i] :])
                if best[i] < ends[i] - starts[i]:
                    bound += times[i] * self.impacts[starts[i] + best[i] - 1]
            docs.append(new)
            scores.append(score)
            every = np.concatenate(scores)
            last = np.partition(every, -k)[-k] if len(every) >= k else 0
            if bound < last or bound == 0:
                found = np.concatenate(scores[1:])
                stay = (found >= last) & (found > 0)
                return np.concatenate(docs)[stay], found[stay]
            read, upto = upto, 2 * upto


def ranked(
    postings: DataFrame, items: dict[int, dict[int, int]], weights: np.ndarray,
    n_docs: int, n_terms: int, k: int,
) -> DataFrame:
    """``item``, ``doc`` and ``score``: for each of ``items`` the ``k`` best of every task."""
    kind = postings.schema["doc"].dataType.simpleString()
    shared = postings.sparkSession.sparkContext.broadcast((items, weights))

    def order(entry: tuple) -> tuple:
        return -entry[0], entry[1] is None, entry[1]

    def rank(rows: list[pd.DataFrame], top: dict[int, list[tuple]]) -> None:
        items, weights = shared.value
        batch = pd.concat(rows, ignore_index=True)
        # In the order of their keys, so that of equal scores the smaller key comes first.
        batch = batch.sort_values("doc", ignore_index=True)
        ids, counts = (np.frombuffer(b"".join(batch[c]), np.int32).astype(np.int64) for c in ("ids", "counts"))
        docs = np.repeat(np.arange(len(batch)), batch["ids"].map(len) // 4)
        if not len(ids):
            return
        long = 25 + np.array([75 * int(n) * n_docs // n_terms for n in batch["n"]], np.int64)
        impacts = weights[ids] * (1_000_000_000 * counts // (1000 * counts + 8 * long[docs]))
        lists = ImpactLists(ids, docs, impacts, len(batch))
        keys = batch["doc"].astype(object).where(batch["doc"].notna(), None)
        for item, own in items.items():
            held = top.get(item, [])
            found, scores = lists.best(own, k, [s for s, _ in held])
            first = np.lexsort((found, -scores))[:k]
            new = [(int(scores[i]), keys[found[i]]) for i in first]
            top[item] = sorted(held + new, key=order)[:k]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top: dict[int, list[tuple]] = {}
        rows, waiting = [], 0
        for batch in batches:
            rows.append(batch)
            waiting += batch["ids"].map(len).sum() // 4
            if waiting >= CHUNK:
                rank(rows, top)
                rows, waiting = [], 0
        if sum(map(len, rows)):
            rank(rows, top)
        found = [(item, doc, score) for item, held in top.items() for score, doc in held]
        yield pd.DataFrame(found, columns=["item", "doc", "score"])

    return postings.mapInPandas(run, f"item long, doc {kind}, score long")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", k: int = 10,
) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for every row of ``items``: ``item_key``,
    ``rank`` (from 1), ``key`` and ``score``.

    A term that fewer documents hold weighs more, and counts more the oftener a document of
    its length has it.  Scores are whole numbers; equal ones are ranked by ``key``, NULL
    last.  Only scores above 0 are returned: a NULL or empty text finds nothing and isn't
    found.  Rows that repeat a key are ranked each by its own text.

    Items are searched for in blocks of ``BLOCK_BYTES`` of their text; all documents are
    read for each block.
    """
    asked, place = numbered(items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")))
    asked = asked.where("text <> ''")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    kind = docs.schema[key].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item long, doc {kind}, score long")
    for block in range(blocks):
        vocabulary: dict[bytes, int] = {}
        wanted = {}
        for row in asked.where(F.pmod(F.xxhash64(place), F.lit(blocks)) == block).toLocalIterator():
            own = Counter(terms(row["text"]))
            wanted[row[place]] = {vocabulary.setdefault(t, len(vocabulary)): n for t, n in own.items()}
        postings = stored(term_counts(docs, key, text, vocabulary), "postings")
        n_docs, n_terms, held = statistics(postings, len(vocabulary))
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        best = ranked(postings, wanted, weights, n_docs, n_terms, k)
        found = found.unionAll(stored(best, "ranked"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(asked.select(F.col(place).alias("item"), "item_id"), "item").select(
        F.col("item_id").alias(item_key), "rank", F.col("doc").alias(key), "score"
    )


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents nearest to each benchmark item."""
    return search(documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
