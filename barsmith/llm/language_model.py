"""Log-probability of texts under a hidden Markov model learned from the corpus.

Every token is emitted by a latent state, and states follow one another.  The
model's vocabulary is the most frequent words; the others share one symbol, which
splits its probability among them by their counts.  Baum-Welch sums the expected
counts of all training texts over the partitions in every pass, until their likelihood
settles; the scaled forward recursion gives each text's exact likelihood.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import crc_remainder, documents, stored, texts

STATES = 8
FREQUENT = 1 << 16
"""Words that have emission probabilities of their own."""
SETTLED = 1e-3
"""Relative gain in log-likelihood below which a Baum-Welch pass is the last."""

END, OTHER = 0, 1
CELLS, WAITING = 500_000, 2_000_000
"""Tokens of texts that are processed side by side, and tokens from which such texts are chosen."""
SCALED = 4
"""Tokens between two scalings of the recursions' values, so that these stay within the
range of single precision."""


def words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z as a-z."""
    return text.encode("utf-8", "surrogatepass").lower().split()


class Hmm:
    """Start, transition and emission probabilities over symbol ids."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
        self.start, self.moves, self.emits = start, moves, emits

    @classmethod
    def blank(cls, counts: np.ndarray) -> Hmm:
        """States that differ from the words' frequencies only by fixed random noise."""
        noise = np.random.default_rng(5).gamma(2.0, size=(len(counts), STATES))
        emits = (counts[:, None] + 0.5) * noise
        moves = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), moves, emits / emits.sum(0))

    @classmethod
    def from_counts(
        cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, counts: np.ndarray
    ) -> Hmm:
        """Expected counts as probabilities.

        Every state keeps a little of the words' overall frequencies, so that no
        symbol is impossible.
        """
        overall = (counts + 0.5) / (counts + 0.5).sum()
        emits = emits + 0.01 * (emits.sum(0) + 100) * overall[:, None]
        moves = moves + 0.1
        return cls(
            (start + 0.1) / (start + 0.1).sum(),
            moves / moves.sum(1, keepdims=True),
            emits / emits.sum(0),
        )

    def forward(
        self, shown: np.ndarray, times: list[slice], last: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray]:
        """Joint probabilities of each token's state and the text up to it, scaled.

        ``shown`` has the tokens' emission probabilities.  Values shrink with every token,
        so at some times each text's are scaled to a sum of one.  Also returns the factors
        at these times, and the texts' log-likelihoods.
        """
        values, factors = np.empty_like(shown), {}
        log, one = np.zeros(len(last)), np.ones(STATES, shown.dtype)
        moves = self.moves.astype(shown.dtype)
        np.multiply(shown[times[0]], self.start, out=values[times[0]])
        for t in range(1, len(times)):
            now, n = values[times[t]], times[t].stop - times[t].start
            np.matmul(values[times[t - 1]][:n], moves, out=now)
            now *= shown[times[t]]
            if t % SCALED == 0:
                total = now @ one
                factors[t] = (1 / total)[:, None]
                now *= factors[t]
                log[:n] += np.log(total)
        return values, factors, log + np.log(values[last] @ one)

    def log10(self, encoded: list[np.ndarray]) -> np.ndarray:
        """log10 likelihood of each sequence of symbol ids, by the scaled forward recursion."""
        out = np.zeros(len(encoded))
        for own, ids, times, last in side_by_side(encoded):
            out[own] = self.forward(self.emits.take(ids, axis=0), times, last)[2] / np.log(10)
        return out

    def expect(self, encoded: list[np.ndarray], into: Expected) -> None:
        """Adds the expected counts of the sequences to ``into``, by forward and backward passes.

        The backward values take the forward ones' factors, so that their products are the
        states' probabilities.  What needs no order is done for all tokens at once.
        Emissions count relative to their symbol's mean, which keeps rare words in range.
        """
        mean = self.emits.mean(1)
        emits, rarity = (self.emits / mean[:, None]).astype(np.float32), np.log(mean)
        onward = self.moves.T.astype(np.float32, order="C")
        for _, ids, times, last in side_by_side(encoded):
            ahead = emits.take(ids, axis=0)
            values, factors, log = self.forward(ahead, times, last)
            into.log += float(log.sum() + rarity.take(ids).sum())
            after = np.empty_like(values)
            after[last] = 1 / values[last].sum(1, keepdims=True)
            for t in range(len(times) - 1, 0, -1):
                now, n = ahead[times[t]], times[t].stop - times[t].start
                now *= after[times[t]]
                if t in factors:
                    now *= factors[t]
                np.matmul(now, onward, out=after[times[t - 1]][:n])
            first = len(last)
            active = np.array([x.stop - x.start for x in times])
            before = np.arange(first, len(ids)) - np.repeat(active[:-1], active[1:])
            into.moves += self.moves * (values.take(before, axis=0).T @ ahead[first:])
            values *= after
            into.start += values[:first].sum(0)
            for s in range(STATES):
                into.emits[:, s] += np.bincount(ids, values[:, s], len(into.emits))


class Expected:
    """Expected counts of one Baum-Welch pass, and the texts' log-likelihood before it."""

    def __init__(self, symbols: int) -> None:
        self.log = 0.0
        self.start = np.zeros(STATES)
        self.moves = np.zeros((STATES, STATES))
        self.emits = np.zeros((symbols, STATES))


def side_by_side(
    encoded: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, list[slice], np.ndarray]]:
    """Groups of sequences of like length, the longest first.

    Gives their places and their ids in order of time: all first ids, then all second ones
    and so on.  Also gives each time's slice of the ids, and where each sequence ends.
    """
    sizes = np.array([len(x) for x in encoded])
    order = np.argsort(-sizes, kind="stable")
    sums = np.cumsum(sizes[order])
    at = 0
    while at < len(order):
        room = sums[at] - sizes[order[at]] + CELLS
        own = order[at : max(at + 1, np.searchsorted(sums, room, "right"))]
        active = np.searchsorted(-sizes[own], -np.arange(sizes[own[0]]))
        starts = np.cumsum(active) - active
        ids = np.empty(active.sum(), np.intp)
        for column, i in enumerate(own):
            ids[starts[: sizes[i]] + column] = encoded[i]
        times = [slice(x, x + n) for x, n in zip(starts.tolist(), active.tolist(), strict=True)]
        yield own, ids, times, starts[sizes[own] - 1] + np.arange(len(own))
        at += len(own)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word stands for the texts' ends."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(found), "n": list(found.values())})

        for batch in batches:
            for own in texts(batch["text"]):
                found.update(words(own))
                found[b""] += 1
                if len(found) > 300_000:
                    yield rows()
                    found.clear()
        yield rows()

    parts = docs.select(F.col(text).alias("text")).mapInPandas(run, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def encode(text: str, frequent: list[bytes], spark: SparkSession) -> Column:
    """Column expression: symbol ids of the column ``text``, and its words that have no
    symbol of their own."""
    shared = spark.sparkContext.broadcast(frequent)

    @F.pandas_udf("ids binary, rare array<binary>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        symbol = {w: i for i, w in enumerate(shared.value, 2)}
        for batch in batches:
            ids, rare = [], []
            for own in texts(batch):
                split = words(own)
                named = [symbol.get(w, OTHER) for w in split]
                rare.append([w for w, i in zip(split, named, strict=True) if i == OTHER])
                ids.append(np.array([*named, END], "<i4").tobytes())
            yield pd.DataFrame({"ids": ids, "rare": rare})

    return found(text)


def sequences(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x, "<i4") for x in column]


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
    """Sequences of several batches, so that long ones meet others of like length."""
    waiting, size = [], 0
    for batch in batches:
        waiting += sequences(batch["ids"])
        size += int(batch["ids"].map(len).sum()) // 4
        if size >= WAITING:
            yield waiting
            waiting, size = [], 0
    yield waiting


def baum_welch(encoded: DataFrame, model: Hmm, counts: np.ndarray) -> tuple[Hmm, float]:
    """The model after one pass over all ``ids`` of ``encoded``, and their log-likelihood
    before it.

    Each partition gives one row for each symbol that it saw; Spark adds them up.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Expected(len(counts))
        for waiting in gathered(batches):
            shared.value.expect(waiting, own)
        seen = np.flatnonzero(own.emits.any(1))
        table = np.vstack([np.full(STATES, own.log), own.start, own.moves, own.emits[seen]])
        symbol = np.r_[np.arange(-STATES - 2, 0), seen]
        yield pd.DataFrame({"symbol": symbol} | {f"s{s}": table[:, s] for s in range(STATES)})

    columns = [f"s{s}" for s in range(STATES)]
    parts = encoded.select("ids").mapInPandas(
        run, "symbol long, " + ", ".join(f"{c} double" for c in columns)
    )
    total = parts.groupBy("symbol").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((STATES + 2 + len(counts), STATES))
    table[total["symbol"].to_numpy() + STATES + 2] = total[columns].to_numpy()
    log, start, moves, emits = table[0, 0], table[1], table[2 : STATES + 2], table[STATES + 2 :]
    return Hmm.from_counts(start, moves, emits, counts), float(log)


def learn(encoded: DataFrame, counts: np.ndarray) -> Hmm:
    """The model after as many passes over all texts as their likelihood gains from."""
    model, before = Hmm.blank(counts), -np.inf
    while True:
        model, log = baum_welch(encoded, model, counts)
        if log - before <= SETTLED * abs(log):
            return model
        before = log


def score_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Scores ``text`` of every row of ``docs`` by a model of the rows not ``held_out``.

    Returns the ``keep`` columns, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score``
    (log10 probability by single token counts with one added) and ``score`` (log10
    probability by the hidden Markov model).  NULL counts as the empty text, which
    has one token.  Without training texts every token is unknown.
    """
    counts = stored(count_words(docs.where("NOT held_out")), "word-counts")
    size, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT)
    top = [(bytes(r["word"]), r["n"]) for r in top.collect()]
    frequent = [w for w, _ in top]
    ends = counts.where(F.octet_length("word") == 0).first()
    ends = ends["n"] if ends else 0
    rare_size = size - ends - sum(n for _, n in top)
    rare_distinct = distinct - len(top) - (ends > 0)
    known = np.array([ends, rare_size, *(n for _, n in top)], float)

    # Stored with a number for each row, as ids may repeat or be NULL.
    encoded = stored(
        docs.select(
            F.monotonically_increasing_id().alias("place"),
            F.struct(*keep).alias("row"),
            "held_out",
            encode("text", frequent, docs.sparkSession).alias("found"),
        ).select("place", "row", "held_out", "found.*"),
        "encoded",
    )
    model = learn(encoded.where("NOT held_out"), known)

    single = np.log10(known + 1) - np.log10(size + distinct + 1)
    single[OTHER] = 0
    shared = docs.sparkSession.sparkContext.broadcast((model, single, known > 0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hmm, base, seen = shared.value
        seen = np.r_[seen[0], False, seen[2:]]
        for batch in batches:
            ids = sequences(batch["ids"])
            yield pd.DataFrame(
                {
                    "place": batch["place"],
                    "n_tokens": [len(x) for x in ids],
                    "n_known": [int(seen[x].sum()) for x in ids],
                    "base_score": [float(base[x].sum()) for x in ids],
                    "score": hmm.log10(ids),
                }
            )

    scored = encoded.select("place", "ids").mapInPandas(
        run, "place long, n_tokens long, n_known long, base_score double, score double"
    )
    # Words without a symbol of their own bring their counts by a join.
    rare = encoded.select("place", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("place").agg(
        F.count("*").alias("n_rare"),
        F.count("n").alias("n_found"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(1))).alias("rare_score"),
    )
    zero = {"n_rare": 0, "n_found": 0, "rare_score": 0.0}
    every = scored.join(rare, "place", "left").fillna(zero)
    of_all = float(np.log10(size + distinct + 1))
    of_rare = float(np.log10(rare_size + rare_distinct + 1))
    scores = every.select(
        "place",
        "n_tokens",
        (F.col("n_known") + F.col("n_found")).alias("n_known"),
        F.lit(size).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("rare_score") - F.col("n_rare") * of_all).alias("base_score"),
        (F.col("score") + F.col("rare_score") - F.col("n_rare") * of_rare).alias("score"),
    )
    return encoded.select("place", "row.*", "held_out").join(scores, "place").drop("place")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return score_texts(docs.withColumn("held_out", crc_remainder(F.col("doc_id"), 7) == 2), ["doc_id"])
