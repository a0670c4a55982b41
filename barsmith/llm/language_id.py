"""Language identification in two levels: family first, then the language in it.

Texts become hashed letter trigrams.  Linear support vector machines, one for
each pair of families and one for each pair of languages within a family, vote.
They are fitted on a bounded sample of labelled rows; every text is classified
from all of its characters.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import crc_remainder, documents, texts

FAMILIES = {
    "Germanic": "en de nl sv da no nb nn is af",
    "Romance": "fr es it pt ro ca gl",
    "Slavic": "ru uk pl cs sk bg sr hr sl be",
    "Turkic": "tr az kk uz",
    "Indic": "hi bn ur mr pa gu ne",
}
"""Languages by family; a language that isn't listed is a family of its own."""

BUCKETS = 4096
UNKNOWN = "und"
STEP = 1 << 20


def family(language: str) -> str:
    return next((f for f, own in FAMILIES.items() if language in own.split()), language)


def letter_table() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigrams(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Unit-length vector of hashed trigrams; None for a text without letters.

    Case is folded, and whatever stands between letters counts as one gap.
    """
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), STEP):
        # Blocks share two characters, so that no trigram is lost between them.
        part = f" {text[max(0, at - 2) : at + STEP].lower()} "
        points = letters[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")]
        points = points[(points > 0) | np.r_[True, points[:-1] > 0]]
        if len(points) < 3:
            continue
        mixed = points[:-2] * np.uint32(0x9E3779B1)
        mixed = (mixed ^ (mixed >> 15)) + points[1:-1] * np.uint32(0x85EBCA77)
        mixed = (mixed ^ (mixed >> 13)) + points[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((mixed ^ (mixed >> 16)) % BUCKETS, minlength=BUCKETS)
    if not counts.any():
        return None
    weights = np.sqrt(counts)
    return (weights / np.linalg.norm(weights)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, c: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by dual coordinate descent."""
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    square = (x * x).sum(1) + 0.5 / c
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(x)):
            slope = y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / c
            new = max(0.0, alpha[i] - slope / square[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w


class Duels:
    """One-versus-one linear machines over a set of classes."""

    def __init__(self, x: np.ndarray, names: np.ndarray) -> None:
        self.classes = sorted(set(names))
        self.pairs = list(itertools.combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((x.shape[1], len(self.pairs)), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            own = np.isin(names, [self.classes[a], self.classes[b]])
            self.weights[:, k] = fit_svm(x[own], np.where(names[own] == self.classes[a], 1, -1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner of each row and how sure it is of its closest duel (0.5 to 1)."""
        won = np.zeros((len(x), len(self.classes)))
        sure = np.ones((len(x), len(self.classes)))
        chance = 1 / (1 + np.exp(-4 * (x @ self.weights)))
        for k, (a, b) in enumerate(self.pairs):
            for side, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                won[:, side] += p > 0.5
                sure[:, side] = np.minimum(sure[:, side], p)
        best = np.argmax(won + sure, 1)
        return best, sure[np.arange(len(x)), best]


class LanguageModel:
    """Family machines, and language machines for each family."""

    def __init__(self, x: np.ndarray, languages: list[str]) -> None:
        names = np.array(languages, object)
        families = np.array([family(x) for x in languages], object)
        self.families = Duels(x, families)
        self.within = [
            Duels(x[families == f], names[families == f]) for f in self.families.classes
        ]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        group, score = self.families.predict(x)
        named = np.empty(len(x), object)
        for k, duels in enumerate(self.within):
            own = np.flatnonzero(group == k)
            if len(own):
                best, sure = duels.predict(x[own])
                named[own] = [duels.classes[i] for i in best]
                score[own] *= sure
        return named.tolist(), score


def fit_languages(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Fits on about ``per_language`` different texts of each language of ``labelled``.

    ``labelled`` has ``text`` and ``lang``.  Texts are chosen by their hash, so the
    sample is the same in every run, and only their trigram vectors reach the driver.
    Repeated texts count once: a language that has few is learned from all of them.
    None if there is no labelled text with a letter.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    different = usable.groupBy("lang").agg(F.approx_count_distinct("text", 0.02).alias("n"))
    sizes = {r["lang"]: max(1, r["n"]) for r in different.collect()}
    if not sizes:
        return None
    share = F.create_map(
        *(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, per_language / n)))
    )
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (v := trigrams(text, letters)) is not None:
                    at = np.flatnonzero(v)
                    rows.append((lang, at.astype("<u2").tobytes(), v[at].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "at", "weight"])

    rows = (
        usable.where(place < share[F.col("lang")])
        .select("lang", "text")
        .distinct()
        .mapInPandas(vectors, "lang string, at binary, weight binary")
        .limit(2 * per_language * len(sizes))
        .collect()
    )
    if not rows:
        return None
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row["at"], "<u2")] = np.frombuffer(row["weight"], np.float32)
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["lang"], zlib.crc32(rows[i]["at"])))
    return LanguageModel(x[order], [rows[i]["lang"] for i in order])


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    ``und`` with score 0 for a NULL text or one without letters, and for every
    text if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inner = {f"k{i}": c for i, c in enumerate(keep)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, machines = letter_table(), shared.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [trigrams(t, letters) for t in texts(part["body"])]
                known = [i for i, v in enumerate(found) if v is not None and machines]
                named, score = [UNKNOWN] * len(part), np.zeros(len(part))
                if known:
                    best, sure = machines.predict(np.array([found[i] for i in known]))
                    score[known] = sure
                    for i, name in zip(known, best, strict=True):
                        named[i] = name
                yield part[list(inner)].assign(lang_pred=named, score=score)

    kinds = "".join(f"{k} {docs.schema[c].dataType.simpleString()}, " for k, c in inner.items())
    return (
        docs.select(*(F.col(c).alias(k) for k, c in inner.items()), F.col("text").alias("body"))
        .mapInPandas(run, f"{kinds}lang_pred string, score double")
        .withColumnsRenamed(inner)
    )


def held_out(key: Column) -> Column:
    """The third of the documents that the classifier never learns from."""
    return crc_remainder(key, 3) == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
