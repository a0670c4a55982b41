"""Spelling variants of the words in a text collection, found by permuterm rotations.

A word is marked with a terminator and written in all its rotations, so that any one
character can stand last.  Words that differ only in that character then share the
prefix before it: sorted rotations put a replaced character next to its alternatives,
and an inserted one next to the whole rotation of the shorter word.  One scan over the
sorted prefixes meets every pair of near words without comparing any others.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import stored

LETTERS = "A-Za-z\\u00C0-\\u00FF"
"""Characters of a word."""
END = "\x00"
"""Terminator of a rotated word."""


def lower_case(word: str) -> Column:
    """``word`` with A-Z in lower case; few words need the slow ``translate``."""
    lower = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(lower)


def count_words(
    docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2
) -> DataFrame:
    """``word`` and ``n`` (occurrences in all texts) of every word long and frequent enough.

    Words are maximal runs of Latin letters; only A-Z are lower-cased.  A NULL text has none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word"))
        .select(lower_case("word").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def rotations(words: DataFrame) -> DataFrame:
    """``prefix``, ``word``, ``n``, ``whole`` and ``first`` for each rotation of ``words``.

    ``whole`` rotations end where the word does; of the others the prefix leaves out the
    last character.  ``first`` is false where that character repeats the one before it
    in the word, because leaving out either gives the same word.
    """
    at = F.col("at")
    before, here = F.expr("left(word, at)"), F.expr("substr(word, at + 1, 1)")
    places = words.select("word", "n", F.explode(F.expr("sequence(0, length(word))")).alias("at"))
    turned = places.select(
        "word", "n",
        F.explode(F.array(
            F.struct(
                F.concat(F.expr("substr(word, at + 1)"), F.lit(END), before).alias("prefix"),
                F.lit(True).alias("whole"), F.lit(False).alias("first"),
            ),
            F.when(at < F.length("word"), F.struct(
                F.concat(F.expr("substr(word, at + 2)"), F.lit(END), before).alias("prefix"),
                F.lit(False).alias("whole"),
                ((at == 0) | (here != F.expr("substr(word, at, 1)"))).alias("first"),
            )),
        )).alias("r"),
    )
    return turned.where("r IS NOT NULL").select("r.prefix", "word", "n", "r.whole", "r.first")


def group_starts(prefix: pa.ChunkedArray) -> np.ndarray:
    """Places where a new prefix begins."""
    new = pc.not_equal(prefix.slice(1), prefix.slice(0, len(prefix) - 1))
    return np.r_[0, np.flatnonzero(new.to_numpy()) + 1]


def near_in_groups(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What ``scan`` returns of whole groups that begin at ``starts``."""
    sizes = np.diff(np.r_[starts, len(rows)])
    met = np.repeat(sizes > 1, sizes)
    if not met.any():
        return
    rows, sizes = rows.filter(pa.array(met)), sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    whole, first = (rows[c].to_numpy() for c in ("whole", "first"))
    n_whole, n_first = (np.repeat(np.add.reduceat(x.astype(int), starts), sizes) for x in (whole, first))
    near = np.repeat(starts, sizes)
    near[starts] += 1
    replaced = np.repeat(sizes, sizes) - n_whole - 1
    top = rows.select(["n", "word"]).take(pa.array(near)).combine_chunks()
    top = [pc.negate(top["n"]).combine_chunks(), top["word"].combine_chunks()]
    yield from pa.table({
        "word": rows["word"], "n": rows["n"],
        "k": np.where(whole, n_first, replaced + np.where(first, n_whole, 0)),
        "near": pa.StructArray.from_arrays(top, ["less", "word"]),
    }).to_batches()


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of sorted rotations: for each row that shares its prefix the number of
    others it's near to (``k``) and the first of them in the order."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not len(rows):
            continue
        starts = group_starts(rows["prefix"])
        held = rows.slice(starts[-1])
        yield from near_in_groups(rows.slice(0, starts[-1]), starts[:-1])
    if held is not None:
        yield from near_in_groups(held, np.zeros(1, int))


def near_words(words: DataFrame) -> DataFrame:
    """Every word with ``n_near``, the number of words one edit away, and the most
    frequent of them (``near_word``, ``near_n``; the smaller word if equal, NULL if none).

    An edit inserts, deletes or replaces one character.
    """
    order = ["prefix", F.desc("n"), "word"]
    found = (
        rotations(words).repartition("prefix").sortWithinPartitions(*order)
        .mapInArrow(scan, "word string, n long, k long, near struct<less: long, word: string>")
    )
    alone = words.select("word", "n", F.lit(0).cast("long").alias("k"), F.lit(None).alias("near"))
    return found.unionAll(alone).groupBy("word", "n").agg(
        F.sum("k").alias("n_near"), F.min("near").alias("near")
    ).select("word", "n", "n_near", F.col("near.word").alias("near_word"), (-F.col("near.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms (``word``, ``form``).

    Each pass doubles the steps taken; chains must not be circular.
    """
    chains = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "chains")
    while not chains.where("open").isEmpty():
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(
            chains.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")
            ),
            "chains",
        )
    return chains.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct ``words``.

    ``words`` has ``word`` and ``n``, how often it occurs; other columns are left out.  A
    word's form is the most frequent word one edit away, if that is at least ``times`` as
    frequent (``times`` > 1), else NULL.  ``root`` follows the forms to the last.  NULL
    words are skipped.
    """
    own = stored(words.where("word IS NOT NULL").select("word", "n"), "words")
    of = F.col("near_n") >= times * F.col("n")
    judged = stored(
        near_words(own).select(
            "word", F.when(of, F.col("near_word")).alias("form"), "n", "n_near",
            F.when(of, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
