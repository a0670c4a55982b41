"""Quality rules whose thresholds come from the corpus itself.

Each text is measured with Spark functions.  KLL quantile sketches of every measure
are built for each pair of language and source and merged for each language.  A text
goes if a measure lies far above what is usual both in its language and in its
source.  A source's own habits may raise its language's limit by half at most, so that
a source of nothing but junk doesn't excuse itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import WORD_BREAKS, documents, if_small, stored, unused

SYMBOLS = "[#*$%&|<>]+"
CAPITALS = "\\p{Lu}+"
LEAST_WORDS = 50
MOST_REPEATED = 50
"""Percent of a text's words that may stand in repeated three-word windows."""

FLOORS = {
    "symbols": 0.05,
    "capitals": 0.10,
    "repeats": 0.15,
    "same_lines": 0.15,
    "word_length": 2.0,
}
"""Measures, and how far above the median each may always be."""
SPREADS = 6
"""Times the distance from median to upper quartile that a measure may be above the median."""
MOST_RAISED = 1.5
"""Times its language's limit that a source's limit may be."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once for each row."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words that stand in a three-word window found twice or more."""

    def windows(own: Column) -> Column:
        n = F.greatest(F.size(own) - 2, F.lit(0))
        one, two, three = (F.slice(own, F.lit(i), n) for i in (1, 2, 3))
        pairs = F.zip_with(one, two, lambda x, y: F.xxhash64(x, y))
        return F.zip_with(pairs, three, lambda x, y: F.xxhash64(x, y))

    def places(hashes: Column) -> Column:
        """Places of the windows that aren't alone, in order.

        Hash and place share one number, which sorts faster than a pair of them.
        """
        n = F.size(hashes)

        def twins(own: Column) -> Column:
            same = F.filter(
                own,
                lambda x, i: (F.get(own, i - 1) >= x - F.pmod(x, n))
                | (F.get(own, i + 1) < x - F.pmod(x, n) + n),
            )
            return F.sort_array(F.transform(same, lambda x: F.pmod(x, n).cast("int")))

        def packed(h: Column, i: Column) -> Column:
            half = F.shiftright(h, 2)
            return half - F.pmod(half, n) + i

        return let(F.sort_array(F.transform(hashes, packed)), twins)

    def covered(at: Column) -> Column:
        steps = F.transform(
            at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3))
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    # Most texts have no repeated window and need no sorting.
    return let(
        windows(words),
        lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(
            let(places(own), covered)
        ),
    )


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def without(text: Column, pattern: str) -> Column:
    """Code points of ``text`` outside the matches of ``pattern``."""
    return F.length(F.regexp_replace(text, pattern, ""))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over ``text``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    of_words = let(
        text_words(text),
        lambda own: F.struct(F.size(own).alias("n"), repeated_words(own).alias("repeated")),
    )
    name = unused(docs, "words")
    return docs.withColumn(name, of_words).select(
        *docs.columns,
        F.col(name)["n"].cast("long").alias("n_words"),
        without(text, WORD_BREAKS).cast("long").alias("word_chars"),
        (F.length(text) - without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        F.col(name)["repeated"].cast("long").alias("n_repeat_words"),
        (F.length(text) - without(text, CAPITALS)).cast("long").alias("n_capitals"),
    )


def thresholds(rows: DataFrame, ratios: dict[str, Column]) -> DataFrame:
    """The largest usual value of each ratio for each ``lang`` and ``source``.

    It is the language's or, if larger, the source's own, up to ``MOST_RAISED`` times the
    language's: the median plus some spreads, as the sketches have them.
    """
    sketches = rows.groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in ratios.items())
    )
    sketches = stored(sketches, "sketches")
    merged = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(n).alias(n) for n in ratios))

    def limit(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
        return middle + F.greatest(F.lit(FLOORS[name]), SPREADS * (upper - middle))

    def bounded(name: str) -> Column:
        whole = F.col(f"{name}_of")
        return F.greatest(whole, F.least(F.col(name), MOST_RAISED * whole))

    own = sketches.select("lang", "source", *(limit(n).alias(n) for n in ratios))
    whole = merged.select(F.col("lang").alias("of"), *(limit(n).alias(f"{n}_of") for n in ratios))
    return own.join(whole, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        F.struct(*(bounded(n).alias(n) for n in ratios)).alias("limits"),
    )


def judged(rows: DataFrame) -> DataFrame:
    """``rows`` of ``measured`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows.  Of the others those stay that exceed none of the adaptive limits.
    NULL languages and sources are groups of their own.  ``rows`` is read twice.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    words = F.greatest("n_words", F.lit(1)).cast("double")
    ratios = {
        "symbols": F.col("n_symbols") / words,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
        "same_lines": F.col("n_dup_lines") / words * 20,
        "word_length": F.col("word_chars") / words,
    }
    limits = if_small(stored(thresholds(rows.where(~failed), ratios), "limits"))
    within = F.lit(True)
    for name, ratio in ratios.items():
        within = within & (ratio <= F.col("limits")[name])
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(
        F.col("of_source")
    )
    return rows.join(limits, same_group, "left").select(
        *rows.columns,
        failed.alias("base_failed"),
        (~failed & F.coalesce(within, F.lit(False))).alias("kept"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only.

    Needs ``text``, ``lang`` and ``source``; other columns may have any name.
    """
    body = F.struct(*docs.columns).alias("row")
    rows = stored(measured(docs.select("text", "lang", "source", body)).drop("text"), "measured")
    return judged(rows).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang", "source")
    rows = stored(measured(docs).drop("text"), "measured")
    return judged(rows).drop("lang", "source", "n_capitals")
