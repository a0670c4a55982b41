"""Drops lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth: number of words, leading words, then the
rest.  Runs of digits count as one variable field, and in longer lines any one third
may vary: two lines share a template if their other two thirds agree.  A template is
boilerplate if it stands in two unlike documents, or in a few more if so few words agree
that lines may be alike by chance.  Documents are compared as a whole, by a sample of their shingles, so a passage of many lines counts like a single
line.  Copies of the document that has a template first keep it: whole copies are for
``near_duplicates`` to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import documents, if_small, numbered, stored
from barsmith.llm.quality import let, text_words

LEADING = 2
"""Leading words that lines of one template share."""
LONG = 9
"""Words from which a third of the line may vary."""
CERTAIN, CERTAIN_PART = 5, 24
"""Words from which a line doesn't recur by chance: as a whole, and but for a third."""
DOCUMENTS, CHANCE_DOCUMENTS = 2, 4
"""Unlike documents from which a template is boilerplate, the second if it may recur by
chance."""
SAMPLE = 256
"""Shingle hashes that stand for a document; a shorter one is compared in full."""
ALIKE = 0.7
"""Estimated similarity of copies.  It errs by 0.03, so that copies of similarity 0.75,
which ``near_duplicates`` drops, are rarely taken for unlike."""


def template_keys(line: Column) -> Column:
    """Templates of a line whose runs of digits are ``0``: the hash ``key`` and the number ``least`` of unlike documents
    that make it boilerplate.

    The whole line is one; a long line has three more, each without one third.
    """

    def least(certain: Column) -> Column:
        return F.when(certain, DOCUMENTS).otherwise(CHANCE_DOCUMENTS).alias("least")

    def keys(words: Column) -> Column:
        n = F.size(words)
        third = (n / 3).cast("int")
        parts = F.array(
            F.xxhash64(F.slice(words, F.lit(1), third)),
            F.xxhash64(F.slice(words, third + 1, third)),
            F.xxhash64(F.slice(words, 2 * third + 1, n - 2 * third)),
            F.xxhash64(n, F.slice(words, 1, LEADING)),
        )

        def every(own: Column) -> Column:
            free = (
                F.xxhash64(own[3], F.lit(i), own[(i + 1) % 3], own[(i + 2) % 3]) for i in range(3)
            )
            return F.array(
                F.struct(F.xxhash64(n, own[0], own[1], own[2]).alias("key"), least(n >= CERTAIN)),
                *(F.struct(key.alias("key"), least(n >= CERTAIN_PART)) for key in free),
            )

        whole = F.array(F.struct(F.xxhash64(n, words).alias("key"), least(n >= CERTAIN)))
        return F.when(n >= LONG, let(parts, every)).when(n > 0, whole)

    return let(text_words(line), keys)


def line_keys(rows: DataFrame, place: str) -> DataFrame:
    """``place``, line number ``at``, and ``key`` and ``least`` of one template."""
    plain = F.regexp_replace("text", "[0-9]+", "0")
    lines = F.transform(
        F.split(plain, "\n"), lambda x, i: F.struct(i.alias("at"), template_keys(x).alias("keys"))
    )
    found = rows.select(F.col(place).alias("place"), F.inline(lines))
    return found.select("place", "at", F.inline("keys"))


def shared_keys(keys: DataFrame) -> DataFrame:
    """``key`` and ``first`` place of the templates that may be boilerplate.

    A template on fewer lines than it needs documents can't be, so its documents needn't
    be compared.
    """
    span = keys.groupBy("key").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.count("*").alias("n"),
        F.min("least").alias("least"),
    )
    return span.where("first < last AND n >= least").select("key", "first")


def shingle_sample(text: Column) -> Column:
    """The smallest ``SAMPLE`` hashes of the text's five-word shingles, in order."""

    def hashes(words: Column) -> Column:
        n = F.size(words) - 4
        pairs = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1)))
        fives = let(
            pairs,
            lambda own: F.transform(
                F.slice(words, F.lit(5), n),
                lambda x, i: F.hash(F.xxhash64(F.get(own, i), F.get(own, i + 2)), x),
            ),
        )
        return F.when(n > 0, fives).otherwise(F.array(F.hash(words)))

    return F.slice(F.sort_array(F.array_distinct(let(text_words(F.lower(text)), hashes))), 1, SAMPLE)


def similarity(one: Column, two: Column) -> Column:
    """Share of common shingles, estimated from the smallest hashes of both samples."""
    least = F.slice(F.sort_array(F.array_union(one, two)), 1, SAMPLE)
    return let(least, lambda own: F.size(F.array_intersect(F.array_intersect(own, one), two)) / F.size(own))


def unlike_pairs(pairs: DataFrame, rows: DataFrame, place: str) -> DataFrame:
    """Those ``pairs`` (``place``, ``first``) whose texts aren't copies of each other, with
    a hash ``content`` that equal texts share."""
    texts = rows.select(F.col(place).alias("place"), "text")
    asked = stored(pairs.groupBy("place").agg(F.collect_list("first").alias("firsts")), "asked")
    firsts = stored(pairs.select(F.col("first").alias("place")).distinct(), "firsts")
    samples = texts.join(if_small(asked), "place").select(
        "place", "firsts", shingle_sample(F.col("text")).alias("sample")
    )
    others = texts.join(if_small(firsts), "place").select(
        F.col("place").alias("first"), shingle_sample(F.col("text")).alias("other")
    )
    return (
        samples.select("place", "sample", F.explode("firsts").alias("first"))
        .join(if_small(stored(others, "samples")), "first")
        .where(similarity(F.col("sample"), F.col("other")) < ALIKE)
        .select("place", "first", F.xxhash64("sample").alias("content"))
    )


def without_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and two counts.

    ``n_recurring`` counts the lines of boilerplate templates and ``n_dropped`` those
    of them that went: a template stays in the first document that has it and in copies
    of that document, and its other lines go.  Rows are never dropped; a text may become
    empty, NULL stays NULL.
    """
    others = F.struct(F.lit(0), *(c for c in docs.columns if c != text)).alias("row")
    rows, place = numbered(docs.select(F.col(text).alias("text"), others))
    keys = stored(line_keys(rows, place), "line-keys")
    shared = stored(shared_keys(keys), "shared-keys")
    found = stored(keys.join(if_small(shared), "key"), "shared-lines")
    pairs = found.where("place <> first").select("place", "first").distinct()
    unlike = stored(unlike_pairs(pairs, rows, place), "unlike")
    found = found.join(unlike, ["place", "first"], "left")
    templates = (
        found.groupBy("key", "least").agg(F.count_distinct("content").alias("n"))
        .where(F.col("n") >= F.col("least") - 1).select("key")
    )
    elsewhere = F.when(F.col("content").isNotNull(), F.col("at"))
    marks = (
        found.join(templates, "key")
        .groupBy(F.col("place").alias(place))
        .agg(F.collect_set("at").alias("recurring"), F.collect_set(elsewhere).alias("dropped"))
    )
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("dropped", i))
    changed = F.when(F.array_size("dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return rows.join(if_small(stored(marks, "marks")), place, "left").select(
        *(changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns),
        F.coalesce(F.array_size("recurring"), F.lit(0)).alias("n_recurring"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring lines."""
    return without_recurring_lines(documents(spark, tables_dir, "doc_id", "text"))
