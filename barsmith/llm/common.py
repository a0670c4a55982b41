"""Helpers shared by the text operators: stored intermediates, row keys, groups."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table

WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
"""Pattern of the white space between words: ASCII space, tab to carriage return."""


BATCH_ROWS, BATCH_BYTES = 2_000, 8 << 20
"""Most rows and bytes of text that pass to a Python worker at a time."""


def bounded_batches(spark: SparkSession) -> None:
    """Lower the session's limits on batches for Python, which fit rows of numbers.

    Texts take thousands of times as much, and a worker keeps the memory it once needed.
    """
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{name}"
        held = int(str(spark.conf.get(name)).lower().removesuffix("b"))
        if held <= 0 or held > most:
            spark.conf.set(name, str(most))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.  Zstandard
    takes much less room for texts than Spark's default codec.
    """
    spark = df.sparkSession
    bounded_batches(spark)
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_BYTES = 128 << 20
"""Estimated size of a table that every executor can hold."""
ROW_BYTES = 64
"""What a broadcast row takes besides texts, binaries and arrays."""


def estimated_bytes(df: DataFrame) -> Column:
    """Size of a row of ``df`` in memory."""
    size = F.lit(ROW_BYTES)
    for f in df.schema:
        kind = f.dataType.typeName()
        if kind in ("string", "binary"):
            size += F.coalesce(F.octet_length(f.name), F.lit(0))
        elif kind == "array" and f.dataType.elementType.typeName() in ("string", "binary"):
            each = F.transform(f.name, lambda x: F.octet_length(x) + 16)
            size += F.coalesce(F.aggregate(each, F.lit(0), lambda total, x: total + x), F.lit(0))
        elif kind == "array":
            size += 8 * F.coalesce(F.array_size(f.name), F.lit(0))
    return size


def if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, which is stored, marked for broadcast if it takes at most ``most`` bytes.

    A larger one is joined by a shuffle.
    """
    size = df.agg(F.sum(estimated_bytes(df).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a unique number for each row, and that column's name.

    Stored, because numbers given anew after the loss of an executor may differ.
    """
    name = unused(df, "row_number")
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "rows"), name


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    bounded_batches(spark)
    return read_table(spark, tables_dir, "documents").select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a public tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def crc_remainder(key: Column, divisor: int) -> Column:
    """crc32 of ``key`` as text modulo ``divisor``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def texts(column: pd.Series) -> Iterator[str]:
    """The column's strings, with the empty string for NULL."""
    return ("" if x is None or x != x else x for x in column)


def with_group_value(
    rows: DataFrame, key: str, value: Column, name: str, parts: int = 64
) -> DataFrame:
    """``rows`` with the aggregate ``value`` of their ``key`` group as column ``name``.

    ``value`` must combine with itself (``min``, ``max``) over the column called
    ``name``, which ``rows`` must have; it's replaced by the group's value.  Rows
    of one key are dealt to up to ``parts`` sub-groups by their own value, so a
    key that holds a third of all rows never lands in a single task.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(name), F.lit(parts)).cast("int"))
    partial = dealt.groupBy(key, "_part").agg(value.alias(name))
    whole = partial.groupBy(key).agg(value.alias(name), F.collect_list("_part").alias("_parts"))
    per_part = whole.select(key, F.explode("_parts").alias("_part"), F.col(name).alias("_value"))
    return (
        dealt.join(per_part, [key, "_part"])
        .drop("_part", name)
        .withColumnRenamed("_value", name)
    )
