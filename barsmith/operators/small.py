"""Small tables that joins may broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.session import fresh_dir

MAX_ROWS = 2_000_000
"""Rows of a few columns each that every executor can hold (some 100 MB)."""


def small_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored and read back, marked for broadcast if it has at most ``MAX_ROWS`` rows.

    A larger table is joined by a shuffle, with the same result.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(stored) if stored.count() <= MAX_ROWS else stored
