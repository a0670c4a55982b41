"""Parallel JDBC reads of the raw table.

A plain ``spark.read.jdbc(url, table)`` reads through one connection in one
task.  Splitting on a numeric or time column, or on explicit predicates, reads
in parallel; filters and column pruning are pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    **options,
) -> DataFrame:
    """Read ``table``; split on ``partition_column`` bounds or on ``predicates``."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties={k: str(v) for k, v in options.items()})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
