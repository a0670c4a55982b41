"""Readers for the stored tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a directory).  Batch reads use the declared
schema so that column pruning and filter pushdown reach the Parquet scan.
Stream reads use Spark's file source over the folder, restricted to one
table's files with ``pathGlobFilter``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one stored table.

    A table stored as a directory of Parquet files is streamed file by file;
    a table stored as a single file is streamed from its folder with a glob
    filter, since Spark's file source lists directories.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
        os.path.dirname(path) or "."
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
