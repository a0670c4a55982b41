"""Text-file sinks: symbol lists, one symbol per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_symbol_files(symbols: DataFrame, path: str) -> None:
    """Write ``page_id, position, symbol`` rows as one text file per page.

    Each page's rows go to one task, sorted by position, under
    ``path/page_id=<id>/``; an existing folder is replaced.
    """
    (
        symbols.repartition("page_id")
        .sortWithinPartitions("page_id", "position")
        .select("page_id", F.col("symbol").alias("value"))
        .write.mode("overwrite")
        .partitionBy("page_id")
        .text(path)
    )
