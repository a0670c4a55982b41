"""Text sources: the symbol file, one symbol per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sinks.tables import path_exists


def read_symbol_file(spark, path: str) -> DataFrame:
    """Lines of a symbol text file as ``line_no, line``; a missing file gives no rows.

    The file is read as one text (symbol files are small) and split, so line
    numbers follow the file's order; a final newline ends the last line.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line_no bigint, line string")
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(text)
    whole = spark.read.text(path, wholetext=True).filter(F.length("value") > 0)
    lines = whole.select(F.posexplode(F.split(body, "\n")).alias("i", "line"))
    return lines.select((F.col("i") + 1).cast("long").alias("line_no"), "line")
