from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barsmith.llm.common import stored


def test_stored_texts_are_packed_tightly(spark):
    texts = spark.range(2000).select(F.concat_ws(" ", *(F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(9))).alias("text"))
    kept = stored(texts, "packed")
    part = pq.ParquetFile(kept.inputFiles()[0].removeprefix("file://")).metadata.row_group(0).column(0)
    assert part.total_compressed_size < 0.7 * part.total_uncompressed_size
    assert kept.exceptAll(texts).isEmpty()
