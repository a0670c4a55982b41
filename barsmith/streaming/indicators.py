"""Streaming indicators: moving averages and volatility as raw quotes arrive.

Spark has no row-count frames on streams, so every micro-batch is computed with the
batch frames, behind the last 19 rows that were emitted for each of its symbols.  Rows
of a batch go by insert time, then bar time, whatever their files.  The table of
emitted rows is the state; a symbol that was idle for a week of insert time starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators.indicators import add_moving_stats, desc, normalize_raw
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table_stream
from barsmith.streaming.common import BATCH_COL, create_batches, read_batches, read_own, run_to_end, write_batch

LOOKBACK = 19
IDLE_EXPIRY = "INTERVAL 7 DAYS"

ROWS = ("symbol", "event_time", "close_price", "volume", "ingest_at")
INDICATORS = (
    "symbol string, event_time timestamp, close_price double, volume long, "
    "sma_5 double, sma_20 double, volatility double, ingest_at timestamp"
)


def with_indicators(rows: DataFrame, emitted: DataFrame) -> DataFrame:
    """``rows`` with frames over themselves and the rows ``emitted`` before them."""
    first = rows.groupBy(F.col("symbol").alias("_s")).agg(F.min("ingest_at").alias("_at"))
    latest = Window.partitionBy("symbol").orderBy(
        F.col(BATCH_COL).desc(), *desc(("ingest_at", "event_time", "close_price", "volume"))
    )
    before = (
        emitted.withColumn("_n", F.row_number().over(latest))
        .filter(F.col("_n") <= LOOKBACK)
        .join(first, F.col("symbol").eqNullSafe(F.col("_s")))
        .select(*ROWS, "_at", (-F.col("_n")).alias("_place"))
    )
    new = rows.select(*ROWS, F.col("ingest_at").alias("_at"), F.lit(0).alias("_place"))
    stats = add_moving_stats(
        new.unionByName(before),
        "close_price",
        order_cols=("_at", "_place", "event_time", "close_price", "volume"),
        bucket_seconds=3600,
    )
    return stats.filter("_place = 0").select(
        "symbol", "event_time", "close_price", "volume", "sma_5", "sma_20", "volatility", "ingest_at"
    )


def start_indicators(
    raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every raw row of the stream with its indicators to the table at ``path``."""
    create_batches(raw.sparkSession, path, INDICATORS)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = normalize_raw(batch).select(*ROWS).persist()
        start = rows.agg(F.min("ingest_at") - F.expr(IDLE_EXPIRY)).first()[0]
        emitted = read_own(batch.sparkSession, path, INDICATORS, batch_id, checkpoint)
        recent = emitted.filter(F.col("ingest_at") >= F.lit(start))
        write_batch(with_indicators(rows, recent), path, batch_id, checkpoint)
        rows.unpersist()

    return run_to_end(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), trigger)


def stream_indicators(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming indicators over the stored raw table as a stream."""
    work = work_dir or fresh_dir(spark, "stream-indicators")
    start_indicators(read_table_stream(spark, tables_dir, "raw_quotes"), f"{work}/out", f"{work}/_checkpoint")
    return read_batches(spark, f"{work}/out", INDICATORS)
