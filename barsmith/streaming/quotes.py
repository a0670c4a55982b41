"""Streaming forms of the quote producer's snapshot.

As stored bars stream in, a streaming aggregation keeps each symbol's newest
bar (greatest event time, then latest fetch) in Spark's state store.  Every 60
seconds the symbols with new rows are written to a change-log table, whose latest row
per key is the current state.  A quote is published only if it differs from the last
logged one, so a late or repeated bar publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.messages import encode_quote
from barsmith.operators.bars import BAR_VALUES, usable_volume
from barsmith.operators.universe import listed_lines
from barsmith.plans.messages import QUOTE_TOPIC, quote_columns
from barsmith.session import fresh_dir
from barsmith.sinks.messages import publish
from barsmith.sources.tables import read_table, read_table_stream
from barsmith.streaming.common import (
    BATCH_COL,
    changed_rows,
    create_batches,
    read_latest,
    read_own,
    run_to_end,
    write_batch,
)

EVERY_MINUTE = {"processingTime": "60 seconds"}
TO_THE_END = {"availableNow": True}
BAR_COLS = ("event_time", *BAR_VALUES, "fetched_at")


def newest_bars(bars: DataFrame) -> DataFrame:
    """Streaming aggregation: each symbol's newest bar so far.

    A bar older than the symbol's current newest bar does not replace it.
    """
    newest = F.max_by(
        F.struct(*BAR_COLS),
        F.struct(F.col("event_time"), F.col("fetched_at"), F.col("volume").isNotNull(), F.col("volume")),
    )
    return bars.groupBy("symbol").agg(newest.alias("b")).select(
        "symbol", *[F.col(f"b.{c}").alias(c) for c in BAR_COLS]
    )


def start_latest_quotes(
    bars_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict = EVERY_MINUTE
) -> StreamingQuery:
    """Log the newest bar of each symbol whose newest bar changed since the last trigger."""
    newest = newest_bars(bars_stream)
    create_batches(bars_stream.sparkSession, table_path, newest.schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        # A cached batch mustn't be sorted: Spark looks up its order by columns that it lacks.
        rows = batch.repartition("symbol").persist()
        changed = changed_rows(rows, table_path, "symbol", "event_time", batch_id, checkpoint)
        write_batch(changed, table_path, batch_id, checkpoint)
        rows.unpersist()

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, trigger)


def stream_latest_quotes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the snapshot stream over the stored bars; return each symbol's newest bar."""
    work = work_dir or fresh_dir(spark, "latest-quotes")
    stream = read_table_stream(spark, tables_dir, "minute_bars")
    start_latest_quotes(stream, f"{work}/latest", f"{work}/_checkpoint", TO_THE_END)
    return read_latest(spark, f"{work}/latest", ["symbol"]).select("symbol", *BAR_COLS)


def start_publish_quotes(
    bars_stream: DataFrame,
    lines: DataFrame,
    table_path: str,
    topic_path: str | None,
    checkpoint: str,
    trigger: dict = EVERY_MINUTE,
    kafka_options: dict | None = None,
) -> StreamingQuery:
    """Publish each listed line's newest usable bar as a JSON quote when it changes.

    The symbol file is a static table joined to each batch of changed
    symbols; a line whose newest bar lost its usable volume is recorded as
    withdrawn, so the current state holds only publishable quotes.
    """
    listed = listed_lines(lines)
    newest = newest_bars(bars_stream)

    def quotes(bars: DataFrame) -> DataFrame:
        return listed.join(bars, "symbol", "inner").select(
            "line_no", "event_time", *quote_columns(bars), usable_volume().alias("usable")
        )

    schema = quotes(newest).schema
    create_batches(bars_stream.sparkSession, table_path, schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = quotes(batch).persist()
        changed = changed_rows(rows, table_path, "line_no", "event_time", batch_id, checkpoint)
        write_batch(changed, table_path, batch_id, checkpoint)
        logged = read_own(batch.sparkSession, table_path, schema, batch_id + 1, checkpoint)
        out = logged.filter((F.col(BATCH_COL) == batch_id) & F.col("usable")).select(
            F.lit(None).cast("binary").alias("key"),
            encode_quote("symbol", "timestamp", "open", "high", "low", "close", "volume").alias("value"),
        )
        if topic_path or kafka_options:
            publish(out, QUOTE_TOPIC, topic_path, kafka_options)
        rows.unpersist()

    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    return run_to_end(writer, trigger)


def stream_publish_quotes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming producer over the stored bars; return the current quotes."""
    work = work_dir or fresh_dir(spark, "publish-stream")
    lines = read_table(spark, tables_dir, "universe_lines")
    stream = read_table_stream(spark, tables_dir, "minute_bars")
    start_publish_quotes(
        stream, lines, f"{work}/quotes", f"{work}/topic", f"{work}/_checkpoint", TO_THE_END
    )
    current = read_latest(spark, f"{work}/quotes", ["line_no"]).filter("usable")
    return current.select("line_no", "symbol", "timestamp", "open", "high", "low", "close", "volume")
