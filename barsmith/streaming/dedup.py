"""De-duplication of message, raw-quote and trade-print streams.

The table of emitted rows is the state: each micro-batch is compared with the rows
that were emitted near it in time, and what is new is appended.  No watermark drops
late rows, no key range is tied to one task, and a batch that runs again after a
failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.times import parse_record_time
from barsmith.operators.ticks import dedup_ticks
from barsmith.schemas import TICKS
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table_stream
from barsmith.streaming.common import create_batches, read_batches, read_before, run_to_end, write_batch

MESSAGE_HORIZON_US = 10 * 60 * 1_000_000
RAW_HORIZON_US = 3 * 86_400 * 1_000_000

MESSAGES = "partition int, offset long, timestamp timestamp, value binary"
RAW = (
    "symbol string, event_time timestamp, open_price double, high_price double, "
    "low_price double, close_price double, volume long, ingest_at timestamp"
)
RAW_RANK = ("close_price", "volume", "open_price", "high_price", "low_price")


def near_in_time(emitted: DataFrame, rows: DataFrame, column: str, horizon: int) -> DataFrame:
    """Emitted rows from ``horizon`` microseconds before the first of ``rows`` to the last."""
    first, last = rows.agg(
        F.timestamp_micros(F.unix_micros(F.min(column)) - horizon), F.max(column)
    ).first()
    return emitted.filter(F.col(column).between(F.lit(first), F.lit(last)))


def emit_spaced(rows: DataFrame, emitted: DataFrame, keys: list[str], time: str, horizon: int) -> DataFrame:
    """``rows`` (one for each key and time) that no emitted row of the same key precedes
    by at most ``horizon`` microseconds; rows emitted here count for later ones."""
    before = near_in_time(emitted, rows, time, horizon).groupBy(*keys).agg(
        F.collect_set(F.unix_micros(time)).alias("_before")
    )
    times = rows.groupBy(*keys).agg(F.sort_array(F.collect_set(F.unix_micros(time))).alias("_times"))

    def step(kept, t):
        last = F.get(kept, F.size(kept) - 1)
        seen = F.exists(F.coalesce("_before", F.array().cast("array<bigint>")), lambda e: (t - e).between(0, horizon))
        return F.when(seen | F.coalesce(t - last <= horizon, F.lit(False)), kept).otherwise(
            F.concat(kept, F.array(t))
        )

    chosen = times.join(before, keys, "left").select(
        *keys, F.explode(F.aggregate("_times", F.array().cast("array<bigint>"), step)).alias("_t")
    )
    return rows.withColumn("_t", F.unix_micros(time)).join(chosen, [*keys, "_t"], "left_semi").drop("_t")


def new_messages(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """Records whose payload wasn't emitted in the ten minutes before; NULL payloads always pass."""
    rows = batch.select("partition", "offset", "timestamp", "value")
    dated = F.col("value").isNotNull() & F.col("timestamp").isNotNull()
    first = (
        rows.filter(dated).groupBy("value", "timestamp")
        .agg(F.min(F.struct("partition", "offset")).alias("_p"))
        .select("_p.partition", "_p.offset", "timestamp", "value")
    )
    kept = emit_spaced(first, emitted, ["value"], "timestamp", MESSAGE_HORIZON_US)
    return kept.select(*rows.columns).unionByName(rows.filter(~dated))


def new_raw(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """First stored row for each symbol and bar time within three days.

    Of rows with one insert time the greatest (close, volume, open, high, low) counts,
    NULL lowest and NaN highest.
    """
    typed = batch.withColumn("event_time", parse_record_time("record_time")).filter(
        F.col("symbol").isNotNull() & F.col("event_time").isNotNull() & F.col("ingest_at").isNotNull()
    )
    first = (
        typed.groupBy("symbol", "event_time", "ingest_at")
        .agg(F.max(F.struct(*RAW_RANK)).alias("_r"))
        .select("symbol", "event_time", "ingest_at", "_r.*")
    )
    kept = emit_spaced(first, emitted, ["symbol", "event_time"], "ingest_at", RAW_HORIZON_US)
    return kept.select(
        "symbol", "event_time", "open_price", "high_price", "low_price", "close_price", "volume", "ingest_at"
    )


def new_ticks(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """Prints that weren't emitted before; copies of a print are equal in every column."""
    rows = dedup_ticks(batch)
    seen = near_in_time(emitted, rows, "event_time", 0).select("event_time", "seq")
    return rows.join(seen, ["event_time", "seq"], "left_anti").select(*TICKS.names)


def _start(stream: DataFrame, new_rows, schema, path: str, checkpoint: str, trigger) -> StreamingQuery:
    create_batches(stream.sparkSession, path, schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        emitted = read_before(batch.sparkSession, path, schema, batch_id, checkpoint)
        write_batch(new_rows(batch, emitted), path, batch_id, checkpoint)
        batch.unpersist()

    return run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), trigger)


def start_dedup_messages(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(stream, new_messages, MESSAGES, path, checkpoint, trigger)


def start_dedup_raw(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(stream, new_raw, RAW, path, checkpoint, trigger)


def start_dedup_ticks(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(stream, new_ticks, TICKS, path, checkpoint, trigger)


def _run(spark: SparkSession, tables_dir: str, table: str, start, schema, work: str | None) -> DataFrame:
    work = work or fresh_dir(spark, f"dedup-{table}")
    start(read_table_stream(spark, tables_dir, table), f"{work}/out", f"{work}/_checkpoint")
    return read_batches(spark, f"{work}/out", schema)


def stream_dedup_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Drop redelivered quote records (same payload within ten minutes)."""
    return _run(spark, tables_dir, "quote_messages", start_dedup_messages, MESSAGES, work_dir)


def stream_dedup_raw(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """De-duplicate streamed raw quotes per symbol and bar time within three days."""
    return _run(spark, tables_dir, "raw_quotes", start_dedup_raw, RAW, work_dir)


def stream_dedup_ticks(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Drop replayed prints from the tick stream into a clean tick table."""
    return _run(spark, tables_dir, "ticks", start_dedup_ticks, TICKS, work_dir)
