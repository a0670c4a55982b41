"""The processed table kept current while raw quotes stream in.

After every micro-batch the table equals the indicator job over all rows read so far.  A
row takes its place in its symbol's order however late it comes, and up to 19 later rows
get new values.  The table is kept in slots of bar time, and a small table counts each
symbol's rows by slot.  From these counts a micro-batch knows which slots hold the rows
before and after its own, and reads and replaces only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators.indicators import RAW_ORDER_COLS, asc, desc, normalize_raw
from barsmith.operators.rolling import moving_stats, rolling, width_bucket, with_bucket_width
from barsmith.session import fresh_dir
from barsmith.sinks.snapshots import SLOT, SnapshotTable
from barsmith.sources.tables import read_table_stream
from barsmith.streaming.common import run_to_end

LATER = 19
"""Rows after a new one whose frames hold it; as many before it are in its own frame."""
SLOT_SECONDS = 86_400
NO_TIME = -(2**31)
"""Slot of rows without a bar time, which come first in their symbol's order."""

STATS = ("sma_5", "sma_20", "volatility")
ROWS = ("symbol", *RAW_ORDER_COLS, SLOT)
PROCESSED = (
    "symbol string, event_time timestamp, close_price double, volume long, sma_5 double, "
    "sma_20 double, volatility double, processed_at timestamp, ingest_at timestamp, slot long"
)
COUNTS = "symbol string, time_slot long, n long, slot long"


def same(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """``left`` joined with the symbols and slots of ``right``; NULL symbols are equal."""
    keys = right.select(F.col("symbol").alias("_symbol"), F.col(SLOT).alias("_slot"))
    return left.join(keys, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col(SLOT) == F.col("_slot")), how)


def slots_around(counts: DataFrame) -> DataFrame:
    """Of ``counts`` (``symbol``, ``slot``, ``n``, ``new``) the slots that hold new rows of
    their symbol, or any of the 19 rows before or after one."""
    series = Window.partitionBy("symbol").orderBy(SLOT)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    after = series.rowsBetween(1, Window.unboundedFollowing)
    upto = counts.withColumn("upto", F.sum("n").over(series))
    gaps = upto.select(
        "symbol", SLOT, "new",
        (F.col("upto") - F.col("n") - F.max(F.when(F.col("new"), F.col("upto"))).over(before)).alias("since"),
        (F.min(F.when(F.col("new"), F.col("upto") - F.col("n"))).over(after) - F.col("upto")).alias("until"),
    )
    return gaps.where((F.col("new")) | (F.col("since") < LATER) | (F.col("until") < LATER)).select("symbol", SLOT)


def with_changes(rows: DataFrame) -> DataFrame:
    """``rows`` with new values where a ``new`` row is in the frame, marked ``changed``."""

    def columns(w: Window) -> dict[str, Column]:
        stats = {f"_{name}": c for name, c in moving_stats("close_price")(w).items()}
        return stats | {"changed": F.max("new").over(w.rowsBetween(-LATER, Window.currentRow))}

    found = rolling(
        with_bucket_width(rows, ["symbol"], "event_time", next_col="ingest_at"), ["symbol"], asc(RAW_ORDER_COLS), desc(RAW_ORDER_COLS),
        width_bucket("event_time", "ingest_at"), LATER, columns,
    )
    return found.withColumns({c: F.when(F.col("changed"), F.col(f"_{c}")).otherwise(F.col(c)) for c in STATS})


def add_rows(table: SnapshotTable, counts: SnapshotTable, raw: DataFrame, number: int) -> None:
    """Put ``raw`` rows into the processed ``table`` as commit ``number``."""
    seconds = F.floor(F.unix_seconds("event_time") / SLOT_SECONDS)
    new = normalize_raw(raw).withColumn(SLOT, F.coalesce(seconds, F.lit(NO_TIME))).select(*ROWS).persist()
    if new.isEmpty():
        new.unpersist()
        return
    known = counts.read(before=number).select("symbol", F.col("time_slot").alias(SLOT), "n", F.lit(False).alias("new"))
    added = new.groupBy("symbol", SLOT).agg(F.count("*").alias("n"), F.lit(True).alias("new"))
    total = known.unionByName(added).groupBy("symbol", SLOT).agg(F.sum("n").alias("n"), F.max("new").alias("new"))
    total = total.persist()
    around = slots_around(total).persist()
    read = [r[0] for r in around.select(SLOT).distinct().collect()]

    held = same(table.read(read, before=number), around, "left_semi").withColumn("new", F.lit(False))
    blank = {c: F.lit(None).cast("double") for c in STATS} | {
        "processed_at": F.lit(None).cast("timestamp"), "new": F.lit(True)
    }
    revised = with_changes(held.unionByName(new.withColumns(blank))).persist()
    replaced = [r[0] for r in revised.where("changed").select(SLOT).distinct().collect()]
    columns = table.read([], before=number).columns
    now = F.when(F.col("changed"), F.current_timestamp()).otherwise(F.col("processed_at"))
    mine = revised.where(F.col(SLOT).isin(replaced)).withColumn("processed_at", now).select(*columns)
    others = same(table.read(replaced, before=number), around, "left_anti")
    table.commit(mine.unionByName(others), number)
    counts.commit(total.select("symbol", F.col(SLOT).alias("time_slot"), "n", F.lit(0).cast("long").alias(SLOT)), number)
    for kept in (revised, around, total, new):
        kept.unpersist()


def tables(spark: SparkSession, path: str) -> tuple[SnapshotTable, SnapshotTable]:
    return SnapshotTable(spark, f"{path}/rows", PROCESSED), SnapshotTable(spark, f"{path}/counts", COUNTS)


def start_processed(
    raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the processed table at ``path`` current with the raw rows of a stream.

    A table belongs to one stream: ``checkpoint`` numbers its changes.
    """
    table, counts = tables(raw.sparkSession, path)

    def store(batch: DataFrame, batch_id: int) -> None:
        add_rows(table, counts, batch, batch_id)

    return run_to_end(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), trigger)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The processed table at ``path`` as of its last complete change."""
    return tables(spark, path)[0].read().drop("ingest_at", SLOT)


def stream_raw_to_processed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The processed table after all stored raw quotes went through the stream."""
    work = work_dir or fresh_dir(spark, "stream-processed")
    start_processed(read_table_stream(spark, tables_dir, "raw_quotes"), f"{work}/out", f"{work}/_checkpoint")
    return read_processed(spark, f"{work}/out")
