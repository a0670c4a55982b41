"""One-minute bars from a stream of trade prints.

Each micro-batch first appends its new prints to a clean tick table.  A minute is
closed once a print ten minutes past its end has been stored; its bar is then built
from the clean table and appended once.  How far minutes are closed is stored with
each batch, so a restart goes on where the stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.times import floor_to
from barsmith.operators.ticks import ohlcv_bars
from barsmith.schemas import TICKS
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table_stream
from barsmith.streaming.common import create_batches, read_batches, read_before, run_to_end, write_batch
from barsmith.streaming.dedup import new_ticks

DELAY = "10 minutes"
BARS = (
    "symbol string, window_start timestamp, open double, high double, low double, close double, "
    "volume long, trades long"
)
CLOSED = "closed_before timestamp"


def start_ohlcv_bars(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends prints to ``path/ticks`` and closed one-minute bars to ``path/bars``.

    A print that arrives after its minute was closed is stored but not in the bar.
    """
    spark = stream.sparkSession
    for name, schema in (("ticks", TICKS), ("bars", BARS), ("closed", CLOSED)):
        create_batches(spark, f"{path}/{name}", schema)

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_before(session, f"{path}/ticks", TICKS, batch_id, checkpoint)
        write_batch(new_ticks(batch, before), f"{path}/ticks", batch_id, checkpoint)
        done = read_before(session, f"{path}/closed", CLOSED, batch_id, checkpoint)
        done = done.agg(F.max("closed_before")).first()[0]
        own = F.max(F.col("event_time") - F.expr(f"INTERVAL {DELAY}"))
        until = batch.agg(F.greatest(floor_to(own, 60), F.lit(done).cast("timestamp"))).first()[0]
        ticks = read_batches(session, f"{path}/ticks", TICKS)
        since = F.lit(True) if done is None else F.col("event_time") >= F.lit(done)
        bars = ohlcv_bars(ticks.filter(since & (F.col("event_time") < F.lit(until))))
        write_batch(bars, f"{path}/bars", batch_id, checkpoint)
        write_batch(session.createDataFrame([(until,)], CLOSED), f"{path}/closed", batch_id, checkpoint)

    return run_to_end(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), trigger)


def read_bars(spark: SparkSession, path: str, open_too: bool = False) -> DataFrame:
    """The closed bars; with ``open_too`` also those of the minutes still open, as they stand."""
    bars = read_batches(spark, f"{path}/bars", BARS)
    if not open_too:
        return bars
    done = read_batches(spark, f"{path}/closed", CLOSED).agg(F.max("closed_before")).first()[0]
    ticks = read_batches(spark, f"{path}/ticks", TICKS)
    rest = ticks if done is None else ticks.filter(F.col("event_time") >= F.lit(done))
    return bars.unionByName(ohlcv_bars(rest))


def stream_ohlcv_bars(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """One-minute bars of all stored prints, read as a stream; the last minutes are still open."""
    work = work_dir or fresh_dir(spark, "ohlcv-stream")
    start_ohlcv_bars(read_table_stream(spark, tables_dir, "ticks"), work, f"{work}/_checkpoint")
    return read_bars(spark, work, open_too=True)
