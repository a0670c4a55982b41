"""Streaming restarts and skew-splitting properties."""

import datetime as dt
import os
import tempfile
from pyspark.sql import functions as F


def test_stream_bars_rerun_from_checkpoint_adds_nothing(spark, sf_small):
    from barsmith.streaming.ticks import stream_ohlcv_bars

    work = tempfile.mkdtemp(prefix="bars-rerun-")
    first = stream_ohlcv_bars(spark, sf_small, work_dir=work).count()
    second = stream_ohlcv_bars(spark, sf_small, work_dir=work)
    assert first > 0
    assert second.count() == first
    assert second.groupBy("symbol", "window_start").count().filter("count > 1").count() == 0


def _stream(spark, schema, folder):
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", "1").parquet(folder)


def test_bar_stream_goes_on_after_a_restart(spark, sf_mid):
    from barsmith.operators.ticks import ohlcv_bars
    from barsmith.schemas import TICKS
    from barsmith.streaming.ticks import read_bars, start_ohlcv_bars

    ticks = spark.read.schema(TICKS).parquet(os.path.join(sf_mid, "ticks.parquet"))
    work = tempfile.mkdtemp(prefix="bars-batches-")
    bounds = ticks.selectExpr("percentile_approx(seq, array(0.25, 0.5, 0.75)) AS q").first().q
    edges = [-1, *bounds, 1 << 62]
    for i in range(4):
        part = ticks.filter((F.col("seq") > edges[i]) & (F.col("seq") <= edges[i + 1]))
        part.orderBy("seq").coalesce(1).write.parquet(f"{work}/in/f{i}")
        if i % 2:
            start_ohlcv_bars(_stream(spark, TICKS, f"{work}/in"), f"{work}/out", f"{work}/ckpt")
    want = ohlcv_bars(ticks)
    got = read_bars(spark, f"{work}/out", open_too=True).select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    closed = read_bars(spark, f"{work}/out").select(*want.columns)
    assert 0 < closed.count() < want.count()


def test_dedup_streams_keep_late_first_copies(spark):
    """Four files with made-up rows whose times overlap; the last repeats the first."""
    from barsmith.schemas import TICKS
    from barsmith.streaming.dedup import MESSAGES, start_dedup_messages, start_dedup_ticks

    work = tempfile.mkdtemp(prefix="dedup-late-")
    base = dt.datetime(2025, 3, 3, 15, tzinfo=dt.timezone.utc)
    for i in range(4):
        n = range(60) if i < 3 else range(3)
        times = [base + dt.timedelta(minutes=5 * k - 60 * (i % 3)) for k in n]
        records = [(i, k, t, f"{i % 3}-{k}".encode()) for k, t in zip(n, times, strict=True)]
        spark.createDataFrame(records, MESSAGES).coalesce(1).write.parquet(f"{work}/messages/f{i}")
        prints = [(100 * (i % 3) + k, "QAA", t, 1.5, 10) for k, t in zip(n, times, strict=True)]
        spark.createDataFrame(prints, TICKS).coalesce(1).write.parquet(f"{work}/ticks/f{i}")
        if i > 1:
            for name, schema, start in (("messages", MESSAGES, start_dedup_messages), ("ticks", TICKS, start_dedup_ticks)):
                start(_stream(spark, schema, f"{work}/{name}"), f"{work}/{name}-out", f"{work}/{name}-ckpt")
    messages = spark.read.schema(MESSAGES).parquet(f"{work}/messages-out")
    assert messages.count() == messages.select("value").distinct().count() == 180
    ticks = spark.read.schema(TICKS).parquet(f"{work}/ticks-out")
    assert ticks.count() == ticks.select("seq").distinct().count() == 180


def test_late_and_repeated_bars_publish_nothing(spark):
    """Made-up bars: a first one, an older and a repeated one, then a newer one."""
    from barsmith.schemas import MINUTE_BARS
    from barsmith.streaming.quotes import TO_THE_END, start_publish_quotes

    work = tempfile.mkdtemp(prefix="publish-changes-")
    base = dt.datetime(2025, 3, 3, 15, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(1, "QAA"), (2, " QAA ")], "line_no long, line string")
    published = []
    for i, minutes in enumerate(([5], [3, 5], [6])):
        rows = [
            {"symbol": "QAA", "event_time": base + dt.timedelta(minutes=m), "open": 1.5, "high": 1.5, "low": 1.5,
             "close": 1.5, "volume": 10.0, "fetched_at": base + dt.timedelta(hours=1)}
            for m in minutes
        ]
        spark.createDataFrame(rows, MINUTE_BARS).coalesce(1).write.parquet(f"{work}/in/f{i}")
        start_publish_quotes(
            _stream(spark, MINUTE_BARS, f"{work}/in"), lines, f"{work}/quotes", f"{work}/topic", f"{work}/ckpt", TO_THE_END
        )
        topic = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/topic")
        published.append(topic.count())
    assert published == [2, 2, 4]
