"""Operators over trade prints.

The feed replays some prints (an exact copy with the same ``seq``) and
delivers some late.  Bars are built by event time, so a late print still
lands in its own minute.  De-duplication shuffles by ``seq`` (uniform, no hot
key), and the bar aggregation is decomposable (``min_by``/``max_by``/``sum``
combine map-side), so one very active symbol is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.times import eastern_date, floor_to, in_session, time_seq_key
from barsmith.operators.bars import collapse_bars
from barsmith.operators.indicators import add_moving_stats

TICK_COLS = ("seq", "symbol", "event_time", "price", "size")


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Prints that share a ``seq`` are exact copies, so a distinct over the
    columns keeps one per ``seq``; it plans as a hash aggregation with map-side
    combining (``dropDuplicates(["seq"])`` would sort-aggregate string buffers).
    """
    return ticks.select(*TICK_COLS).distinct()


def ohlcv_bars(ticks: DataFrame, seconds: int = 60) -> DataFrame:
    """OHLCV bars per symbol and UTC-aligned window of ``seconds``.

    open/close are the prices of the first/last print by (event_time, seq);
    volume is the sum of non-NULL sizes (NULL when all are NULL); trades is
    the number of distinct ``seq``.
    """
    order = time_seq_key("event_time", "seq")
    return (
        dedup_ticks(ticks)
        .withColumn("window_start", floor_to("event_time", seconds))
        .groupBy("symbol", "window_start")
        .agg(
            F.min_by("price", F.when(F.col("price").isNotNull(), order)).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", F.when(F.col("price").isNotNull(), order)).alias("close"),
            F.sum("size").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def session_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average price of the regular session per symbol and trading date.

    Prints without a size count as trades only; the average is NULL without volume.
    """
    sized = F.when(F.col("size").isNotNull(), F.col("price"))
    mean = F.sum(F.col("price") * F.col("size")) / F.when(F.sum("size") != 0, F.sum("size"))
    # Rounding must not push the average out of the range of its prices.
    bounded = F.greatest(F.least(mean, F.max(sized)), F.min(sized))
    return (
        dedup_ticks(ticks.filter(in_session("event_time")))
        .groupBy("symbol", eastern_date("event_time").alias("trade_date"))
        .agg(
            F.when(mean.isNotNull(), F.when(F.min("size") >= 0, bounded).otherwise(mean)).alias("vwap"),
            F.sum("size").alias("volume"),
            F.count("*").alias("trades"),
        )
    )


def tick_indicators(ticks: DataFrame, work_dir: str) -> DataFrame:
    """One-minute bars from prints with 5/20-bar mean close and 5-bar volatility.

    Minutes without prints are absent, so frames count bars, not minutes.  The bars
    are written to ``work_dir`` once, for the sizing of buckets and the frames.
    """
    ohlcv_bars(ticks).select("symbol", "window_start", "close", "volume").write.parquet(work_dir)
    bars = ticks.sparkSession.read.parquet(work_dir)
    stats = add_moving_stats(bars, "close", order_cols=("window_start",))
    return stats.select(
        "symbol", "window_start", "close", "volume", "sma_5", "sma_20", "volatility"
    )


def reconcile_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Tick-built minute bars next to the provider's bars of the same minute.

    ``inside`` says whether the prints stayed within the provider's low and
    high; any NULL or NaN makes it false.
    """
    tb = ohlcv_bars(ticks).select(
        "symbol",
        "window_start",
        F.col("high").alias("tick_high"),
        F.col("low").alias("tick_low"),
        F.col("volume").alias("tick_volume"),
        "trades",
    )
    pb = collapse_bars(bars).select(
        "symbol",
        F.col("event_time").alias("window_start"),
        F.col("high").alias("bar_high"),
        F.col("low").alias("bar_low"),
        F.col("volume").alias("bar_volume"),
    )
    j = tb.join(pb, ["symbol", "window_start"], "inner")
    vals = ("tick_high", "tick_low", "bar_high", "bar_low")
    clean = F.lit(True)
    for c in vals:
        clean = clean & F.col(c).isNotNull() & ~F.isnan(c)
    inside = F.when(
        clean, (F.col("tick_low") >= F.col("bar_low")) & (F.col("tick_high") <= F.col("bar_high"))
    ).otherwise(F.lit(False))
    return j.select(
        "symbol",
        "window_start",
        "tick_high",
        "tick_low",
        "tick_volume",
        "trades",
        "bar_high",
        "bar_low",
        "bar_volume",
        inside.alias("inside"),
    )
