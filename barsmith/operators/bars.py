"""Operators over stored one-minute bar history.

The provider may deliver a bar several times (refetches, exact copies and
revisions with a larger volume).  :func:`collapse_bars` keeps, per symbol and
bar time, the most recently fetched version; most operators start there.
All aggregations here are decomposable, so Spark combines them map-side
before the shuffle and a heavily traded symbol does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.times import eastern_date, floor_to
from barsmith.operators.small import small_table

BAR_VALUES = ("open", "high", "low", "close", "volume")


def collapse_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, event_time): the version with the latest ``fetched_at``
    (a tie goes to the larger volume, as a revision only raises it)."""
    latest = F.max_by(
        F.struct(*[F.col(c) for c in (*BAR_VALUES, "fetched_at")]), F.struct(F.col("fetched_at"), F.col("volume").isNotNull(), F.col("volume"))
    )
    return (
        bars.groupBy("symbol", "event_time")
        .agg(latest.alias("b"))
        .select("symbol", "event_time", *[F.col(f"b.{c}").alias(c) for c in (*BAR_VALUES, "fetched_at")])
    )


def closing_prices(bars: DataFrame) -> DataFrame:
    """``symbol``, ``event_time`` and ``close`` of every bar with a positive, finite close:
    of several versions the last fetched, then the greatest close."""
    usable = F.col("close").isNotNull() & (F.col("close") > 0) & (F.col("close") < float("inf"))
    return (
        bars.filter(usable).groupBy("symbol", "event_time")
        .agg(F.max_by("close", F.struct("fetched_at", "close")).alias("close"))
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's newest bar: greatest event_time, then latest fetched_at
    (then the larger volume, for copies fetched at the same instant).

    A hash aggregation finds each symbol's newest bar time; only the rows at
    that time are kept and the tie-break runs on those few rows, so the full
    history is never sorted.
    """
    cols = ("event_time", *BAR_VALUES, "fetched_at")
    newest_time = bars.groupBy(F.col("symbol").alias("_s")).agg(F.max("event_time").alias("_m"))
    newest_time = small_table(newest_time, "newest-times")
    at_newest = bars.join(
        newest_time, (F.col("symbol") == F.col("_s")) & (F.col("event_time") == F.col("_m")), "left_semi"
    )
    newest = F.max_by(
        F.struct(*cols),
        F.struct(F.col("fetched_at"), F.col("volume").isNotNull(), F.col("volume")),
    )
    return at_newest.groupBy("symbol").agg(newest.alias("b")).select(
        "symbol", *[F.col(f"b.{c}").alias(c) for c in cols]
    )


def latest_session_bars(bars: DataFrame) -> DataFrame:
    """Each symbol's collapsed bars on its latest US Eastern trading date.

    The date is found first, so that only its bars are shuffled and collapsed.
    """
    newest = bars.groupBy("symbol").agg(F.max("event_time").alias("newest"))
    last_day = small_table(newest.select("symbol", eastern_date("newest").alias("trade_date")), "last-days")
    recent = bars.withColumn("trade_date", eastern_date("event_time")).join(
        last_day, ["symbol", "trade_date"], "left_semi"
    )
    return collapse_bars(recent).select(
        "symbol", eastern_date("event_time").alias("trade_date"), "event_time", *BAR_VALUES
    )


def _ohlcv_aggs(time_col: str = "event_time") -> list[Column]:
    # open/close come from the earliest/latest bar that has one (NULLs are ignored).
    return [
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col(time_col))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col(time_col))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    ]


def resample_bars(bars: DataFrame, seconds: int = 300) -> DataFrame:
    """Aggregate collapsed bars into UTC-aligned windows of ``seconds``.

    max and min treat NaN as the largest value; a NaN volume makes the sum NaN.
    """
    return (
        collapse_bars(bars)
        .withColumn("window_start", floor_to("event_time", seconds))
        .groupBy("symbol", "window_start")
        .agg(*_ohlcv_aggs())
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and US Eastern trading date."""
    return (
        collapse_bars(bars)
        .withColumn("trade_date", eastern_date("event_time"))
        .groupBy("symbol", "trade_date")
        .agg(*_ohlcv_aggs())
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Runs of missing whole minutes between consecutive bars of a trading day.

    A trading day holds at most 1,440 bar minutes, so the window per
    (symbol, day) stays small however many rows a symbol has.
    """
    minutes = (
        bars.select("symbol", "event_time")
        .withColumn("trade_date", eastern_date("event_time"))
        .distinct()
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy("event_time")
    us = F.unix_micros("event_time")
    prev_us = F.lag(us).over(w)
    paired = minutes.select("symbol", us.alias("cur"), prev_us.alias("prev"))
    minute = 60_000_000
    first_missing = (F.floor(F.col("prev") / minute) + 1) * minute
    last_missing = (F.ceil(F.col("cur") / minute) - 1) * minute
    gaps = paired.filter(F.col("prev").isNotNull()).select(
        "symbol", first_missing.alias("a"), last_missing.alias("b")
    ).filter(F.col("a") <= F.col("b"))
    return gaps.select(
        "symbol",
        F.timestamp_micros("a").alias("gap_start"),
        F.timestamp_micros("b").alias("gap_end"),
        ((F.col("b") - F.col("a")) / minute + 1).cast("long").alias("missing"),
    )


def revised_bars(bars: DataFrame) -> DataFrame:
    """Bars delivered with at least two distinct value sets."""
    version = F.struct(*BAR_VALUES)
    return (
        bars.groupBy("symbol", "event_time")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max_by("volume", F.struct("fetched_at", "volume")).alias("latest_volume"),
        )
        .filter(F.col("versions") >= 2)
    )


def usable_volume(c: str = "volume") -> Column:
    """True for a volume that is a number of shares: not NULL, NaN or infinite."""
    return F.col(c).try_cast("long").isNotNull()
