"""Backtest of the moving-average rule, for series of any length.

A strategy's value is a product over all earlier steps, and its worst fall needs the
highest value so far.  Both compose: each bucket of a series is summed up by the growth
over it and its highest, lowest and worst points relative to its start, and the summaries
of a symbol (one row for some thousand bars) are put together in order.  No task holds a
whole symbol.  Values are kept as logarithms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.rolling import BUCKET, width_bucket, with_bucket_width, with_halo

SHORT, LONG = 5, 20
TOLERANCE = 1e-9
"""Share of the long mean by which the short one must exceed it."""


def crossover_backtest(closes: DataFrame, target_rows: int = 4096) -> DataFrame:
    """Results of holding each symbol while its 5-bar mean close exceeds its 20-bar mean.

    ``closes`` has one positive ``close`` for each ``symbol`` and ``event_time``; it is read
    several times.  A bar's means decide whether the symbol is held up to the next bar.
    ``worst_ratio`` is the strategy's lowest value relative to its highest before.
    """
    time = F.col("event_time")
    rows = with_halo(
        with_bucket_width(closes, ["symbol"], "event_time", target_rows), ["symbol"], [time.asc()], [time.desc()],
        width_bucket("event_time"), LONG + 1,
    )
    w = Window.partitionBy("symbol", BUCKET).orderBy("event_time")

    def hold(back: int) -> Column:
        """Whether the bar ``back`` rows before signals to hold."""
        short, long = (F.avg("close").over(w.rowsBetween(1 - n - back, -back)) for n in (SHORT, LONG))
        return F.coalesce(short - long > TOLERANCE * long, F.lit(False))

    steps = rows.select(
        "symbol", BUCKET, "event_time", "close", "_is_halo", hold(1).alias("held"), hold(2).alias("before"),
        F.ln(F.col("close") / F.lag("close").over(w)).alias("step"),
    ).filter("NOT _is_halo")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = steps.withColumn("value", F.sum(F.when(F.col("held"), F.col("step")).otherwise(0.0)).over(so_far))
    path = path.withColumn("top", F.greatest(F.lit(0.0), F.max("value").over(so_far)))
    buckets = path.groupBy("symbol", BUCKET).agg(
        F.count("*").alias("bars"), F.count_if("held").alias("held"),
        F.count_if(F.col("held") & ~F.col("before")).alias("entries"),
        F.max_by("value", "event_time").alias("growth"), F.max("top").alias("top"),
        F.min("value").alias("low"), F.min(F.col("value") - F.col("top")).alias("worst"),
        F.min_by("close", "event_time").alias("first"), F.max_by("close", "event_time").alias("last"),
    )
    earlier = Window.partitionBy("symbol").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    start = buckets.withColumn("start", F.coalesce(F.sum("growth").over(earlier), F.lit(0.0)))
    tops = start.withColumn(
        "highest", F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("top")).over(earlier))
    )
    fall = F.least("worst", F.col("start") + F.col("low") - F.col("highest"))
    return tops.groupBy("symbol").agg(
        F.sum("bars").alias("bars"), F.sum("held").alias("steps_held"), F.sum("entries").alias("entries"),
        F.exp(F.sum("growth")).alias("strategy_growth"),
        (F.max_by("last", BUCKET) / F.min_by("first", BUCKET)).alias("hold_growth"),
        F.exp(F.least(F.lit(0.0), F.min(fall))).alias("worst_ratio"),
    )
