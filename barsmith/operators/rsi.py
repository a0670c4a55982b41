"""Wilder's relative strength index over long series, without one task per series.

RSI with period n: consecutive usable closes (not NULL, not NaN) give
changes; each change is a gain or a loss (size of a fall).  The averages G
and L start as the means of the first n gains and losses, then follow
``G = ((n - 1) G + gain) / n``; ``RSI = 100 G / (G + L)``, 50 when both are
0, NULL before n changes and on skipped rows.

The recurrence depends on every earlier row, so it cannot use a bounded
frame.  It is, however, affine in (G, L): after a run of changes,
``G_out = A * G_in + B_G`` with ``A = ((n - 1)/n)^k`` (k = changes past the
seed).  The series is cut into time buckets:

1. per bucket: usable-close count and last usable close (built-in aggregates),
   then per series, over that small table, the count before each bucket and
   the last close before it;
2. per row: its change and ``k``.  Changes are cut into blocks, in which ``B`` is a
   running sum of gains (or losses) weighted by powers of ``n/(n - 1)``; a block is
   short enough for the weights to stay within a double;
3. per series over the block table (a row for each bucket and block): compose the
   maps to get each block's incoming (G, L);
4. per row: ``G = A * G_in + B_G``, likewise L, and the RSI.

No task holds more than one bucket of one series, and the result equals
the sequential computation up to floating-point association.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

from barsmith.operators.rolling import BUCKET_WIDTH, time_bucket, width_bucket, with_bucket_width

PERIOD = 14
BLOCK = 4096
"""Changes whose weights share one scale: (14/13)^4096 is about 1e132."""


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL; keeps left's copies."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def add_rsi(
    df: DataFrame,
    value: str,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket_seconds: int | None = None,
    period: int = PERIOD,
    out_col: str = "rsi_14",
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Adds ``out_col``: Wilder RSI of ``value`` per series in ``order_cols`` order
    (ascending, NULL first, NaN above numbers).

    The first order column is the series' time (it defines the buckets, whose
    width follows each series' density unless ``bucket_seconds`` fixes it).
    With ``checkpoint_dir`` the positioned rows are written there once instead of
    being recomputed for each consumer.
    """
    series_cols = list(series_cols)
    order_cols = list(order_cols)
    fallback = None
    if len(order_cols) > 1 and isinstance(df.schema[order_cols[1]].dataType, TimestampType):
        fallback = order_cols[1]
    group = [*series_cols, "_b"]

    if bucket_seconds is None:
        rows = df
        if BUCKET_WIDTH not in df.columns:
            rows = with_bucket_width(df, series_cols, order_cols[0], next_col=fallback)
        rows = rows.withColumn("_b", width_bucket(order_cols[0], fallback))
        if BUCKET_WIDTH not in df.columns:
            rows = rows.drop(BUCKET_WIDTH)
    else:
        rows = df.withColumn("_b", time_bucket(order_cols[0], bucket_seconds, fallback))
    # Position inside the bucket, so that later windows sort by one number.
    w_pos = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    rows = rows.withColumn("_pos", F.row_number().over(w_pos)).withColumn(
        "_x", F.when(F.col(value).isNotNull() & ~F.isnan(value), F.col(value))
    )
    if checkpoint_dir is not None:
        rows.write.parquet(f"{checkpoint_dir}/rows")
        rows = df.sparkSession.read.parquet(f"{checkpoint_dir}/rows")

    # 1. Usable closes per bucket, and the context each bucket inherits.
    per_bucket = rows.groupBy(*group).agg(
        F.count("_x").alias("_n"),
        F.max_by("_x", F.when(F.col("_x").isNotNull(), F.col("_pos"))).alias("_last"),
    )
    w_before = Window.partitionBy(*series_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    context = per_bucket.select(
        *group,
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).cast("long").alias("_count_before"),
        F.last("_last", ignorenulls=True).over(w_before).alias("_prev_close"),
    )
    with_ctx = _join_on(rows, context, group)

    # 2. Changes, how many of them lie past the seed, and the averages that a
    # block's own changes give from a zero state.
    a = (period - 1) / period
    place = Window.partitionBy(*group).orderBy("_pos")
    before = F.last("_x", ignorenulls=True).over(place.rowsBetween(Window.unboundedPreceding, -1))
    usable = F.count("_x").over(place.rowsBetween(Window.unboundedPreceding, 0))
    steps = (
        with_ctx.withColumn("_change", F.col("_x") - F.coalesce(before, "_prev_close"))
        .withColumn("_changes", F.col("_count_before") + usable - 1)
        .withColumn("_past", F.greatest(F.col("_changes") - period, F.lit(0)))
        .withColumn("_block", F.floor(F.col("_past") / BLOCK))
    )
    group = [*group, "_block"]
    inside = F.col("_past") - F.col("_block") * BLOCK
    weight = F.pow(F.lit(1 / a), inside) / period
    # greatest() skips NULL, so a row without a change adds 0.
    gains = F.sum(F.greatest("_change", F.lit(0.0)) * weight)
    losses = F.sum(F.greatest(-F.col("_change"), F.lit(0.0)) * weight)

    # 3. Averages at the end of every block, composed along the series.
    ends = steps.groupBy(*group).agg(
        F.max("_past").alias("_end"), gains.alias("_gains"), losses.alias("_losses")
    )
    scale = F.pow(F.lit(a), F.col("_end") - F.col("_block") * BLOCK)
    ends = ends.select(
        *group, "_end", *((scale * F.col(c)).alias(c) for c in ("_gains", "_losses"))
    )
    keys = [df.schema[c] for c in series_cols]
    longs = [StructField(c, LongType()) for c in ("_b", "_block", "_past_in")]
    state = StructType([*keys, *longs, StructField("_g_in", DoubleType()), StructField("_l_in", DoubleType())])

    def compose(batches):
        series, past, g, lo = None, 0, 0.0, 0.0
        for pdf in batches:
            rows = []
            for *key, b, block, end, gain, loss in pdf.itertuples(index=False, name=None):
                if key != series:
                    series, past, g, lo = key, 0, 0.0, 0.0
                rows.append((*key, b, block, past, g, lo))
                decay = a ** (end - past)
                past, g, lo = end, decay * g + gain, decay * lo + loss
            yield pd.DataFrame(rows, columns=state.names)

    states = (
        ends.repartition(*series_cols)
        .sortWithinPartitions(*series_cols, "_b", "_block")
        .mapInPandas(compose, state)
    )

    # 4. Each row's averages from its block's incoming state.
    running = Window.partitionBy(*group).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    own = F.pow(F.lit(a), inside)
    local = steps.withColumn("_g", own * gains.over(running)).withColumn("_l", own * losses.over(running))
    joined = _join_on(local, states, group)
    decay = F.pow(F.lit(a), F.col("_past") - F.col("_past_in"))
    g = decay * F.col("_g_in") + F.col("_g")
    lo = decay * F.col("_l_in") + F.col("_l")
    rsi = F.when(g + lo == 0, F.lit(50.0)).otherwise(F.lit(100.0) * g / (g + lo))
    ready = F.col("_x").isNotNull() & (F.col("_changes") >= period)
    return joined.select(*df.columns, F.when(ready, rsi).alias(out_col))
