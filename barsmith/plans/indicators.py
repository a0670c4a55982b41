"""Indicator jobs: raw table in, processed table out.

Each job reads the whole raw table, computes the per-row indicators of
:mod:`barsmith.operators.indicators`, and writes them to the processed table.
Called as ``job(spark, tables_dir)`` it writes to a fresh table under the
session's checkpoint directory and returns what it reads back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.times import eastern_date
from barsmith.operators.indicators import (
    RAW_ORDER_COLS,
    add_moving_stats,
    asc,
    desc,
    normalize_raw,
    raw_indicators,
)
from barsmith.operators.raw import clean_raw
from barsmith.operators.rolling import (
    BUCKET_WIDTH,
    moving_stats,
    rolling,
    rolling_with_subset,
    width_bucket,
    with_bucket_width,
)
from barsmith.operators.rsi import add_rsi
from barsmith.operators.small import small_table
from barsmith.plans.raw import CLEAN_RAW_QUOTES_SQL
from barsmith.plans.sql_common import EVENT_TIME_SQL
from barsmith.session import fresh_dir
from barsmith.sinks.tables import append_table, replace_table
from barsmith.sources.tables import read_table


def compute_indicators(
    spark: SparkSession,
    tables_dir: str,
    processed_path: str | None = None,
    processed_at: Column | None = None,
) -> DataFrame:
    """Append one full copy of the indicator rows to the processed table.

    A rerun appends another copy with its own ``processed_at``.  Returns the
    rows this run appended.
    """
    target = processed_path or fresh_dir(spark, "processed")
    stamp = _run_stamp(spark, processed_at)
    rows = raw_indicators(read_table(spark, tables_dir, "raw_quotes"), stamp)
    append_table(rows, target)
    out = spark.read.parquet(target)
    return out.filter(F.col("processed_at") == stamp.cast("timestamp"))


def compute_indicators_overwrite(
    spark: SparkSession,
    tables_dir: str,
    processed_path: str | None = None,
    processed_at: Column | None = None,
) -> DataFrame:
    """Replace the processed table with one copy of the indicator rows.

    The new rows are written completely before the old table is swapped
    out, so a failed run leaves the previous contents.
    """
    target = processed_path or fresh_dir(spark, "processed")
    stamp = _run_stamp(spark, processed_at)
    rows = raw_indicators(read_table(spark, tables_dir, "raw_quotes"), stamp)
    replace_table(rows, target)
    return spark.read.parquet(target)


def _run_stamp(spark: SparkSession, given: Column | None = None) -> Column:
    """One value for the whole run: ``given``, evaluated once, or the time now."""
    stamp = (given if given is not None else F.current_timestamp()).cast("timestamp")
    micros = spark.range(1).select(F.unix_micros(stamp)).first()[0]
    return F.timestamp_micros(F.lit(micros))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-period Wilder RSI of close for every raw row, in the indicator job's order."""
    typed = normalize_raw(read_table(spark, tables_dir, "raw_quotes")).select(
        "symbol", "event_time", "ingest_at", "close_price", "volume"
    )
    return add_rsi(
        typed, "close_price", ["symbol"], list(RAW_ORDER_COLS), checkpoint_dir=fresh_dir(spark, "rsi")
    ).select("symbol", "event_time", "close_price", "rsi_14")


def indicators_with_rsi(
    spark: SparkSession,
    tables_dir: str,
    processed_path: str | None = None,
    processed_at: Column | None = None,
) -> DataFrame:
    """The indicator job's rows with RSI-14 added; appended to the processed table."""
    target = processed_path or fresh_dir(spark, "processed-rsi")
    stamp = _run_stamp(spark, processed_at)
    typed = normalize_raw(read_table(spark, tables_dir, "raw_quotes")).select(
        "symbol", "event_time", "ingest_at", "close_price", "volume"
    )
    # One bucket plan serves both the frames and the RSI passes.
    typed = with_bucket_width(typed, ["symbol"], "event_time", next_col="ingest_at")
    stats = add_moving_stats(typed, "close_price")
    rows = add_rsi(
        stats, "close_price", ["symbol"], list(RAW_ORDER_COLS), checkpoint_dir=fresh_dir(spark, "rsi")
    ).select(
        "symbol",
        "event_time",
        "close_price",
        "volume",
        "sma_5",
        "sma_20",
        "volatility",
        "rsi_14",
        stamp.cast("timestamp").alias("processed_at"),
    )
    append_table(rows, target)
    return spark.read.parquet(target).filter(F.col("processed_at") == stamp.cast("timestamp"))


def clean_indicators(
    spark: SparkSession,
    tables_dir: str,
    processed_path: str | None = None,
    processed_at: Column | None = None,
) -> DataFrame:
    """Indicators over the cleaned raw table (one row per symbol and bar time)."""
    target = processed_path or fresh_dir(spark, "processed-clean")
    stamp = _run_stamp(spark, processed_at)
    rows = clean_indicator_rows(
        read_table(spark, tables_dir, "raw_quotes"), fresh_dir(spark, "cleaned")
    ).withColumn("processed_at", stamp.cast("timestamp"))
    append_table(rows, target)
    return spark.read.parquet(target).filter(F.col("processed_at") == stamp.cast("timestamp"))


def clean_indicator_rows(raw: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Indicators over the cleaned rows.  With ``work_dir`` the cleaned rows
    are written there once and read back, so the cleaning shuffle is not
    repeated by the bucket planning and halo passes."""
    cleaned = clean_raw(raw).select("symbol", "event_time", "close_price", "volume")
    if work_dir is not None:
        cleaned.write.parquet(work_dir)
        cleaned = raw.sparkSession.read.parquet(work_dir)
    stats = add_moving_stats(cleaned, "close_price", order_cols=("event_time",))
    return stats.select("symbol", "event_time", "close_price", "volume", "sma_5", "sma_20", "volatility")


def top_volatile_symbols(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per trading date, the ten symbols with the highest closing 5-row volatility."""
    rows = clean_indicator_rows(
        read_table(spark, tables_dir, "raw_quotes"), fresh_dir(spark, "cleaned")
    ).withColumn("trade_date", eastern_date("event_time"))
    closing = (
        rows.groupBy("symbol", "trade_date")
        .agg(F.max_by(F.struct("event_time", "close_price", "volatility"), "event_time").alias("c"))
        .select("symbol", "trade_date", "c.event_time", "c.close_price", "c.volatility")
        .filter(F.col("volatility").isNotNull())
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("volatility").desc(), F.col("symbol").asc())
    return (
        closing.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("trade_date", "rank", "symbol", "event_time", "close_price", "volatility")
    )


# Differences this close to zero, relative to the averages, count as zero.
CROSS_TOLERANCE = 1e-9


def sma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned quotes where the 5-row mean close crosses the 20-row mean close.

    The previous row's averages are frames ending one row earlier, so both
    rows' differences come from one windowed pass (frames reach 20 rows back).
    """
    work = fresh_dir(spark, "cleaned")
    clean_raw(read_table(spark, tables_dir, "raw_quotes")).select(
        "symbol", "event_time", "close_price"
    ).write.parquet(work)
    cleaned = spark.read.parquet(work)

    def frames(w: Window) -> dict[str, Column]:
        return {
            "sma_5": F.avg("close_price").over(w.rowsBetween(-4, 0)),
            "sma_20": F.avg("close_price").over(w.rowsBetween(-19, 0)),
            "_p5": F.avg("close_price").over(w.rowsBetween(-5, -1)),
            "_p20": F.avg("close_price").over(w.rowsBetween(-20, -1)),
        }

    stats = rolling(
        with_bucket_width(cleaned, ["symbol"], "event_time"),
        ["symbol"],
        [F.col("event_time").asc()],
        [F.col("event_time").desc()],
        width_bucket("event_time"),
        20,
        frames,
    ).drop(BUCKET_WIDTH)

    def sign(a: str, b: str) -> Column:
        d = F.col(a) - F.col(b)
        scale = F.greatest(F.abs(F.col(a)), F.abs(F.col(b)))
        return F.when(F.abs(d) <= F.lit(CROSS_TOLERANCE) * scale, F.lit(0)).otherwise(F.signum(d))

    cur, prev = sign("sma_5", "sma_20"), sign("_p5", "_p20")
    direction = (
        F.when(prev.isNull(), F.lit(None))
        .when((prev <= 0) & (cur > 0), F.lit("up"))
        .when((prev >= 0) & (cur < 0), F.lit("down"))
    )
    return stats.select(
        "symbol", "event_time", direction.alias("direction"), "close_price", "sma_5", "sma_20"
    ).filter(F.col("direction").isNotNull())


# Rows ingested after this instant are the new rows of the incremental job.
INCREMENTAL_CUTOFF = dt.datetime(2025, 3, 20, 0, 0, tzinfo=dt.timezone.utc)
REVISION_TOLERANCE = 1e-9


def compute_indicators_incremental(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = INCREMENTAL_CUTOFF,
    processed_path: str | None = None,
) -> DataFrame:
    """Indicator rows for raw rows ingested after ``cutoff``, plus older rows
    whose values change because late rows entered their frames (``revised``).

    Values follow the full-table job.  Old rows are compared with their values
    over the rows ingested up to ``cutoff`` (what the processed table held); one pass
    over the buckets gives both.  The processed table then gets the new rows and the
    revised rows in place of their previous versions.  Only symbols with rows after
    the cutoff are recomputed.  Without ``processed_path`` the table as of the cutoff is
    first built (for those symbols) in a fresh folder.  Returns the changed rows.
    """
    stamp = _run_stamp(spark)
    typed = normalize_raw(read_table(spark, tables_dir, "raw_quotes")).select(
        "symbol", "event_time", "ingest_at", "close_price", "volume"
    )
    # Only symbols with rows after the cutoff can change.
    touched = typed.filter(F.col("ingest_at") > F.lit(cutoff)).select(F.col("symbol").alias("_s")).distinct()
    touched = small_table(touched, "changed-symbols")
    typed = typed.join(touched, F.col("symbol").eqNullSafe(F.col("_s")), "left_semi")
    stats = ("sma_5", "sma_20", "volatility")
    j = rolling_with_subset(
        with_bucket_width(typed, ["symbol"], "event_time", next_col="ingest_at").withColumn(
            "_known", F.col("ingest_at") <= F.lit(cutoff)
        ),
        ["symbol"],
        asc(RAW_ORDER_COLS),
        desc(RAW_ORDER_COLS),
        width_bucket("event_time", "ingest_at"),
        19,
        moving_stats("close_price"),
        "_known",
        "_old_",
    ).drop(BUCKET_WIDTH)
    if processed_path is None:
        both = fresh_dir(spark, "indicators-compared")
        j.write.parquet(both)
        j = spark.read.schema(j.schema).parquet(both)

    def differs(c: str) -> Column:
        a, b = F.col(c), F.col(f"_old_{c}")
        both_nan = F.isnan(a) & F.isnan(b)
        close = F.abs(a - b) <= F.lit(REVISION_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
        same = (a.isNull() & b.isNull()) | both_nan | F.coalesce(close & ~F.isnan(a) & ~F.isnan(b), F.lit(False))
        return ~same

    is_new = ~F.col("_known")
    revised = ~is_new & (differs("sma_5") | differs("sma_20") | differs("volatility"))
    changes = j.filter(is_new | revised).select(
        "symbol", "event_time", "close_price", "volume", *stats,
        *[f"_old_{c}" for c in stats], "ingest_at", (~is_new).alias("revised"),
    )

    target = processed_path or fresh_dir(spark, "processed-incremental")
    if processed_path is None:
        as_of_cutoff = j.filter("_known").select(
            "symbol", "event_time", "close_price", "volume",
            *[F.col(f"_old_{c}").alias(c) for c in stats], stamp.alias("processed_at"),
        )
        append_table(as_of_cutoff, target)
    work = fresh_dir(spark, "incremental-changes")
    changes.write.parquet(work)
    changes = spark.read.parquet(work)
    replace_table(merge_revisions(spark.read.parquet(target), changes, stamp), target)
    return changes.select(
        "symbol", "event_time", "close_price", "volume", *stats, "ingest_at", "revised"
    )


def merge_revisions(processed: DataFrame, changes: DataFrame, stamp: Column) -> DataFrame:
    """Processed rows with revised rows swapped for their new values and new
    rows added.  Equal stored rows are matched one to one.

    Only the hours that hold a revised row are searched for previous versions.
    """
    stats = ("sma_5", "sma_20", "volatility")
    value_cols = ["symbol", "event_time", "close_price", "volume", *stats]
    previous = changes.filter("revised").select(
        "symbol", "event_time", "close_price", "volume", *[F.col(f"_old_{c}").alias(c) for c in stats]
    )
    hour = F.date_trunc("hour", "event_time")
    hours = small_table(previous.select(F.col("symbol").alias("_s"), hour.alias("_hour")).distinct(), "revised-hours")
    within = F.col("symbol").eqNullSafe(F.col("_s")) & hour.eqNullSafe(F.col("_hour"))

    # Of equal rows, as many stored ones go as there are previous versions.
    equal = Window.partitionBy(*value_cols)
    searched = (
        processed.join(hours, within, "left_semi").withColumn("_stored", F.lit(True))
        .unionByName(previous.withColumn("_stored", F.lit(False)), allowMissingColumns=True)
        .withColumn("_revised", F.count_if(~F.col("_stored")).over(equal))
        .withColumn("_occ", F.row_number().over(equal.orderBy(F.desc("_stored"))))
        .filter(F.col("_stored") & (F.col("_occ") > F.col("_revised")))
        .select(processed.columns)
    )
    fresh = changes.select(*value_cols, stamp.alias("processed_at"))
    return processed.join(hours, within, "left_anti").unionByName(searched).unionByName(fresh)


# DuckDB statements stating the jobs' rows.  The run stamp ``processed_at`` has no fixed value,
# so these state every other column of the jobs' rows.
_RAW_ORDER_SQL = (
    "ORDER BY event_time NULLS FIRST, ingest_at NULLS FIRST, close_price NULLS FIRST, volume NULLS FIRST"
)

INDICATOR_ROWS_SQL = f"""
WITH t AS (SELECT symbol, {EVENT_TIME_SQL} AS event_time, ingest_at, close_price, volume FROM raw_quotes)
SELECT symbol, event_time, close_price, volume,
       avg(close_price) OVER (PARTITION BY symbol {_RAW_ORDER_SQL} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
       avg(close_price) OVER (PARTITION BY symbol {_RAW_ORDER_SQL} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
       stddev_samp(close_price) OVER (PARTITION BY symbol {_RAW_ORDER_SQL} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility
FROM t
"""

CLEAN_INDICATOR_ROWS_SQL = f"""
WITH c AS ({CLEAN_RAW_QUOTES_SQL})
SELECT symbol, event_time, close_price, volume,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
       avg(close_price) OVER (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
       stddev_samp(close_price) OVER (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility
FROM c
"""

TOP_VOLATILE_SYMBOLS_SQL = f"""
WITH i AS ({CLEAN_INDICATOR_ROWS_SQL}),
d AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', event_time)) AS DATE) AS trade_date FROM i),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY event_time DESC) AS _rn FROM d)
      WHERE _rn = 1 AND volatility IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY volatility DESC, symbol) AS INTEGER) AS rank FROM c)
SELECT trade_date, rank, symbol, event_time, close_price, volatility FROM r WHERE rank <= 10
"""

SMA_CROSSOVERS_SQL = f"""
WITH i AS ({CLEAN_INDICATOR_ROWS_SQL}),
s AS (SELECT *, CASE WHEN abs(sma_5 - sma_20) <= 1e-9 * greatest(abs(sma_5), abs(sma_20)) THEN 0
                     ELSE sign(sma_5 - sma_20) END AS cur FROM i),
p AS (SELECT *, lag(cur) OVER (PARTITION BY symbol ORDER BY event_time) AS prev FROM s)
SELECT symbol, event_time, CASE WHEN prev <= 0 AND cur > 0 THEN 'up' ELSE 'down' END AS direction,
       close_price, sma_5, sma_20
FROM p WHERE (prev <= 0 AND cur > 0) OR (prev >= 0 AND cur < 0)
"""
