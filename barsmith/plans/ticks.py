"""Batch jobs over trade prints (``ticks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import ticks as T
from barsmith.operators.asof import asof_join
from barsmith.operators.bars import collapse_bars
from barsmith.plans.sql_common import COLLAPSED_BARS_SQL, utc
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks")


def dedup_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed sequence number."""
    return T.dedup_ticks(_ticks(spark, tables_dir))


def ohlcv_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars from prints."""
    return T.ohlcv_bars(_ticks(spark, tables_dir), 60)


def ohlcv_bars_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour OHLCV bars from prints (UTC-aligned hours)."""
    return T.ohlcv_bars(_ticks(spark, tables_dir), 3600)


def session_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price of each symbol's regular sessions."""
    return T.session_vwap(_ticks(spark, tables_dir))


def tick_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars from prints with moving averages and volatility."""
    return T.tick_indicators(_ticks(spark, tables_dir), fresh_dir(spark, "tick-bars"))


def ticks_asof_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every print with the last completed stored bar of its symbol."""
    ticks = T.dedup_ticks(_ticks(spark, tables_dir)).select("seq", "symbol", "event_time", "price")
    bars = collapse_bars(read_table(spark, tables_dir, "minute_bars")).select(
        "symbol",
        F.col("event_time").alias("bar_time"),
        (F.col("event_time") + F.expr("INTERVAL 1 MINUTE")).alias("complete_at"),
        F.col("close").alias("bar_close"),
    )
    joined = asof_join(
        ticks, bars, "symbol", "event_time", "complete_at", ["bar_time", "bar_close"], prefix=""
    )
    return joined.select("seq", "symbol", "event_time", "price", "bar_time", "bar_close")


def reconcile_ticks_with_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick-built bars against the provider's bars of the same minute."""
    return T.reconcile_with_bars(_ticks(spark, tables_dir), read_table(spark, tables_dir, "minute_bars"))


# DuckDB statements stating the results of the jobs above (used by the tests).
_DEDUP_TICKS_SQL = "SELECT DISTINCT seq, symbol, event_time, price, size FROM ticks"

DEDUP_TICKS_SQL = f"""
SELECT seq, symbol, {utc("event_time")} AS event_time, price, size FROM ({_DEDUP_TICKS_SQL})
"""


def _ohlcv_sql(width: str) -> str:
    return f"""
SELECT symbol, {utc(f"time_bucket(INTERVAL {width}, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')")} AS window_start,
       arg_min(price, (event_time, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (event_time, seq)) AS close, sum(size) AS volume, count(*) AS trades
FROM ({_DEDUP_TICKS_SQL}) GROUP BY ALL
"""


OHLCV_BARS_SQL = _ohlcv_sql("1 MINUTE")
OHLCV_BARS_HOURLY_SQL = _ohlcv_sql("1 HOUR")

TICK_INDICATORS_SQL = f"""
WITH b AS ({OHLCV_BARS_SQL})
SELECT symbol, window_start, close, volume,
       avg(close) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma_5,
       avg(close) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
       stddev_samp(close) OVER (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility
FROM b
"""

TICKS_ASOF_BARS_SQL = f"""
WITH t AS ({_DEDUP_TICKS_SQL}),
c AS (SELECT symbol, event_time AS bar_time, event_time + INTERVAL 1 MINUTE AS complete_at, close
      FROM ({COLLAPSED_BARS_SQL}))
SELECT t.seq, t.symbol, {utc("t.event_time")} AS event_time, t.price,
       {utc("c.bar_time")} AS bar_time, c.close AS bar_close
FROM t ASOF LEFT JOIN c ON t.symbol = c.symbol AND t.event_time >= c.complete_at
"""

RECONCILE_TICKS_WITH_BARS_SQL = f"""
WITH t AS ({OHLCV_BARS_SQL}), c AS ({COLLAPSED_BARS_SQL})
SELECT t.symbol, t.window_start, t.high AS tick_high, t.low AS tick_low, t.volume AS tick_volume, t.trades,
       c.high AS bar_high, c.low AS bar_low, c.volume AS bar_volume,
       coalesce(CASE WHEN isnan(t.high) OR isnan(t.low) OR isnan(c.high) OR isnan(c.low) THEN false
                     ELSE t.low >= c.low AND t.high <= c.high END, false) AS inside
FROM t JOIN c ON t.symbol = c.symbol AND t.window_start = {utc("c.event_time")}
"""

SESSION_VWAP_SQL = """
WITH t AS (SELECT DISTINCT seq, symbol, price, size,
                  timezone('America/New_York', event_time) AS local FROM ticks)
SELECT symbol, CAST(local AS DATE) AS trade_date,
       sum(price * size) / nullif(sum(size), 0) AS vwap, CAST(sum(size) AS BIGINT) AS volume, count(*) AS trades
FROM t WHERE isodow(local) <= 5 AND CAST(local AS TIME) >= TIME '09:30' AND CAST(local AS TIME) < TIME '16:00'
GROUP BY ALL
"""
