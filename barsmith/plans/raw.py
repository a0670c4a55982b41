"""Batch jobs that clean, profile and reconcile the raw quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import raw as R
from barsmith.plans.sql_common import COLLAPSED_BARS_SQL, EVENT_TIME_SQL, utc
from barsmith.session import fresh_dir
from barsmith.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_quotes")


def clean_raw_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows only, one per symbol and bar time (the last ingested)."""
    return R.clean_raw(_raw(spark, tables_dir)).select(
        "symbol",
        "event_time",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "ingest_at",
    )


def raw_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's cleaned quotes carried forward to every session minute.

    Evenly spaced rows for the indicator jobs: a quiet symbol repeats its last quote.
    """
    cleaned = fresh_dir(spark, "cleaned")
    R.clean_raw(_raw(spark, tables_dir)).drop("ingest_at").write.parquet(cleaned)
    return R.fill_sessions(spark.read.parquet(cleaned))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per symbol."""
    return R.quality_report(_raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol and bar-time pairs stored more than once."""
    return R.duplicate_bar_times(_raw(spark, tables_dir))


def late_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored after a newer bar of their symbol, with how far behind."""
    return R.late_rows(_raw(spark, tables_dir))


def flush_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and symbols per insert batch."""
    return R.flush_counts(_raw(spark, tables_dir))


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile ingest delay per day."""
    return R.ingest_lag_quantiles(_raw(spark, tables_dir))


def approx_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols quoted per trading date."""
    return R.approx_symbols_per_day(_raw(spark, tables_dir))


def record_time_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-time texts that are missing, unparseable or carry a wrong offset."""
    return R.record_time_issues(_raw(spark, tables_dir))


def reconcile_raw_with_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes checked against the provider's bar of the same minute."""
    return R.reconcile_with_bars(_raw(spark, tables_dir), read_table(spark, tables_dir, "minute_bars"))


# DuckDB statements stating the results of the jobs above (used by the tests).
_TYPED_RAW_SQL = f"SELECT *, {EVENT_TIME_SQL} AS event_time FROM raw_quotes"

CLEAN_RAW_QUOTES_SQL = f"""
WITH t AS ({_TYPED_RAW_SQL})
SELECT symbol, event_time, open_price, high_price, low_price, close_price, volume,
       {utc("ingest_at")} AS ingest_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY ingest_at DESC,
      close_price DESC NULLS LAST, volume DESC NULLS LAST, open_price DESC NULLS LAST,
      high_price DESC NULLS LAST, low_price DESC NULLS LAST) AS _rn
  FROM t WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    AND close_price IS NOT NULL AND NOT isnan(close_price)) WHERE _rn = 1
"""

RAW_QUALITY_REPORT_SQL = f"""
WITH t AS ({_TYPED_RAW_SQL})
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE event_time IS NULL) AS bad_time,
       count(*) FILTER (WHERE close_price IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close_price)) AS nan_close,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) - count(DISTINCT (symbol, record_time, open_price, high_price, low_price, close_price, volume, ingest_at)) AS exact_copies,
       count(event_time) - count(DISTINCT event_time) AS repeated_times
FROM t GROUP BY symbol
"""

DUPLICATE_RAW_ROWS_SQL = f"""
WITH t AS ({_TYPED_RAW_SQL})
SELECT symbol, event_time, count(*) AS copies, {utc("min(ingest_at)")} AS first_ingest_at,
       {utc("max(ingest_at)")} AS last_ingest_at, count(DISTINCT close_price) AS distinct_closes
FROM t WHERE symbol IS NOT NULL AND event_time IS NOT NULL
GROUP BY symbol, event_time HAVING count(*) >= 2
"""

LATE_RAW_ROWS_SQL = f"""
WITH t AS ({_TYPED_RAW_SQL} WHERE symbol IS NOT NULL),
r AS (SELECT * FROM t WHERE event_time IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (PARTITION BY symbol ORDER BY epoch_us(ingest_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM r)
SELECT symbol, event_time, {utc("ingest_at")} AS ingest_at, close_price,
       (epoch_us(newest) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM m WHERE newest > event_time
"""

FLUSH_COUNTS_SQL = f"""
SELECT {utc("ingest_at")} AS ingest_at, count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM raw_quotes GROUP BY raw_quotes.ingest_at
"""

RECORD_TIME_OFFSET_AUDIT_SQL = f"""
WITH c AS (SELECT record_time, count(*) AS rows FROM raw_quotes GROUP BY record_time),
p AS (SELECT *, {EVENT_TIME_SQL} AS inst,
             try_strptime(substr(record_time, 1, 19) || '+00:00', '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' AS wall
      FROM c),
i AS (SELECT record_time, rows, CASE
        WHEN record_time IS NULL THEN 'null'
        WHEN inst IS NULL THEN 'unparseable'
        WHEN (timezone('America/New_York', timezone('UTC', inst))) <> wall THEN 'wrong_offset' END AS issue
      FROM p)
SELECT record_time, issue, rows FROM i WHERE issue IS NOT NULL
"""

RECONCILE_RAW_WITH_BARS_SQL = f"""
WITH t AS ({_TYPED_RAW_SQL}), c AS ({COLLAPSED_BARS_SQL})
SELECT t.symbol, t.event_time, {utc("t.ingest_at")} AS ingest_at, t.close_price, c.close AS bar_close,
       coalesce(t.open_price = c.open AND t.high_price = c.high AND t.low_price = c.low
                AND t.close_price = c.close, false) AS price_match,
       coalesce(t.volume = c.volume, false) AS volume_match
FROM t JOIN c ON t.symbol = c.symbol AND t.event_time = {utc("c.event_time")}
"""

RAW_GAP_FILL_SQL = f"""
WITH c AS ({CLEAN_RAW_QUOTES_SQL}),
l AS (SELECT timezone('America/New_York', timezone('UTC', event_time)) AS local FROM c),
d AS (SELECT DISTINCT CAST(local AS DATE) AS day FROM l
      WHERE isodow(local) <= 5 AND CAST(local AS TIME) >= TIME '09:30' AND CAST(local AS TIME) < TIME '16:00'),
g AS (SELECT timezone('UTC', timezone('America/New_York', day + TIME '09:30' + m * INTERVAL 1 MINUTE)) AS minute
      FROM d, range(390) r(m)),
s AS (SELECT symbol, minute FROM g, (SELECT DISTINCT symbol FROM c))
SELECT s.symbol, s.minute, c.event_time AS source_time, c.open_price, c.high_price, c.low_price, c.close_price,
       c.volume, c.event_time < s.minute AS filled
FROM s ASOF JOIN c ON c.symbol = s.symbol AND s.minute >= c.event_time
"""
