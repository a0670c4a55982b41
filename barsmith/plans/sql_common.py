"""DuckDB SQL fragments shared by the statements that state the jobs' results.

Each job module keeps, next to its Spark code, a SQL statement that states
the same result over the stored tables registered as views under their
names.  Tests run both and compare.  Timestamps are returned as UTC
wall-clock ``TIMESTAMP`` values.
"""

# Record-time text to a UTC instant; NULL unless it is exactly
# ``yyyy-MM-dd HH:mm:ss±HH:MM`` and a valid date-time.
EVENT_TIME_SQL = (
    "(CASE WHEN regexp_full_match(record_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}[+-]\\d{2}:\\d{2}') "
    "THEN try_strptime(record_time, '%Y-%m-%d %H:%M:%S%z') END) AT TIME ZONE 'UTC'"
)

# Bars collapsed to the latest fetch per (symbol, event_time).
COLLAPSED_BARS_SQL = """
SELECT symbol, event_time, b.open AS open, b.high AS high, b.low AS low, b.close AS close,
       b.volume AS volume, b.fetched_at AS fetched_at FROM (
  SELECT symbol, event_time,
         arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume,
                  'fetched_at': fetched_at}, (fetched_at, volume IS NOT NULL, volume)) AS b
  FROM minute_bars GROUP BY symbol, event_time)
"""

# US Eastern calendar date of a TIMESTAMPTZ column named ``ts``.
def eastern_date_sql(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'America/New_York' AS DATE)"


def utc(ts: str) -> str:
    return f"(({ts}) AT TIME ZONE 'UTC')"


def eastern_text_sql(ts: str) -> str:
    """A TIMESTAMPTZ as US Eastern ``yyyy-MM-dd HH:mm:ss±HH:MM``."""
    local = f"timezone('America/New_York', {ts})"
    off = f"CAST((epoch({local}) - epoch({ts})) / 60 AS BIGINT)"
    return (
        f"strftime({local}, '%Y-%m-%d %H:%M:%S') || CASE WHEN {off} < 0 THEN '-' ELSE '+' END"
        f" || lpad(CAST(abs({off}) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs({off}) % 60 AS VARCHAR), 2, '0')"
    )


# Poll instants of the producer replay and each symbol's newest bar at them.
def snapshots_sql(start: str, end: str) -> str:
    return f"""
SELECT p.poll_time, c.symbol, c.event_time, c.open, c.high, c.low, c.close, c.volume FROM
  (SELECT generate_series AS poll_time FROM generate_series(TIMESTAMPTZ '{start}', TIMESTAMPTZ '{end}', INTERVAL 1 MINUTE)) p
  CROSS JOIN (SELECT DISTINCT symbol FROM minute_bars) s
  ASOF JOIN ({COLLAPSED_BARS_SQL}) c ON c.symbol = s.symbol AND p.poll_time >= c.event_time
"""
