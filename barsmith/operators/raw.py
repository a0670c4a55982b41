"""Operators over the raw quote table (the consumer's append-only store).

The raw table is dirty by construction: the producer re-sends unchanged bars
outside sessions, redelivered messages are stored again, some rows arrive
late, and a few record times are junk.  These operators clean it, profile it
and reconcile it with the provider's bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.times import (
    EXCHANGE_ZONE,
    RECORD_TIME_PATTERN,
    SESSION_CLOSE_SECONDS,
    SESSION_OPEN_SECONDS,
    eastern_date,
    in_session,
    local_micros,
    parse_record_time,
    seconds_between,
    utc_date,
)
from barsmith.operators.asof import with_next_time
from barsmith.operators.bars import collapse_bars

RAW_COLS = (
    "symbol",
    "record_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "ingest_at",
)
PRICE_COLS = ("open_price", "high_price", "low_price", "close_price")


def with_event_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_time", parse_record_time("record_time"))


def clean_raw(raw: DataFrame) -> DataFrame:
    """Drop unusable rows; keep the last-ingested row per (symbol, event_time).

    Ties on ``ingest_at`` go to the greatest (close, volume, open, high, low),
    NULL lowest and NaN highest.  The choice is one decomposable ``max_by``,
    so repeated bars are reduced before the shuffle.
    """
    usable = with_event_time(raw).filter(
        F.col("symbol").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("close_price").isNotNull()
        & ~F.isnan("close_price")
    )
    keep = ("open_price", "high_price", "low_price", "close_price", "volume", "ingest_at")
    rank = F.struct(
        "ingest_at", "close_price", "volume", "open_price", "high_price", "low_price"
    )
    return (
        usable.groupBy("symbol", "event_time")
        .agg(F.max_by(F.struct(*keep), rank).alias("r"))
        .select("symbol", "event_time", *[F.col(f"r.{c}").alias(c) for c in keep])
    )


def fill_sessions(quotes: DataFrame) -> DataFrame:
    """Cleaned ``quotes`` carried forward to every minute of the regular sessions.

    Sessions are held on the dates on which any symbol has a quote in session time.  Each
    quote is cut to the sessions that it spans before it's expanded into minutes, so no
    minute of a night or weekend is ever built.  ``quotes`` is read several times.
    """
    traded = quotes.filter(in_session("event_time")).select(eastern_date("event_time").alias("date")).distinct()
    noon = F.to_utc_timestamp(F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400 + 43_200), EXCHANGE_ZONE)
    # The clock changes at night, so a session's offset from noon is fixed.
    sessions = traded.select(
        "date",
        (F.unix_seconds(noon) - 43_200 + SESSION_OPEN_SECONDS).alias("opens"),
        (F.unix_seconds(noon) - 43_200 + SESSION_CLOSE_SECONDS - 60).alias("last"),
    )
    end = traded.agg(F.max("date")).first()[0]
    until = F.coalesce(eastern_date(F.timestamp_micros(F.col("_next") - 1)), F.lit(end))
    spans = with_next_time(quotes).withColumn("_from", eastern_date("event_time")).withColumn("_to", F.least(until, F.lit(end)))
    dated = spans.filter(F.col("_from") <= F.col("_to")).withColumn("date", F.explode(F.sequence("_from", "_to")))
    first = F.greatest("opens", F.ceil(F.unix_micros("event_time") / 60_000_000) * 60)
    last = F.least("last", F.coalesce(F.floor((F.col("_next") - 1) / 60_000_000) * 60, F.col("last")))
    cut = dated.join(sessions, "date").withColumns({"_a": first, "_z": last}).filter("_a <= _z")
    minutes = cut.withColumn("minute", F.explode(F.sequence("_a", "_z", F.lit(60).cast("long")))).withColumn(
        "minute", F.timestamp_seconds("minute")
    )
    return minutes.select(
        "symbol", "minute", F.col("event_time").alias("source_time"), *PRICE_COLS, "volume",
        (F.col("event_time") < F.col("minute")).alias("filled"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Per-symbol defect counts (NULL symbol is its own row)."""
    typed = with_event_time(raw)
    whole_row = F.struct(*RAW_COLS)
    return typed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_time").isNull()).alias("bad_time"),
        F.count_if(F.col("close_price").isNull()).alias("null_close"),
        F.count_if(F.isnan("close_price")).alias("nan_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"),
        (F.count(F.lit(1)) - F.count_distinct(whole_row)).alias("exact_copies"),
        (F.count("event_time") - F.count_distinct("event_time")).alias("repeated_times"),
    )


def duplicate_bar_times(raw: DataFrame) -> DataFrame:
    """(symbol, event_time) pairs stored more than once."""
    return (
        with_event_time(raw)
        .filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("symbol", "event_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingest_at").alias("first_ingest_at"),
            F.max("ingest_at").alias("last_ingest_at"),
            F.count_distinct("close_price").alias("distinct_closes"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_rows(raw: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Rows stored after a newer bar of the same symbol was already stored.

    For each row, the newest event_time among rows of its symbol with a
    strictly smaller ingest_at is a running maximum in ingest order.  It is
    computed per (symbol, ingest hour) and combined with the running maximum
    of earlier hours, taken from a table with one row per (symbol, hour).
    """
    rows = (
        with_event_time(raw)
        .filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())
        .select("symbol", "event_time", "ingest_at", "close_price")
        .withColumn("_i", F.unix_micros("ingest_at"))
        .withColumn("_b", F.floor(F.col("_i") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    )
    w_in = (
        Window.partitionBy("symbol", "_b")
        .orderBy("_i")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    within = rows.withColumn("_m", F.max("event_time").over(w_in))
    per_bucket = rows.groupBy("symbol", "_b").agg(F.max("event_time").alias("_bm"))
    w_b = Window.partitionBy("symbol").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("symbol", "_b", F.max("_bm").over(w_b).alias("_c"))
    newest_before = F.greatest(F.col("_m"), F.col("_c"))
    return (
        within.join(carry, ["symbol", "_b"], "inner")
        .withColumn("_n", newest_before)
        .filter(F.col("_n") > F.col("event_time"))
        .select(
            "symbol",
            "event_time",
            "ingest_at",
            "close_price",
            seconds_between("_n", "event_time").alias("lateness_seconds"),
        )
    )


def flush_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct symbols per insert batch (rows sharing ``ingest_at``)."""
    return raw.groupBy("ingest_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")
    )


def ingest_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ingest day: row count and approximate 50/90/99th percentile lag.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``rows / accuracy`` of the exact rank, and merges partial sketches, so a
    busy day is not gathered into one task.
    """
    lagged = (
        with_event_time(raw)
        .filter(F.col("event_time").isNotNull())
        .select(
            utc_date("ingest_at").alias("day"),
            seconds_between("ingest_at", "event_time").alias("lag"),
        )
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lagged.groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("day", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_symbols_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ distinct-symbol estimate per US Eastern trading date."""
    return (
        with_event_time(raw)
        .filter(F.col("event_time").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(eastern_date("event_time").alias("trade_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est"),
        )
    )


def record_time_issues(raw: DataFrame) -> DataFrame:
    """Distinct record-time texts that are missing, unparseable, or carry an
    offset US Eastern time did not use at that local time.

    The text's own offset gives an instant; the offset is right exactly when
    that instant's Eastern wall clock equals the text's local date-time, which
    accepts either offset in the repeated autumn hour.
    """
    counts = raw.groupBy("record_time").agg(F.count(F.lit(1)).alias("rows"))
    t = F.col("record_time")
    instant = parse_record_time(t)
    wall_as_utc = F.try_to_timestamp(
        F.concat(F.substring(t, 1, 19), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    issue = (
        F.when(t.isNull(), F.lit("null"))
        .when(~t.rlike(RECORD_TIME_PATTERN) | instant.isNull(), F.lit("unparseable"))
        .when(local_micros(instant) != F.unix_micros(wall_as_utc), F.lit("wrong_offset"))
    )
    return counts.select("record_time", issue.alias("issue"), "rows").filter(
        F.col("issue").isNotNull()
    )


def reconcile_with_bars(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Raw rows that have a provider bar for the same symbol and minute, with
    flags for price and volume agreement (NaN equals NaN; NULL never agrees)."""
    typed = with_event_time(raw).filter(
        F.col("symbol").isNotNull() & F.col("event_time").isNotNull()
    )
    b = collapse_bars(bars).select(
        "symbol",
        "event_time",
        F.col("open").alias("b_open"),
        F.col("high").alias("b_high"),
        F.col("low").alias("b_low"),
        F.col("close").alias("b_close"),
        F.col("volume").alias("b_volume"),
    )
    j = typed.join(b, ["symbol", "event_time"], "inner")

    def same(a, c):
        return F.coalesce(F.col(a) == F.col(c), F.lit(False))

    price_match = (
        same("open_price", "b_open")
        & same("high_price", "b_high")
        & same("low_price", "b_low")
        & same("close_price", "b_close")
    )
    volume_match = same("volume", "b_volume")
    return j.select(
        "symbol",
        "event_time",
        "ingest_at",
        "close_price",
        F.col("b_close").alias("bar_close"),
        price_match.alias("price_match"),
        volume_match.alias("volume_match"),
    )
