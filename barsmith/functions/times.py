"""Time expressions.

Quote times travel as text with the exchange's UTC offset, e.g.
``2025-03-10 09:31:00-04:00``.  All expressions here are independent of the
session time zone: parsing uses the offset in the text, and US Eastern
calendar dates and local times are derived from the instant with
``from_utc_timestamp``, whose result does not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"

# A local date-time followed by a numeric UTC offset.
RECORD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_record_time(c) -> Column:
    """Record-time text to a UTC instant; NULL when missing or unparseable."""
    c = _col(c)
    return F.when(
        c.rlike(RECORD_TIME_PATTERN),
        F.try_to_timestamp(c, F.lit(RECORD_TIME_FORMAT)),
    )


def local_micros(ts, zone: str = EXCHANGE_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, as microseconds since the epoch."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts, zone: str = EXCHANGE_ZONE) -> Column:
    """Calendar date in ``zone`` of an instant."""
    days = F.floor(local_micros(ts, zone) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def eastern_date(ts) -> Column:
    """US Eastern calendar date (the exchange's trading date) of an instant."""
    return local_date(ts, EXCHANGE_ZONE)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def local_seconds_of_day(ts, zone: str = EXCHANGE_ZONE) -> Column:
    micros = local_micros(ts, zone)
    return F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))


def local_day_of_week(ts, zone: str = EXCHANGE_ZONE) -> Column:
    """1 = Sunday ... 7 = Saturday, of the local date."""
    return F.dayofweek(local_date(ts, zone))


SESSION_OPEN_SECONDS = 9 * 3600 + 30 * 60
SESSION_CLOSE_SECONDS = 16 * 3600
"""The regular session in exchange local time: from 09:30 to before 16:00."""


def in_session(ts) -> Column:
    """Whether an instant lies in a regular session, Monday to Friday."""
    seconds = local_seconds_of_day(ts)
    return (
        local_day_of_week(ts).between(2, 6)
        & (seconds >= SESSION_OPEN_SECONDS) & (seconds < SESSION_CLOSE_SECONDS)
    )


def format_with_offset(ts, zone: str = EXCHANGE_ZONE) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss±HH:MM`` in ``zone``."""
    ts = _col(ts)
    local = local_micros(ts, zone)
    offset_min = ((local - F.unix_micros(ts)) / F.lit(60_000_000)).cast("long")
    secs = F.floor(local / F.lit(1_000_000))
    sod = F.pmod(secs, F.lit(86_400))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    abs_off = F.abs(offset_min)
    text = F.format_string(
        "%s %02d:%02d:%02d%s%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
        sign,
        (abs_off / 60).cast("int"),
        (abs_off % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, with microseconds as fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def floor_to(ts, seconds: int) -> Column:
    """Start of the UTC-aligned window of ``seconds`` holding an instant."""
    micros = F.unix_micros(_col(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


# 2^64 and 2^63 as DECIMAL(38,0) literals, for packing (time, sequence) keys.
_TWO_64 = "CAST(18446744073709551616 AS DECIMAL(38,0))"
_TWO_63 = "CAST(9223372036854775808 AS DECIMAL(38,0))"


def time_seq_key(ts, seq) -> Column:
    """One ``DECIMAL(38,0)`` that orders like the pair (instant, 64-bit sequence).

    ``micros * 2^64 + (seq + 2^63)`` keeps the pair's lexicographic order and
    fits 38 digits for any instant within a few thousand years.  As a scalar,
    fixed-width key it lets ``min_by``/``max_by`` run in hash aggregation,
    where a struct key forces sort-based aggregation.
    """
    micros = F.unix_micros(_col(ts)).cast("decimal(38,0)")
    return micros * F.expr(_TWO_64) + (_col(seq).cast("decimal(38,0)") + F.expr(_TWO_63))
