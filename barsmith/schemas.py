"""Explicit schemas of every table the pipelines read or write.

Declaring them (instead of inferring) keeps file streams, empty tables and
JDBC writes on the same types as the batch jobs.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw table written by the quote consumer: one row per stored quote message.
RAW_QUOTES = _schema(
    ("symbol", StringType()),
    ("record_time", StringType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
    ("ingest_at", TimestampType()),
)

# Records of the quote topic, as Spark's Kafka source delivers them.
QUOTE_MESSAGES = _schema(
    ("offset", LongType()),
    ("partition", IntegerType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("timestamp", TimestampType()),
    ("timestamp_type", IntegerType()),
)

# Trade prints.
TICKS = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
)

# Stored one-minute bar history from the quote provider.
MINUTE_BARS = _schema(
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("fetched_at", TimestampType()),
)

# Stored HTML of index-constituent pages.
CONSTITUENT_PAGES = _schema(
    ("page_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

# The symbol file, one row per line.
UNIVERSE_LINES = _schema(
    ("line_no", LongType()),
    ("line", StringType()),
)

# The seven-field quote the producer publishes.
QUOTE = _schema(
    ("symbol", StringType()),
    ("timestamp", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

# Processed indicator table.
PROCESSED = _schema(
    ("symbol", StringType()),
    ("event_time", TimestampType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
    ("sma_5", DoubleType()),
    ("sma_20", DoubleType()),
    ("volatility", DoubleType()),
    ("processed_at", TimestampType()),
)

# Quarantined quote messages.
REJECTS = _schema(
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("value", BinaryType()),
    ("reason", StringType()),
    ("rejected_at", TimestampType()),
)

TABLES = {
    "raw_quotes": RAW_QUOTES,
    "quote_messages": QUOTE_MESSAGES,
    "ticks": TICKS,
    "minute_bars": MINUTE_BARS,
    "constituent_pages": CONSTITUENT_PAGES,
    "universe_lines": UNIVERSE_LINES,
}

__all__ = [
    "RAW_QUOTES",
    "QUOTE_MESSAGES",
    "TICKS",
    "MINUTE_BARS",
    "CONSTITUENT_PAGES",
    "UNIVERSE_LINES",
    "QUOTE",
    "PROCESSED",
    "REJECTS",
    "TABLES",
]
