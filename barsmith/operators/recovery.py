"""Published quotes that never reached the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.messages import ACCEPTED, classify_messages

QUOTE = ("symbol", "record_time", "open_price", "high_price", "low_price", "close_price", "volume")
_FIELDS = ("symbol", "timestamp", "open", "high", "low", "close", "volume")


def lost_quotes(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Each valid quote of ``messages`` with no equal row in ``raw``, once: its first record
    (``partition``, ``offset``, ``published_at``), how many ``records`` carry it, its values.

    Records and rows meet in one aggregation over all seven values, where NULL equals NULL
    and NaN equals NaN, and which combines repeated quotes before the shuffle.
    """
    decoded = classify_messages(messages.select("partition", "offset", "timestamp", "value"))
    first = F.struct(F.col("timestamp").alias("published_at"), "partition", "offset")
    published = decoded.filter(F.col("q.status") == ACCEPTED).select(
        *(F.col(f"q.{field}").alias(name) for field, name in zip(_FIELDS, QUOTE, strict=True)), first.alias("first")
    )
    nothing = F.lit(None).cast(published.schema["first"].dataType)
    both = published.unionByName(raw.select(*QUOTE, nothing.alias("first")))
    return (
        both.groupBy(*QUOTE)
        .agg(F.min("first").alias("first"), F.count("first").alias("records"), F.count("*").alias("rows"))
        .filter("records = rows")
        .select("first.partition", "first.offset", "first.published_at", "records", *QUOTE)
    )
