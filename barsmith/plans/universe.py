"""Batch jobs over the symbol universe: the symbol file and constituent pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import universe as U
from barsmith.session import fresh_dir
from barsmith.sinks.text import write_symbol_files
from barsmith.sources.tables import read_table

log = logging.getLogger(__name__)


def symbols_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols that have no stored bars."""
    return U.symbols_without_data(
        read_table(spark, tables_dir, "universe_lines"), read_table(spark, tables_dir, "minute_bars")
    )


def universe_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each symbol-file line."""
    return U.universe_lines_audit(
        read_table(spark, tables_dir, "universe_lines"), read_table(spark, tables_dir, "minute_bars")
    )


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and data volume of every symbol seen anywhere."""
    return U.symbol_coverage(
        read_table(spark, tables_dir, "universe_lines"),
        read_table(spark, tables_dir, "minute_bars"),
        read_table(spark, tables_dir, "raw_quotes"),
        read_table(spark, tables_dir, "ticks"),
    )


def constituent_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-table rows of each stored page as header-to-cell maps."""
    return U.table_rows(read_table(spark, tables_dir, "constituent_pages"))


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents added or removed between consecutive page fetches."""
    return U.universe_changes(read_table(spark, tables_dir, "constituent_pages"))


def refresh_universe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract each page's symbol list and write it as a text file per page.

    Each page's file (``out_dir/symbols/page_id=<id>``) is replaced, one symbol
    per line in table order; the number of symbols saved per page is written
    to ``out_dir/saved_counts``.  If no page has any, both are empty.  Returns
    the extracted rows.
    """
    symbols = U.page_symbols(read_table(spark, tables_dir, "constituent_pages"))
    target = out_dir or fresh_dir(spark, "universe")
    write_symbol_files(symbols, f"{target}/symbols")
    saved = symbols.groupBy("page_id").agg(F.count("*").alias("symbols"))
    saved.write.mode("overwrite").parquet(f"{target}/saved_counts")
    log.info("symbol lists written under %s", target)
    return symbols


# DuckDB statements stating the results of the jobs above (used by the tests).
_LISTED_SQL = (
    "SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS symbol FROM universe_lines"
)

SYMBOLS_WITHOUT_DATA_SQL = f"""
SELECT symbol, count(*) AS listings, min(line_no) AS first_line_no
FROM ({_LISTED_SQL}) WHERE length(symbol) > 0
  AND symbol NOT IN (SELECT DISTINCT symbol FROM minute_bars WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

UNIVERSE_LINES_AUDIT_SQL = """
WITH b AS (SELECT line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM universe_lines),
f AS (SELECT t, min(line_no) AS first_no FROM b WHERE length(t) > 0 GROUP BY t),
k AS (SELECT DISTINCT symbol FROM minute_bars),
j AS (SELECT b.*, f.first_no, k.symbol IS NOT NULL AS known FROM b LEFT JOIN f USING (t) LEFT JOIN k ON k.symbol = b.t),
i AS (
  SELECT line_no, line, 'blank' AS issue FROM j WHERE length(t) = 0
  UNION ALL SELECT line_no, line, 'padded' FROM j WHERE length(t) > 0 AND t <> line
  UNION ALL SELECT line_no, line, 'lower_case' FROM j WHERE regexp_matches(t, '[a-z]')
  UNION ALL SELECT line_no, line, 'repeated' FROM j WHERE length(t) > 0 AND first_no < line_no
  UNION ALL SELECT line_no, line, 'unknown' FROM j WHERE length(t) > 0 AND NOT known)
SELECT * FROM i
"""

SYMBOL_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT symbol FROM ({_LISTED_SQL}) WHERE length(symbol) > 0),
b AS (SELECT symbol, count(DISTINCT event_time) AS bars, min(event_time) AS first_bar, max(event_time) AS last_bar
      FROM minute_bars WHERE symbol IS NOT NULL GROUP BY symbol),
r AS (SELECT symbol, count(*) AS raw_rows FROM raw_quotes WHERE symbol IS NOT NULL GROUP BY symbol),
t AS (SELECT symbol, count(DISTINCT seq) AS trades FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol),
s AS (SELECT symbol FROM l UNION SELECT symbol FROM b UNION SELECT symbol FROM r UNION SELECT symbol FROM t)
SELECT s.symbol, l.symbol IS NOT NULL AS listed, coalesce(b.bars, 0) AS bars,
       b.first_bar AT TIME ZONE 'UTC' AS first_bar, b.last_bar AT TIME ZONE 'UTC' AS last_bar,
       coalesce(r.raw_rows, 0) AS raw_rows, coalesce(t.trades, 0) AS trades
FROM s LEFT JOIN l USING (symbol) LEFT JOIN b USING (symbol) LEFT JOIN r USING (symbol) LEFT JOIN t USING (symbol)
"""
