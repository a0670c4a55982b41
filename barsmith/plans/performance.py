"""Jobs that show how symbols, sectors and a trading rule performed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.backtest import crossover_backtest
from barsmith.operators.bars import closing_prices
from barsmith.operators.dashboard import dashboard_rows
from barsmith.operators.raw import clean_raw
from barsmith.operators.sectors import sector_performance as performance_of_sectors
from barsmith.session import fresh_dir
from barsmith.sinks.snapshots import SLOT, SnapshotTable
from barsmith.sources.tables import read_table


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for jobs that read it several times."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def backtest_sma_crossover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding each symbol while its 5-bar mean exceeds its 20-bar mean, against always."""
    bars = read_table(spark, tables_dir, "minute_bars")
    return crossover_backtest(_written(closing_prices(bars), "closing-prices"))


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, risers, fallers and mean return of every sector on every trading date."""
    closes = closing_prices(read_table(spark, tables_dir, "minute_bars"))
    return performance_of_sectors(closes, read_table(spark, tables_dir, "constituent_pages"))


DASHBOARD = (
    "symbol string, company string, sector string, event_time timestamp, close_price double, "
    "previous_close double, day_high double, day_low double, sma_5 double, sma_20 double, "
    "volatility double, slot long"
)


def dashboard_feed(spark: SparkSession, tables_dir: str, serving_path: str | None = None) -> DataFrame:
    """Replace the serving table with each quoted symbol's newest figures.

    Readers see the old rows until the new ones are complete (``SnapshotTable.read``).
    """
    quotes = clean_raw(read_table(spark, tables_dir, "raw_quotes")).select(
        "symbol", "event_time", "high_price", "low_price", "close_price"
    )
    rows = dashboard_rows(_written(quotes, "cleaned"), read_table(spark, tables_dir, "constituent_pages"))
    table = SnapshotTable(spark, serving_path or fresh_dir(spark, "dashboard"), DASHBOARD)
    last = table.last()
    table.commit(rows.withColumn(SLOT, F.lit(0).cast("long")), 0 if last is None else last + 1)
    return table.read().drop(SLOT)
