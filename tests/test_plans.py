"""Physical plans: column pruning, no Python in the hot path, hash aggregation."""

import os
import re
from barsmith.operators.ticks import ohlcv_bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_bars_use_hash_aggregation(spark, sf_small):
    ticks = spark.read.parquet(os.path.join(sf_small, "ticks.parquet"))
    plan = _plan(ohlcv_bars(ticks))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
