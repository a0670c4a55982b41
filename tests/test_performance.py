"""Backtests, sectors, the dashboard table and recovered quotes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from barsmith.operators.backtest import crossover_backtest
from barsmith.operators.raw import clean_raw
from barsmith.plans import performance, universe
from barsmith.sources.tables import read_table

EASTERN = ZoneInfo("America/New_York")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def eastern(time: dt.datetime) -> dt.date:
    return time.replace(tzinfo=time.tzinfo or dt.timezone.utc).astimezone(EASTERN).date()


def closes(folder: str) -> dict[str, dict]:
    """Per symbol the close of each bar time, in order."""
    best: dict = {}
    for bar in table(folder, "minute_bars"):
        close = bar["close"]
        if close is not None and math.isfinite(close) and close > 0:
            key, rank = (bar["symbol"], bar["event_time"]), (bar["fetched_at"], close)
            best[key] = max(best.get(key, rank), rank)
    out: dict = defaultdict(dict)
    for (symbol, time), (_, close) in sorted(best.items()):
        out[symbol][time] = close
    return out


def backtested(prices: list[float]) -> tuple:
    value = top = worst = 1.0
    held = entries = 0
    before = False
    for i in range(len(prices) - 1):
        short, long = (statistics.fmean(prices[max(0, i + 1 - n) : i + 1]) for n in (5, 20))
        hold = short - long > 1e-9 * long
        if hold:
            value *= prices[i + 1] / prices[i]
            held, entries = held + 1, entries + (not before)
        top, before = max(top, value), hold
        worst = min(worst, value / top)
    return len(prices), held, entries, value, prices[-1] / prices[0], worst


def test_backtest_equals_a_loop_over_each_symbol(spark, folder):
    rows = performance.backtest_sma_crossover(spark, folder).collect()
    expected = {s: backtested([*x.values()]) for s, x in closes(folder).items()}
    assert {r["symbol"]: pytest.approx(tuple(r)[1:]) for r in rows} == expected


def test_backtest_over_many_buckets(spark):
    start = dt.datetime(2025, 3, 3, 15, tzinfo=dt.timezone.utc)
    prices = [50 + 10 * math.sin(i / 17) + 5 * math.sin(i / 5) - i / 100 for i in range(900)]
    rows = [("Q", start + dt.timedelta(minutes=i * (1 + i // 300)), p) for i, p in enumerate(prices)]
    frame = spark.createDataFrame(rows, "symbol string, event_time timestamp, close double")
    found = crossover_backtest(frame, target_rows=30).collect()
    assert [pytest.approx(tuple(r)[1:]) for r in found] == [backtested(prices)]
    assert crossover_backtest(frame.limit(0)).count() == 0


def test_pages_without_a_table_give_no_symbols(spark, tmp_path):
    pages = [(1, "u", dt.datetime(2025, 3, 4), "<p>made-up page</p>")]
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, html string").write.parquet(
        str(tmp_path / "constituent_pages.parquet")
    )
    assert universe.refresh_universe(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out" / "saved_counts")).count() == 0
