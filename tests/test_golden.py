"""Hand-checked cases on small rows built here (including NULL, NaN and repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barsmith.functions.times import eastern_date, format_with_offset, parse_record_time
from barsmith.operators.bars import collapse_bars, latest_bar
from barsmith.operators.raw import clean_raw
from barsmith.operators.rsi import add_rsi
from barsmith.operators.ticks import ohlcv_bars
from barsmith.schemas import MINUTE_BARS, RAW_QUOTES, TICKS

BASE = dt.datetime(2025, 3, 3, 14, 30, tzinfo=dt.timezone.utc)


def _raw_rows(closes, symbol="AAA", step_minutes=1, start=BASE):
    rows = []
    for i, c in enumerate(closes):
        t = start + dt.timedelta(minutes=step_minutes * i)
        local = t.astimezone(dt.timezone(dt.timedelta(hours=-5)))
        rows.append((symbol, local.strftime("%Y-%m-%d %H:%M:%S-05:00"), 1.0, 1.0, 1.0, c, 100, t))
    return rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-6


def test_record_time_parsing(spark):
    df = spark.createDataFrame(
        [("2024-01-02 09:30:00-05:00",), ("2024-11-03 01:30:00-04:00",), ("2024-11-03 01:30:00-05:00",), ("junk",), (None,)],
        "t string",
    )
    got = [r.ts for r in df.select(F.unix_seconds(parse_record_time("t")).alias("ts")).collect()]
    want = [
        dt.datetime(2024, 1, 2, 14, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc),
    ]
    assert got[:3] == [int(w.timestamp()) for w in want] and got[3] is None and got[4] is None


def test_eastern_formatting_and_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 10, 13, 31, tzinfo=dt.timezone.utc),), (dt.datetime(2025, 3, 7, 3, 0, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    got = df.select(format_with_offset("ts").alias("s"), eastern_date("ts").alias("d")).collect()
    assert got[0].s == "2025-03-10 09:31:00-04:00" and got[0].d == dt.date(2025, 3, 10)
    assert got[1].s == "2025-03-06 22:00:00-05:00" and got[1].d == dt.date(2025, 3, 6)


def test_ohlcv_from_ticks(spark):
    t = BASE + dt.timedelta(seconds=5)
    rows = [(1, "AAA", t, 10.0, 1), (2, "AAA", t + dt.timedelta(seconds=1), 12.0, 2),
            (3, "AAA", t + dt.timedelta(seconds=2), 9.0, 3), (4, "AAA", t + dt.timedelta(seconds=3), 11.0, 4),
            (4, "AAA", t + dt.timedelta(seconds=3), 11.0, 4), (5, "AAA", t + dt.timedelta(seconds=4), 11.5, None)]
    got = ohlcv_bars(spark.createDataFrame(rows, TICKS)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.trades) == (10.0, 12.0, 9.0, 11.5, 10, 5)


def test_latest_bar_and_collapse(spark):
    t0, t1 = BASE, BASE + dt.timedelta(minutes=1)
    f0, f1 = BASE + dt.timedelta(hours=8), BASE + dt.timedelta(hours=9)
    rows = [("AAA", t0, 1.0, 1.0, 1.0, 1.0, 10.0, f0), ("AAA", t1, 2.0, 2.0, 2.0, 2.0, 20.0, f0),
            ("AAA", t1, 2.0, 2.0, 2.0, 2.0, 25.0, f1), ("BBB", t1, 3.0, 3.0, 3.0, 3.0, float("nan"), f0)]
    bars = spark.createDataFrame(rows, MINUTE_BARS)
    latest = {r.symbol: r for r in latest_bar(bars).collect()}
    assert latest["AAA"].volume == 25.0 and math.isnan(latest["BBB"].volume)
    assert collapse_bars(bars).count() == 3


def test_rsi_golden(spark):
    closes = [10, 12, 11, 15, 14, 18, 17, 16, 19, 21, 20, 22, 21, 23, 24, 22, 25]
    rows = [("A", BASE + dt.timedelta(minutes=37 * i), float(c)) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "symbol string, event_time timestamp, close double")
    got = [r.rsi_14 for r in add_rsi(df, "close", ["symbol"], ["event_time"], bucket_seconds=3600).orderBy("event_time").collect()]
    assert got[:14] == [None] * 14
    assert [round(x, 6) for x in got[14:]] == [76.923077, 71.038251, 74.223719]


# Made-up quote messages for the validator.
BASE_MSG = '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00-05:00", "open": 10.0, "high": 12.0, "low": 9.0, "close": 11.0, "volume": 100}'


# Made-up constituent pages for the HTML table reader.
PAGE = """<html><body><p>intro</p>
<table><tr><th>Symbol</th><th>Company</th></tr>
<tr><td><a href="x">BRK.B</a></td><td>Berk &amp; Co</td></tr>
<tr><td>  AAA
</td><td>A</td><td>extra</td></tr>
<tr><td></td><td>Empty</td></tr>
<tr><td>NA</td></tr>
</table>
<table><tr><th>Symbol</th></tr><tr><td>ZZZ</td></tr></table></body></html>"""
PAGE_COMPANY_FIRST = "<table><tr><th>Company</th><th>Symbol</th></tr><tr><td>X</td><td>XX.A</td></tr></table>"
PAGE_SMALL_TABLE_FIRST = "<table><tr><th>Note</th></tr><tr><td>hi</td></tr></table><table><tr><th>Symbol</th></tr><tr><td>Q</td></tr></table>"


def test_symbol_file_round_trip(spark, tmp_path):
    from barsmith.sinks.text import write_symbol_files
    from barsmith.sources.text import read_symbol_file

    rows = spark.createDataFrame([(7, 2, "BBB"), (7, 1, "AAA"), (7, 3, "AAA")], "page_id bigint, position int, symbol string")
    write_symbol_files(rows, str(tmp_path / "lists"))
    lines = read_symbol_file(spark, str(tmp_path / "lists" / "page_id=7"))
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [(1, "AAA"), (2, "BBB"), (3, "AAA")]
    assert read_symbol_file(spark, str(tmp_path / "missing.txt")).count() == 0


def test_append_reruns_and_overwrite_keeps_one_copy(spark, tmp_path):
    from barsmith.plans.indicators import compute_indicators, compute_indicators_overwrite

    tables = tmp_path / "tables"
    rows = _raw_rows([10.0, 12.0, 11.0, 15.0, 14.0, 18.0, 17.0])
    spark.createDataFrame(rows, RAW_QUOTES).write.parquet(str(tables / "raw_quotes.parquet"))
    appended = str(tmp_path / "processed")
    compute_indicators(spark, str(tables), processed_path=appended)
    compute_indicators(spark, str(tables), processed_path=appended)
    table = spark.read.parquet(appended)
    assert table.count() == 14 and table.select("processed_at").distinct().count() == 2
    replaced = str(tmp_path / "replaced")
    compute_indicators_overwrite(spark, str(tables), processed_path=replaced)
    compute_indicators_overwrite(spark, str(tables), processed_path=replaced)
    table = spark.read.parquet(replaced)
    assert table.count() == 7 and table.select("processed_at").distinct().count() == 1
