"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from barsmith.plans import indicators, raw, universe
from barsmith.streaming import dedup
from barsmith.streaming import indicators as stream_ind


def _table(sf_dir, name):
    return pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).to_pylist()


def _parse(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S%z").astimezone(dt.timezone.utc)
    except ValueError:
        return None


def _key(v):
    return (0, 0.0) if v is None else ((2, 0.0) if isinstance(v, float) and math.isnan(v) else (1, v))


def _tkey(v):
    return (0, dt.datetime.min.replace(tzinfo=dt.timezone.utc)) if v is None else (1, v)


def _wilder(closes, n=14):
    out, g, lo, last, k = [], 0.0, 0.0, None, 0
    a = (n - 1) / n
    for c in closes:
        if c is None or math.isnan(c):
            out.append(None)
            continue
        r = None
        if last is not None:
            k += 1
            d = c - last
            gain, loss = max(d, 0.0), max(-d, 0.0)
            if k <= n:
                g, lo = g + gain / n, lo + loss / n
            else:
                g, lo = a * g + gain / n, a * lo + loss / n
            if k >= n:
                r = 50.0 if g + lo == 0 else 100 * g / (g + lo)
        out.append(r)
        last = c
    return out


def _same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_rsi_matches_sequential(spark, sf_mid):
    rows = _table(sf_mid, "raw_quotes")
    series = defaultdict(list)
    for r in rows:
        series[r["symbol"]].append(r)
    want = Counter()
    for sym, rs in series.items():
        rs.sort(key=lambda r: (_tkey(_parse(r["record_time"])), r["ingest_at"], _key(r["close_price"]), _key(r["volume"])))
        for r, v in zip(rs, _wilder([x["close_price"] for x in rs])):
            want[(sym, _parse(r["record_time"]), _key(r["close_price"]), None if v is None else round(v, 6))] += 1
    got = Counter()
    for r in indicators.rsi(spark, sf_mid).collect():
        t = None if r.event_time is None else r.event_time.replace(tzinfo=dt.timezone.utc)
        got[(r.symbol, t, _key(r.close_price), None if r.rsi_14 is None else round(r.rsi_14, 6))] += 1
    assert got == want


def test_incremental_matches_two_full_runs(spark, sf_mid):
    cutoff = indicators.INCREMENTAL_CUTOFF
    out = indicators.compute_indicators_incremental(spark, sf_mid).collect()
    new = [r for r in out if not r.revised]
    raw_rows = _table(sf_mid, "raw_quotes")
    assert len(new) == sum(1 for r in raw_rows if r["ingest_at"] > cutoff)
    assert all(r.ingest_at.replace(tzinfo=dt.timezone.utc) <= cutoff for r in out if r.revised)

    def frames(rows):
        by = defaultdict(list)
        for r in rows:
            by[r["symbol"]].append(r)
        res = []
        for rs in by.values():
            rs.sort(key=lambda r: (_tkey(_parse(r["record_time"])), r["ingest_at"], _key(r["close_price"]), _key(r["volume"])))
            for i, r in enumerate(rs):
                w5 = [x["close_price"] for x in rs[max(0, i - 4): i + 1] if x["close_price"] is not None]
                res.append((r, sum(w5) / len(w5) if w5 else None))
        return res

    full = frames(raw_rows)
    old = frames([r for r in raw_rows if r["ingest_at"] <= cutoff])
    full_by = Counter((id(r), ) for r, _ in full)
    assert full_by
    old_vals = {id(r): v for r, v in old}
    changed = sum(1 for r, v in full if id(r) in old_vals and not _same(v, old_vals[id(r)]))
    revised = [r for r in out if r.revised]
    assert changed <= len(revised)


def _greedy_emit(rows, key, time, horizon):
    emitted, keep = defaultdict(list), []
    for r in rows:
        k, t = key(r), time(r)
        if any(0 <= (t - e).total_seconds() <= horizon for e in emitted[k]):
            continue
        emitted[k].append(t)
        keep.append(r)
    return keep


def test_stream_dedup_messages(spark, sf_mid):
    msgs = sorted(_table(sf_mid, "quote_messages"), key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    nulls = [m for m in msgs if m["value"] is None]
    keep = _greedy_emit([m for m in msgs if m["value"] is not None], lambda m: m["value"], lambda m: m["timestamp"], 600)
    want = sorted((m["partition"], m["offset"]) for m in keep + nulls)
    got = sorted((r.partition, r.offset) for r in dedup.stream_dedup_messages(spark, sf_mid).collect())
    assert got == want


def test_stream_dedup_raw(spark, sf_mid):
    rows = [dict(r, event_time=_parse(r["record_time"])) for r in _table(sf_mid, "raw_quotes")]
    rows = [r for r in rows if r["symbol"] is not None and r["event_time"] is not None]

    def desc(v):
        k = _key(v)
        return (-k[0], -k[1] if k[0] == 1 else 0.0)

    rows.sort(key=lambda r: (r["ingest_at"], *[desc(r[c]) for c in ("close_price", "volume", "open_price", "high_price", "low_price")]))
    keep = _greedy_emit(rows, lambda r: (r["symbol"], r["event_time"]), lambda r: r["ingest_at"], 3 * 86400)
    want = Counter((r["symbol"], r["event_time"], r["ingest_at"], _key(r["close_price"])) for r in keep)
    got = Counter(
        (r.symbol, r.event_time.replace(tzinfo=dt.timezone.utc), r.ingest_at.replace(tzinfo=dt.timezone.utc), _key(r.close_price))
        for r in dedup.stream_dedup_raw(spark, sf_mid).collect()
    )
    assert got == want


def test_stream_indicators_in_arrival_order(spark, sf_mid):
    rows = _table(sf_mid, "raw_quotes")
    by = defaultdict(list)
    for r in rows:
        by[r["symbol"]].append(r)
    want = Counter()
    for sym, rs in by.items():
        # Equal times go by close and volume, so that no result hangs on the order of files.
        rs.sort(key=lambda r: (r["ingest_at"], _tkey(_parse(r["record_time"])), _key(r["close_price"]), _key(r["volume"])))
        closes = []
        for r in rs:
            closes.append(r["close_price"])
            w = [c for c in closes[-5:] if c is not None]
            s5 = None if not w else (math.nan if any(math.isnan(c) for c in w) else sum(w) / len(w))
            want[(sym, r["ingest_at"], None if s5 is None else ("nan" if math.isnan(s5) else round(s5, 6)))] += 1
    got = Counter()
    for r in stream_ind.stream_indicators(spark, sf_mid).collect():
        s5 = r.sma_5
        got[(r.symbol, r.ingest_at.replace(tzinfo=dt.timezone.utc), None if s5 is None else ("nan" if math.isnan(s5) else round(s5, 6)))] += 1
    assert got == want


def test_approximate_reports_within_bounds(spark, sf_mid):
    rows = [dict(r, event_time=_parse(r["record_time"])) for r in _table(sf_mid, "raw_quotes")]
    rows = [r for r in rows if r["event_time"] is not None]
    lags = defaultdict(list)
    for r in rows:
        lags[r["ingest_at"].astimezone(dt.timezone.utc).date()].append((r["ingest_at"] - r["event_time"]).total_seconds())
    for r in raw.ingest_lag_quantiles(spark, sf_mid).collect():
        xs = sorted(lags[r.day])
        assert r.rows == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(xs) + 1
    from zoneinfo import ZoneInfo

    eastern = ZoneInfo("America/New_York")
    per_day = defaultdict(set)
    rows_per_day = Counter()
    for r in rows:
        if r["symbol"] is not None:
            d = r["event_time"].astimezone(eastern).date()
            per_day[d].add(r["symbol"])
            rows_per_day[d] += 1
    got = {r.trade_date: r for r in raw.approx_symbols_per_day(spark, sf_mid).collect()}
    assert set(got) == set(per_day)
    for d, r in got.items():
        assert r.rows == rows_per_day[d]
        assert abs(r.symbols_est - len(per_day[d])) <= 0.05 * len(per_day[d])


def test_refresh_universe_and_changes(spark, sf_mid):
    got = universe.refresh_universe(spark, sf_mid).collect()
    assert got and all("." not in r.symbol and r.symbol for r in got)
    changes = universe.universe_changes(spark, sf_mid).collect()
    assert all(c.change in ("added", "removed") for c in changes)


def _mean5(values):
    w = [c for c in values[-5:] if c is not None]
    if not w:
        return None
    return math.nan if any(math.isnan(c) for c in w) else sum(w) / len(w)


def _rounded(x):
    return None if x is None else ("nan" if math.isnan(x) else round(x, 6))
