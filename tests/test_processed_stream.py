"""The continuously current processed table against the indicator job.

All quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from barsmith.schemas import RAW_QUOTES

COLUMNS = ["symbol", "event_time", "close_price", "volume", "sma_5", "sma_20", "volatility"]


def quotes(n: int) -> list[tuple]:
    """Rows of a busy, a thin and a nameless symbol over ten days, some late or repeated."""
    pick = random.Random(8)
    start = dt.datetime(2025, 3, 3, 14, 30, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        symbol = pick.choices(["BUSY", "THIN", None], [10, 2, 1])[0]
        day = i * 10 // n if pick.random() < 0.9 else pick.randrange(10)
        bar = start + dt.timedelta(days=day, minutes=pick.randrange(0, 300, 60))
        text = bar.strftime("%Y-%m-%d %H:%M:%S+00:00") if pick.random() < 0.97 else "N/A"
        close = pick.choice([None, math.nan]) if pick.random() < 0.04 else pick.randrange(100, 200) / 8
        rows.append((symbol, text, 1.0, 1.0, 1.0, close, pick.choice([None, i]), start + dt.timedelta(days=11, seconds=i)))
    return rows


def comparable(df) -> list[str]:
    """Rows in a fixed order; as text, in which NaN equals NaN."""
    rows = df.select(*COLUMNS).collect()
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows)


def test_a_batch_reads_only_slots_near_its_rows(spark, tmp_path, monkeypatch):
    from barsmith.sinks.snapshots import SnapshotTable
    from barsmith.streaming.processed import add_rows, tables

    start = dt.datetime(2025, 1, 1, 15, tzinfo=dt.timezone.utc)
    rows = [
        ("Q", f"{start + dt.timedelta(days=d, minutes=m):%Y-%m-%d %H:%M:%S}+00:00", 1.0, 1.0, 1.0, float(d + m), 1, start)
        for d in range(30) for m in range(12)
    ]
    table, counts = tables(spark, str(tmp_path))
    add_rows(table, counts, spark.createDataFrame(rows, RAW_QUOTES), 0)
    asked = []
    read = SnapshotTable.read

    def spied(self, slots=None, before=None):
        if self is table:
            asked.append(sorted(slots))
        return read(self, slots, before)

    monkeypatch.setattr(SnapshotTable, "read", spied)
    add_rows(table, counts, spark.createDataFrame(rows[-1:], RAW_QUOTES), 1)
    assert max(map(len, asked)) == 3
