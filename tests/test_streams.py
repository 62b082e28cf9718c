"""Every stream over three days of three files each, stopped and started between the days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from raidlake.streaming import parse_stream as streams

D1, D2, D3 = (dt.date(2026, 3, day) for day in (2, 6, 7))
TIMES = {
    "a": dt.datetime(2026, 3, 1, 20, 10),
    "b": dt.datetime(2026, 3, 1, 20, 50),
    "c": dt.datetime(2026, 3, 5, 10),
    "d": dt.datetime(2026, 3, 2, 9, 30),  # its hour ends at the second day's watermark: too late
    "e": dt.datetime(2026, 3, 2, 10, 30),
}
DPS = {"a": "10.000", "b": "5.000", "c": "20.000", "d": "7.000", "e": "1.000"}
DAYS = {D1: "aab", D2: "ac", D3: "de"}


HOURS = [(dt.datetime(2026, 3, 1, 20), 4, "35"), (dt.datetime(2026, 3, 2, 10), 1, "1"), (dt.datetime(2026, 3, 5, 10), 1, "20")]
BOARD = ["c", "a", "d", "b", "e"]
FIRST = {"a": D1, "b": D1, "c": D2, "d": D3, "e": D3}


@pytest.mark.parametrize("k", [1, 10])
def test_few_records_compete_for_the_board(spark, k):
    """Of many records only those near the top are combined, with all their copies."""
    rows = spark.range(20000).selectExpr(
        "'Z' as zone", "concat('B', id % 2) as boss_encounter", "cast(id as string) as character_id", "1 as parse",
        "timestamp_ntz'2026-03-01 20:00:00' as parse_ts", "cast(id div 4 as decimal(8,3)) as dps", "'R' as unique_id", "'s' as server",
    )
    left = streams.contenders(rows.union(rows), k)
    best = streams.top_per_group(rows, "boss_encounter", streams.leaderboard_order(), k).drop("rank")
    assert best.union(best).exceptAll(left).count() == 0
    assert left.count() < 400
    few = rows.limit(k)
    assert streams.contenders(few, k + 1).count() == k
