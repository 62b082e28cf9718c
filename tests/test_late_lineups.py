"""Late rosters complete stored metric rows; days that gain nothing keep their files."""

from __future__ import annotations

import datetime as dt
import os

from raidlake.plans.late_lineups import complete_lineups
from raidlake.schemas import METRIC_TABLE_SCHEMA
from raidlake.session import work_folder
from rows import roster_df, roster_rows

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)


def metric_row(report, score, day, spots=(None,) * 8):
    return (report, None, score, *spots, dt.datetime(day.year, day.month, day.day), day)


def test_only_gaining_days_are_rewritten(spark):
    known, late = tuple("ABCDEFGH"), tuple("HGFEDCBA")
    partial = ("A", *[None] * 7)
    rows = [
        metric_row("LATE", 1, D1), metric_row("LATE", 1, D1), metric_row("KNOWN", 2, D1, known), metric_row(None, 3, D1),
        metric_row("late", 4, D2), metric_row("KNOWN", 5, D2, known), metric_row("FAILED", 6, D2), metric_row("EMPTY", 7, D2),
        metric_row("PARTIAL", 8, D3, partial), metric_row("LATE", 9, D3),
    ]
    root = f"{work_folder(spark, 'late')}/metric"
    spark.createDataFrame(rows, METRIC_TABLE_SCHEMA).repartition(1).write.partitionBy("day").parquet(root)
    roster = roster_df(
        spark,
        roster_rows([("LATE", 1, "2026-03-01", known), ("KNOWN", 1, "2026-03-09", late), ("PARTIAL", 1, "2026-03-09", late)], D3)
        + roster_rows([("LATE", 1, "2026-03-05", late)], dt.date(2026, 3, 20))
        + roster_rows([("FAILED", 0, "2026-03-05", late)], D3)
        + [("EMPTY", 1, "C", "A", "tank", "9", "2026-03-05", D3)],  # a member without a spot of the party
    )
    files = lambda day: {(f.name, f.stat().st_mtime_ns) for f in os.scandir(f"{root.removeprefix('file:')}/day={day}")}
    before = {day: files(day) for day in (D1, D2, D3)}
    expected = sorted(
        (metric_row(row[0], row[2], row[-1], late) if row[0] == "LATE" else row for row in rows), key=repr
    )
    stored = lambda frame: sorted(map(tuple, frame.collect()), key=repr)
    assert stored(complete_lineups(spark, roster, root)) == expected
    after = {day: files(day) for day in (D1, D2, D3)}
    assert after[D2] == before[D2] and after[D1] != before[D1] and after[D3] != before[D3]
    assert stored(complete_lineups(spark, roster, root)) == expected
    assert {day: files(day) for day in (D1, D2, D3)} == after
