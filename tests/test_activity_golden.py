"""Activity and rankings on a few made-up rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.operators import activity, records
from rows import parse_row, parses_df, roster_df

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
T1, T2, T3 = (dt.datetime(2026, 3, 1, hour) for hour in (20, 21, 22))


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_retention_by_week(spark):
    """2 March is a Monday."""
    seen = [("a", 2), ("a", 8), ("a", 16), ("b", 3), ("c", 9), (None, 9)]
    rows = [parse_row("R", 1, "1.000", D1, character_id=c, parse_ts=dt.datetime(2026, 3, day, 23, 59)) for c, day in seen]
    rows.append(parse_row("R", 1, "1.000", D1, character_id="d", parse_ts=None))
    result = activity.weekly_retention_df(parses_df(spark, rows))
    assert result.columns == ["cohort_week", "week_offset", "characters", "cohort_size"]
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    assert found(result) == [(first, 0, 2, 2), (first, 2, 1, 2), (second, 0, 1, 1)]


def test_report_summary(spark):
    seen = [("B1", T1, "C1", D1), ("B1", T1, "C2", D1), ("B2", T2, "C1", D2), (None, T3, None, D2)]
    rows = [parse_row("R", 1, "1.000", day, boss_encounter=b, parse_ts=t, character_id=c) for b, t, c, day in seen]
    result = activity.report_summary_df(parses_df(spark, [*rows, parse_row(None, 1, "1.000", D1)]))
    assert result.columns == ["unique_id", "first_ts", "last_ts", "fights", "characters", "bosses", "staged_days", "rows"]
    assert found(result) == [("R", T1, T3, 2, 2, 2, 2, 4)]


def test_first_clear_needs_a_cleared_report_that_lists_the_character(spark):
    listed = [("R1", 1, "C"), ("R2", 0, "C"), ("R3", 1, "D")]
    roster = roster_df(spark, [(r, status, c, "A", "tank", "1", "2026-03-01", D1) for r, status, c in listed])
    rows = [parse_row(r, 1, "1.000", D1, character_id="C", parse_ts=t) for r, t in (("R2", T1), ("R3", T1), ("R1", T3), ("R1", T2))]
    result = activity.first_clear_per_character_df(parses_df(spark, rows), roster)
    assert result.columns == ["character_id", "boss_encounter", "first_clear_ts", "report_id"]
    assert found(result) == [("C", "B0", T2, "R1")]


def test_leaderboard_breaks_ties_by_time_and_counts_copies_once(spark):
    seen = [("5.000", T2, D1), ("5.000", T1, D1), ("9.000", T3, D1), ("9.000", T3, D2), (None, T1, D1)]
    rows = [parse_row("R", 1, dps, day, parse_ts=t) for dps, t, day in seen]
    rows.append(parse_row("R", 1, "10.000", D1, boss_encounter=None))
    result = records.boss_leaderboard_df(parses_df(spark, rows))
    assert result.columns == ["boss_encounter", "rank", "character_id", "dps", "unique_id", "parse_ts"]
    assert found(result) == [
        ("B0", 1, "C1", Decimal(9), "R", T3), ("B0", 2, "C1", Decimal(5), "R", T1), ("B0", 3, "C1", Decimal(5), "R", T2),
    ]
    assert found(records.boss_leaderboard_df(parses_df(spark, rows), k=1).select("dps")) == [(Decimal(9),)]


def test_top_fights_put_the_earlier_of_equals_first(spark):
    seen = [("C1", "7.000", T2), ("C1", "3.000", T1), ("C2", "4.000", T1), ("C1", None, T3)]
    rows = [parse_row("R", 1, dps, D1, character_id=c, parse_ts=t) for c, dps, t in seen]
    result = records.top_fights_per_boss_df(parses_df(spark, rows))
    assert result.columns == ["boss_encounter", "rank", "unique_id", "parse_ts", "total_dps"]
    assert found(result) == [("B0", 1, "R", T1, Decimal(7)), ("B0", 2, "R", T2, Decimal(7))]


def test_percentile_ranks(spark):
    rows = [parse_row("R", n, dps, D1) for n, dps in enumerate(("1.000", "2.000", "2.000", "4.000", None))]
    rows.append(parse_row("R", 1, "5.000", D1, boss_encounter="S"))
    result = records.parse_rank_within_boss_df(parses_df(spark, rows)).select("boss_encounter", "parse", "pct")
    assert found(result) == [("B0", 0, 0.0), ("B0", 1, 1 / 3), ("B0", 2, 1 / 3), ("B0", 3, 1.0), ("S", 1, 0.0)]
