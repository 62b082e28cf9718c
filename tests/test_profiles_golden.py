"""Profiles, histograms, day-by-day figures and line-up tables on hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.operators import activity, compositions, lineups, records
from raidlake.schemas import PARTY_SCHEMA
from rows import parse_row, parses_df, roster_df

D1, D2, D3, D9 = (dt.date(2026, 3, day) for day in (2, 3, 4, 10))
TS = dt.datetime(2026, 3, 1, 20)


def found(frame, *columns):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=repr)


def parties(spark, *spots):
    return spark.createDataFrame([(f"R{i}", 1, *row) for i, row in enumerate(spots)], PARTY_SCHEMA)


def catalog(spark):
    """Two tanks, one healer and three damage dealers, made up for the test."""
    rows = [("T1", "tank"), ("T2", "tank"), ("H1", "healer"), ("D1", "dps"), ("D2", "dps"), ("D3", "dps")]
    return spark.createDataFrame([(cls, cls, role) for cls, role in rows], "class_id string, class_name string, class_role string")


def test_filled_spots_become_rows(spark):
    wide = parties(spark, ["A", None, "B", None, None, None, None, "A"], [None] * 8)
    assert found(lineups.unpivot_spots_df(wide)) == [("R0", 1, "A"), ("R0", 3, "B"), ("R0", 8, "A")]


def test_coverage_of_possible_line_ups(spark):
    """Choices with repeats: 3 pairs of 2 tanks, 1 of 1 healer, 15 fours of 3 dealers, 45 parties."""
    dealers = ["D1", "D2", "D3", "D3"]
    seen = parties(spark, ["T1", "T2", "H1", "H1", *dealers], ["T2", "T1", "H1", "H1", *dealers[::-1]],
                   ["T1", "T1", "H1", "H1", *dealers], ["T2", "T2", None, "H1", *dealers])
    assert found(compositions.composition_coverage_df(seen, catalog(spark))) == [
        ("dps", 1, 15), ("healer", 1, 1), ("party", 2, 45), ("tank", 2, 3),
    ]


def test_staging_days(spark):
    parses = parses_df(spark, [
        parse_row("R", None, "1.000", D1), parse_row("R", 1, None, D1, character_id=None), parse_row(None, 1, "1.000", D1, character_id="C2", server=None),
        parse_row("R", 1, "1.000", D2),
    ])
    columns = ["insert_date", "rows", "reports", "characters", "null_parse", "null_dps", "null_unique_id", "null_character_id", "null_server", "null_zone"]
    assert found(activity.staging_profile_df(parses), *columns) == [(D1, 3, 1, 2, 1, 1, 1, 1, 1, 0), (D2, 1, 1, 1, 0, 0, 0, 0, 0, 0)]


def test_means_over_days(spark):
    """Seven days back from March 10 reach March 4."""
    rows = [("1.000", D1), ("3.000", D1), (None, D2), ("8.000", D3), ("2.000", D9)]
    parses = parses_df(spark, [parse_row("R", 1, dps, day) for dps, day in rows] + [parse_row("R", 1, None, D1, boss_encounter="B1")])
    assert sorted(found(activity.rolling_boss_dps_df(parses)), key=lambda row: row[:2]) == [
        ("B0", D1, 2, 2.0), ("B0", D2, 3, 2.0), ("B0", D3, 4, 4.0), ("B0", D9, 2, 5.0), ("B1", D1, 1, None),
    ]
    assert sorted(found(activity.day_over_day_boss_df(parses)), key=lambda row: row[:2]) == [
        ("B0", D1, 2.0, None, None), ("B0", D3, 8.0, 2.0, 6.0), ("B0", D9, 2.0, 8.0, -6.0),
    ]


def test_fights_per_day_and_report(spark):
    later = TS + dt.timedelta(hours=5, seconds=59)  # the next calendar day
    parses = parses_df(spark, [
        parse_row("R", 1, "1.000", D2, parse_ts=TS), parse_row("R", 1, "1.000", D2, parse_ts=TS, character_id="C2"),
        parse_row("S", 1, "1.000", D2, parse_ts=TS), parse_row("R", 1, "1.000", D2, parse_ts=later), parse_row("R", 1, "1.000", D3, parse_ts=None),
    ])
    assert found(activity.boss_daily_fights_df(parses)) == [("B0", dt.date(2026, 3, 1), 2, 2, 2), ("B0", D1, 1, 1, 1)]
    assert found(activity.party_time_span_df(parses, D2)) == [("R", TS, later, 300, 2), ("S", TS, TS, 0, 1)]


def test_late_rows_per_week(spark):
    """A fight on March 1 staged on March 3 is in time, on March 4 and 10 late."""
    parses = parses_df(spark, [parse_row("R", 1, "1.000", day, parse_ts=TS) for day in (D2, D3, D9)] + [parse_row("R", 1, "1.000", D3, parse_ts=None)])
    assert found(activity.late_staging_by_boss_df(parses)) == [("B0", D1, 2, 1, 0.5), ("B0", dt.date(2026, 3, 9), 1, 1, 1.0)]


def test_dps_of_classes(spark):
    member = lambda who, cls, day=D1: ("R", 0, who, cls, None, None, None, day)
    roster = roster_df(spark, [member("C1", "B"), member("C1", "A"), member("C2", "A"), member("C3", None), member("C1", "Z", D2)])
    parses = parses_df(spark, [parse_row("R", None, dps, D1, character_id=who) for who, dps in [("C1", "1.000"), ("C1", "1.000"), ("C2", "4.000"), ("C3", "9.000"), ("C2", None)]])
    assert found(activity.class_dps_by_boss_df(parses, roster)) == [("B0", "A", 3, 2.0)]


def test_servers_of_a_character(spark):
    rows = [("C1", "a"), ("C1", "A"), ("C1", "a"), ("C1", None), ("C2", "a"), (None, "b")]
    parses = parses_df(spark, [parse_row("R", 1, "1.000", character_id=who, server=server) for who, server in rows])
    assert found(activity.character_server_spellings_df(parses)) == [("C1", 2, "A|a")]


def test_buckets_zones_and_lengths(spark):
    parses = parses_df(spark, [
        parse_row("R", 1, "999.999", D1, zone="ASHVAULT"), parse_row("R", 1, "999.999", D2, zone="ASHVAULT"), parse_row("R", 1, "1000.000", D1, zone="ashvault"),
        parse_row("R", 1, None, D1, zone=None, server=None), parse_row("R" * 31, 1, "0.000", D1, zone="Ü" * 10),
    ])
    assert found(records.dps_histogram_df(parses)) == [("B0", 0, 3), ("B0", 1, 1)]
    assert found(records.server_zone_matrix_df(parses), "server", "ashvault", "miredeep", "total") == [("s1", 1, 0, 3), (None, 0, 0, 1)]
    assert found(records.declared_limit_violations_df(parses)) == [(D1, "unique_id", "R" * 31, 31)]
