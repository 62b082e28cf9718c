"""Quality checks, class history and compositions on a few made-up rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.operators import compositions, history
from raidlake.schemas import PARSE_COLUMNS, PARTY_SCHEMA
from rows import parse_row, parses_df, roster_df, roster_rows

D1, D2, D3, D4 = (dt.date(2026, 3, day) for day in (1, 2, 3, 4))


def member(report="R", character="C", cls="A", role="tank", spot="1", query="2026-03-01", day=D1, status=1):
    return report, status, character, cls, role, spot, query, day


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def metric_row(report, dps, day=D1):
    spots = [*"ABCDEFG", None]
    return (report, Decimal(dps), 5, *spots, dt.datetime(day.year, day.month, day.day), day)


def test_class_as_of_the_staging_day(spark):
    roster = roster_df(spark, [member(cls="B", day=D2), member(cls="A", day=D2), member(cls="Z", day=D4), member(cls=None, day=D3)])
    rows = [parse_row("R", n, "1.000", day, character_id="C") for n, day in enumerate((D1, D2, D3, D3, D4))]
    rows += [rows[1], parse_row("R", 9, "1.000", D4, character_id=None), parse_row("X", 9, "1.000", D4, character_id="C")]
    result = history.asof_roster_class_df(parses_df(spark, rows), roster)
    assert result.columns == [*PARSE_COLUMNS, "class_id"]
    assert found(result.select("parse", "class_id")) == [
        (0, None), (1, "A"), (1, "A"), (2, "A"), (3, "A"), (4, "Z"), (9, None), (9, None),
    ]


def test_periods_of_a_class(spark):
    days = [("A", 1), ("A", 2), ("C", 3), ("B", 3), ("A", 5), (None, 6)]
    result = history.character_class_history_df(roster_df(spark, [member(cls=c, query=f"2026-03-0{q}") for c, q in days]))
    assert result.columns == ["character_id", "class_id", "valid_from", "valid_to"]
    assert found(result) == [
        ("C", "A", "2026-03-01", "2026-03-03"), ("C", "A", "2026-03-05", None), ("C", "B", "2026-03-03", "2026-03-05"),
    ]


def test_class_pairs(spark):
    parties = [("R1", 1, "A", "A", "B", *[None] * 5), ("R2", 1, "B", "A", *[None] * 6)]
    result = compositions.class_pair_counts_df(spark.createDataFrame(parties, PARTY_SCHEMA))
    assert result.columns == ["class_a", "class_b", "pairs", "parties"]
    assert found(result) == [("A", "A", 1, 1), ("A", "B", 3, 2)]


def test_clear_rate_counts_the_latest_complete_fetch(spark):
    lineups = [
        ("R1", 0, "2026-03-01", "ZBCDEFGH"),
        ("R1", 1, "2026-03-02", "ABCDEFGH"),
        ("R2", 0, "2026-03-01", "HGFEDCBA"),
        ("R3", 1, "2026-03-01", [*"ABCDEFG", None]),
    ]
    result = compositions.composition_clear_rate_df(roster_df(spark, roster_rows(lineups)))
    assert result.columns == ["composition", "parties", "cleared", "clear_rate"]
    assert found(result) == [("A,B,C,D,E,F,G,H", 2, 1, 0.5)]
