"""Mended roster rows on hand-made parties (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

from raidlake.operators import mending
from raidlake.session import work_folder
from rows import parse_row, parses_df, roster_df

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
Q = "2026-03-02"


def party(report, day=D1, **changed):
    """Eight complete rows C1..C8 with classes A..H; ``changed`` gives spots (s1=...) other values."""
    rows = []
    for spot, cls in enumerate("ABCDEFGH", 1):
        role = ["tank", "tank", "healer", "healer", "dps", "dps", "dps", "dps"][spot - 1]
        row = dict(report=report, status=1, who=f"C{spot}", cls=cls, role=role, spot=str(spot), date=Q, day=day)
        rows.append(tuple((row | changed.get(f"s{spot}", {})).values()))
    return rows


def mended(spark, rows, parses=()):
    catalog = spark.createDataFrame([(c, c, "dps") for c in "EFGH"] + [("A", "A", "tank")], "class_id string, class_name string, class_role string")
    return mending.mend(roster_df(spark, rows), parses_df(spark, list(parses)), catalog)


def plain(frame):
    return sorted((tuple(row) for row in frame.drop("before").collect()), key=repr)


def test_gaps_are_filled_from_mates_parses_and_catalog(spark):
    rows = party("R", s1=dict(status=None, date=None), s2=dict(report=" R ", cls=" b", role="Tank "), s5=dict(who=None, cls=None, role=None), s7=dict(spot="9"), s8=dict(spot="08"))
    rows += party("S")
    parses = [parse_row(" R", 1, "1.000", D2, character_id=who) for who in ("C1", "C5 ", "C5", "0", None)]
    found = mended(spark, rows, parses)
    assert plain(found) == sorted(party("R") + party("S"), key=repr)
    store = work_folder(spark, "mended")
    stored = mending.store_mended(found, store)
    assert plain(stored) == plain(found)
    changes = {(c.column_name, c.old_value, c.new_value) for c in spark.read.parquet(f"{store}/changes").collect()}
    assert changes == {
        ("encounter_status", None, "1"), ("query_date", None, Q), ("report_id", " R ", "R"), ("class_id", " b", "B"),
        ("class_role", "Tank ", "tank"), ("character_id", None, "C5"), ("class_id", None, "E"), ("class_role", None, "dps"),
        ("party_spot", "9", "7"), ("party_spot", "08", "8"),
    }


def test_doubtful_values_stay(spark):
    rows = party("R", s1=dict(who=None), s2=dict(spot=None), s3=dict(spot="9"), s4=dict(cls="X", role=None))
    rows += [(None, None, "C9", None, None, None, None, D1)] * 2
    parses = [parse_row("R", 1, "1.000", character_id=who) for who in ("C1", "C10", "C2")]
    assert plain(mended(spark, rows, parses)) == sorted(rows, key=repr)


def test_most_frequent_class_wins_and_ties_take_the_smallest(spark):
    one = lambda who, cls: ("R" + str(cls), 1, who, cls, "dps", "1", Q, D1)
    rows = [one("T", "G"), one("T", "F"), one("T", None), one("M", "F"), one("M", "G"), one("M", "G"), one("M", None)]
    found = {(row.report_id, row.character_id): row.class_id for row in mended(spark, rows).collect()}
    assert found["RNone", "T"] == "F" and found["RNone", "M"] == "G"


def test_mending_again_changes_nothing(spark, sf):
    from raidlake.sources import tables

    parses, catalog = tables.parse_log(spark, sf), tables.class_catalog(spark, sf)
    once = mending.store_mended(mending.mend(tables.party_roster(spark, sf), parses, catalog), work_folder(spark, "mended"))
    assert mending.changed_values(mending.mend(once, parses, catalog)).count() == 0
