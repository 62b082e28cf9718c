"""Clean records, reconciliation, class swaps and line-up changes on hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.operators import activity, cleaning, compositions, history
from raidlake.session import work_folder
from rows import parse_row, parses_df, roster_df, roster_rows

D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
TS = dt.datetime(2026, 3, 1, 20)  # a Sunday


def test_copies_merge_into_one_record(spark):
    at = dict(parse_ts=TS)
    rows = [
        parse_row("R", 5, "1.000", D2, character_id=" C1 ", boss_encounter="BOSS", **at),
        parse_row("R", 5, None, D1, character_id="C1", boss_encounter="boss", server=None, **at),
        parse_row("R", 4, "1.000", D2, character_id="C1", boss_encounter="BOSS", server="b", **at),
        parse_row("R", 9, "7.000", D2, character_id="C2", boss_encounter=None, server="a", **at),
        parse_row("R", 1, "2.000", D2, character_id="C1", zone=None, boss_encounter="other", server="b", parse_ts=TS + dt.timedelta(1)),
        parse_row(None, 1, "2.000", D2, **at),
        parse_row("R", 1, "2.000", D2, character_id=None, **at),
    ]
    aside = f"{work_folder(spark, 'aside')}/rows"
    clean = cleaning.clean_records(cleaning.set_aside_incomplete(parses_df(spark, rows), aside))
    assert clean.columns == ["zone", "boss_encounter", "character_id", "parse", "parse_ts", "dps", "unique_id", "server", "first_day", "copies"]
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted([
        ("Z0", "BOSS", "C1", 5, TS, Decimal("1.000"), "R", "b", D1, 3),
        ("Z0", "BOSS", "C2", 9, TS, Decimal("7.000"), "R", "a", D2, 1),
        (None, "other", "C1", 1, TS + dt.timedelta(1), Decimal("2.000"), "R", "b", D2, 1),
    ], key=repr)
    assert spark.read.parquet(aside).count() == 2


def test_reconciliation_shows_lost_added_and_altered(spark):
    """All lines are made up."""
    line = "Z,B,{who},{parse},2026-03-01 20:00:00,1.000,{report},s"
    text = lambda who, parse="1", report="R": line.format(who=who, parse=parse, report=report)
    texts = ["header", text("same"), text("same"), text("lost"), text("altered"), text("bad", "x"), text("", "1", "")]
    path = f"landing/parse_export/{D1}/a.csv"
    lines = spark.createDataFrame([(path, i, t) for i, t in enumerate(texts, 1)], "file_name string, line_no bigint, line string")
    common = dict(zone="Z", boss_encounter="B", parse_ts=TS, server="s")
    staged = [parse_row("R", 1, "1.000", D1, character_id="same", **common)] * 2
    staged += [parse_row("R", 2, "1.000", D1, character_id="altered", **common), parse_row("R", 1, "1.000", D1, character_id=None, **common)]
    staged += [parse_row("R", 1, "1.000", D2, **common), parse_row("OTHER", 1, "1.000", D1, **common)]
    found = cleaning.reconcile_staging(lines, parses_df(spark, staged)).collect()
    assert sorted(((r.character_id, r.parse, r.landed, r.staged) for r in found), key=repr) == sorted(
        [("lost", 1, 1, 0), ("altered", 1, 1, 0), ("altered", 2, 0, 1), (None, 1, 0, 1)], key=repr
    )
    assert {r.insert_date for r in found} == {D1}


def test_classes_meet_on_equal_rests(spark):
    day = "2026-03-02"
    roster = roster_df(spark, roster_rows([
        ("R1", 1, day, list("ABCDEFGX")), ("R2", 0, day, list("XBCDEFGA")), ("R3", 1, day, list("YBCDEFGA")),
        ("R4", 1, day, list("XXCDEFGH")), ("R5", 0, day, list("XYCDEFGH")), ("R6", 1, day, list("XYCDEFGH")),
        ("R7", 1, day, [None, *"YCDEFGH"]),
    ]))
    found = {(r.class_a, r.class_b): tuple(r)[2:] for r in compositions.class_swap_effect_df(roster).collect()}
    # ABCDEFG + X (1 of 2 cleared) meets + Y (1 of 1); XCDEFGH + X (1 of 1) meets + Y (1 of 2).
    assert set(found) == {("X", "Y")}
    weights = (2 / 3, 2 / 3)
    assert found["X", "Y"][:3] == (2, 3, 3)
    assert abs(found["X", "Y"][3] - (weights[0] * 0.5 + weights[1]) / sum(weights)) < 1e-12
    assert abs(found["X", "Y"][4] - (weights[0] + weights[1] * 0.5) / sum(weights)) < 1e-12


def test_line_up_changes(spark):
    roster = roster_df(spark, roster_rows([
        ("R", 0, "2026-03-02", list("ABCDEFGH")), ("R", 1, "2026-03-04", ["A", None, *"CDEFGX"]),
        ("R", 1, "2026-03-05", ["A", None, *"CDEFGX"]), ("S", 1, "2026-03-02", list("ABCDEFGH")),
    ]))
    found = history.report_lineup_changes_df(roster).collect()
    assert sorted((r.report_id, r.query_date, r.previous_query_date, r.previous_spot_2, r.changed_spots) for r in found) == [
        ("R", "2026-03-02", None, None, None), ("R", "2026-03-04", "2026-03-02", "B", "2,8"),
        ("R", "2026-03-05", "2026-03-04", None, ""), ("S", "2026-03-02", None, None, None),
    ]


def test_clear_rate_by_week(spark):
    parses = parses_df(spark, [
        parse_row("R1", 1, "1.000", parse_ts=TS), parse_row("R1", 1, "1.000", parse_ts=TS + dt.timedelta(hours=5)),
        parse_row("R2", 1, "1.000", parse_ts=TS), parse_row("R3", 1, "1.000", parse_ts=TS), parse_row("R1", 1, "1.000", parse_ts=None),
    ])
    roster = roster_df(spark, roster_rows([("R1", 0, "2026-03-02", ["A"]), ("R1", 1, "2026-03-03", ["A"]), ("R2", 0, "2026-03-02", ["A"])]))
    found = sorted(map(tuple, activity.boss_clear_rate_by_week_df(parses, roster).collect()))
    assert found == [("B0", dt.date(2026, 2, 23), 2, 1, 0.5), ("B0", dt.date(2026, 3, 2), 1, 1, 1.0)]


def test_few_rows_of_other_reports_reach_the_join(spark):
    rows = spark.range(-5000, 5000).selectExpr("if(id = 0, null, cast(id as string)) as unique_id", "date'2026-03-02' as insert_date")
    keys = rows.where("unique_id between '1' and '1999'")
    left = cleaning.possibly_among(rows, keys, "insert_date", "unique_id")
    assert keys.exceptAll(left).count() == 0
    assert left.count() < keys.count() + 50
