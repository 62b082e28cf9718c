"""From raw export files to the metric table, with bad lines set aside. All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import compare
import pytest
from raidlake.plans import landed_metric
from raidlake.session import work_folder

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
PARSE = "Z,B,{who},{parse},2026-03-01 20:00:00,{dps},{report},s"


def file_lines(kind: str, day: dt.date, lines: list[str], name: str = "a") -> list[tuple]:
    path = f"landing/{kind}/{day}/{name}.csv"
    return [(path, number, line) for number, line in enumerate(["header", *lines], 1)]


def parse(report, parse=10, dps="1.000", who="C1") -> str:
    return PARSE.format(report=report, parse=parse, dps=dps, who=who)


def roster(report, classes="ABCDEFGH", status=1) -> list[str]:
    return [f"{report},{status},C{k},{c},dps,{k},2026-03-02" for k, c in enumerate(classes, 1)]


def frame(spark, *files):
    return spark.createDataFrame([line for file in files for line in file], "file_name string, line_no bigint, line string")


def test_files_in_any_order_and_again(spark):
    root = work_folder(spark, "landed")
    run = lambda *files: {
        (r.day, r.report_id): (r.party_dps, r.party_score, r.spot_1, r.insert_date)
        for r in landed_metric.load_landed_files(spark, frame(spark, *files), root, f"{root}/metric").collect()
    }
    midnight = lambda day: dt.datetime(day.year, day.month, day.day)
    day_1 = file_lines("parse_export", D1, [parse("R1"), parse("R1"), parse("R1", "x"), "", parse("", 5)])
    day_2 = file_lines("parse_export", D2, [parse("R2", 7, "2.5")])
    only_roster = file_lines("party_review", D3, roster("R3"))
    first = {
        (D1, "R1"): (Decimal("2.000"), 20, None, midnight(D1)),
        (D1, None): (Decimal("1.000"), 5, None, midnight(D1)),
        (D2, "R2"): (Decimal("2.500"), 7, None, midnight(D2)),
    }
    assert run(day_1, day_2, only_roster) == first
    assert run(day_2, only_roster, day_1) == first  # nothing is stored twice
    bad = [(r.line_no, r.reason, r.insert_date) for r in landed_metric.quarantine(spark, root).collect()]
    assert bad == [(4, "parse", D1)]

    # The roster of day 1 arrives later and completes its line-ups; other days stay.
    late = run(file_lines("party_review", D1, roster("R1") + roster("R9")))
    assert late == first | {(D1, "R1"): (Decimal("2.000"), 20, "A", midnight(D1))}
    # Day 2 lands again, without a good line.
    assert set(run(file_lines("parse_export", D2, ["broken"]))) == {(D1, "R1"), (D1, None)}


def test_nothing_landed(spark):
    root = work_folder(spark, "landed")
    nothing = frame(spark, file_lines("other", D1, ["a,b"])).limit(0)
    assert landed_metric.load_landed_files(spark, nothing, root, f"{root}/metric").collect() == []


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    compare.assert_matches_sql(landed_metric.metric_from_landing(spark, folder), folder, landed_metric.METRIC_FROM_LANDING_SQL)
