"""Record analytics on a few rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.operators import estimates, records
from rows import parse_row, parses_df

D1 = dt.date(2026, 3, 2)


def test_distinct_estimate_counts_the_empty_name(spark):
    rows = [parse_row("R", 1, "1.000", D1, zone="Z", character_id=name) for name in ("", "a", "a", None)]
    found = estimates.approx_distinct_characters_df(parses_df(spark, rows)).collect()
    assert [(r["zone"], round(r["characters_est"])) for r in found] == [("Z", 2)]


def test_rollup_levels(spark):
    rows = [parse_row("R", 1, dps, D1, zone=zone, server=server)
            for zone, server, dps in (("Z", "s", "1.000"), ("Z", None, "2.500"), (None, "s", None))]
    found = records.zone_server_rollup_df(parses_df(spark, rows))
    assert found.columns == ["level", "zone", "server", "rows", "total_dps"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("zone_server", "Z", "s", 1, Decimal("1.000")),
        ("zone_server", "Z", None, 1, Decimal("2.500")),
        ("zone_server", None, "s", 1, None),
        ("zone", "Z", None, 2, Decimal("3.500")),
        ("zone", None, None, 1, None),
        ("all", None, None, 3, Decimal("3.500")),
    ], key=repr)
    empty = records.zone_server_rollup_df(parses_df(spark, rows).limit(0)).collect()
    assert list(map(tuple, empty)) == [("all", None, None, 0, None)]


def test_share_of_a_fight(spark):
    start = dt.datetime(2026, 3, 1, 20)
    rows = [parse_row("R", i, dps, D1, parse_ts=start, character_id=str(i)) for i, dps in enumerate(("1.000", "3.000", None))]
    found = records.dps_share_in_fight_df(parses_df(spark, rows)).collect()
    assert sorted((r["character_id"], r["share"]) for r in found) == [("0", 0.25), ("1", 0.75)]


def test_outliers_are_counted_once(spark):
    rows = [parse_row("R", i, dps, D1, character_id=str(i)) for i, dps in enumerate(("1.000", "1.000", "2.000", "9.000", None))]
    rows.append(rows[3][:-1] + (dt.date(2026, 3, 3),))  # the outlier staged again
    found = records.outlier_parses_df(parses_df(spark, rows)).collect()
    assert [(r["character_id"], r["median_dps"], r["ratio"]) for r in found] == [("3", 1.5, 6.0)]
