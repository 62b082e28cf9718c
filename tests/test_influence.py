"""Effects of characters against an exact solution by dense matrices."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from raidlake.operators import influence
from raidlake.sources import tables
from rows import roster_df

DAY = dt.date(2026, 3, 2)


def exact(parties):
    """Newton's method on {report: (cleared, members)}."""
    people = sorted({who for _, members in parties.values() for who in members})
    x = np.array([[who in members for who in people] + [True] for _, members in parties.values()], float)
    y = np.array([cleared for cleared, _ in parties.values()], float)
    penalty = np.diag([1.0] * len(people) + [0.0])
    b = np.zeros(len(people) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ b)
    return dict(zip(people, np.exp(b)))


def test_effects_equal_the_exact_solution(spark, data_root):
    roster = tables.party_roster(spark, os.path.join(data_root, "odd"))
    rows = [row for row in roster.collect() if None not in tuple(row)]
    latest = {}
    for row in rows:
        latest[row.report_id] = max(latest.get(row.report_id, ""), row.query_date)
    parties = {}
    for row in rows:
        if row.query_date == latest[row.report_id]:
            cleared, members = parties.get(row.report_id, (0, set()))
            parties[row.report_id] = (max(cleared, row.encounter_status), members | {row.character_id})
    found = {row.character_id: row for row in influence.clear_effects(roster).collect()}
    expected = exact(parties)
    assert found.keys() == expected.keys()
    for who, ratio in expected.items():
        assert math.isclose(found[who].odds_ratio, ratio, rel_tol=0.01)
        assert found[who].reports == sum(who in members for _, members in parties.values())


def rows_of(parties):
    """Roster rows of made-up reports {report: (status, members)}."""
    return [(report, status, who, "A", "tank", "1", "2026-03-02", DAY) for report, (status, members) in parties.items() for who in members]


@pytest.mark.parametrize("status", [0, 1])
def test_equal_results_tell_nothing(spark, status):
    found = influence.clear_effects(roster_df(spark, rows_of({"R": (status, "ab"), "S": (status, "a")})))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1.0), ("b", 1, 1.0)]


def test_no_rows(spark):
    assert influence.clear_effects(roster_df(spark, [])).count() == 0


def test_latest_fetch_and_repeats(spark):
    parties = {"R": (1, "ab"), "S": (0, "bc"), "T": (1, "a")}
    rows = rows_of(parties) * 2
    rows += [("R", 0, "z", "A", "tank", "1", "2026-03-01", DAY), ("S", 1, None, "A", "tank", "1", "2026-03-09", DAY)]
    found = {row.character_id: row.odds_ratio for row in influence.clear_effects(roster_df(spark, rows)).collect()}
    expected = exact(parties)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[who], ratio, rel_tol=0.01) for who, ratio in expected.items())


def test_circles_agree_within_few_jobs(spark):
    """Made-up circles of ten play in parties of eight; "x" plays in many circles, "y" in two."""
    parties = {}
    for circle in range(12):
        for fight in range(10):
            members = [f"c{circle}-{(fight * 3 + i) % 10}" for i in range(7)]
            guest = "x" if fight % 3 == 0 else "y" if circle < 2 else f"c{circle}-{(fight * 3 + 7) % 10}"
            parties[f"R{circle}-{fight}"] = (int((circle * 7 + fight * fight) % 5 < 3), [*members, guest])
    roster = roster_df(spark, rows_of(parties)).localCheckpoint()
    context = spark.sparkContext
    context.setJobGroup("circles", "effects of characters in circles")
    try:
        found = {row.character_id: row.odds_ratio for row in influence.clear_effects(roster).collect()}
        assert len(context.statusTracker().getJobIdsForGroup("circles")) < 100
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    expected = exact(parties)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[who], ratio, rel_tol=0.01) for who, ratio in expected.items())


def test_strangers_without_circles(spark):
    """Parties of made-up characters who meet at random share no circle; the effects are right all the same."""
    draw = np.random.default_rng(5)
    parties = {f"R{i}": (int(draw.integers(2)), [f"c{j}" for j in draw.choice(60, 8, replace=False)]) for i in range(150)}
    found = {row.character_id: row.odds_ratio for row in influence.clear_effects(roster_df(spark, rows_of(parties))).collect()}
    expected = exact(parties)
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[who], ratio, rel_tol=0.01) for who, ratio in expected.items())
