"""Range-sliced ranks, quantiles and sessions equal brute-force answers.

Many slices over little data force single groups across slice boundaries, which is
the case the helpers exist for (one hot group spread over many tasks).
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from raidlake.functions.ordered import exact_quantiles, sessions, value_ranks
from raidlake.session import stored


def _values(seed, groups=3, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # One group holds most rows, like a hot boss; repeated values are common.
        g = "hot" if rng.random() < 0.7 else f"g{rng.randrange(groups)}"
        rows.append((g, float(rng.randrange(0, 60))))
    rows.append(("single", 5.0))
    return rows


@pytest.mark.parametrize("slices", [1, 3, 17])
@pytest.mark.parametrize("seed", [1, 2])
def test_value_ranks_match_brute_force(spark, slices, seed):
    rows = _values(seed)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): (r["cnt"], r["below"], r["n"]) for r in value_ranks(df, ["g"], "v", slices).collect()}
    for g, v in set(rows):
        same = [x for h, x in rows if h == g]
        assert got[(g, v)] == (same.count(v), sum(1 for x in same if x < v), len(same))


@pytest.mark.parametrize("slices", [1, 4, 23])
def test_exact_quantiles_match_numpy(spark, slices):
    rows = _values(7)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, slices).collect()}
    for g in {g for g, _ in rows}:
        same = np.array([x for h, x in rows if h == g])
        assert got[g]["n"] == len(same)
        assert got[g]["p50"] == pytest.approx(np.quantile(same, 0.5, method="linear"))
        assert got[g]["p95"] == pytest.approx(np.quantile(same, 0.95, method="linear"))


@pytest.mark.parametrize("slices", [1, 5, 31])
def test_sessions_match_brute_force(spark, slices):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for key in ["hot"] * 300 + ["a"] * 30 + ["b"]:
        rows.append((key, base + dt.timedelta(minutes=rng.choice([0, 30, 60, 61, 90, 200]) * rng.randrange(0, 40))))
    # Exactly 60 minutes apart stays in one session; 61 starts a new one.
    rows += [("edge", base), ("edge", base + dt.timedelta(minutes=60)), ("edge", base + dt.timedelta(minutes=121))]
    rows.append((None, base))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessions(df, "k", "ts", 3600, slices).collect())
    expected = []
    for key in sorted({k for k, _ in rows if k is not None}):
        times = sorted({t for k, t in rows if k == key})
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev > dt.timedelta(minutes=60):
                expected.append((key, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        expected.append((key, start, prev, count))
    assert got == sorted(expected)
    assert [r for r in got if r[0] == "edge"] == [
        ("edge", base, base + dt.timedelta(minutes=60), 2),
        ("edge", base + dt.timedelta(minutes=121), base + dt.timedelta(minutes=121), 1),
    ]


def test_stored_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return (row.id,)

    rows = spark.range(10).rdd.map(count).toDF("id bigint")
    assert sorted(row.id for row in stored(rows, "test").collect()) == list(range(10))
    assert seen.value == 10
