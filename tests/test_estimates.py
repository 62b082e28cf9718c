"""Sketch-based estimates stay within their promised bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from raidlake.operators import estimates
from raidlake.sources import tables


@pytest.fixture(params=["sf0.001", "odd"])
def parses(request, spark, data_root):
    return tables.parse_log(spark, os.path.join(data_root, request.param))


def test_distinct_characters_within_five_percent(parses):
    est = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_characters_df(parses).collect()}
    exact = parses.where(F.col("character_id").isNotNull()).groupBy("insert_date", "zone").agg(
        F.count_distinct("character_id")
    ).collect()
    assert len(est) == len(exact)
    for d, z, n in exact:
        assert abs(est[(d, z)] - n) <= 0.05 * n


def test_quantiles_are_values_with_close_ranks(parses):
    rows = parses.where(F.col("boss_encounter").isNotNull() & F.col("dps").isNotNull())
    values = {}
    for boss, dps in rows.select("boss_encounter", F.col("dps").cast("double")).collect():
        values.setdefault(boss, []).append(dps)
    for r in estimates.approx_boss_quantiles_df(parses).collect():
        sample = sorted(values[r["boss_encounter"]])
        n = len(sample)
        for p, est in [(0.5, r["median_est"]), (0.95, r["p95_est"])]:
            assert est in sample
            lo = sum(1 for v in sample if v < est)
            hi = sum(1 for v in sample if v <= est)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_actors(parses):
    rows = parses.where(F.col("character_id").isNotNull())
    n = rows.count()
    exact = {c: k for c, k in rows.groupBy("character_id").count().collect()}
    top = {r["character_id"]: r["rows_est"] for r in estimates.approx_top_actors_df(rows).collect()}
    assert len(top) <= 20
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for c, k in exact.items():
        if k > n / 20:
            assert c in top
    for c, est in top.items():
        assert abs(est - exact[c]) <= n / 1000
        assert exact[c] >= twentieth / 2
