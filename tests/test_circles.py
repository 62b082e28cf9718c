"""Connected components of characters sharing a report, against a union-find answer."""

from __future__ import annotations

import random

from raidlake.functions import components
from raidlake.operators.circles import character_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_report = {}
    for report, character in edges:
        by_report.setdefault(report, []).append(character)
        find(character)
    for members in by_report.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    return {c: min(group) for group in comps.values() for c in group}


def test_long_chain_and_random_graph(spark):
    # A chain c000-c001-...-c059 through two-member reports, plus random small reports.
    edges = [(f"r{i}", f"c{i:03d}") for i in range(60)] + [(f"r{i}", f"c{i + 1:03d}") for i in range(59)]
    rng = random.Random(5)
    for i in range(80):
        for _ in range(rng.randrange(1, 4)):
            edges.append((f"x{i}", f"d{rng.randrange(120):03d}"))
    df = spark.createDataFrame(sorted(set(edges)), "report_id string, character_id string")
    got = {r["character_id"]: r["component"] for r in character_components(df).collect()}
    assert got == union_find(sorted(set(edges)))


def test_rounds_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    """A chain ordered 0, n, n - 1, ..., 1 keeps the smallest label far from most nodes."""
    rounds = []
    state = components._state
    monkeypatch.setattr(components, "_state", lambda edges: rounds.append(1) or state(edges))
    order = [0, *range(300, 0, -1)]
    chain = spark.createDataFrame([*zip(order, order[1:]), (900, 900), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(chain).collect()}
    assert found == {node: 0 for node in order} | {900: 900}
    assert len(rounds) <= 15
