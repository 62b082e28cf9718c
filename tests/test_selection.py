"""The strongest party against a search through all parties (scores are made up for the test)."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from raidlake.operators import selection

CLASSES = {"T1": "tank", "T2": "tank", "T3": "tank", "H1": "healer", "H2": "healer", "D1": "dps", "D2": "dps", "D3": "dps", "D4": "dps", "D5": "dps"}


def highest_total(candidates):
    """The best total over all sets of classes, adding one class at a time and keeping the characters used."""
    scores = {}
    for character, cls, _, score in candidates:
        scores.setdefault(cls, []).append((character, score))
    of_role = lambda role, n: itertools.combinations([c for c, r in CLASSES.items() if r == role and c in scores], n)
    best = None
    for chosen in itertools.product(of_role("tank", 2), of_role("healer", 2), of_role("dps", 4)):
        totals = {frozenset(): 0}
        for cls in itertools.chain(*chosen):
            grown = {}
            for used, total in totals.items():
                for character, score in scores[cls]:
                    if character not in used:
                        key = used | {character}
                        grown[key] = max(grown.get(key, -1), total + score)
            totals = grown
        if totals:
            best = max(max(totals.values()), -1 if best is None else best)
    return best


def check_party(party, candidates):
    assert len({who for who, _, _ in party}) == len({cls for _, cls, _ in party}) == 8
    assert [CLASSES[cls] for _, cls, _ in party] == selection.SEATS
    assert {(who, cls, CLASSES[cls], score) for who, cls, score in party} <= set(candidates)


@pytest.mark.parametrize("seed", range(40))
def test_best_party_equals_full_search(seed):
    rng = random.Random(seed)
    people = [f"C{i}" for i in range(rng.choice([7, 8, 9, 10]))]
    candidates = [(who, cls, role, float(rng.randint(0, 12))) for who in people for cls, role in CLASSES.items() if rng.random() < 0.5]
    party, best = selection.best_party(candidates), highest_total(candidates)
    assert (party is None) == (best is None)
    if party:
        check_party(party, candidates)
        assert sum(score for *_, score in party) == best


def test_circles_with_many_characters(spark):
    """The best eight per class are enough, also if the same characters lead in every class."""
    stars = [(f"S{i}", cls, role, 90.0 + i) for i in range(8) for cls, role in CLASSES.items()]
    crowd = [(f"X{i}", cls, role, float(i % 80)) for i in range(300) for cls, role in CLASSES.items()]
    small = [(f"Y{i}", cls, role, 99.0) for i in range(7) for cls, role in CLASSES.items()]
    scores = spark.createDataFrame(stars + crowd + small, "character_id string, class_id string, class_role string, score double")
    circles = scores.select("character_id", F.translate(F.substring("character_id", 1, 1), "X", "S").alias("component")).distinct()
    (row,) = selection.strongest_parties(scores, circles).collect()
    assert row.component == "S" and row.party_score == sum(90.0 + i for i in range(8))
    assert {row[name] for name in selection.MEMBER_COLUMNS} == {f"S{i}" for i in range(8)}


def test_no_rows_give_no_party(spark):
    scores = spark.createDataFrame([], "character_id string, class_id string, class_role string, score double")
    assert selection.strongest_parties(scores, scores.selectExpr("character_id", "character_id AS component")).count() == 0
