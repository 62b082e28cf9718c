"""The strongest party each playing circle can field.

A party needs two tanks, two healers and four damage dealers of eight different classes,
played by eight different characters. Which characters to choose, and in which class, is an
assignment problem per circle. Spark first cuts every circle down to the eight best
characters of each class: the other seats take at most seven of them, so one is always free
and no one further down can be needed. What is left, at most eight rows per catalog class,
is solved exactly within a task, whatever the size of the circle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.operators.activity import played_classes
from raidlake.operators.circles import guild_components_df
from raidlake.schemas import ROLE_SPOTS, SPOT_COLUMNS
from raidlake.sources import tables

SEATS = [role for role, spots in ROLE_SPOTS.items() for _ in spots]  # the role of spots 1 to 8
MEMBER_COLUMNS = [f"character_{k}" for k in range(1, len(SEATS) + 1)]
RESULT_SCHEMA = "component string, party_score double, " + ", ".join(f"{name} string" for name in MEMBER_COLUMNS + SPOT_COLUMNS)


def class_scores(parses: DataFrame, roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """(character_id, class_id, class_role, score): each character's mean parse per catalog class."""
    keys = ["report_id", "character_id", "insert_date"]
    # Sums per report come first, so the join sees one row per character, report and day.
    sums = parses.where("parse IS NOT NULL").withColumnRenamed("unique_id", "report_id").groupBy(*keys)
    sums = sums.agg(F.sum("parse").alias("total"), F.count("*").alias("rows"))
    played = sums.join(played_classes(roster), keys).join(catalog.select("class_id", "class_role"), "class_id")
    return played.groupBy("character_id", "class_id", "class_role").agg((F.sum("total") / F.sum("rows")).alias("score"))


def best_party(candidates: Iterable[tuple[str, str, str, float]]) -> list[tuple[str, str, float]] | None:
    """(character, class, score) for each seat of the party with the highest total score, or None.

    ``candidates`` are (character, class, role, score). One seat after another is filled along
    the path that adds most to the total; a path may move characters and classes that are
    already placed, which keeps the total the highest for that number of seats.
    """
    gains: dict[tuple, dict[tuple, float]] = {("start",): {("seat", k): 0.0 for k in range(len(SEATS))}}
    for character, cls, role, score in candidates:
        for k in (k for k, wanted in enumerate(SEATS) if wanted == role):
            gains.setdefault(("seat", k), {})[("class", cls)] = 0.0
        gains[("class", cls)] = {("player", cls): 0.0}  # one step, so a class has one player
        gains.setdefault(("player", cls), {})[("character", character)] = score
        gains.setdefault(("character", character), {})[("end",)] = 0.0
    scores = {(cls, character): score for character, cls, _, score in candidates}
    for _ in SEATS:
        path = _best_path(gains)
        if path is None:
            return None
        for a, b in zip(path, path[1:]):
            gains.setdefault(b, {})[a] = -gains[a].pop(b)
    # A used step now points backwards: from a character to the class it plays, from a class to its seat.
    member, seated = {}, {}
    for (kind, *name), steps in gains.items():
        for before, *label in steps:
            if (kind, before) == ("character", "player"):
                member[label[0]] = name[0]
            elif (kind, before) == ("class", "seat"):
                seated[label[0]] = name[0]
    return [(member[seated[k]], seated[k], scores[seated[k], member[seated[k]]]) for k in range(len(SEATS))]


def _best_path(gains: dict[tuple, dict[tuple, float]]) -> list[tuple] | None:
    """The path from start to end with the greatest sum of gains, or None."""
    best, before, changed = {("start",): 0.0}, {}, [("start",)]
    while changed:
        reached = {}
        for node in changed:
            for step, gain in gains.get(node, {}).items():
                if best[node] + gain > best.get(step, float("-inf")) + 1e-9:  # more than rounding
                    best[step], before[step], reached[step] = best[node] + gain, node, True
        changed = list(reached)
    if ("end",) not in best:
        return None
    path = [("end",)]
    while path[-1] != ("start",):
        path.append(before[path[-1]])
    return path[::-1]


def _parties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for component, candidates in zip(batch["component"], batch["candidates"]):
            party = best_party([(c["character_id"], c["class_id"], c["class_role"], c["score"]) for c in candidates])
            if party:
                characters, classes, scores = zip(*party)
                found.append((component, sum(scores), *characters, *classes))
        yield pd.DataFrame(found, columns=["component", "party_score", *MEMBER_COLUMNS, *SPOT_COLUMNS])


def strongest_parties(scores: DataFrame, circles: DataFrame) -> DataFrame:
    """One row per circle that can field a party: its highest total score, members and their classes.

    ``scores`` are those of ``class_scores``, ``circles`` has character_id and component.
    """
    place = F.row_number().over(Window.partitionBy("component", "class_id").orderBy(F.desc("score"), "character_id"))
    best = scores.join(circles, "character_id").withColumn("place", place).where(F.col("place") <= len(SEATS))
    candidates = F.array_sort(F.collect_list(F.struct("class_id", "character_id", "class_role", "score")))
    able = best.groupBy("component").agg(candidates.alias("candidates"))
    # Most circles are too small; they never reach Python.
    for name in ("class_id", "character_id"):
        able = able.where(F.size(F.array_distinct(F.col(f"candidates.{name}"))) >= len(SEATS))
    return able.mapInPandas(_parties, RESULT_SCHEMA)


def strongest_party(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest party without a repeated class of every playing circle."""
    roster = tables.party_roster(spark, folder)
    scores = class_scores(tables.parse_log(spark, folder), roster, tables.class_catalog(spark, folder))
    return strongest_parties(scores, guild_components_df(roster))
