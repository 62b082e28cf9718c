"""Playing circles: connected components of characters who shared a report.

The graph is kept bipartite (characters and reports) instead of expanding every
report into all pairs of its characters, so the edge count equals the number of
(report, character) memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.components import connected_components
from raidlake.sources import tables


def memberships(roster: DataFrame) -> DataFrame:
    return (
        roster.where(F.col("report_id").isNotNull() & F.col("character_id").isNotNull())
        .select("report_id", "character_id")
        .distinct()
    )


def character_components(edges: DataFrame) -> DataFrame:
    """Label every character of (report_id, character_id) rows with the smallest of its component."""
    # Characters sort before reports, so the smallest node of a component is a character.
    character, report = (F.concat(F.lit(sign), F.col(name)) for sign, name in (("c", "character_id"), ("r", "report_id")))
    found = connected_components(edges.select(character.alias("a"), report.alias("b")))
    text = lambda name: F.substring(name, F.lit(2), F.length(name))
    return found.where(F.col("node").startswith("c")).select(
        text("node").alias("character_id"), text("component").alias("component")
    )


def guild_components_df(roster: DataFrame) -> DataFrame:
    return character_components(memberships(roster))


def guild_components(spark: SparkSession, folder: str) -> DataFrame:
    return guild_components_df(tables.party_roster(spark, folder))


# Transitive closure over shared reports, then the smallest reachable character.
GUILD_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT report_id, character_id FROM party_roster
                     WHERE report_id IS NOT NULL AND character_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.character_id AS c1, b.character_id AS c2 FROM e a JOIN e b USING (report_id)),
reach(c, r) AS (SELECT c1, c2 FROM pairs
                UNION SELECT reach.c, pairs.c2 FROM reach JOIN pairs ON reach.r = pairs.c1)
SELECT c AS character_id, min(r) AS component FROM reach GROUP BY c
"""
