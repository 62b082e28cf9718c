"""Dated class history: as-of lookups and periods of the class each character played.

The as-of join attaches to every parse row the class from the latest roster fetch
of the same report and character available by the row's staging day. Instead of a
range join, the distinct (report, character, day) keys of the parses and the roster
are interleaved in date order and the last roster class is carried forward with a
window. A window group here is one character in one report, so it holds at most a
few rows per staging day, however large the tables grow. The result is then joined
back to the parse rows by equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.operators.lineups import drop_incomplete, pivot_spots
from raidlake.schemas import PARSE_COLUMNS, SPOT_COLUMNS, SPOT_VALUES
from raidlake.sources import tables


def asof_roster_class_df(parses: DataFrame, roster: DataFrame) -> DataFrame:
    keys = ["report_id", "character_id"]
    roster_days = (
        roster.where(F.col("report_id").isNotNull() & F.col("character_id").isNotNull() & F.col("class_id").isNotNull())
        .groupBy(*keys, "insert_date")
        .agg(F.min("class_id").alias("class_id"))
        .withColumn("_is_parse", F.lit(0))
    )
    parse_days = (
        parses.where(F.col("unique_id").isNotNull() & F.col("character_id").isNotNull())
        .select(F.col("unique_id").alias("report_id"), "character_id", "insert_date")
        .distinct()
        .withColumn("class_id", F.lit(None).cast("string"))
        .withColumn("_is_parse", F.lit(1))
    )
    timeline = roster_days.unionByName(parse_days)
    upto = (
        Window.partitionBy(*keys)
        .orderBy("insert_date", "_is_parse")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = timeline.withColumn("_asof", F.last("class_id", ignorenulls=True).over(upto)).where(
        F.col("_is_parse") == 1
    ).select(F.col("report_id").alias("unique_id"), "character_id", "insert_date", F.col("_asof").alias("class_id"))
    return parses.join(resolved, ["unique_id", "character_id", "insert_date"], "left").select(
        *PARSE_COLUMNS, "class_id"
    )


def character_class_history_df(roster: DataFrame) -> DataFrame:
    """One row per unbroken run of the same class in a character's query dates."""
    daily = (
        roster.where(F.col("character_id").isNotNull() & F.col("class_id").isNotNull() & F.col("query_date").isNotNull())
        .groupBy("character_id", "query_date")
        .agg(F.min("class_id").alias("class_id"))
    )
    ordered = Window.partitionBy("character_id").orderBy("query_date")
    starts = daily.withColumn("_prev", F.lag("class_id").over(ordered)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("class_id"))
    )
    return starts.select(
        "character_id",
        "class_id",
        F.col("query_date").alias("valid_from"),
        F.lead("query_date").over(ordered).alias("valid_to"),
    )


def report_lineup_changes_df(roster: DataFrame) -> DataFrame:
    """Every fetch of a report's line-up beside the fetch before it, and the spots that differ.

    A report has few fetches, so each window holds a handful of pivoted rows.
    """
    fetches = pivot_spots(drop_incomplete(roster), ["report_id", "query_date"])
    before = Window.partitionBy("report_id").orderBy("query_date")
    previous = F.lag(F.struct("query_date", *SPOT_COLUMNS)).over(before)
    differs = [
        F.when(~F.col(spot).eqNullSafe(F.col(f"previous.{spot}")), F.lit(number)) for spot, number in zip(SPOT_COLUMNS, SPOT_VALUES)
    ]
    return fetches.withColumn("previous", previous).select(
        "report_id",
        "query_date",
        *SPOT_COLUMNS,
        *[F.col(f"previous.{name}").alias(f"previous_{name}") for name in ["query_date", *SPOT_COLUMNS]],
        F.when(F.col("previous").isNotNull(), F.array_join(F.array_compact(F.array(*differs)), ",")).alias("changed_spots"),
    )


def report_lineup_changes(spark: SparkSession, folder: str) -> DataFrame:
    return report_lineup_changes_df(tables.party_roster(spark, folder))


def asof_roster_class(spark: SparkSession, folder: str) -> DataFrame:
    return asof_roster_class_df(tables.parse_log(spark, folder), tables.party_roster(spark, folder))


def character_class_history(spark: SparkSession, folder: str) -> DataFrame:
    return character_class_history_df(tables.party_roster(spark, folder))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

ASOF_ROSTER_CLASS_SQL = """
WITH r AS (SELECT report_id, character_id, insert_date, min(class_id) AS class_id FROM party_roster
           WHERE report_id IS NOT NULL AND character_id IS NOT NULL AND class_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.*, (SELECT r.class_id FROM r WHERE r.report_id = p.unique_id AND r.character_id = p.character_id
             AND r.insert_date <= p.insert_date ORDER BY r.insert_date DESC LIMIT 1) AS class_id
FROM parse_log p
"""

CHARACTER_CLASS_HISTORY_SQL = """
WITH d AS (SELECT character_id, query_date, min(class_id) AS class_id FROM party_roster
           WHERE character_id IS NOT NULL AND class_id IS NOT NULL AND query_date IS NOT NULL GROUP BY 1, 2),
s AS (SELECT * FROM (SELECT *, lag(class_id) OVER (PARTITION BY character_id ORDER BY query_date) AS prev FROM d)
      WHERE prev IS NULL OR prev <> class_id)
SELECT character_id, class_id, query_date AS valid_from,
       lead(query_date) OVER (PARTITION BY character_id ORDER BY query_date) AS valid_to FROM s
"""

_SPOTS = [f"spot_{k}" for k in range(1, 9)]

REPORT_LINEUP_CHANGES_SQL = """
WITH f AS (
  SELECT report_id, query_date, """ + ", ".join(
    f"min(CASE WHEN party_spot = '{spot[-1]}' THEN class_id END) AS {spot}" for spot in _SPOTS
) + """
  FROM party_roster WHERE report_id IS NOT NULL AND encounter_status IS NOT NULL AND character_id IS NOT NULL
    AND class_id IS NOT NULL AND class_role IS NOT NULL AND party_spot IS NOT NULL AND query_date IS NOT NULL
  GROUP BY 1, 2
), n AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY query_date) AS i FROM f)
SELECT n.* EXCLUDE (i), b.query_date AS previous_query_date, """ + ", ".join(f"b.{spot} AS previous_{spot}" for spot in _SPOTS) + """,
  CASE WHEN b.i IS NOT NULL THEN array_to_string(list_filter([""" + ", ".join(
    f"CASE WHEN n.{spot} IS DISTINCT FROM b.{spot} THEN '{spot[-1]}' END" for spot in _SPOTS
) + """], lambda x: x IS NOT NULL), ',') END AS changed_spots
FROM n LEFT JOIN n b ON b.report_id = n.report_id AND b.i = n.i - 1
"""
