"""Roster values that the rest of the data gives away, filled in and corrected.

The daily job drops every roster row that lacks a value, so one empty field costs the party
a spot. Many of those values are known: all rows of one report fetch share its status and
date, the parses name its characters, and a character mostly keeps its class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.schemas import ROSTER_COLUMNS, ROSTER_CSV_COLUMNS, ROSTER_SCHEMA, SPOT_VALUES
from raidlake.session import work_folder
from raidlake.sources import lake, tables

MATES = ["report_id", "insert_date"]  # rows that share both belong to one party
UNRESOLVED = "0"


def tidy_texts(roster: DataFrame) -> DataFrame:
    """The roster without spaces around texts, classes in upper and roles in lower case, spots without leading zeros."""
    texts = {name: F.trim(name) for name in ROSTER_CSV_COLUMNS if name != "encounter_status"}
    texts["class_id"] = F.upper(texts["class_id"])
    texts["class_role"] = F.lower(texts["class_role"])
    texts["party_spot"] = F.ltrim(texts["party_spot"], F.lit("0"))
    return roster.withColumns(texts)


def missing_characters(roster: DataFrame, parses: DataFrame) -> DataFrame:
    """(report_id, insert_date, only_character) where the parses leave one character for a nameless member."""
    nameless = roster.where("character_id IS NULL AND report_id IS NOT NULL").select(*MATES).distinct()
    seen = parses.select(F.trim("unique_id").alias("report_id"), F.trim("character_id").alias("character_id"))
    seen = seen.where(F.col("character_id") != UNRESOLVED).join(nameless.select("report_id"), "report_id", "left_semi").distinct()
    named = roster.where("character_id IS NOT NULL").select(*MATES, "character_id")
    left_over = nameless.join(seen, "report_id").join(named, [*MATES, "character_id"], "left_anti")
    only = left_over.groupBy(*MATES).agg(F.min("character_id").alias("only_character"), F.max("character_id").alias("last"))
    return only.where("only_character = last").drop("last")


def mend(roster: DataFrame, parses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every row of ``roster`` with its gaps filled where one value fits, and its old values in ``before``.

    Rows of the same report and landing day give status and query date (their greatest),
    the only character that the report's parses still offer, and the only free spot. A
    missing class is the one the character has in most rows, a missing role that of the
    class. Values that nothing or several things suggest stay as they are. Mending a
    mended roster changes nothing.
    """
    rows = tidy_texts(roster.select(*ROSTER_COLUMNS, F.struct(*ROSTER_CSV_COLUMNS).alias("before")))
    spots = F.array(*[F.lit(spot) for spot in SPOT_VALUES])
    good_spot = F.col("party_spot").isin(SPOT_VALUES)
    parties = rows.where("report_id IS NOT NULL").groupBy(*MATES).agg(
        F.max("encounter_status").alias("party_status"),
        F.max("query_date").alias("party_date"),
        F.array_except(spots, F.collect_set(F.when(good_spot, F.col("party_spot")))).alias("free"),
    )
    known = parties.join(missing_characters(rows, parses), MATES, "left")
    only_spot = F.when(F.size("free") == 1, F.get("free", F.lit(0)))
    rows = rows.join(known, MATES, "left").withColumns({
        "encounter_status": F.coalesce("encounter_status", "party_status"),
        "query_date": F.coalesce("query_date", "party_date"),
        "character_id": F.coalesce("character_id", "only_character"),
        "party_spot": F.when(good_spot, F.col("party_spot")).otherwise(F.coalesce(only_spot, "party_spot")),
    })
    usual = rows.groupBy("character_id").agg(F.mode("class_id", deterministic=True).alias("usual_class"))
    roles = catalog.select("class_id", F.col("class_role").alias("catalog_role"))
    return (
        rows.join(usual, "character_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "usual_class"))
        .join(roles, "class_id", "left")
        .withColumn("class_role", F.coalesce("class_role", "catalog_role"))
        .select(*ROSTER_COLUMNS, "before")
    )


def changed_values(mended: DataFrame) -> DataFrame:
    """One row per value that ``mend`` changed, with the row's report, character and day after mending."""
    values = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"before.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in ROSTER_CSV_COLUMNS
    ]
    changed = F.filter(F.array(*values), lambda value: ~value["old_value"].eqNullSafe(value["new_value"]))
    return mended.select("report_id", "character_id", "insert_date", F.inline(changed))


def store_mended(mended: DataFrame, root: str) -> DataFrame:
    """Store the roster by landing day and the log of its changes under ``root``; returns the stored roster."""
    spark = mended.sparkSession
    mended.write.mode("overwrite").parquet(f"{root}/mended")  # worked out once for both tables
    mended = spark.read.parquet(f"{root}/mended")
    lake.write_days(lake.gathered(mended.drop("before"), "insert_date"), f"{root}/roster", "insert_date")
    changed_values(mended).write.mode("overwrite").parquet(f"{root}/changes")
    return spark.read.schema(ROSTER_SCHEMA).parquet(f"{root}/roster")


def mend_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The mended roster of all landing days, stored with a log of every changed value."""
    roster, parses = tables.party_roster(spark, folder), tables.parse_log(spark, folder)
    return store_mended(mend(roster, parses, tables.class_catalog(spark, folder)), work_folder(spark, "mended_roster"))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

MEND_ROSTER_SQL = """
WITH r0 AS (
  SELECT row_number() OVER () AS id, trim(report_id, ' ') AS report_id, encounter_status,
         trim(character_id, ' ') AS character_id, upper(trim(class_id, ' ')) AS class_id,
         lower(trim(class_role, ' ')) AS class_role, ltrim(trim(party_spot, ' '), '0') AS party_spot,
         trim(query_date, ' ') AS query_date, insert_date
  FROM party_roster
), r1 AS (
  SELECT * REPLACE (
    coalesce(encounter_status, CASE WHEN report_id IS NOT NULL THEN max(encounter_status) OVER m END) AS encounter_status,
    coalesce(query_date, CASE WHEN report_id IS NOT NULL THEN max(query_date) OVER m END) AS query_date)
  FROM r0 WINDOW m AS (PARTITION BY report_id, insert_date)
), offered AS (
  SELECT r.id, min(trim(p.character_id, ' ')) AS who
  FROM r1 r JOIN parse_log p ON trim(p.unique_id, ' ') = r.report_id
  WHERE r.character_id IS NULL AND trim(p.character_id, ' ') <> '0' AND NOT EXISTS (
    SELECT 1 FROM r1 m WHERE m.report_id = r.report_id AND m.insert_date = r.insert_date
      AND m.character_id = trim(p.character_id, ' '))
  GROUP BY r.id HAVING count(DISTINCT trim(p.character_id, ' ')) = 1
), r2 AS (
  SELECT r1.* REPLACE (coalesce(character_id, who) AS character_id) FROM r1 LEFT JOIN offered USING (id)
), usual AS (
  SELECT character_id, arg_min(class_id, (-n, class_id)) AS usual_class FROM (
    SELECT character_id, class_id, count(*) AS n FROM r2 WHERE class_id IS NOT NULL AND character_id IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1
), r3 AS (
  SELECT r2.* REPLACE (coalesce(class_id, usual_class) AS class_id) FROM r2 LEFT JOIN usual USING (character_id)
), free AS (
  SELECT r.id, min(s.spot) AS spot FROM r3 r, (SELECT CAST(unnest(range(1, 9)) AS VARCHAR) AS spot) s
  WHERE (r.party_spot IS NULL OR r.party_spot NOT IN ('1', '2', '3', '4', '5', '6', '7', '8')) AND r.report_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM r3 m WHERE m.report_id = r.report_id AND m.insert_date = r.insert_date AND m.party_spot = s.spot)
  GROUP BY r.id HAVING count(*) = 1
)
SELECT report_id, encounter_status, character_id, r3.class_id, coalesce(r3.class_role, c.class_role) AS class_role,
       coalesce(free.spot, party_spot) AS party_spot, query_date, insert_date
FROM r3 LEFT JOIN free USING (id) LEFT JOIN class_catalog c ON c.class_id = r3.class_id
"""
