"""The warehouse over everything stored so far: any day can be queried by table name.

``load_warehouse`` writes all days of the given tables to the lake, drops and recreates the
declared tables over it and registers every stored day. The names are those of
``catalog.create_tables``; given to ``daily.daily_run``, they show later days as well.

A metric day that breaks a declared length is refused whole, as a failed insert would be,
and costs no other day. Every day is written to its own folder, so a load that is
repeated, or started again after a stop, gives the same tables.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.conform import conform
from raidlake.operators.lineups import lineups_by_day
from raidlake.plans import catalog
from raidlake.schemas import METRIC_TABLE_SCHEMA, METRIC_TEXT_LIMITS
from raidlake.session import work_folder
from raidlake.sources import lake, tables

DATABASE = "raid_warehouse"


def metric_days(metric: DataFrame, limits: dict[str, int] = METRIC_TEXT_LIMITS) -> DataFrame:
    """(day, refused): whether a day of ``metric`` holds a text longer than declared."""
    too_long = functools.reduce(operator.or_, [F.char_length(name) > limit for name, limit in limits.items()])
    return metric.groupBy("day").agg(F.coalesce(F.bool_or(too_long), F.lit(False)).alias("refused"))


def rows_by_day(spark: SparkSession, table: str, days: DataFrame, column: str = "insert_date") -> DataFrame:
    """Rows that a query by name finds in ``table`` for each of ``days`` (day, refused)."""
    found = spark.table(table).groupBy(F.col(column).cast("date").alias("day")).agg(F.count("*").alias("rows"))
    return days.join(found, "day", "left").select(
        F.lit(table.rsplit(".", 1)[-1]).alias("table_name"),
        "day",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "refused",
    )


def load_warehouse(
    spark: SparkSession, parses: DataFrame, roster: DataFrame, metric: DataFrame, database: str, lake_root: str
) -> DataFrame:
    """Store every day of the three tables and declare the warehouse over the lake.

    ``parses`` become ``parse_staging`` unchanged, ``roster`` is classified day by day into
    ``party_flags``, and the rows of ``metric`` become ``party_metric``, repeats kept. A
    refused day keeps what an earlier load stored. Returns a row per table and day of its
    source: table_name, day, ``rows`` found by name, refused.
    """
    judged = metric_days(metric)
    accepted = metric.join(judged.where(~F.col("refused")), "day", "left_semi")
    lake.stage_parse_days(parses, f"{lake_root}/stage/parses")
    lake.write_days(lake.gathered(lineups_by_day(roster), "insert_date"), f"{lake_root}/stage/parties", "insert_date")
    lake.write_days(lake.gathered(conform(accepted, METRIC_TABLE_SCHEMA, METRIC_TEXT_LIMITS), "day"), f"{lake_root}/metric", "day")
    names = catalog.create_tables(spark, database, lake_root, recreate=True)
    for stored in ("staged_files", "parties", "party_metric"):
        catalog.refresh_partitions(spark, names[stored])
    days_of = lambda rows: rows.select(F.col("insert_date").alias("day"), F.lit(False).alias("refused")).distinct()
    return (
        rows_by_day(spark, names["parse_staging"], days_of(parses))
        .union(rows_by_day(spark, names["party_flags"], days_of(roster)))
        .union(rows_by_day(spark, names["party_metric"], judged, "day"))
    )


def warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse over all stored days, in a new lake, and what each day holds by table name."""
    return load_warehouse(
        spark,
        tables.parse_log(spark, folder),
        tables.party_roster(spark, folder),
        tables.metric_history(spark, folder),
        DATABASE,
        work_folder(spark, "warehouse"),
    )


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

WAREHOUSE_TABLES_SQL = """
WITH parties AS (
  SELECT DISTINCT insert_date, report_id FROM party_roster
  WHERE report_id IS NOT NULL AND encounter_status = 1 AND character_id IS NOT NULL AND class_id IS NOT NULL
    AND class_role IS NOT NULL AND party_spot IS NOT NULL AND query_date IS NOT NULL
), metric AS (
  SELECT day, count(*) AS n, max(greatest(coalesce(length(report_id), 0) - 30,
    """ + ", ".join(f"coalesce(length(spot_{k}), 0)" for k in range(1, 9)) + """)) > 20 AS refused
  FROM metric_history GROUP BY day
)
SELECT 'parse_staging' AS table_name, insert_date AS day, count(*) AS rows, false AS refused FROM parse_log GROUP BY 2
UNION ALL
SELECT 'party_flags', r.insert_date, count(DISTINCT p.report_id), false
FROM party_roster r LEFT JOIN parties p ON p.insert_date = r.insert_date AND p.report_id = r.report_id
GROUP BY 2
UNION ALL
SELECT 'party_metric', day, CASE WHEN refused THEN 0 ELSE n END, refused FROM metric
"""
