"""Line-ups: from roster rows to one row of eight spot classes per report.

The roster has one row per party member per report fetch. A day's line-ups keep
complete rows of cleared encounters, take the latest fetch of each report, pivot the
class of each spot into eight columns and flag parties that repeat a class.

Scale notes: the pivot values are fixed, so there is no discovery pass over the
input; the pivot is a conditional ``min`` per spot and aggregates partially before
its shuffle, as does the latest-fetch pick, so a report with very many rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.columns import distinct_status, pair_status
from raidlake.schemas import PARTY_COLUMNS, ROSTER_CSV_COLUMNS, SPOT_COLUMNS, SPOT_VALUES
from raidlake.session import work_folder
from raidlake.sources import tables

DEFAULT_RUN_DATE = "2026-03-15"


def drop_incomplete(roster: DataFrame, columns=ROSTER_CSV_COLUMNS) -> DataFrame:
    """Remove rows with a NULL in any of the roster's CSV columns."""
    return roster.na.drop(how="any", subset=list(columns))


def filter_cleared(roster: DataFrame) -> DataFrame:
    """Keep members of encounters that were cleared (status exactly 1)."""
    return roster.where(F.col("encounter_status") == 1)


def pivot_spots(roster: DataFrame, keys: list[str], spot_values=SPOT_VALUES, facts=()) -> DataFrame:
    """One row per ``keys`` with ``spot_k`` = the smallest class claiming spot k.

    Spot values outside ``spot_values`` (such as '9', ' 4' or '04') get no column and
    a spot nobody claims is NULL. ``facts`` are further aggregates of the same groups.
    """
    spots = [F.min(F.when(F.col("party_spot") == v, F.col("class_id"))).alias(f"spot_{v}") for v in spot_values]
    return roster.groupBy(*keys).agg(*spots, *facts)


def latest_fetch(cells: DataFrame, keys=("report_id",), spots=SPOT_COLUMNS) -> DataFrame:
    """Keep each report's line-up from its greatest query_date (ISO text order)."""
    picked = cells.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in spots]), F.col("query_date")).alias("lineup")
    )
    return picked.select(*keys, *[F.col(f"lineup.{c}").alias(c) for c in spots])


def lineups_by_day(roster: DataFrame) -> DataFrame:
    """Line-ups of every landing day present in ``roster``, keyed by insert_date.

    Each day is classified on its own rows only, so a range of days computed at once
    equals the days computed one by one.
    """
    kept = filter_cleared(drop_incomplete(roster))
    cells = pivot_spots(kept, ["insert_date", "report_id", "query_date"])
    parties = latest_fetch(cells, keys=("insert_date", "report_id"))
    return parties.select(
        "insert_date", "report_id", pair_status().alias("party_status"), *SPOT_COLUMNS
    )


def classify_parties_df(roster: DataFrame, ds) -> DataFrame:
    """One line-up per cleared report of day ``ds`` with the pair-uniqueness flag."""
    return lineups_by_day(tables.on_day(roster, ds)).select(*PARTY_COLUMNS)


def classify_by_role_df(roster: DataFrame, ds) -> DataFrame:
    """Role-grain classification: one sparse row per report, role and fetch date."""
    kept = filter_cleared(drop_incomplete(tables.on_day(roster, ds)))
    cells = pivot_spots(kept, ["report_id", "class_role", "query_date"])
    return cells.select("report_id", pair_status().alias("party_status"), *SPOT_COLUMNS)


def flag_distinct_df(parties: DataFrame) -> DataFrame:
    """The strict uniqueness flag: no class twice among the filled spots."""
    return parties.select("report_id", distinct_status().alias("party_distinct"))


def unpivot_spots_df(parties: DataFrame) -> DataFrame:
    """Long form of the line-ups: one row per report and filled spot."""
    long = parties.unpivot(
        "report_id", SPOT_COLUMNS, variableColumnName="spot", valueColumnName="class_id"
    )
    return long.where(F.col("class_id").isNotNull()).select(
        "report_id",
        F.regexp_extract("spot", r"(\d+)$", 1).cast("int").alias("party_spot"),
        "class_id",
    )


def write_parties(parties: DataFrame, root: str, ds) -> str:
    """Write a day's line-ups as Parquet under ``root/insert_date=<ds>``, replacing it."""
    path = f"{root.rstrip('/')}/insert_date={tables.as_date(ds).isoformat()}"
    parties.write.mode("overwrite").parquet(path)
    return path


def read_party_flags(spark: SparkSession, root: str, ds) -> DataFrame:
    """Read a day's written line-ups back as the flag table.

    The flag is stored as an integer and becomes a boolean on read; the run date is
    the partition's date as ``yyyy-MM-dd`` text.
    """
    day = tables.as_date(ds)
    stored = spark.read.parquet(f"{root.rstrip('/')}/insert_date={day.isoformat()}")
    return stored.select(
        "report_id",
        F.col("party_status").cast("boolean").alias("party_status"),
        F.lit(day.isoformat()).alias("insert_date"),
    )


# ---------------------------------------------------------------- jobs over a folder


def classify_parties(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the day's line-ups as Parquet and return them as stored."""
    root = work_folder(spark, "parties")
    path = write_parties(classify_parties_df(tables.party_roster(spark, folder), ds), root, ds)
    return spark.read.parquet(path).select(*PARTY_COLUMNS)


def classify_by_role(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    """Write the role-grain classification as Parquet and return it as stored."""
    path = work_folder(spark, "parties_by_role")
    classify_by_role_df(tables.party_roster(spark, folder), ds).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*PARTY_COLUMNS)


def party_flags(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    root = work_folder(spark, "parties")
    write_parties(classify_parties_df(tables.party_roster(spark, folder), ds), root, ds)
    return read_party_flags(spark, root, ds)


def flag_distinct(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    return flag_distinct_df(classify_parties_df(tables.party_roster(spark, folder), ds))


def unpivot_spots(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    return unpivot_spots_df(classify_parties_df(tables.party_roster(spark, folder), ds))


def day_spot_cells(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    """Day ``ds``'s complete, cleared roster pivoted per report fetch (before the latest pick)."""
    kept = filter_cleared(drop_incomplete(tables.on_day(tables.party_roster(spark, folder), ds)))
    return pivot_spots(kept, ["report_id", "query_date"])


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

# Line-ups of one day, written as plain SQL over the roster; {ds} is the run date.
PARTIES_SQL = """
WITH kept AS (
  SELECT * FROM party_roster
  WHERE insert_date = DATE '{ds}'
    AND report_id IS NOT NULL AND encounter_status IS NOT NULL AND character_id IS NOT NULL
    AND class_id IS NOT NULL AND class_role IS NOT NULL AND party_spot IS NOT NULL
    AND query_date IS NOT NULL AND encounter_status = 1
), latest AS (
  SELECT k.* FROM kept k
  JOIN (SELECT report_id, max(query_date) AS qd FROM kept GROUP BY report_id) m
    ON k.report_id = m.report_id AND k.query_date = m.qd
), wide AS (
  SELECT report_id,
    min(CASE WHEN party_spot = '1' THEN class_id END) AS spot_1,
    min(CASE WHEN party_spot = '2' THEN class_id END) AS spot_2,
    min(CASE WHEN party_spot = '3' THEN class_id END) AS spot_3,
    min(CASE WHEN party_spot = '4' THEN class_id END) AS spot_4,
    min(CASE WHEN party_spot = '5' THEN class_id END) AS spot_5,
    min(CASE WHEN party_spot = '6' THEN class_id END) AS spot_6,
    min(CASE WHEN party_spot = '7' THEN class_id END) AS spot_7,
    min(CASE WHEN party_spot = '8' THEN class_id END) AS spot_8
  FROM latest GROUP BY report_id
)
SELECT report_id,
  CASE WHEN spot_1 = spot_2 OR spot_3 = spot_4 OR spot_5 = spot_6 OR spot_7 = spot_8
       THEN 0 ELSE 1 END AS party_status,
  spot_1, spot_2, spot_3, spot_4, spot_5, spot_6, spot_7, spot_8
FROM wide
"""

CLASSIFY_PARTIES_SQL = PARTIES_SQL

PARTY_FLAGS_SQL = (
    "SELECT report_id, party_status = 1 AS party_status, '{ds}' AS insert_date FROM ("
    + PARTIES_SQL
    + ")"
)

CLASSIFY_BY_ROLE_SQL = """
WITH kept AS (
  SELECT * FROM party_roster
  WHERE insert_date = DATE '{ds}'
    AND report_id IS NOT NULL AND encounter_status IS NOT NULL AND character_id IS NOT NULL
    AND class_id IS NOT NULL AND class_role IS NOT NULL AND party_spot IS NOT NULL
    AND query_date IS NOT NULL AND encounter_status = 1
), wide AS (
  SELECT report_id, class_role, query_date,
    min(CASE WHEN party_spot = '1' THEN class_id END) AS spot_1,
    min(CASE WHEN party_spot = '2' THEN class_id END) AS spot_2,
    min(CASE WHEN party_spot = '3' THEN class_id END) AS spot_3,
    min(CASE WHEN party_spot = '4' THEN class_id END) AS spot_4,
    min(CASE WHEN party_spot = '5' THEN class_id END) AS spot_5,
    min(CASE WHEN party_spot = '6' THEN class_id END) AS spot_6,
    min(CASE WHEN party_spot = '7' THEN class_id END) AS spot_7,
    min(CASE WHEN party_spot = '8' THEN class_id END) AS spot_8
  FROM kept GROUP BY report_id, class_role, query_date
)
SELECT report_id,
  CASE WHEN spot_1 = spot_2 OR spot_3 = spot_4 OR spot_5 = spot_6 OR spot_7 = spot_8
       THEN 0 ELSE 1 END AS party_status,
  spot_1, spot_2, spot_3, spot_4, spot_5, spot_6, spot_7, spot_8
FROM wide
"""

FLAG_DISTINCT_SQL = (
    "SELECT report_id, CASE WHEN len(list_distinct(s)) = len(s) THEN 1 ELSE 0 END AS party_distinct "
    "FROM (SELECT report_id, list_filter([spot_1, spot_2, spot_3, spot_4, spot_5, spot_6, spot_7, spot_8], "
    "lambda x: x IS NOT NULL) AS s FROM (" + PARTIES_SQL + "))"
)

UNPIVOT_SPOTS_SQL = (
    "SELECT report_id, party_spot, class_id FROM ("
    + " UNION ALL ".join(
        f"SELECT report_id, {k} AS party_spot, spot_{k} AS class_id FROM p" for k in range(1, 9)
    )
    + ") WHERE class_id IS NOT NULL"
)
UNPIVOT_SPOTS_SQL = "WITH p AS (" + PARTIES_SQL + ") " + UNPIVOT_SPOTS_SQL

DAY_SPOT_CELLS_SQL = """
SELECT report_id, query_date,
""" + ",\n".join(f"  min(CASE WHEN party_spot = '{k}' THEN class_id END) AS spot_{k}" for k in range(1, 9)) + """
FROM party_roster
WHERE insert_date = DATE '{ds}'
  AND report_id IS NOT NULL AND encounter_status IS NOT NULL AND character_id IS NOT NULL
  AND class_id IS NOT NULL AND class_role IS NOT NULL AND party_spot IS NOT NULL
  AND query_date IS NOT NULL AND encounter_status = 1
GROUP BY report_id, query_date
"""
