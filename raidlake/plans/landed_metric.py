"""The party metric of landed days, straight from the raw export files.

One job takes any set of landed files to the metric table. Every data line of a parse
export is typed and stored under its landing day; a bad line carries its reason there and
counts for nothing else, so it costs neither its file nor its day. Roster lines land in
the raw area. The metric of every day that the files belong to is then computed from what
is stored, so a roster that arrives after its parses completes their line-ups.

Each step replaces whole days. A run that is repeated, or started again after a stop,
leaves the same rows, and days without new files keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.conform import conform
from raidlake.operators.metrics import metric_by_day
from raidlake.plans.daily import empty_days, read_metric_table
from raidlake.schemas import METRIC_TABLE_SCHEMA, PARSE_DATA_SCHEMA, ROSTER_SCHEMA
from raidlake.session import work_folder
from raidlake.sources import lake, landing, tables
from raidlake.sources.landing import GOOD_PARSE_LINES_SQL, SCAN_ROSTER_CSV_SQL

LINE_COLUMNS = "file_name string, line_no bigint, line string"
PARSE_LINE_SCHEMA = (
    LINE_COLUMNS
    + "".join(f", {field.name} {field.dataType.simpleString()}" for field in PARSE_DATA_SCHEMA.fields)
    + ", reason string, insert_date date"
)


def parse_lines(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored data line of the parse exports; ``reason`` is NULL for good ones."""
    return spark.read.schema(PARSE_LINE_SCHEMA).parquet(f"{lake_root}/raw/parse_lines")


def quarantine(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lines that were set aside: file_name, line_no, line, reason, insert_date."""
    bad = parse_lines(spark, lake_root).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "line", "reason", "insert_date")


def load_landed_files(spark: SparkSession, lines: DataFrame, lake_root: str, metric_root: str) -> DataFrame:
    """Store the files' lines and the metric of their days; returns the metric table afterwards.

    ``lines`` (file_name, line_no, line) holds all files of the days it touches. Files
    outside the two exports, and folders that name no date, are ignored.
    """
    day = landing.landing_day().alias("day")
    kind = F.when(F.startswith("file_name", F.lit(landing.PARSE_PREFIX)), "parses").when(
        F.startswith("file_name", F.lit(landing.ROSTER_PREFIX)), "roster"
    )
    lines = lines.where(kind.isNotNull() & day.isNotNull())
    # One row per landing day and kind of file.
    found = lines.select(day, kind.alias("kind")).distinct().collect()

    typed = landing.parse_export_rows(lines).withColumn("insert_date", landing.landing_day())
    lake.write_days(lake.gathered(typed, "insert_date"), f"{lake_root}/raw/parse_lines", "insert_date")
    landing.land_roster_reviews(lines, f"{lake_root}/raw/roster")

    days = sorted({row["day"] for row in found})
    of_days = F.col("insert_date").isin(days) if days else F.lit(False)
    good = parse_lines(spark, lake_root).where(of_days & F.col("reason").isNull())
    roster = spark.read.schema(ROSTER_SCHEMA).parquet(f"{lake_root}/raw/roster").where(of_days)
    lake.write_days(lake.gathered(conform(metric_by_day(good, roster), METRIC_TABLE_SCHEMA), "day"), metric_root, "day")
    # A day whose parse lines have all turned bad has no metric any more.
    with_rows = {row[0] for row in good.select("insert_date").distinct().collect()}
    empty_days(spark, metric_root, [row["day"] for row in found if row["kind"] == "parses" and row["day"] not in with_rows])
    return read_metric_table(spark, metric_root)


def metric_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The metric of all landed days, stored in a new lake."""
    root = work_folder(spark, "landed_metric")
    return load_landed_files(spark, tables.landing_lines(spark, folder), root, f"{root}/metric")


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

METRIC_FROM_LANDING_SQL = (
    "WITH parses AS (SELECT *, CAST(split_part(file_name, '/', 3) AS DATE) AS day FROM (" + GOOD_PARSE_LINES_SQL + ")), "
    "kept AS (SELECT * FROM (" + SCAN_ROSTER_CSV_SQL + """) WHERE report_id IS NOT NULL AND encounter_status = 1
      AND character_id IS NOT NULL AND class_id IS NOT NULL AND class_role IS NOT NULL AND party_spot IS NOT NULL
      AND query_date IS NOT NULL),
latest AS (
  SELECT k.* FROM kept k JOIN (SELECT insert_date, report_id, max(query_date) AS last FROM kept GROUP BY 1, 2) m
    ON k.insert_date = m.insert_date AND k.report_id = m.report_id AND k.query_date = m.last),
spots AS (
  SELECT insert_date AS day, report_id, """
    + ", ".join(f"min(CASE WHEN party_spot = '{k}' THEN class_id END) AS spot_{k}" for k in range(1, 9))
    + """
  FROM latest GROUP BY 1, 2),
totals AS (
  SELECT day, unique_id AS report_id, CAST(sum(dps) AS DECIMAL(10,3)) AS party_dps, CAST(sum(parse) AS INTEGER) AS party_score
  FROM parses GROUP BY 1, 2)
SELECT t.report_id, party_dps, party_score, """
    + ", ".join(f"spot_{k}" for k in range(1, 9))
    + """, CAST(t.day AS TIMESTAMP) AS insert_date, t.day
FROM totals t LEFT JOIN spots s ON s.day = t.day AND s.report_id = t.report_id"""
)
