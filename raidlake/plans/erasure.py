"""Deletion of one character's data from everything stored.

Personal data can be asked to be deleted. ``erase_character`` finds the days that hold the
character, rewrites those without it and leaves the files of all other days untouched.

The rows that stay are first written to the request's own folder and then replace the
stored days. A run that stops half-way is completed by starting it again with the same
folder, even if a day was being replaced at that moment. Until then no other job may write
to those days. The folder keeps the report, as evidence of the deletion, and copies of the
rewritten days without the character; it can be cleared once the report has been filed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raidlake.functions import csvtext
from raidlake.schemas import LINES_SCHEMA, PARSE_SCHEMA, ROSTER_SCHEMA
from raidlake.sources import lake

COUNTS_SCHEMA = "day date, deleted bigint, kept bigint"
REPORT_SCHEMA = "character_id string, table_name string, day date, deleted bigint, remaining bigint"


class StoredTable(NamedTuple):
    """A table stored as one folder per day; the last field of ``schema`` is the day."""

    root: str
    schema: StructType
    character: Column  # whose row it is; NULL for nobody's

    @property
    def day(self) -> str:
        return self.schema.names[-1]

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.root)


def stored_tables(parse_root: str, roster_root: str, lines_root: str) -> dict[str, StoredTable]:
    """The three stored tables: by ``insert_date``, and raw file lines by the ``day`` of their file."""
    third_field = csvtext.field_value(csvtext.raw_fields(F.col("line")), 2)  # in both kinds of file
    return {
        "parse_log": StoredTable(parse_root, PARSE_SCHEMA, F.col("character_id")),
        "party_roster": StoredTable(roster_root, ROSTER_SCHEMA, F.col("character_id")),
        "landing_lines": StoredTable(lines_root, LINES_SCHEMA, F.when(F.col("line_no") != 1, third_field)),
    }


def erase_character(spark: SparkSession, stored: dict[str, StoredTable], character_id: str, request: str) -> DataFrame:
    """Delete all rows of ``character_id`` from the ``stored`` tables; returns what was removed where.

    Spaces around ids do not count, case does. ``request`` is the folder of this one deletion
    request: given again, it completes a stopped run or shows the report of a finished one.
    """
    report = f"{request}/report"
    if not lake.is_complete(spark, report):
        found = spark.createDataFrame([], REPORT_SCHEMA)
        for name, table in stored.items():
            erased = _erase_from(spark, table, character_id, f"{request}/{name}")
            found = found.union(erased.select(F.lit(character_id), F.lit(name), "day", "deleted", "remaining"))
        found.coalesce(1).write.mode("overwrite").parquet(report)
    return spark.read.schema(REPORT_SCHEMA).parquet(report)


def _erase_from(spark: SparkSession, table: StoredTable, character_id: str, request: str) -> DataFrame:
    """Rewrite the days of ``table`` that hold the character; (day, deleted, remaining) for each."""
    if not lake.is_complete(spark, f"{request}/counts"):
        _prepare(table.rows(spark), table, character_id, request)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{request}/counts")
    days = {row["day"]: row["kept"] for row in counts.collect()}  # at most one row per stored day
    if any(days.values()):
        lake.write_days(spark.read.schema(table.schema).parquet(f"{request}/rows"), table.root, table.day)
    for day in (day for day, kept in days.items() if not kept):
        lake.land_partition(spark.createDataFrame([], table.schema), table.root, day, table.day)
    rest = table.rows(spark).where(F.col(table.day).isin(list(days)))
    remaining = rest.groupBy(F.col(table.day).alias("day")).agg(F.count("*").alias("remaining"))
    return counts.join(remaining, "day", "left").select("day", "deleted", F.coalesce("remaining", F.lit(0)).alias("remaining"))


def _prepare(rows: DataFrame, table: StoredTable, character_id: str, request: str) -> None:
    """Write the rows that stay in the days concerned, then the counts, which mark them as complete."""
    theirs = F.coalesce(F.trim(table.character) == F.trim(F.lit(character_id)), F.lit(False))
    counts = rows.groupBy(F.col(table.day).alias("day")).agg(
        F.count_if(theirs).alias("deleted"), F.count_if(~theirs).alias("kept")
    )
    found = counts.where("deleted > 0").collect()  # at most one row per stored day
    if found:
        kept = rows.where(F.col(table.day).isin([row["day"] for row in found]) & ~theirs)
        kept.write.mode("overwrite").parquet(f"{request}/rows")
    spark = rows.sparkSession
    spark.createDataFrame(found, COUNTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{request}/counts")
