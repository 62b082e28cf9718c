"""Readers for the lake's Parquet tables.

Each reader returns a lazy scan; Catalyst prunes columns and pushes filters such as
``insert_date = ds`` into the Parquet reader, so a day's job touches only the row
groups (or, on a date-partitioned layout, the folders) of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def parse_log(spark: SparkSession, folder: str) -> DataFrame:
    """Staged performance records: one character's result in one fight."""
    return read_table(spark, folder, "parse_log")


def party_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched rosters: one party member per report fetch."""
    return read_table(spark, folder, "party_roster")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV export files, one row per text line."""
    return read_table(spark, folder, "landing_lines")


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """The daily metric table as earlier runs left it."""
    return read_table(spark, folder, "metric_history")


def class_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Playable classes with their role."""
    return read_table(spark, folder, "class_catalog")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def on_day(df: DataFrame, ds: str | dt.date, column: str = "insert_date") -> DataFrame:
    """Rows of one run date; the predicate reaches the scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(as_date(ds)))
