"""Line-ups that landed too late for the daily job, added to the stored metric table.

The daily job joins a day's parses with that day's rosters only. Reports whose roster lands
on another day are stored without line-up. ``complete_lineups`` fills them in from all
rosters landed so far and leaves everything else as it is.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.conform import conform
from raidlake.operators.lineups import drop_incomplete, filter_cleared, latest_fetch, pivot_spots
from raidlake.plans.daily import read_metric_table
from raidlake.schemas import METRIC_TABLE_SCHEMA, SPOT_COLUMNS
from raidlake.session import work_folder
from raidlake.sources import lake


def complete_lineups(spark: SparkSession, roster: DataFrame, metric_root: str) -> DataFrame:
    """Give stored rows without any spot the line-up of their report; returns the table afterwards.

    Line-ups follow the rules of the daily job, over all landing days at once. Only days in
    which a row gains a line-up are rewritten. They are completed in a work folder first and
    then replace the stored ones, so a lost task cannot leave a day half read; running it
    again changes nothing.
    """
    fetches = pivot_spots(filter_cleared(drop_incomplete(roster)), ["report_id", "query_date"])
    empty = functools.reduce(operator.and_, [F.col(spot).isNull() for spot in SPOT_COLUMNS])
    lineups = latest_fetch(fetches).where(~empty).select("report_id", F.struct(*SPOT_COLUMNS).alias("lineup"))
    stored = read_metric_table(spark, metric_root)
    gaining = stored.where(empty).select("report_id", "day").join(lineups, "report_id", "left_semi")
    days = [row["day"] for row in gaining.select("day").distinct().collect()]  # at most one date per stored day
    if days:
        spots = {spot: F.when(empty, F.col(f"lineup.{spot}")).otherwise(F.col(spot)) for spot in SPOT_COLUMNS}
        completed = stored.where(F.col("day").isin(days)).join(lineups, "report_id", "left").withColumns(spots)
        path = work_folder(spark, "completed_days")
        conform(completed, METRIC_TABLE_SCHEMA).write.parquet(path)
        lake.write_days(lake.gathered(spark.read.schema(METRIC_TABLE_SCHEMA).parquet(path), "day"), metric_root, "day")
    return read_metric_table(spark, metric_root)
