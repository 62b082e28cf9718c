"""Approximate answers with bounded error and bounded memory per task.

All three use mergeable sketches that Spark aggregates partially inside every map
task and merges after the shuffle, so memory per task does not grow with the data
and a hot key costs no more than any other:

- distinct characters: a DataSketches HyperLogLog sketch (``hll_sketch_agg``) with
  2^14 registers, relative standard error about 0.8%; small groups are counted in the
  sketch's exact list mode;
- dps quantiles: Greenwald-Khanna summaries (``percentile_approx``) with accuracy
  10,000, so the returned value is an actual dps whose rank is within n/10,000 of
  the exact rank;
- most active characters: a frequent-items sketch (``approx_top_k``) tracking 10,000
  items, whose count error stays far below N/1,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.sources import tables

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 10_000


def approx_distinct_characters_df(parses: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    rows = parses.where(F.col("character_id").isNotNull())
    sketches = rows.groupBy("insert_date", "zone").agg(
        # The sketch skips empty strings, hence the prefix.
        F.hll_sketch_agg(F.concat(F.lit("."), "character_id"), lg_k).alias("_sketch")
    )
    return sketches.select(
        "insert_date", "zone", F.hll_sketch_estimate("_sketch").cast("double").alias("characters_est")
    )


def approx_boss_quantiles_df(parses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = parses.where(F.col("boss_encounter").isNotNull() & F.col("dps").isNotNull())
    q = rows.groupBy("boss_encounter").agg(
        F.percentile_approx("dps", [0.5, 0.95], accuracy).alias("_q")
    )
    return q.select(
        "boss_encounter",
        F.col("_q")[0].cast("double").alias("median_est"),
        F.col("_q")[1].cast("double").alias("p95_est"),
    )


def approx_top_actors_df(parses: DataFrame, k: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    rows = parses.where(F.col("character_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(character_id, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.explode("_top").alias("t")).select(
        F.col("t.item").alias("character_id"), F.col("t.count").cast("double").alias("rows_est")
    )


def approx_distinct_characters(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_characters_df(tables.parse_log(spark, folder))


def approx_boss_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_boss_quantiles_df(tables.parse_log(spark, folder))


def approx_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_actors_df(tables.parse_log(spark, folder))
