"""Cleaning the staged parse table and checking it against the files it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.schemas import PARSE_COLUMNS
from raidlake.session import stored, work_folder
from raidlake.sources import landing, tables
from raidlake.sources.landing import GOOD_PARSE_LINES_SQL

RECORD_KEYS = ["unique_id", "parse_ts", "character_id"]


def set_aside_incomplete(parses: DataFrame, path: str) -> DataFrame:
    """Store rows that lack a report, a time or a character at ``path``; returns the other rows."""
    complete = F.col("unique_id").isNotNull() & F.col("parse_ts").isNotNull() & F.col("character_id").isNotNull()
    parses.where(~complete).write.mode("overwrite").parquet(path)
    return parses.where(complete)


def clean_records(parses: DataFrame) -> DataFrame:
    """One row per character and fight, made of all its staged copies.

    ``parses`` has no NULL in the record's keys; spaces around character ids do not count.
    Each other column takes the value that most rows agree on (the smallest of several):
    parse and dps among the record's own copies, the server among the character's rows
    in the report, zone and boss among all rows of the fight. ``copies`` add up to the
    number of input rows.

    Values are counted per group in every map task first, so the unresolved actor and
    long reports are reduced before they are shuffled.
    """
    common = lambda name: F.mode(name, deterministic=True).alias(name)
    rows = parses.withColumn("character_id", F.trim("character_id"))
    records = rows.groupBy(*RECORD_KEYS).agg(
        common("parse"), common("dps"), F.min("insert_date").alias("first_day"), F.count("*").alias("copies")
    )
    servers = rows.groupBy("unique_id", "character_id").agg(common("server"))
    fights = rows.groupBy("unique_id", "parse_ts").agg(common("zone"), common("boss_encounter"))
    return (
        records.join(servers, ["unique_id", "character_id"])
        .join(fights, ["unique_id", "parse_ts"])
        .select(*[name for name in PARSE_COLUMNS if name != "insert_date"], "first_day", "copies")
    )


# Size of the bitmap below: at most 4 MB of bits, and few false matches up to some millions of keys.
KEY_BITS = 1 << 25


def possibly_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those that equal none of ``keys`` in ``columns``.

    Every task gets the hashes of all keys as one bitmap of bounded size. So the exact join that
    follows shuffles little more than the rows that it keeps.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(KEY_BITS))
    places = keys.select(place.alias("_place"))
    bitmap = places.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_bits"))
    found = (F.shiftright(place, 6) == F.col("_word")) & (F.getbit("_bits", (place % 64).cast("int")) == 1)
    return rows.join(F.broadcast(bitmap), found, "left_semi")


def reconcile_staging(lines: DataFrame, parses: DataFrame) -> DataFrame:
    """Records that the landed files and the staged table hold a different number of times.

    Only reports that a good landed line of the same day names are compared. ``landed``
    and ``staged`` count equal rows; an altered record shows once on each side.
    """
    lines = landing.parse_export_rows(lines).withColumn("insert_date", landing.landing_day())
    # Bad lines are told apart by a count, not by a filter, which would split each line again.
    landed = lines.groupBy(*PARSE_COLUMNS).agg(F.count_if(F.col("reason").isNull()).alias("landed")).where("landed > 0")
    landed = stored(landed, "landed_rows")  # read three times below
    named = landed.where(F.col("unique_id").isNotNull()).select("insert_date", "unique_id").distinct()
    staged = possibly_among(parses, named, "insert_date", "unique_id")
    staged = staged.join(named, ["insert_date", "unique_id"], "left_semi").groupBy(*PARSE_COLUMNS).agg(F.count("*").alias("staged"))
    both = landed.where(F.col("unique_id").isNotNull()).withColumn("staged", F.lit(0)).unionByName(staged.withColumn("landed", F.lit(0)))
    return (
        both.groupBy(*PARSE_COLUMNS)
        .agg(F.sum("landed").alias("landed"), F.sum("staged").alias("staged"))
        .where("landed <> staged")
        .select("insert_date", *PARSE_COLUMNS[:-1], "landed", "staged")
    )


# ---------------------------------------------------------------- jobs over a folder


def clean_parse_log(spark: SparkSession, folder: str) -> DataFrame:
    """The clean records; incomplete rows are stored in a table of their own."""
    aside = f"{work_folder(spark, 'clean_parse_log')}/incomplete"
    return clean_records(set_aside_incomplete(tables.parse_log(spark, folder), aside))


def staging_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile_staging(tables.landing_lines(spark, folder), tables.parse_log(spark, folder))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)


def _most_common(column: str, keys: str) -> str:
    return (
        f"(SELECT {keys}, arg_min({column}, (-n, {column})) AS {column} FROM "
        f"(SELECT {keys}, {column}, count(*) AS n FROM p WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY {keys})"
    )


CLEAN_PARSE_LOG_SQL = f"""
WITH p AS (
  SELECT * REPLACE (trim(character_id, ' ') AS character_id) FROM parse_log
  WHERE unique_id IS NOT NULL AND parse_ts IS NOT NULL AND character_id IS NOT NULL
), r AS (
  SELECT unique_id, parse_ts, character_id, min(insert_date) AS first_day, count(*) AS copies FROM p GROUP BY 1, 2, 3
)
SELECT zone, boss_encounter, character_id, parse, parse_ts, dps, unique_id, server, first_day, copies FROM r
LEFT JOIN {_most_common("parse", "unique_id, parse_ts, character_id")} USING (unique_id, parse_ts, character_id)
LEFT JOIN {_most_common("dps", "unique_id, parse_ts, character_id")} USING (unique_id, parse_ts, character_id)
LEFT JOIN {_most_common("server", "unique_id, character_id")} USING (unique_id, character_id)
LEFT JOIN {_most_common("zone", "unique_id, parse_ts")} USING (unique_id, parse_ts)
LEFT JOIN {_most_common("boss_encounter", "unique_id, parse_ts")} USING (unique_id, parse_ts)
"""

STAGING_RECONCILIATION_SQL = """
WITH l AS (
  SELECT CAST(split_part(file_name, '/', 3) AS DATE) AS insert_date, * EXCLUDE (file_name)
  FROM (""" + GOOD_PARSE_LINES_SQL + """) WHERE unique_id IS NOT NULL
), s AS (
  SELECT insert_date, * EXCLUDE (insert_date) FROM parse_log
  WHERE (insert_date, unique_id) IN (SELECT insert_date, unique_id FROM l)
)
SELECT * FROM (
  SELECT * EXCLUDE (side), count(*) FILTER (WHERE side = 'l') AS landed, count(*) FILTER (WHERE side = 's') AS staged
  FROM (SELECT *, 'l' AS side FROM l UNION ALL SELECT *, 's' FROM s) GROUP BY ALL
) WHERE landed <> staged
"""
