"""Performance records: deduplication, fights, rankings and distributions.

A record is a distinct combination of the eight data columns of a parse row (NULL
equal to NULL); repeats within a day and copies staged again on later days count
once. A fight is a distinct (unique_id, boss_encounter, parse_ts), since all rows of
one fight share its start time.

Scale notes: deduplication shuffles on all eight columns, which spreads even a hot
boss or character evenly, into parts that do not grow with the table. Per-boss
rankings use Spark's window group limit, which keeps only the top rows of each boss
inside every map task before the shuffle, and exact ranks and quantiles use the
range-sliced helpers in ``functions.ordered``, so no boss is ever sorted whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.functions.ordered import exact_quantiles, value_ranks
from raidlake.functions.parts import equal_together
from raidlake.schemas import PARSE_COLUMNS, PARSE_DATA_COLUMNS, PARSE_TEXT_LIMITS, ZONE_CODES
from raidlake.session import stored
from raidlake.sources import tables

BROADCAST_ROWS = 100_000  # rows of two short columns, a few MB
FIGHT_KEYS = ["unique_id", "boss_encounter", "parse_ts"]


def leaderboard_order():
    """dps descending, then fight time, character and report ascending, NULLs last."""
    return [
        F.col("dps").desc(),
        F.col("parse_ts").asc_nulls_last(),
        F.col("character_id").asc_nulls_last(),
        F.col("unique_id").asc_nulls_last(),
    ]


def distinct_records(parses: DataFrame) -> DataFrame:
    """The eight data columns, each distinct combination once (NULLs equal)."""
    return equal_together(parses, *PARSE_DATA_COLUMNS).select(*PARSE_DATA_COLUMNS).distinct()


def fight_records(records: DataFrame) -> DataFrame:
    return records.where(
        F.col("unique_id").isNotNull() & F.col("boss_encounter").isNotNull() & F.col("parse_ts").isNotNull()
    )


def ranked_dps_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("boss_encounter").isNotNull() & F.col("dps").isNotNull())


def dedupe_parse_log_df(parses: DataFrame) -> DataFrame:
    return equal_together(parses, *PARSE_COLUMNS).groupBy(*PARSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def restaged_records_df(parses: DataFrame) -> DataFrame:
    per_record = parses.groupBy(*PARSE_DATA_COLUMNS).agg(
        F.min("insert_date").alias("first_day"),
        F.max("insert_date").alias("last_day"),
        F.count_distinct("insert_date").alias("days"),
    )
    return per_record.where(F.col("days") >= 2)


def top_per_group(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= k`` lets the optimizer insert a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def boss_leaderboard_df(parses: DataFrame, k: int = 10) -> DataFrame:
    best = top_per_group(ranked_dps_records(distinct_records(parses)), "boss_encounter", leaderboard_order(), k)
    return best.select(
        "boss_encounter", F.col("rank").cast("int"), "character_id", "dps", "unique_id", "parse_ts"
    )


def fight_summary_df(parses: DataFrame) -> DataFrame:
    fights = fight_records(distinct_records(parses))
    return fights.groupBy(*FIGHT_KEYS).agg(
        F.count_distinct("character_id").alias("actors"),
        F.count(F.lit(1)).alias("records"),
        F.sum("dps").alias("total_dps"),
        F.avg("parse").alias("avg_parse"),
    )


def top_fights_per_boss_df(parses: DataFrame, k: int = 5) -> DataFrame:
    fights = fight_summary_df(parses).where(F.col("total_dps").isNotNull())
    order = [F.col("total_dps").desc(), F.col("parse_ts").asc(), F.col("unique_id").asc()]
    best = top_per_group(fights, "boss_encounter", order, k)
    return best.select("boss_encounter", F.col("rank").cast("int"), "unique_id", "parse_ts", "total_dps")


def dps_share_in_fight_df(parses: DataFrame) -> DataFrame:
    """Each record's share of its fight's dps.

    Fight totals are aggregated (partially, per map task) and joined back rather than
    computed with a window, so a fight with very many records is not one task.
    """
    fights = fight_records(distinct_records(parses)).where(F.col("dps").isNotNull())
    totals = fights.groupBy(*FIGHT_KEYS).agg(F.sum("dps").alias("_fight_dps"))
    shared = fights.join(totals, FIGHT_KEYS)
    share = F.when(
        F.col("_fight_dps") != 0, F.col("dps").cast("double") / F.col("_fight_dps").cast("double")
    )
    return shared.select(*PARSE_DATA_COLUMNS, share.alias("share"))


def parse_rank_within_boss_df(parses: DataFrame) -> DataFrame:
    records = stored(ranked_dps_records(distinct_records(parses)), "records")  # read by both sides of the join
    ranks = value_ranks(records, ["boss_encounter"], "dps")
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(
        F.col("below").cast("double") / (F.col("n") - 1).cast("double")
    )
    ranked = records.join(ranks.select("boss_encounter", "dps", pct.alias("pct")), ["boss_encounter", "dps"])
    return ranked.select(*PARSE_DATA_COLUMNS, "pct")


def boss_dps_quantiles_df(parses: DataFrame) -> DataFrame:
    records = ranked_dps_records(distinct_records(parses))
    q = exact_quantiles(records, ["boss_encounter"], "dps", {"median_dps": 0.5, "p95_dps": 0.95})
    return q.select("boss_encounter", F.col("n").cast("bigint"), "median_dps", "p95_dps")


def outlier_parses_df(parses: DataFrame, factor: float = 5.0) -> DataFrame:
    """Distinct records above ``factor`` times their boss's median.

    Rows are compared with the medians before they are deduplicated, so only outliers
    are shuffled a second time. The medians are broadcast if they are few.
    """
    records = ranked_dps_records(distinct_records(parses))
    medians = exact_quantiles(records, ["boss_encounter"], "dps", {"median_dps": 0.5})
    medians = stored(medians.select("boss_encounter", "median_dps"), "medians")
    if medians.count() <= BROADCAST_ROWS:
        medians = F.broadcast(medians)
    flagged = ranked_dps_records(parses).join(medians, "boss_encounter").where(
        F.col("dps").cast("double") > F.lit(factor) * F.col("median_dps")
    )
    return flagged.select(*PARSE_DATA_COLUMNS, "median_dps").distinct().select(
        *PARSE_DATA_COLUMNS, "median_dps", (F.col("dps").cast("double") / F.col("median_dps")).alias("ratio")
    )


def dps_histogram_df(parses: DataFrame, width: int = 1000) -> DataFrame:
    rows = parses.where(F.col("boss_encounter").isNotNull() & F.col("dps").isNotNull())
    bucket = F.floor(F.col("dps") / F.lit(width)).cast("int")
    return rows.groupBy("boss_encounter", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def server_zone_matrix_df(parses: DataFrame, zones=ZONE_CODES) -> DataFrame:
    records = distinct_records(parses)
    counts = [F.sum(F.when(F.col("zone") == z, 1).otherwise(0)).cast("bigint").alias(z.lower()) for z in zones]
    return records.groupBy("server").agg(*counts, F.count(F.lit(1)).alias("total"))


def zone_server_rollup_df(parses: DataFrame) -> DataFrame:
    """Rows and dps per zone and server, per zone, and overall (one row, also without input)."""
    pairs = parses.groupBy("zone", "server").agg(F.count(F.lit(1)).alias("rows"), F.sum("dps").alias("total_dps"))
    kind = pairs.schema["total_dps"].dataType
    rows, dps = F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("total_dps").cast(kind).alias("total_dps")
    nothing = F.lit(None).cast("string")
    return (
        pairs.select(F.lit("zone_server").alias("level"), "zone", "server", "rows", "total_dps")
        .union(pairs.groupBy("zone").agg(rows, dps).select(F.lit("zone"), "zone", nothing, "rows", "total_dps"))
        .union(pairs.agg(rows, dps).select(F.lit("all"), nothing, nothing, "rows", "total_dps"))
    )


def declared_limit_violations_df(parses: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per input row and text column longer than its declared limit.

    All columns are checked in one scan: each row becomes an array of (column, value,
    length) entries, exploded and filtered.
    """
    limits = limits or PARSE_TEXT_LIMITS
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("value"),
                F.char_length(F.col(name)).alias("length"),
                F.lit(limit).alias("limit"),
            )
            for name, limit in limits.items()
        ]
    )
    exploded = parses.select("insert_date", F.explode(entries).alias("e"))
    return exploded.where(F.col("e.length") > F.col("e.limit")).select(
        "insert_date", "e.column_name", "e.value", F.col("e.length").cast("int").alias("length")
    )


# ---------------------------------------------------------------- jobs over a folder


def dedupe_parse_log(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_parse_log_df(tables.parse_log(spark, folder))


def restaged_records(spark: SparkSession, folder: str) -> DataFrame:
    return restaged_records_df(tables.parse_log(spark, folder))


def boss_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return boss_leaderboard_df(tables.parse_log(spark, folder))


def fight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fight_summary_df(tables.parse_log(spark, folder))


def top_fights_per_boss(spark: SparkSession, folder: str) -> DataFrame:
    return top_fights_per_boss_df(tables.parse_log(spark, folder))


def dps_share_in_fight(spark: SparkSession, folder: str) -> DataFrame:
    return dps_share_in_fight_df(tables.parse_log(spark, folder))


def parse_rank_within_boss(spark: SparkSession, folder: str) -> DataFrame:
    return parse_rank_within_boss_df(tables.parse_log(spark, folder))


def boss_dps_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return boss_dps_quantiles_df(tables.parse_log(spark, folder))


def outlier_parses(spark: SparkSession, folder: str) -> DataFrame:
    return outlier_parses_df(tables.parse_log(spark, folder))


def dps_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dps_histogram_df(tables.parse_log(spark, folder))


def server_zone_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return server_zone_matrix_df(tables.parse_log(spark, folder))


def zone_server_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return zone_server_rollup_df(tables.parse_log(spark, folder))


def declared_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    return declared_limit_violations_df(tables.parse_log(spark, folder))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

_RECORDS = (
    "(SELECT DISTINCT zone, boss_encounter, character_id, parse, parse_ts, dps, unique_id, server "
    "FROM parse_log)"
)
_COLS8 = "zone, boss_encounter, character_id, parse, parse_ts, dps, unique_id, server"

DEDUPE_PARSE_LOG_SQL = f"SELECT {_COLS8}, insert_date, count(*) AS copies FROM parse_log GROUP BY ALL"

RESTAGED_RECORDS_SQL = (
    f"SELECT {_COLS8}, min(insert_date) AS first_day, max(insert_date) AS last_day, "
    f"count(DISTINCT insert_date) AS days FROM parse_log GROUP BY {_COLS8} "
    "HAVING count(DISTINCT insert_date) >= 2"
)

BOSS_LEADERBOARD_SQL = (
    "SELECT boss_encounter, CAST(rank AS INTEGER) AS rank, character_id, dps, unique_id, parse_ts FROM ("
    "SELECT *, row_number() OVER (PARTITION BY boss_encounter ORDER BY dps DESC, parse_ts ASC NULLS LAST, "
    "character_id ASC NULLS LAST, unique_id ASC NULLS LAST) AS rank FROM " + _RECORDS +
    " WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL) WHERE rank <= 10"
)

FIGHT_SUMMARY_SQL = (
    "SELECT unique_id, boss_encounter, parse_ts, count(DISTINCT character_id) AS actors, "
    "count(*) AS records, CAST(sum(dps) AS DECIMAL(18,3)) AS total_dps, avg(parse) AS avg_parse FROM "
    + _RECORDS
    + " WHERE unique_id IS NOT NULL AND boss_encounter IS NOT NULL AND parse_ts IS NOT NULL "
    "GROUP BY unique_id, boss_encounter, parse_ts"
)

TOP_FIGHTS_PER_BOSS_SQL = (
    "SELECT boss_encounter, CAST(rank AS INTEGER) AS rank, unique_id, parse_ts, total_dps FROM ("
    "SELECT *, row_number() OVER (PARTITION BY boss_encounter ORDER BY total_dps DESC, parse_ts, unique_id) "
    "AS rank FROM (" + FIGHT_SUMMARY_SQL + ") WHERE total_dps IS NOT NULL) WHERE rank <= 5"
)

DPS_SHARE_IN_FIGHT_SQL = (
    f"SELECT {_COLS8}, CASE WHEN t <> 0 THEN CAST(dps AS DOUBLE) / CAST(t AS DOUBLE) END AS share FROM ("
    f"SELECT *, sum(dps) OVER (PARTITION BY unique_id, boss_encounter, parse_ts) AS t FROM {_RECORDS} "
    "WHERE unique_id IS NOT NULL AND boss_encounter IS NOT NULL AND parse_ts IS NOT NULL) "
    "WHERE dps IS NOT NULL"
)

PARSE_RANK_WITHIN_BOSS_SQL = (
    f"SELECT {_COLS8}, CASE WHEN n = 1 THEN 0.0 ELSE CAST(below AS DOUBLE) / (n - 1) END AS pct FROM ("
    "SELECT *, count(*) OVER (PARTITION BY boss_encounter) AS n, "
    "rank() OVER (PARTITION BY boss_encounter ORDER BY dps) - 1 AS below FROM "
    + _RECORDS
    + " WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL)"
)

BOSS_DPS_QUANTILES_SQL = (
    "SELECT boss_encounter, count(*) AS n, quantile_cont(CAST(dps AS DOUBLE), 0.5) AS median_dps, "
    "quantile_cont(CAST(dps AS DOUBLE), 0.95) AS p95_dps FROM "
    + _RECORDS
    + " WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL GROUP BY boss_encounter"
)

OUTLIER_PARSES_SQL = (
    f"WITH r AS (SELECT * FROM {_RECORDS} WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL), "
    "m AS (SELECT boss_encounter, quantile_cont(CAST(dps AS DOUBLE), 0.5) AS median_dps FROM r "
    "GROUP BY boss_encounter) "
    f"SELECT {', '.join('r.' + c for c in PARSE_DATA_COLUMNS)}, m.median_dps, "
    "CAST(r.dps AS DOUBLE) / m.median_dps AS ratio FROM r JOIN m USING (boss_encounter) "
    "WHERE CAST(r.dps AS DOUBLE) > 5 * m.median_dps"
)

DPS_HISTOGRAM_SQL = (
    "SELECT boss_encounter, CAST(floor(dps / 1000) AS INTEGER) AS bucket, count(*) AS rows FROM parse_log "
    "WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL GROUP BY 1, 2"
)

SERVER_ZONE_MATRIX_SQL = (
    "SELECT server, "
    + ", ".join(f"count(*) FILTER (WHERE zone = '{z}') AS {z.lower()}" for z in ZONE_CODES)
    + ", count(*) AS total FROM "
    + _RECORDS
    + " GROUP BY server"
)

ZONE_SERVER_ROLLUP_SQL = (
    "SELECT 'zone_server' AS level, zone, server, count(*) AS rows, sum(dps) AS total_dps FROM parse_log "
    "GROUP BY zone, server UNION ALL "
    "SELECT 'zone', zone, NULL, count(*), sum(dps) FROM parse_log GROUP BY zone UNION ALL "
    "SELECT 'all', NULL, NULL, count(*), sum(dps) FROM parse_log"
)

DECLARED_LIMIT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT insert_date, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length "
    f"FROM parse_log WHERE length({c}) > {n}"
    for c, n in [("zone", 10), ("boss_encounter", 20), ("character_id", 50), ("unique_id", 30), ("server", 20)]
)
