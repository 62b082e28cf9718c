"""Activity of characters, reports and bosses over time.

All grouped results here are algebraic aggregates (counts, sums, extremes, distinct
counts), which Spark combines partially inside every map task, so a hot key such as
the unresolved actor '0' is pre-reduced before any shuffle. Time-ordered logic runs
either over per-day aggregates (a few rows per boss) or through the range-sliced
session helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.functions.columns import day_of
from raidlake.functions.ordered import sessions
from raidlake.operators.lineups import DEFAULT_RUN_DATE
from raidlake.operators.records import distinct_records
from raidlake.schemas import PARSE_DATA_COLUMNS
from raidlake.sources import tables


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def character_best_df(parses: DataFrame) -> DataFrame:
    rows = parses.where(_not_null("character_id", "boss_encounter"))
    return rows.groupBy("character_id", "boss_encounter").agg(
        F.max("dps").alias("best_dps"),
        F.max("parse").alias("best_parse"),
        F.count_distinct("unique_id", "parse_ts").alias("fights"),
        F.max("parse_ts").alias("last_seen"),
    )


def character_daily_df(parses: DataFrame) -> DataFrame:
    records = distinct_records(parses).where(_not_null("character_id", "parse_ts"))
    return records.groupBy("character_id", day_of("parse_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("dps").cast("double")).alias("avg_dps"),
        F.max("parse").alias("best_parse"),
    )


def character_sessions_df(parses: DataFrame, gap_minutes: int = 60) -> DataFrame:
    found = sessions(parses, "character_id", "parse_ts", gap_minutes * 60)
    return found.select(
        "character_id", "session_start", "session_end", F.col("events").alias("fights")
    )


def report_summary_df(parses: DataFrame) -> DataFrame:
    rows = parses.where(F.col("unique_id").isNotNull())
    return rows.groupBy("unique_id").agg(
        F.min("parse_ts").alias("first_ts"),
        F.max("parse_ts").alias("last_ts"),
        F.count_distinct("boss_encounter", "parse_ts").alias("fights"),
        F.count_distinct("character_id").alias("characters"),
        F.count_distinct("boss_encounter").alias("bosses"),
        F.count_distinct("insert_date").alias("staged_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def boss_daily_fights_df(parses: DataFrame) -> DataFrame:
    rows = parses.where(_not_null("unique_id", "boss_encounter", "parse_ts"))
    return rows.groupBy("boss_encounter", day_of("parse_ts").alias("day")).agg(
        F.count_distinct("unique_id", "parse_ts").alias("fights"),
        F.count_distinct("unique_id").alias("reports"),
        F.count_distinct("character_id").alias("characters"),
    )


def character_server_spellings_df(parses: DataFrame) -> DataFrame:
    spellings = parses.where(_not_null("character_id", "server")).select("character_id", "server").distinct()
    per_char = spellings.groupBy("character_id").agg(
        F.count(F.lit(1)).alias("servers"),
        F.array_join(F.array_sort(F.collect_list("server")), "|").alias("spellings"),
    )
    return per_char.where(F.col("servers") >= 2)


def _boss_days(parses: DataFrame) -> DataFrame:
    """Per boss and staging day: rows, and the sum and count of non-NULL dps."""
    rows = parses.where(F.col("boss_encounter").isNotNull())
    return rows.groupBy("boss_encounter", "insert_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("dps").alias("dps_sum"),
        F.count("dps").alias("dps_n"),
    )


def rolling_boss_dps_df(parses: DataFrame, days: int = 7) -> DataFrame:
    daily = _boss_days(parses).withColumn("_day_no", F.unix_date("insert_date"))
    w = Window.partitionBy("boss_encounter").orderBy("_day_no").rangeBetween(-(days - 1), 0)
    dps_sum = F.sum("dps_sum").over(w).cast("double")
    dps_n = F.sum("dps_n").over(w)
    return daily.select(
        "boss_encounter",
        "insert_date",
        F.sum("rows").over(w).alias("rows_7d"),
        F.when(dps_n > 0, dps_sum / dps_n).alias("avg_dps_7d"),
    )


def day_over_day_boss_df(parses: DataFrame) -> DataFrame:
    rows = parses.where(_not_null("boss_encounter", "dps"))
    daily = rows.groupBy("boss_encounter", "insert_date").agg(
        F.avg(F.col("dps").cast("double")).alias("avg_dps")
    )
    prev = F.lag("avg_dps").over(Window.partitionBy("boss_encounter").orderBy("insert_date"))
    return daily.select(
        "boss_encounter", "insert_date", "avg_dps", prev.alias("prev_avg_dps")
    ).withColumn("change", F.col("avg_dps") - F.col("prev_avg_dps"))


def weekly_retention_df(parses: DataFrame) -> DataFrame:
    rows = parses.where(_not_null("character_id", "parse_ts"))
    active = rows.select(
        "character_id", F.to_date(F.date_trunc("week", "parse_ts")).alias("week")
    ).distinct()
    cohorts = active.groupBy("character_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "character_id").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("characters"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "characters", "cohort_size")


def boss_clear_rate_by_week_df(parses: DataFrame, roster: DataFrame) -> DataFrame:
    """Share of cleared reports per boss and week of play, among reports with a known result.

    Both tables shrink to one row per report (and boss and week) before they are joined.
    """
    results = roster.where(_not_null("report_id", "encounter_status")).groupBy("report_id").agg(
        F.bool_or(F.col("encounter_status") == 1).alias("cleared")
    )
    fought = parses.where(_not_null("unique_id", "boss_encounter", "parse_ts")).select(
        F.col("unique_id").alias("report_id"), "boss_encounter", F.to_date(F.date_trunc("week", "parse_ts")).alias("week")
    )
    return (
        fought.distinct()
        .join(results, "report_id")
        .groupBy("boss_encounter", "week")
        .agg(F.count("*").alias("reports"), F.count_if("cleared").alias("cleared"))
        .withColumn("clear_rate", F.col("cleared") / F.col("reports"))
    )


def staging_lag_profile_df(parses: DataFrame) -> DataFrame:
    lag = F.datediff("insert_date", day_of("parse_ts")).cast("int")
    return parses.groupBy("insert_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def staging_profile_df(parses: DataFrame) -> DataFrame:
    nulls = [
        F.sum(F.col(c).isNull().cast("long")).alias(f"null_{c}") for c in PARSE_DATA_COLUMNS
    ]
    return parses.groupBy("insert_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("reports"),
        F.count_distinct("character_id").alias("characters"),
        *nulls,
    )


def party_time_span_df(parses: DataFrame, ds) -> DataFrame:
    rows = tables.on_day(parses, ds).where(F.col("unique_id").isNotNull())
    spans = rows.groupBy("unique_id").agg(
        F.min("parse_ts").alias("first_ts"),
        F.max("parse_ts").alias("last_ts"),
        F.count_distinct("boss_encounter", "parse_ts").alias("fights"),
    )
    minutes = F.expr("timestampdiff(MINUTE, first_ts, last_ts)").cast("bigint")
    return spans.select("unique_id", "first_ts", "last_ts", minutes.alias("minutes"), "fights")


def first_clear_per_character_df(parses: DataFrame, roster: DataFrame) -> DataFrame:
    """Earliest fight of each character and boss in a cleared report it was listed in."""
    cleared = roster.where(F.col("encounter_status") == 1).select("report_id").distinct()
    members = roster.where(_not_null("report_id", "character_id")).select(
        "report_id", "character_id"
    ).distinct()
    # Members of cleared reports come from the (smaller) roster side, so the parse
    # rows are shuffled for one semi-join on (report, character) only.
    cleared_members = members.join(cleared, "report_id", "left_semi")
    rows = parses.where(_not_null("character_id", "boss_encounter", "parse_ts", "unique_id"))
    rows = rows.withColumnRenamed("unique_id", "report_id")
    rows = rows.join(cleared_members, ["report_id", "character_id"], "left_semi")
    first = rows.groupBy("character_id", "boss_encounter").agg(
        F.min(F.struct("parse_ts", "report_id")).alias("_first")
    )
    return first.select(
        "character_id",
        "boss_encounter",
        F.col("_first.parse_ts").alias("first_clear_ts"),
        F.col("_first.report_id").alias("report_id"),
    )


def played_classes(roster: DataFrame) -> DataFrame:
    """The class (the smallest of several) of each character per report and landing day."""
    return (
        roster.where(_not_null("report_id", "character_id", "class_id"))
        .groupBy("report_id", "character_id", "insert_date")
        .agg(F.min("class_id").alias("class_id"))
    )


def class_dps_by_boss_df(parses: DataFrame, roster: DataFrame) -> DataFrame:
    classes = played_classes(roster)
    # Exact per-key sums and counts before the join: the join sees one row per
    # (report, character, day, boss) instead of every parse row.
    keyed = (
        parses.where(_not_null("dps", "boss_encounter", "unique_id", "character_id"))
        .groupBy(F.col("unique_id").alias("report_id"), "character_id", "insert_date", "boss_encounter")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("dps").alias("_dps"))
    )
    joined = keyed.join(classes, ["report_id", "character_id", "insert_date"])
    per_class = joined.groupBy("boss_encounter", "class_id").agg(
        F.sum("_n").alias("rows"), F.sum("_dps").alias("_dps")
    )
    return per_class.select(
        "boss_encounter", "class_id", "rows", (F.col("_dps").cast("double") / F.col("rows")).alias("avg_dps")
    )


def late_staging_by_boss_df(parses: DataFrame, late_days: int = 2) -> DataFrame:
    """Per boss and staging week: rows with a fight time, rows staged late, late share.

    A row is late when its staging day is more than ``late_days`` days after the
    calendar date of its fight. The week is the Monday starting the staging week.
    """
    rows = parses.where(_not_null("boss_encounter", "parse_ts"))
    late = (F.datediff("insert_date", day_of("parse_ts")) > late_days).cast("long")
    weekly = rows.groupBy(
        "boss_encounter", F.to_date(F.date_trunc("week", "insert_date")).alias("week")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(late).alias("late_rows"))
    return weekly.withColumn("late_share", F.col("late_rows") / F.col("rows"))


# ---------------------------------------------------------------- jobs over a folder


def character_best(spark: SparkSession, folder: str) -> DataFrame:
    return character_best_df(tables.parse_log(spark, folder))


def character_daily(spark: SparkSession, folder: str) -> DataFrame:
    return character_daily_df(tables.parse_log(spark, folder))


def character_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return character_sessions_df(tables.parse_log(spark, folder))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report_summary_df(tables.parse_log(spark, folder))


def boss_daily_fights(spark: SparkSession, folder: str) -> DataFrame:
    return boss_daily_fights_df(tables.parse_log(spark, folder))


def character_server_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return character_server_spellings_df(tables.parse_log(spark, folder))


def rolling_boss_dps(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_boss_dps_df(tables.parse_log(spark, folder))


def day_over_day_boss(spark: SparkSession, folder: str) -> DataFrame:
    return day_over_day_boss_df(tables.parse_log(spark, folder))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention_df(tables.parse_log(spark, folder))


def staging_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging_lag_profile_df(tables.parse_log(spark, folder))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    return staging_profile_df(tables.parse_log(spark, folder))


def party_time_span(spark: SparkSession, folder: str, ds=DEFAULT_RUN_DATE) -> DataFrame:
    return party_time_span_df(tables.parse_log(spark, folder), ds)


def first_clear_per_character(spark: SparkSession, folder: str) -> DataFrame:
    return first_clear_per_character_df(tables.parse_log(spark, folder), tables.party_roster(spark, folder))


def late_staging_by_boss(spark: SparkSession, folder: str) -> DataFrame:
    return late_staging_by_boss_df(tables.parse_log(spark, folder))


def boss_clear_rate_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return boss_clear_rate_by_week_df(tables.parse_log(spark, folder), tables.party_roster(spark, folder))


def class_dps_by_boss(spark: SparkSession, folder: str) -> DataFrame:
    return class_dps_by_boss_df(tables.parse_log(spark, folder), tables.party_roster(spark, folder))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

CHARACTER_BEST_SQL = (
    "SELECT character_id, boss_encounter, max(dps) AS best_dps, max(parse) AS best_parse, "
    "count(DISTINCT CASE WHEN unique_id IS NOT NULL AND parse_ts IS NOT NULL THEN (unique_id, parse_ts) END) "
    "AS fights, max(parse_ts) AS last_seen FROM parse_log "
    "WHERE character_id IS NOT NULL AND boss_encounter IS NOT NULL GROUP BY 1, 2"
)

CHARACTER_DAILY_SQL = (
    "SELECT character_id, CAST(parse_ts AS DATE) AS day, count(*) AS records, "
    "avg(CAST(dps AS DOUBLE)) AS avg_dps, max(parse) AS best_parse FROM (SELECT DISTINCT zone, "
    "boss_encounter, character_id, parse, parse_ts, dps, unique_id, server FROM parse_log) "
    "WHERE character_id IS NOT NULL AND parse_ts IS NOT NULL GROUP BY 1, 2"
)

CHARACTER_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT character_id, parse_ts FROM parse_log
           WHERE character_id IS NOT NULL AND parse_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(parse_ts) OVER w IS NULL
                       OR parse_ts - lag(parse_ts) OVER w > INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY character_id ORDER BY parse_ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY character_id ORDER BY parse_ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT character_id, min(parse_ts) AS session_start, max(parse_ts) AS session_end, count(*) AS fights
FROM g GROUP BY character_id, sid
"""

REPORT_SUMMARY_SQL = (
    "SELECT unique_id, min(parse_ts) AS first_ts, max(parse_ts) AS last_ts, "
    "count(DISTINCT CASE WHEN boss_encounter IS NOT NULL AND parse_ts IS NOT NULL "
    "THEN (boss_encounter, parse_ts) END) AS fights, count(DISTINCT character_id) AS characters, "
    "count(DISTINCT boss_encounter) AS bosses, count(DISTINCT insert_date) AS staged_days, "
    "count(*) AS rows FROM parse_log WHERE unique_id IS NOT NULL GROUP BY unique_id"
)

BOSS_DAILY_FIGHTS_SQL = (
    "SELECT boss_encounter, CAST(parse_ts AS DATE) AS day, count(DISTINCT (unique_id, parse_ts)) AS fights, "
    "count(DISTINCT unique_id) AS reports, count(DISTINCT character_id) AS characters FROM parse_log "
    "WHERE unique_id IS NOT NULL AND boss_encounter IS NOT NULL AND parse_ts IS NOT NULL GROUP BY 1, 2"
)

CHARACTER_SERVER_SPELLINGS_SQL = (
    "SELECT character_id, count(DISTINCT server) AS servers, "
    "array_to_string(list_sort(list(DISTINCT server)), '|') AS spellings FROM parse_log "
    "WHERE character_id IS NOT NULL AND server IS NOT NULL GROUP BY character_id "
    "HAVING count(DISTINCT server) >= 2"
)

ROLLING_BOSS_DPS_SQL = """
WITH d AS (SELECT boss_encounter, insert_date, count(*) AS n, sum(CAST(dps AS DOUBLE)) AS s, count(dps) AS k
           FROM parse_log WHERE boss_encounter IS NOT NULL GROUP BY 1, 2)
SELECT a.boss_encounter, a.insert_date, sum(b.n) AS rows_7d,
       CASE WHEN sum(b.k) > 0 THEN sum(b.s) / sum(b.k) END AS avg_dps_7d
FROM d a JOIN d b ON a.boss_encounter = b.boss_encounter
  AND b.insert_date BETWEEN a.insert_date - INTERVAL 6 DAY AND a.insert_date
GROUP BY 1, 2
"""

DAY_OVER_DAY_BOSS_SQL = """
WITH d AS (SELECT boss_encounter, insert_date, avg(CAST(dps AS DOUBLE)) AS avg_dps FROM parse_log
           WHERE boss_encounter IS NOT NULL AND dps IS NOT NULL GROUP BY 1, 2)
SELECT boss_encounter, insert_date, avg_dps, prev AS prev_avg_dps, avg_dps - prev AS change
FROM (SELECT *, lag(avg_dps) OVER (PARTITION BY boss_encounter ORDER BY insert_date) AS prev FROM d)
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT character_id, CAST(date_trunc('week', parse_ts) AS DATE) AS week FROM parse_log
           WHERE character_id IS NOT NULL AND parse_ts IS NOT NULL),
c AS (SELECT character_id, min(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*) AS characters, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (character_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""

STAGING_LAG_PROFILE_SQL = (
    "SELECT insert_date, CAST(insert_date - CAST(parse_ts AS DATE) AS INTEGER) AS lag_days, count(*) AS rows "
    "FROM parse_log GROUP BY 1, 2"
)

STAGING_PROFILE_SQL = (
    "SELECT insert_date, count(*) AS rows, count(DISTINCT unique_id) AS reports, "
    "count(DISTINCT character_id) AS characters, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in PARSE_DATA_COLUMNS)
    + " FROM parse_log GROUP BY insert_date"
)

PARTY_TIME_SPAN_SQL = (
    "SELECT unique_id, min(parse_ts) AS first_ts, max(parse_ts) AS last_ts, "
    "CAST(floor(epoch(max(parse_ts) - min(parse_ts)) / 60) AS BIGINT) AS minutes, "
    "count(DISTINCT CASE WHEN boss_encounter IS NOT NULL AND parse_ts IS NOT NULL "
    "THEN (boss_encounter, parse_ts) END) AS fights FROM parse_log "
    "WHERE insert_date = DATE '{ds}' AND unique_id IS NOT NULL GROUP BY unique_id"
)

FIRST_CLEAR_PER_CHARACTER_SQL = """
WITH r AS (SELECT * FROM parse_log p
           WHERE character_id IS NOT NULL AND boss_encounter IS NOT NULL AND parse_ts IS NOT NULL
             AND unique_id IN (SELECT report_id FROM party_roster WHERE encounter_status = 1)
             AND EXISTS (SELECT 1 FROM party_roster m
                         WHERE m.report_id = p.unique_id AND m.character_id = p.character_id))
SELECT character_id, boss_encounter, min(parse_ts) AS first_clear_ts,
       min(unique_id) FILTER (WHERE parse_ts = t) AS report_id
FROM (SELECT *, min(parse_ts) OVER (PARTITION BY character_id, boss_encounter) AS t FROM r)
GROUP BY 1, 2
"""

CLASS_DPS_BY_BOSS_SQL = """
WITH c AS (SELECT report_id, character_id, insert_date, min(class_id) AS class_id FROM party_roster
           WHERE report_id IS NOT NULL AND character_id IS NOT NULL AND class_id IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT p.boss_encounter, c.class_id, count(*) AS rows, avg(CAST(p.dps AS DOUBLE)) AS avg_dps
FROM parse_log p JOIN c ON c.report_id = p.unique_id AND c.character_id = p.character_id
  AND c.insert_date = p.insert_date
WHERE p.dps IS NOT NULL AND p.boss_encounter IS NOT NULL GROUP BY 1, 2
"""

LATE_STAGING_BY_BOSS_SQL = """
SELECT boss_encounter, CAST(date_trunc('week', insert_date) AS DATE) AS week, count(*) AS rows,
       count(*) FILTER (WHERE insert_date - CAST(parse_ts AS DATE) > 2) AS late_rows,
       count(*) FILTER (WHERE insert_date - CAST(parse_ts AS DATE) > 2) / count(*) AS late_share
FROM parse_log WHERE boss_encounter IS NOT NULL AND parse_ts IS NOT NULL GROUP BY 1, 2
"""

BOSS_CLEAR_RATE_BY_WEEK_SQL = """
WITH r AS (
  SELECT report_id, max(CASE WHEN encounter_status = 1 THEN 1 ELSE 0 END) AS cleared FROM party_roster
  WHERE report_id IS NOT NULL AND encounter_status IS NOT NULL GROUP BY 1
), f AS (
  SELECT DISTINCT unique_id, boss_encounter, CAST(date_trunc('week', parse_ts) AS DATE) AS week FROM parse_log
  WHERE boss_encounter IS NOT NULL
)
SELECT boss_encounter, week, count(*) AS reports, sum(cleared) AS cleared, sum(cleared) / count(*) AS clear_rate
FROM f JOIN r ON r.report_id = f.unique_id WHERE week IS NOT NULL GROUP BY 1, 2
"""
