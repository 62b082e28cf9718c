"""Landed CSV exports, held one row per text line, turned into typed tables.

Two exports land under ``landing/<kind>/<day>/<file>.csv``: performance records
(``parse_export``) and party reviews (``party_review``). Line 1 of a file is its
header and empty lines carry no data.

- ``load_parse_csv`` is the strict bulk load: a file with any bad line is rejected
  whole and the rest are appended to a typed table with declared lengths.
- ``quarantine_csv_lines`` is the forgiving load: good lines of every file are
  appended and each bad line is set aside with the first check it fails.
- ``scan_roster_csv`` reads party reviews leniently (unreadable values become NULL)
  and lands them as the dated raw roster.
- ``csv_file_check`` reports per file whether a strict load would accept it.

Every step is a projection or a per-file aggregate over the lines; file-level
verdicts are aggregated partially per task and joined back, so a very large file is
never handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions import csvtext
from raidlake.schemas import (
    LANDING_KINDS,
    PARSE_DATA_COLUMNS,
    PARSE_TEXT_LIMITS,
    PARSE_EXPORT_HEADER,
    ROSTER_CSV_COLUMNS,
)
from raidlake.session import work_folder
from raidlake.sources import tables

PARSE_PREFIX = "landing/parse_export/"
ROSTER_PREFIX = "landing/party_review/"

# Checks of a parse export line, in the order they are reported.
PARSE_LINE_CHECKS = ["field_count", "parse", "parse_ts", "dps", "length"]

PARSE_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  file_name STRING,
  zone VARCHAR(10),
  boss_encounter VARCHAR(20),
  character_id VARCHAR(50),
  parse INT,
  parse_ts TIMESTAMP_NTZ,
  dps DECIMAL(8,3),
  unique_id VARCHAR(30),
  server VARCHAR(20)
) USING parquet LOCATION '{location}'
"""

QUARANTINE_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  file_name STRING, line_no BIGINT, line STRING, reason STRING
) USING parquet LOCATION '{location}'
"""


def landing_day(file_name: str = "file_name") -> Column:
    """The date named by a file's folder, or NULL."""
    return csvtext.path_part(F.col(file_name), 2).try_cast("date")


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files under ``prefix`` without the header line and empty lines."""
    return lines.where(
        F.col("file_name").startswith(prefix) & (F.col("line_no") != 1) & (F.col("line") != "")
    )


def split_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """Split every line once into ``_fields``, then project each named field as text.

    The split runs in its own projection so that the regular expression is evaluated
    once per line, not once per field reference.
    """
    split = lines.select(
        "*", csvtext.raw_fields(F.col("line")).alias("_fields")
    ).select(
        "*",
        F.size("_fields").alias("_count"),
        csvtext.is_well_formed(F.col("_fields"), F.col("line")).alias("_well_formed"),
        *[csvtext.field_value(F.col("_fields"), i).alias(f"_v_{c}") for i, c in enumerate(names)],
    )
    return split.drop("_fields")


def _parse_line_reason(count: Column, well_formed: Column, values: dict[str, Column]) -> Column:
    too_long = F.lit(False)
    for name, limit in PARSE_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(values[name]) > limit, F.lit(False))
    parse, ts, dps = values["parse"], values["parse_ts"], values["dps"]
    return (
        F.when((count != len(PARSE_DATA_COLUMNS)) | ~well_formed, "field_count")
        .when(parse.isNotNull() & ~csvtext.is_integer_text(parse), "parse")
        .when(ts.isNotNull() & ~csvtext.is_timestamp_text(ts), "parse_ts")
        .when(dps.isNotNull() & ~csvtext.fits_decimal(dps, 8, 3), "dps")
        .when(too_long, "length")
    )


def parse_export_rows(lines: DataFrame) -> DataFrame:
    """Every data line of the parse exports, typed, with ``reason`` NULL when valid."""
    data = split_lines(data_lines(lines, PARSE_PREFIX), PARSE_DATA_COLUMNS)
    values = {c: F.col(f"_v_{c}") for c in PARSE_DATA_COLUMNS}
    reason = _parse_line_reason(F.col("_count"), F.col("_well_formed"), values)
    typed = {
        "parse": values["parse"].try_cast("int"),
        "parse_ts": values["parse_ts"].try_cast("timestamp_ntz"),
        "dps": values["dps"].try_cast("decimal(8,3)"),
    }
    return data.select(
        "file_name",
        "line_no",
        "line",
        *[typed.get(c, values[c]).alias(c) for c in PARSE_DATA_COLUMNS],
        reason.alias("reason"),
    )


def roster_line_is_bad(count: Column, well_formed: Column, status: Column) -> Column:
    wrong_count = (count != len(ROSTER_CSV_COLUMNS)) | ~well_formed
    bad_status = F.coalesce(status != "", F.lit(False)) & ~status.rlike(csvtext.INTEGER_PATTERN)
    return wrong_count | F.coalesce(bad_status, F.lit(False))


def roster_review_rows(lines: DataFrame) -> DataFrame:
    """Party-review data lines bound by position, typed leniently, with their landing day."""
    data = split_lines(data_lines(lines, ROSTER_PREFIX), ROSTER_CSV_COLUMNS)
    values = {c: F.col(f"_v_{c}") for c in ROSTER_CSV_COLUMNS}
    status = values["encounter_status"]
    values["encounter_status"] = F.when(status.rlike(csvtext.INTEGER_PATTERN), status.try_cast("int"))
    return data.select(
        "file_name",
        "line_no",
        *[values[c].alias(c) for c in ROSTER_CSV_COLUMNS],
        landing_day().alias("insert_date"),
    )


def file_check(lines: DataFrame) -> DataFrame:
    """One row per landed file: kind, day, header check, data and bad line counts."""
    kind = csvtext.path_part(F.col("file_name"), 1)
    header = F.create_map(*[F.lit(x) for kv in LANDING_KINDS.items() for x in kv])[kind]
    is_data = (F.col("line_no") != 1) & (F.col("line") != "")
    split = split_lines(lines, PARSE_DATA_COLUMNS)
    parse_values = {c: F.col(f"_v_{c}") for c in PARSE_DATA_COLUMNS}
    parse_bad = _parse_line_reason(F.col("_count"), F.col("_well_formed"), parse_values).isNotNull()
    # Roster lines bind the same positions; encounter_status is their second field.
    roster_bad = roster_line_is_bad(F.col("_count"), F.col("_well_formed"), F.col("_v_boss_encounter"))
    bad = F.when(kind == "parse_export", parse_bad).when(kind == "party_review", roster_bad).otherwise(False)
    per_file = split.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.coalesce(F.col("line") == header, F.lit(False)))).alias("_header"),
        F.sum(is_data.cast("long")).alias("data_lines"),
        F.sum((is_data & bad).cast("long")).alias("bad_lines"),
    )
    header_ok = F.coalesce(F.col("_header"), F.lit(False))
    return per_file.select(
        "file_name",
        csvtext.path_part(F.col("file_name"), 1).alias("kind"),
        landing_day().alias("day"),
        header_ok.alias("header_ok"),
        "data_lines",
        "bad_lines",
        (header_ok & (F.col("bad_lines") == 0)).alias("accepted"),
    )


def create_parse_table(spark: SparkSession, name: str, location: str) -> None:
    """The typed parse table with the source's declared text lengths, if absent."""
    spark.sql(PARSE_TABLE_DDL.format(name=name, location=location))


def typed_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """``parse_export_rows`` written to the shared work folder and read back.

    Loads read these rows twice. Stored, they are split only once, take no executor
    memory and outlive the executors that typed them.
    """
    rows, path = parse_export_rows(lines), work_folder(spark, "typed_lines")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_parse_files(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Append the parse export files that hold no bad line; reject the others whole.

    Columns are inserted by position in the table's declared order. The append is one
    Spark job with a job-level commit: the table gains all accepted files or, if the
    job fails, nothing.
    """
    create_parse_table(spark, table, location)
    rows = typed_lines(spark, lines)
    verdicts = rows.groupBy("file_name").agg(F.max(F.col("reason").isNotNull()).alias("_rejected"))
    good_files = verdicts.where(~F.col("_rejected")).select("file_name")
    accepted = rows.join(good_files, "file_name", "left_semi")
    accepted.select("file_name", *PARSE_DATA_COLUMNS).write.insertInto(table)
    return spark.table(table)


def quarantine_parse_lines(
    spark: SparkSession, lines: DataFrame, table: str, location: str, quarantine: str, quarantine_location: str
) -> DataFrame:
    """Append good lines to the parse table and bad lines, with reasons, to a quarantine table."""
    create_parse_table(spark, table, location)
    spark.sql(QUARANTINE_TABLE_DDL.format(name=quarantine, location=quarantine_location))
    rows = typed_lines(spark, lines)
    rows.where(F.col("reason").isNull()).select("file_name", *PARSE_DATA_COLUMNS).write.insertInto(table)
    rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.insertInto(quarantine)
    return spark.table(quarantine)


def land_roster_reviews(lines: DataFrame, raw_root: str) -> None:
    """Write each landing day's roster rows to ``raw_root/insert_date=<day>``.

    Only the days present in the input are replaced (dynamic partition overwrite).
    """
    (
        roster_review_rows(lines)
        .hint("rebalance", F.col("insert_date"))  # few files per day
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("insert_date")
        .parquet(raw_root)
    )


# ---------------------------------------------------------------- jobs over a folder


def _table_name(prefix: str, location: str) -> str:
    return f"{prefix}_{location.rsplit('/', 1)[-1]}"


def load_parse_csv(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "parse_table")
    table = _table_name("parse_load", root)
    loaded = load_parse_files(spark, tables.landing_lines(spark, folder), table, root)
    return loaded.select("file_name", *PARSE_DATA_COLUMNS)


def quarantine_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "parse_quarantine")
    return quarantine_parse_lines(
        spark,
        tables.landing_lines(spark, folder),
        _table_name("parse_good", root),
        f"{root}/parses",
        _table_name("parse_bad", root),
        f"{root}/quarantine",
    )


def scan_roster_csv(spark: SparkSession, folder: str) -> DataFrame:
    raw_root = f"{work_folder(spark, 'lake')}/raw/roster"
    land_roster_reviews(tables.landing_lines(spark, folder), raw_root)
    # The schema is declared, since there is no file to take it from if no review has landed.
    values = ", ".join(f"{c} {'int' if c == 'encounter_status' else 'string'}" for c in ROSTER_CSV_COLUMNS)
    landed = spark.read.schema(f"file_name string, line_no bigint, {values}, insert_date date").parquet(raw_root)
    return landed.select("file_name", "line_no", *ROSTER_CSV_COLUMNS, "insert_date")


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return file_check(tables.landing_lines(spark, folder))


# ------------------------------------ the same results as plain SQL (DuckDB dialect)

_PAT = csvtext.FIELD_PATTERN.replace('*+', '*')


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN {x} LIKE '\"%\"' AND length({x}) >= 2 THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') "
        f"WHEN {x} = '' THEN NULL ELSE {x} END"
    )


def _fields_sql(prefix: str, names: list[str]) -> str:
    cols = ", ".join(f"{_unquote(f'f[{i + 1}]')} AS {c}" for i, c in enumerate(names))
    return (
        "SELECT file_name, line_no, line, len(f) AS nf, "
        f"length(array_to_string(regexp_extract_all(',' || line, '{_PAT}', 0), '')) = length(line) + 1 AS wf, "
        f"{cols} FROM (SELECT *, regexp_extract_all(',' || line, '{_PAT}', 1) AS f FROM landing_lines "
        f"WHERE file_name LIKE '{prefix}%' AND line_no <> 1 AND line <> '')"
    )


_PARSE_REASON_SQL = (
    "CASE WHEN nf <> 8 OR NOT wf THEN 'field_count' "
    f"WHEN parse IS NOT NULL AND NOT (regexp_matches(parse, '{csvtext.INTEGER_PATTERN}') "
    "AND TRY_CAST(parse AS INTEGER) IS NOT NULL) THEN 'parse' "
    f"WHEN parse_ts IS NOT NULL AND NOT (regexp_matches(parse_ts, '{csvtext.TIMESTAMP_PATTERN}') "
    "AND TRY_CAST(parse_ts AS TIMESTAMP) IS NOT NULL) THEN 'parse_ts' "
    f"WHEN dps IS NOT NULL AND NOT (regexp_matches(dps, '{csvtext.DECIMAL_PATTERN}') "
    "AND TRY_CAST(dps AS DECIMAL(8,3)) IS NOT NULL) THEN 'dps' "
    "WHEN coalesce(length(zone) > 10, false) OR coalesce(length(boss_encounter) > 20, false) "
    "OR coalesce(length(character_id) > 50, false) OR coalesce(length(unique_id) > 30, false) "
    "OR coalesce(length(server) > 20, false) THEN 'length' END"
)

_PARSE_ROWS_SQL = (
    f"(SELECT *, {_PARSE_REASON_SQL} AS reason FROM ({_fields_sql(PARSE_PREFIX, PARSE_DATA_COLUMNS)}))"
)

_TYPED_PARSE = (
    "file_name, zone, boss_encounter, character_id, TRY_CAST(parse AS INTEGER) AS parse, "
    "TRY_CAST(parse_ts AS TIMESTAMP) AS parse_ts, TRY_CAST(dps AS DECIMAL(8,3)) AS dps, unique_id, server"
)

LOAD_PARSE_CSV_SQL = (
    f"SELECT {_TYPED_PARSE} FROM {_PARSE_ROWS_SQL} r WHERE file_name NOT IN "
    f"(SELECT file_name FROM {_PARSE_ROWS_SQL} b WHERE reason IS NOT NULL)"
)

GOOD_PARSE_LINES_SQL = f"SELECT {_TYPED_PARSE} FROM {_PARSE_ROWS_SQL} WHERE reason IS NULL"

QUARANTINE_CSV_LINES_SQL = f"SELECT file_name, line_no, line, reason FROM {_PARSE_ROWS_SQL} WHERE reason IS NOT NULL"

SCAN_ROSTER_CSV_SQL = (
    "SELECT file_name, line_no, report_id, CASE WHEN regexp_matches(encounter_status, "
    f"'{csvtext.INTEGER_PATTERN}') THEN TRY_CAST(encounter_status AS INTEGER) END AS encounter_status, "
    "character_id, class_id, class_role, party_spot, query_date, "
    "TRY_CAST(split_part(file_name, '/', 3) AS DATE) AS insert_date FROM ("
    + _fields_sql(ROSTER_PREFIX, ROSTER_CSV_COLUMNS)
    + ")"
)

CSV_FILE_CHECK_SQL = (
    "WITH p AS (SELECT file_name, line_no, reason IS NOT NULL AS bad FROM " + _PARSE_ROWS_SQL + "), "
    "r AS (SELECT file_name, line_no, (nf <> 7 OR NOT wf OR (coalesce(encounter_status <> '', false) "
    f"AND NOT regexp_matches(encounter_status, '{csvtext.INTEGER_PATTERN}'))) AS bad FROM ("
    + _fields_sql(ROSTER_PREFIX, ROSTER_CSV_COLUMNS)
    + ")), b AS (SELECT * FROM p UNION ALL SELECT * FROM r), "
    "f AS (SELECT file_name, split_part(file_name, '/', 2) AS kind, "
    "TRY_CAST(split_part(file_name, '/', 3) AS DATE) AS day, "
    "coalesce(bool_or(line_no = 1 AND line = CASE split_part(file_name, '/', 2) "
    f"WHEN 'parse_export' THEN '{PARSE_EXPORT_HEADER}' WHEN 'party_review' THEN '{LANDING_KINDS['party_review']}' "
    "END), false) AS header_ok, count(*) FILTER (WHERE line_no <> 1 AND line <> '') AS data_lines "
    "FROM landing_lines GROUP BY 1) "
    "SELECT f.file_name, kind, day, header_ok, data_lines, "
    "(SELECT count(*) FROM b WHERE b.file_name = f.file_name AND bad) AS bad_lines, "
    "header_ok AND (SELECT count(*) FROM b WHERE b.file_name = f.file_name AND bad) = 0 AS accepted FROM f"
)
