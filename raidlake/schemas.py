"""Declared schemas and fixed values of the data model, defined once."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a staged performance record, in the export's declared order.
PARSE_DATA_COLUMNS = [
    "zone",
    "boss_encounter",
    "character_id",
    "parse",
    "parse_ts",
    "dps",
    "unique_id",
    "server",
]
PARSE_COLUMNS = PARSE_DATA_COLUMNS + ["insert_date"]

PARSE_DATA_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("boss_encounter", T.StringType()),
        T.StructField("character_id", T.StringType()),
        T.StructField("parse", T.IntegerType()),
        T.StructField("parse_ts", T.TimestampNTZType()),
        T.StructField("dps", T.DecimalType(8, 3)),
        T.StructField("unique_id", T.StringType()),
        T.StructField("server", T.StringType()),
    ]
)
PARSE_SCHEMA = T.StructType(PARSE_DATA_SCHEMA.fields + [T.StructField("insert_date", T.DateType())])

# Declared text lengths of the source parse table, in characters.
PARSE_TEXT_LIMITS = {
    "zone": 10,
    "boss_encounter": 20,
    "character_id": 50,
    "unique_id": 30,
    "server": 20,
}

# The seven roster CSV columns, bound by position, then the landing day.
ROSTER_CSV_COLUMNS = [
    "report_id",
    "encounter_status",
    "character_id",
    "class_id",
    "class_role",
    "party_spot",
    "query_date",
]
ROSTER_COLUMNS = ROSTER_CSV_COLUMNS + ["insert_date"]

ROSTER_CSV_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("encounter_status", T.IntegerType()),
        T.StructField("character_id", T.StringType()),
        T.StructField("class_id", T.StringType()),
        T.StructField("class_role", T.StringType()),
        T.StructField("party_spot", T.StringType()),
        T.StructField("query_date", T.StringType()),
    ]
)
ROSTER_SCHEMA = T.StructType(ROSTER_CSV_SCHEMA.fields + [T.StructField("insert_date", T.DateType())])

# Text lines of landed files, stored by the day that the file's path names.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

# The eight party spots as they appear in the roster, and their output columns.
SPOT_VALUES = ["1", "2", "3", "4", "5", "6", "7", "8"]
SPOT_COLUMNS = [f"spot_{k}" for k in SPOT_VALUES]

# Spot pairs whose equal classes make a party non-unique under the pair rule.
SPOT_PAIRS = [("spot_1", "spot_2"), ("spot_3", "spot_4"), ("spot_5", "spot_6"), ("spot_7", "spot_8")]

# Role of each group of spots: two tanks, two healers, four damage dealers.
ROLE_SPOTS = {
    "tank": ["spot_1", "spot_2"],
    "healer": ["spot_3", "spot_4"],
    "dps": ["spot_5", "spot_6", "spot_7", "spot_8"],
}

PARTY_COLUMNS = ["report_id", "party_status"] + SPOT_COLUMNS

PARTY_SCHEMA = T.StructType(
    [T.StructField("report_id", T.StringType()), T.StructField("party_status", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in SPOT_COLUMNS]
)

METRIC_COLUMNS = ["report_id", "party_dps", "party_score"] + SPOT_COLUMNS + ["insert_date"]

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("party_dps", T.DecimalType(10, 3)),
        T.StructField("party_score", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SPOT_COLUMNS]
    + [T.StructField("insert_date", T.TimestampNTZType())]
)
# Declared text lengths of the metric table, in characters.
METRIC_TEXT_LIMITS = {"report_id": 50} | {spot: 20 for spot in SPOT_COLUMNS}
# The stored metric table carries the run date once more as its partition column.
METRIC_TABLE_SCHEMA = T.StructType(METRIC_SCHEMA.fields + [T.StructField("day", T.DateType())])

# Header lines of the two landed CSV exports.
PARSE_EXPORT_HEADER = "Zone,BossEncounter,CharacterID,Parse,Date,DPS,UniqueID,Server"
PARTY_REVIEW_HEADER = "ReportID,EncounterStatus,CharacterID,ClassID,ClassRole,PartySpot,QueryDate"
LANDING_KINDS = {"parse_export": PARSE_EXPORT_HEADER, "party_review": PARTY_REVIEW_HEADER}

# Raid zone codes that get their own column in the server-by-zone matrix.
ZONE_CODES = ["ASHVAULT", "MIREDEEP", "GLOAMSPIRE", "CINDERHOLD", "FROSTWAKE", "TIDEWORN"]

# Role names as the roster spells them when clean.
ROLES = ["tank", "healer", "dps"]
