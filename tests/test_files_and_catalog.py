"""File readers, schema conforming, partition registration and table setup.

CSV text written here is made up for the tests, including the deliberately bad values.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from raidlake.schemas import PARSE_DATA_SCHEMA, PARSE_TEXT_LIMITS, ROSTER_CSV_SCHEMA
from raidlake.session import work_folder
from raidlake.sources import csv_files

HEADER = "Zone,BossEncounter,CharacterID,Parse,Date,DPS,UniqueID,Server"
GOOD = 'ASHVAULT,"Vael, the Hollow",101,50,2026-03-01 20:56:59.300019,1.2345,RPT,eu-a'


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def local_folder(spark, job):
    return work_folder(spark, job).replace("file:", "")


def test_strict_read_rounds_and_binds_by_position(spark):
    folder = local_folder(spark, "strict-ok")
    write_text(folder, "a.csv", [HEADER, GOOD])
    row = csv_files.read_csv_strict(spark, folder, PARSE_DATA_SCHEMA, PARSE_TEXT_LIMITS).first()
    assert row["dps"] == Decimal("1.235") and row["boss_encounter"] == "Vael, the Hollow"
    assert row["parse_ts"] == dt.datetime(2026, 3, 1, 20, 56, 59, 300019)


@pytest.mark.parametrize(
    "bad",
    [
        "ZONE_ELEVEN,B,1,2,2026-03-01 00:00:00,1,R,s",
        "Z,B,1,2,2026-03-01 00:00:00,100000.000,R,s",
        "Z,B,1,x,2026-03-01 00:00:00,1,R,s",
    ],
)
def test_strict_read_fails_on_bad_values(spark, bad):
    folder = local_folder(spark, "strict-bad")
    write_text(folder, "a.csv", [HEADER, GOOD, bad])
    with pytest.raises(Exception):
        csv_files.read_csv_strict(spark, folder, PARSE_DATA_SCHEMA, PARSE_TEXT_LIMITS).collect()


def test_lenient_read_keeps_rows(spark):
    folder = local_folder(spark, "lenient")
    write_text(folder, "r.csv", [
        "ReportID,EncounterStatus,CharacterID,ClassID,ClassRole,PartySpot,QueryDate",
        "R1,one,C1,BLW,tank,1,2026-03-03",
        "R2,1,C2,,dps",
        "R3,1,C3,MND,healer,3,2026-03-03,extra",
        "R4,1, ,MND,healer,3,2026-03-03",
    ])
    rows = {r["report_id"]: r for r in csv_files.read_csv_lenient(spark, folder, ROSTER_CSV_SCHEMA).collect()}
    assert rows["R1"]["encounter_status"] is None and rows["R1"]["class_id"] == "BLW"
    assert rows["R2"]["class_id"] is None and rows["R2"]["query_date"] is None
    assert rows["R3"]["query_date"] == "2026-03-03"
    assert rows["R4"]["character_id"] == " "
