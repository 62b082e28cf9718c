"""CSV line loaders: strict file rejection, quarantine reasons, lenient roster scan.

The landed lines below are made up for the tests, including the deliberately
malformed ones.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.schemas import PARSE_EXPORT_HEADER, PARTY_REVIEW_HEADER
from raidlake.session import work_folder
from raidlake.sources import landing

GOOD = "ASHVAULT,\"Vael, the Hollow\",101,50,2026-03-01 20:56:59.300019,1.2345,RPT,eu-a"


def lines_df(spark, files):
    rows = []
    for name, lines in files.items():
        for no, line in enumerate(lines, start=1):
            rows.append((name, no, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def parse_file(day, name, *data):
    return {f"landing/parse_export/{day}/{name}.csv": [PARSE_EXPORT_HEADER, *data]}


def test_reasons_in_order(spark):
    files = {}
    files.update(parse_file("2026-03-02", "ok", GOOD, '"",q""uote,,7,2026-03-01 00:00:00,2,R,s', ""))
    files.update(parse_file("2026-03-02", "bad", GOOD,
                            "TOO_LONG_ZONE,B,1,x,2026-02-30 00:00:00,1,R,s",   # parse checked first
                            "Z,B,1,2,2026-02-30 00:00:00,1,R,s",             # impossible date
                            "Z,B,1,2,2026-03-01 00:00:00,100000.000,R,s",    # dps too wide
                            "Z,B,1,2,2026-03-01 00:00:00,99999.9995,R,s",    # rounds past the limit
                            "ZONE_ELEVEN,B,1,2,2026-03-01 00:00:00,1,R,s",   # zone of 11 characters
                            "Z,B,1,2,2026-03-01 00:00:00,1,R",               # 7 fields
                            'Z,"B"x,1,2,2026-03-01 00:00:00,1,R,s'))         # text after a closing quote
    rows = {(r["file_name"].split("/")[-1], r["line_no"]): r for r in landing.parse_export_rows(lines_df(spark, files)).collect()}
    assert rows[("ok.csv", 2)]["reason"] is None and rows[("ok.csv", 2)]["dps"] == Decimal("1.235")
    assert rows[("ok.csv", 2)]["boss_encounter"] == "Vael, the Hollow"
    third = rows[("ok.csv", 3)]
    assert third["reason"] is None and third["zone"] == "" and third["boss_encounter"] == 'q""uote'
    assert third["character_id"] is None
    assert ("ok.csv", 4) not in rows  # empty line
    reasons = [rows[("bad.csv", n)]["reason"] for n in range(3, 10)]
    assert reasons == ["parse", "parse_ts", "dps", "dps", "length", "field_count", "field_count"]


def test_strict_load_rejects_whole_files(spark):
    files = {}
    files.update(parse_file("2026-03-02", "ok", GOOD))
    files.update(parse_file("2026-03-02", "bad", GOOD, "Z,B,1,x,2026-03-01 00:00:00,1,R,s"))
    root = work_folder(spark, "test-load")
    table = f"load_{root.rsplit('/', 1)[-1]}"
    loaded = landing.load_parse_files(spark, lines_df(spark, files), table, root).collect()
    assert [r["file_name"].split("/")[-1] for r in loaded] == ["ok.csv"]
    assert loaded[0]["parse_ts"] == dt.datetime(2026, 3, 1, 20, 56, 59, 300019)
    declared = {f.name: f.metadata for f in spark.table(table).schema.fields}
    assert "VARCHAR(10)" in str(declared["zone"]).upper()


def test_file_check(spark):
    files = {}
    files.update(parse_file("2026-03-02", "ok", GOOD, ""))
    files.update(parse_file("2026-03-02", "bad", GOOD, "Z,B,1,x,2026-03-01 00:00:00,1,R,s"))
    files["landing/party_review/2026-03-03/r.csv"] = [
        "ReportID,Status", "R,1,C,BLW,tank,1,2026-03-03", "R,one,C,BLW,tank,1,2026-03-03", 'R,"",C,BLW,tank,1,2026-03-03',
    ]
    out = {r["file_name"].split("/")[-1]: r for r in landing.file_check(lines_df(spark, files)).collect()}
    assert (out["ok.csv"]["data_lines"], out["ok.csv"]["bad_lines"], out["ok.csv"]["accepted"]) == (1, 0, True)
    assert (out["bad.csv"]["bad_lines"], out["bad.csv"]["accepted"]) == (1, False)
    review = out["r.csv"]
    assert review["kind"] == "party_review" and review["day"] == dt.date(2026, 3, 3)
    assert (review["header_ok"], review["data_lines"], review["bad_lines"], review["accepted"]) == (False, 3, 1, False)


def test_lenient_roster_scan(spark):
    files = {"landing/party_review/2026-03-03/r.csv": [
        PARTY_REVIEW_HEADER,
        "R1,+1,C1,BLW,Tank , 4,2026-03-03,extra",
        "R2,x,C2,,dps",
        " ,007,,MND,healer,3,2026-03-03",
    ]}
    out = {r["line_no"]: r for r in landing.roster_review_rows(lines_df(spark, files)).collect()}
    assert out[2]["encounter_status"] == 1 and out[2]["class_role"] == "Tank " and out[2]["party_spot"] == " 4"
    assert out[3]["encounter_status"] is None and out[3]["class_id"] is None and out[3]["query_date"] is None
    assert out[4]["report_id"] == " " and out[4]["encounter_status"] == 7 and out[4]["character_id"] is None
    assert all(r["insert_date"] == dt.date(2026, 3, 3) for r in out.values())


def test_very_long_and_unclosed_fields(spark):
    """A long quoted field makes its own line bad, and the other file still loads."""
    long_field = '"' + "x" * 100_000 + '""' * 1000 + '"'
    files = parse_file("2026-03-02", "ok", GOOD) | parse_file(
        "2026-03-02", "bad", f"Z,{long_field},1,2,2026-03-01 00:00:00,1,R,s", 'Z,"a"",b,1,2,2026-03-01 00:00:00,1,R'
    )
    lines = lines_df(spark, files)
    reasons = {r["line_no"]: r["reason"] for r in landing.parse_export_rows(lines).where("reason IS NOT NULL").collect()}
    assert reasons == {2: "length", 3: "field_count"}
    root = work_folder(spark, "test-long")
    loaded = landing.load_parse_files(spark, lines, f"long_{root.rsplit('/', 1)[-1]}", root)
    assert [r["zone"] for r in loaded.collect()] == ["ASHVAULT"]


def test_roster_scan_without_reviews(spark):
    folder = work_folder(spark, "test-no-reviews")
    lines_df(spark, parse_file("2026-03-02", "ok", GOOD)).write.parquet(f"{folder}/landing_lines.parquet")
    scanned = landing.scan_roster_csv(spark, folder)
    assert scanned.count() == 0
    assert dict(scanned.dtypes)["insert_date"] == "date" and dict(scanned.dtypes)["encounter_status"] == "int"
