"""What one task holds stays the same when a table grows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from raidlake.functions import ordered, parts
from raidlake.operators import records
from rows import parse_row, parses_df

START = dt.datetime(2026, 3, 1)


@pytest.fixture
def parses(spark, monkeypatch):
    """400 records an hour apart, each of them twice, where a part takes 20 rows."""
    monkeypatch.setattr(parts, "PART_ROWS", 20)
    rows = [parse_row("R", 1, "1.000", parse_ts=START + dt.timedelta(hours=hour)) for hour in range(400)]
    return parses_df(spark, rows * 2)


def sizes(frame):
    return [row["count"] for row in frame.groupBy(F.spark_partition_id()).count().collect()]


def test_copies_are_counted_in_small_parts(parses):
    found = records.dedupe_parse_log_df(parses)
    assert sum(sizes(found)) == 400 and max(sizes(found)) < 40
    assert found.where("copies = 2").count() == 400


def test_records_are_told_apart_in_small_parts(parses):
    found = records.distinct_records(parses)
    assert sum(sizes(found)) == 400 and max(sizes(found)) < 40


def test_sessions_are_found_in_small_slices(parses, monkeypatch):
    slices = []
    monkeypatch.setattr(ordered, "stored", lambda frame, job, write=ordered.stored: slices.append(write(frame, job)) or slices[-1])
    found = ordered.sessions(parses, "character_id", "parse_ts", 3600).collect()
    assert [tuple(row) for row in found] == [("C1", START, START + dt.timedelta(hours=399), 400)]
    assert slices[0].groupBy(ordered.SLICE).count().agg(F.max("count")).first()[0] < 40
