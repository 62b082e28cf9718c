"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from raidlake.schemas import PARSE_SCHEMA, ROSTER_SCHEMA

ROLE_BY_SPOT = ["tank", "tank", "healer", "healer", "dps", "dps", "dps", "dps"]


def roster_rows(lineups, insert_date=dt.date(2021, 6, 23)):
    """Expand ``(report, status, query_date, [spot classes])`` into one row per spot.

    A class of None drops that member's class (the row stays, with a NULL class);
    a tuple puts several rows on the same spot.
    """
    rows = []
    for report, status, query_date, classes in lineups:
        for spot, cls in enumerate(classes, start=1):
            for one in cls if isinstance(cls, tuple) else (cls,):
                rows.append(
                    (report, status, f"C{report}{spot}", one, ROLE_BY_SPOT[spot - 1], str(spot), query_date, insert_date)
                )
    return rows


def roster_df(spark, rows):
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def parse_row(unique_id, parse, dps, insert_date=dt.date(2021, 6, 23), **kw):
    values = {
        "zone": "Z0",
        "boss_encounter": "B0",
        "character_id": "C1",
        "parse": parse,
        "parse_ts": dt.datetime(2021, 6, 22, 20, 0, 0),
        "dps": None if dps is None else Decimal(dps),
        "unique_id": unique_id,
        "server": "s1",
        "insert_date": insert_date,
    }
    values.update(kw)
    return tuple(values[f.name] for f in PARSE_SCHEMA.fields)


def parses_df(spark, rows):
    return spark.createDataFrame(rows, PARSE_SCHEMA)
