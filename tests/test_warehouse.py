"""The warehouse shows every stored day by name, whoever stored it."""

from __future__ import annotations

import datetime as dt
import os

from raidlake.plans import  warehouse
import compare
import pytest

D1, D2, D3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
LINEUP = ["T0", "T1", "H0", "H1", "D0", "D1", "D2", "D3"]


def metric_row(report, day, spot="T0"):
    return (report, None, 7, spot, *[None] * 7, dt.datetime(day.year, day.month, day.day), day)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    compare.assert_matches_sql(warehouse.warehouse_tables(spark, folder), folder, warehouse.WAREHOUSE_TABLES_SQL)
