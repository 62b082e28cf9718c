"""Dealing rows out so that what one task holds does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

PART_ROWS = 500_000


def part_count(rows: DataFrame) -> int:
    """How many parts of about ``PART_ROWS`` rows ``rows`` needs, and at least one per core.

    Counts the rows; of a stored table that reads only the files' footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PART_ROWS))


def equal_together(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with those that are equal in ``columns`` in one part, for a grouping by them.

    Meant for columns in which few rows are equal: to combine rows before the shuffle,
    as Spark otherwise does, a task then keeps all the rows that it reads in memory.
    """
    return rows.repartition(part_count(rows), *columns)
