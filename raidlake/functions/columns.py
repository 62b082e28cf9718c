"""Column expressions shared by the operators; all are built-in Spark expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidlake.schemas import SPOT_COLUMNS, SPOT_PAIRS


def pair_status(pairs: Sequence[tuple[str, str]] = SPOT_PAIRS) -> Column:
    """0 when any pair holds the same class on both sides, else 1.

    Comparisons are three-valued: a pair with an empty side is not a repeat, and a
    condition that comes out NULL takes the ``otherwise`` branch.
    """
    repeat = functools.reduce(operator.or_, [F.col(a) == F.col(b) for a, b in pairs])
    return F.when(repeat, F.lit(0)).otherwise(F.lit(1)).cast("int")


def filled_spots(spots: Sequence[str] = SPOT_COLUMNS) -> Column:
    """Array of the non-NULL spot values."""
    return F.array_compact(F.array(*[F.col(c) for c in spots]))


def distinct_status(spots: Sequence[str] = SPOT_COLUMNS) -> Column:
    """1 when no class occurs twice among the filled spots, else 0."""
    filled = filled_spots(spots)
    return F.when(F.size(F.array_distinct(filled)) == F.size(filled), 1).otherwise(0).cast("int")


def all_filled(spots: Sequence[str] = SPOT_COLUMNS) -> Column:
    return functools.reduce(operator.and_, [F.col(c).isNotNull() for c in spots])


def composition(spots: Sequence[str] = SPOT_COLUMNS, sep: str = ",") -> Column:
    """The spot classes sorted ascending (binary order) and joined; repeats kept."""
    return F.array_join(F.array_sort(F.array(*[F.col(c) for c in spots])), sep)


def null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition that treats NULL as equal to NULL on every column."""
    return functools.reduce(operator.and_, [left[c].eqNullSafe(right[c]) for c in columns])


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp without zone."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))
