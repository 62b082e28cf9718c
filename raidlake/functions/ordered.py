"""Ordered computations within groups that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(value)`` sends every row of a group to one task;
when one boss or one character holds a third of the data, that task holds a third of
the job. These helpers instead range-partition on ``(group, value)``, so a large group
is cut into slices of bounded size, work inside each slice, and carry what crosses a
slice boundary through a table with one row per (group, slice). That table has at
most ``slices + groups`` rows, and a single group contributes at most ``slices`` rows
to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlake.functions.parts import part_count
from raidlake.session import stored

SLICE = "_slice"


def _sliced(df: DataFrame, columns: Sequence[str], num_slices: int | None) -> DataFrame:
    """Range-partition on ``columns`` and record each row's slice, written once.

    The slice assignment is read by two branches of the plan (work inside the slice,
    and the per-slice totals). Range bounds come from sampling, so two separate runs
    of the exchange could cut the data differently; storing the assignment in
    the shared checkpoint folder makes both branches see the same slices, survives
    lost executors and cuts the lineage.
    """
    ranged = df.repartitionByRange(_slices(df, num_slices), *columns).withColumn(SLICE, F.spark_partition_id())
    return stored(ranged, "slices")


def _slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_ranks(
    df: DataFrame, groups: Sequence[str], value: str, num_slices: int | None = None
) -> DataFrame:
    """Rank statistics of every distinct value within its group.

    Returns one row per distinct ``(groups, value)`` with ``cnt`` (rows with that
    value), ``below`` (rows of the group with a smaller value) and ``n`` (rows of the
    group). Rows whose group or value is NULL must be removed by the caller.
    """
    groups = list(groups)
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranged = _sliced(hist, [*groups, value], num_slices)
    before = Window.partitionBy(*groups, SLICE).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_below_in_slice", F.coalesce(F.sum("cnt").over(before), F.lit(0)))
    per_slice = ranged.groupBy(*groups, SLICE).agg(F.sum("cnt").alias("_slice_rows"))
    earlier = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *groups,
        SLICE,
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_slice_rows").over(Window.partitionBy(*groups)).alias("n"),
    )
    return local.join(offsets, [*groups, SLICE]).select(
        *groups,
        value,
        "cnt",
        (F.col("_offset") + F.col("_below_in_slice")).alias("below"),
        "n",
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    num_slices: int | None = None,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation.

    For probability p the result is the value at 0-based position p*(n-1) of the
    group's ascending values, interpolated between the two neighbours when the
    position is fractional. Returns one row per group with ``n`` and one double
    column per entry of ``probabilities``.
    """
    groups = list(groups)
    ranks = value_ranks(df, groups, value, num_slices).withColumn(
        "_v", F.col(value).cast("double")
    )

    def holds(pos):
        return (F.col("below") <= pos) & (pos < F.col("below") + F.col("cnt"))

    aggs = [F.max("n").alias("n")]
    for name, p in probabilities.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(holds(lo), F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(holds(hi), F.col("_v"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    per_group = ranks.groupBy(*groups).agg(*aggs)
    out = [*groups, "n"]
    for name in probabilities:
        lo, hi, frac = (F.col(f"_{name}_{s}") for s in ("lo", "hi", "frac"))
        out.append((lo + frac * (hi - lo)).alias(name))
    return per_group.select(*out)


def sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, num_slices: int | None = None
) -> DataFrame:
    """Split each key's distinct timestamps into sessions.

    A session starts at the key's first timestamp and at every timestamp more than
    ``gap_seconds`` after the previous one (exactly the gap stays in the session).
    Returns one row per session: key, session_start, session_end and events.
    """
    parts = part_count(df)
    points = df.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    points = points.repartition(parts, key, ts).distinct()
    # Slices and what follows are dealt into as many parts, so a task's share stays the same.
    ranged = _sliced(points, [key, ts], num_slices or parts).repartition(parts, key, SLICE)
    in_slice = Window.partitionBy(key, SLICE).orderBy(ts)
    local = ranged.withColumn("_prev", F.lag(ts).over(in_slice))
    bounds = ranged.groupBy(key, SLICE).agg(F.max(ts).alias("_last"))
    bounds = bounds.withColumn(
        "_prev_slice_last", F.lag("_last").over(Window.partitionBy(key).orderBy(SLICE))
    ).drop("_last")
    flagged = local.join(bounds, [key, SLICE]).withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_prev_slice_last"))
    )
    too_far = (F.col(ts) - F.col("_prev")) > F.expr(f"INTERVAL '{int(gap_seconds)}' SECOND")
    flagged = flagged.withColumn(
        "_start", F.when(F.col("_prev").isNull() | too_far, F.col(ts))
    ).select(key, ts, SLICE, "_start")
    starts = flagged.groupBy(key, SLICE).agg(F.max("_start").alias("_slice_start"))
    starts = starts.withColumn(
        "_carried",
        F.max("_slice_start").over(
            Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_slice_start")
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = flagged.withColumn("_local_start", F.max("_start").over(running)).join(
        starts, [key, SLICE]
    )
    assigned = assigned.withColumn(
        "session_start", F.coalesce(F.col("_local_start"), F.col("_carried"))
    )
    return assigned.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("events")
    )
