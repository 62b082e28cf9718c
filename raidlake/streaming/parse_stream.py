"""Structured Streaming jobs over the staged parse records.

The source is the staged parse folder, one ``insert_date=<day>/`` folder per staging
day; Spark's file source picks up each new day's files as they land. Every job is
started with ``trigger(availableNow=True)``: it processes what has arrived (one
micro-batch per landed day when run after each landing) and stops. Progress and
operator state live in the job's checkpoint folder, so a restart after a stop
resumes from the last committed batch: no day is lost or counted twice.

Run a job after each landed day: two results depend on the order in which days arrive
(the first day of a distinct record, and the windows that late rows may still change).
A day may have any number of files. To catch up on many days, give a job ``days``, an
iterator that lands one day at each step: the job then stays up between the days, so its
state is opened once and not once for each day.

Sinks are written by Spark's file sink (exactly-once through its commit log) or under
``<sink>/v=<batch id>``. There a batch writes either the whole of a small result or only
the keys that it changed; the newest row of a key counts. A batch that is replayed after
a restart rewrites its own folder with the same content, so the table is the same
however often it runs.

- totals per staging day: streaming aggregation in complete mode (state: one row per day);
- per-report totals counting each record once: one aggregation per report, whose state is the
  set of the report's distinct records. A day reads and writes the state of its own reports only,
  once each and not once per record;
- hourly dps windows: event-time windows with a 72-hour watermark; rows of a window
  that has ended at or before the watermark of the previous batch are dropped and
  the window's state is evicted;
- distinct records: ``dropDuplicates`` to an append-only file sink;
- live leaderboard, without state: per batch, the top ten per boss of the previous
  leaderboard together with the batch's records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from raidlake.operators.records import leaderboard_order, ranked_dps_records, top_per_group
from raidlake.schemas import PARSE_DATA_COLUMNS, PARSE_DATA_SCHEMA, PARSE_SCHEMA
from raidlake.session import SESSION_DEFAULTS

WATERMARK_DELAY = "72 hours"
WINDOW_SIZE = "1 hour"
LEADERBOARD_SIZE = 10


def parse_stream(spark: SparkSession, source_root: str) -> DataFrame:
    """Stream of staged parse rows; ``insert_date`` comes from the day folder."""
    return spark.readStream.schema(PARSE_SCHEMA).parquet(source_root)


# ------------------------------------------------------------------ snapshot tables


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete snapshots under ``root`` (those with a _SUCCESS marker)."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_snapshot(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete snapshot (older than ``before`` if given), or an empty table."""
    versions = [v for v in snapshot_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v={versions[-1]}")


def read_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all complete batches under ``root``, with their batch id ``v``."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], f"{schema}, v bigint")
    return spark.read.schema(f"{schema}, v bigint").parquet(root).where(F.col("v") <= versions[-1])


def read_changes(spark: SparkSession, root: str, schema: str, key: str) -> DataFrame:
    """The newest row of every key that the complete batches under ``root`` changed."""
    changes = read_versions(spark, root, schema)
    values = [name for name in changes.columns if name not in (key, "v")]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*values), "v").alias("newest"))
    return newest.select(key, "newest.*")


def write_snapshot(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write a complete result, or the changed keys of one, as version ``batch_id``."""
    batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}")


SINGLE_WATERMARK = {
    # By default Spark filters late input with the watermark of two batches back, so that
    # chained stateful operators agree. A query with one stateful operator can use the
    # watermark set after the previous batch, which is the rule the hourly job promises.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Windows that have ended leave the state with the next day's batch, not in one of their own.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings of new state: on disk, in at most one part per core.

    Every batch commits every part, however small, so more parts only add to its time.
    A checkpoint keeps the settings that it was started with.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    names = ("spark.sql.streaming.stateStore.providerClass", "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled")
    return {name: SESSION_DEFAULTS[name] for name in names} | {"spark.sql.shuffle.partitions": str(parts)}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; the session's own values are restored."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(spark: SparkSession, writers: dict, days: Iterable | None = None, settings: dict[str, str] | None = None) -> None:
    """Run the writers, keyed by checkpoint folder, over what has arrived, then stop.

    With ``days``, take its days one by one, each in a batch of its own, as soon as it lands.
    """
    trigger = {"availableNow": True} if days is None else {"processingTime": "0 seconds"}
    started: list[StreamingQuery] = []
    try:
        with _settings(spark, _state_settings(spark) | (settings or {})):
            for checkpoint, writer in writers.items():
                started.append(writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())
        for _ in days or ():
            for query in started:
                query.processAllAvailable()
        if days is None:
            for query in started:
                query.awaitTermination()
    finally:
        for query in started:
            query.stop()


def _versions_under(root: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: write_snapshot(batch, batch_id, root)


# ------------------------------------------------------------- totals per staging day

STAGING_TOTALS_SCHEMA = "insert_date date, rows bigint, total_dps decimal(18,3), total_score bigint"


def staging_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy("insert_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("dps").alias("total_dps"), F.sum("parse").alias("total_score")
    )


def run_staging_totals(
    spark: SparkSession, source_root: str, sink_root: str, checkpoint: str, days: Iterable | None = None
) -> None:
    totals = staging_totals(parse_stream(spark, source_root))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_versions_under(sink_root))
    _run(spark, {checkpoint: writer}, days)


def read_staging_totals(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_snapshot(spark, sink_root, STAGING_TOTALS_SCHEMA)


# -------------------------------------------------------- per-report totals, records once

REPORT_TOTALS_SCHEMA = (
    "unique_id string, records bigint, party_dps decimal(18,3), party_score bigint, last_insert_date date"
)


def _total(records: Column, name: str, kind: str) -> Column:
    """Sum of the values of field ``name`` that are not null, or null if there are none."""
    values = F.filter(F.transform(records, lambda record: record[name]), lambda value: value.isNotNull())
    total = F.aggregate(values, F.lit(0).cast(kind), lambda so_far, value: (so_far + value).cast(kind))
    return F.when(F.size(values) > 0, total)


def report_totals(stream: DataFrame) -> DataFrame:
    """Totals of each report's distinct records, which its state holds together."""
    data = [name for name in PARSE_DATA_COLUMNS if name != "unique_id"]
    reports = stream.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(
        F.collect_set(F.struct(*data)).alias("seen"), F.max("insert_date").alias("last_insert_date")
    )
    seen = F.col("seen")
    return reports.select(
        "unique_id",
        F.size(seen).cast("bigint").alias("records"),
        _total(seen, "dps", "decimal(18,3)").alias("party_dps"),
        _total(seen, "parse", "bigint").alias("party_score"),
        "last_insert_date",
    )


def run_report_totals(
    spark: SparkSession, source_root: str, sink_root: str, checkpoint: str, days: Iterable | None = None
) -> None:
    writer = report_totals(parse_stream(spark, source_root)).writeStream.outputMode("update")
    _run(spark, {checkpoint: writer.foreachBatch(_versions_under(sink_root))}, days)


def read_report_totals(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_changes(spark, sink_root, REPORT_TOTALS_SCHEMA, "unique_id")


# -------------------------------------------------------------------- hourly windows

HOURLY_SCHEMA = "window_start timestamp_ntz, rows bigint, total_dps decimal(18,3)"


def hourly_dps(stream: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW_SIZE) -> DataFrame:
    """Hourly windows of fight time with a watermark.

    Watermarks need a zoned timestamp, so the fight time (stored without zone) is
    read as a timestamp in the session time zone (UTC in this library's sessions)
    and window starts are turned back into timestamps without zone.
    """
    timed = (
        stream.where(F.col("parse_ts").isNotNull())
        .withColumn("_event_time", F.col("parse_ts").cast("timestamp_ltz"))
        .withWatermark("_event_time", delay)
    )
    windows = timed.groupBy(F.window("_event_time", size)).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("dps").alias("total_dps")
    )
    return windows.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"), "rows", "total_dps")


def run_hourly_dps(
    spark: SparkSession, source_root: str, sink_root: str, checkpoint: str, days: Iterable | None = None
) -> None:
    windows = hourly_dps(parse_stream(spark, source_root))
    writer = windows.writeStream.outputMode("update").foreachBatch(_versions_under(sink_root))
    _run(spark, {checkpoint: writer}, days, SINGLE_WATERMARK)


def read_hourly_dps(spark: SparkSession, sink_root: str) -> DataFrame:
    return read_changes(spark, sink_root, HOURLY_SCHEMA, "window_start")


# ------------------------------------------------------------------ distinct records


def distinct_records(stream: DataFrame) -> DataFrame:
    first = stream.dropDuplicates(PARSE_DATA_COLUMNS)
    return first.select(*PARSE_DATA_COLUMNS, F.col("insert_date").alias("first_insert_date"))


def run_distinct_records(
    spark: SparkSession, source_root: str, sink_root: str, checkpoint: str, days: Iterable | None = None
) -> None:
    records = distinct_records(parse_stream(spark, source_root))
    writer = records.writeStream.outputMode("append").format("parquet").option("path", sink_root)
    _run(spark, {checkpoint: writer}, days)


def read_distinct_records(spark: SparkSession, sink_root: str) -> DataFrame:
    return spark.read.parquet(sink_root).select(*PARSE_DATA_COLUMNS, "first_insert_date")


# ----------------------------------------------------------------- live leaderboard

LEADERBOARD_SCHEMA = T.StructType([*PARSE_DATA_SCHEMA.fields, T.StructField("rank", T.IntegerType())])


def contenders(records: DataFrame, k: int) -> DataFrame:
    """``records`` without most of those that cannot be among the ``k`` best distinct ones of their boss.

    Each boss's records are dealt by hash into more than ``k`` groups. The best of different groups
    are different records, so nothing below the k-th best of them can reach the board. Only these
    few are combined; the records themselves are neither shuffled nor held.
    """
    group = F.pmod(F.xxhash64(*PARSE_DATA_COLUMNS), F.lit(8 * k)).alias("_group")
    best = records.groupBy("boss_encounter", group).agg(F.max("dps").alias("_best"))
    lowest = best.groupBy("boss_encounter").agg(F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(k - 1)).alias("_lowest"))
    within = F.col("_lowest").isNull() | (F.col("dps") >= F.col("_lowest"))
    return records.join(F.broadcast(lowest), "boss_encounter").where(within).select(*PARSE_DATA_COLUMNS)


def run_live_leaderboard(
    spark: SparkSession,
    source_root: str,
    sink_root: str,
    checkpoint: str,
    days: Iterable | None = None,
    k: int = LEADERBOARD_SIZE,
) -> None:
    """Rewrite the board with every batch.

    The board stores all eight data columns, so a copy of a record on it is recognised
    whenever it arrives; a copy of any other record ranks below the board again.
    """

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(batch.sparkSession, sink_root, PARSE_DATA_SCHEMA, before=batch_id)
        rows = contenders(ranked_dps_records(batch), k).unionByName(previous).distinct()
        board = top_per_group(rows, "boss_encounter", leaderboard_order(), k)
        write_snapshot(board.withColumn("rank", F.col("rank").cast("int")), batch_id, sink_root)

    _run(spark, {checkpoint: parse_stream(spark, source_root).writeStream.foreachBatch(rewrite)}, days)


def read_live_leaderboard(spark: SparkSession, sink_root: str) -> DataFrame:
    board = read_snapshot(spark, sink_root, LEADERBOARD_SCHEMA)
    return board.select("boss_encounter", "rank", "character_id", "dps", "unique_id", "parse_ts")
