"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast only when the measured side is small), UTC session time,
# timestamps without zone as the default timestamp type, and streaming state kept in
# RocksDB (on local disk, checkpointed as changelogs) rather than in executor memory,
# since deduplication state grows with the number of distinct records.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "raidlake",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    Without ``shuffle_partitions``, Spark's own setting holds. Size it so that one partition holds roughly
    128-256 MB of shuffled data; adaptive execution coalesces small ones at runtime.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor and the driver
    share; it is never replaced here. Only a single-machine (``local``) session with
    no setting gets a fresh folder of its own, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        # The context's folder is a per-application subfolder of the configured one.
        root = jdir.get().rsplit("/", 1)[0] if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="raidlake-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions refuse runtime changes of core settings; the context
            # checkpoint folder set below is then the record of this choice.
            pass
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/raidlake/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` computed once and read back from Parquet under the shared checkpoint folder.

    Like a checkpoint it cuts the lineage and survives lost executors, but it runs the job once
    and takes a fraction of the space.
    """
    path = work_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
