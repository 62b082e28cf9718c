"""CSV files read with Spark's own CSV reader, bound to declared columns by position.

- ``read_csv_strict``: the bulk-load reading. A malformed value fails the read
  (``FAILFAST``) and over-long text fails through ``conform``. The files' header line
  is skipped and columns bind by position, as a database bulk load does.
- ``read_csv_lenient``: the roster reading. Unparseable values become NULL
  (``PERMISSIVE``); nothing is dropped here.

Both keep ``multiLine`` off by default so that every file splits across tasks; turn
it on only for files whose quoted values hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from raidlake.functions.conform import conform

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def read_csv_strict(
    spark: SparkSession, path: str, schema: T.StructType, limits: dict[str, int] | None = None, multi_line: bool = False
) -> DataFrame:
    rows = (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
    return conform(rows, schema, limits)


def read_csv_lenient(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        .csv(path)
    )
