"""Approximate nearest neighbours by largest inner product, with a permutation index.

Some vectors serve as pivots. Every vector is represented by its nearest pivots in order
and is posted in the inverted files of the first few. A query visits the files of its own
nearest pivots, ranks what it finds by the footrule distance of the two orders and
computes exact products for the best share of it.

A long vector can have a large product with a query that it hardly points to, and where
most vectors point one way, all are near to the same pivots. So pivots are compared after
the mean is taken off and one more component has made all vectors equally long; then the
largest product belongs to the nearest vector.

The number of pivots grows with the square root of the table, and the share of it that a
query visits shrinks, but always holds more vectors than are asked for. Files, and the
queries that visit them, are dealt into blocks of bounded size, so a file that very many
equal vectors share is searched by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.llm.corpus import table
from raidlake.session import work_folder

NEIGHBOURS = 20
QUERY_STEP = 20  # every vec_id divisible by this is a query
SAMPLE = 10_000  # vectors that the mean and the pivots are taken from, at most
ORDERED = 64  # nearest pivots that represent a vector
POSTED = 4  # files that hold a vector
RERANKED = 0.5  # share of the vectors found in a block that get exact products
LEAST_RERANKED = 100
BLOCK = 10_000  # vectors of one file, and queries that visit it, in one task


def usable(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with a vector that can be compared.

    Null, zero and non-finite vectors, vectors with null components and those of another
    than the most common length take no part. Of several vectors with one vec_id the
    smallest counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))
    good = good.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    length = good.agg(F.mode(F.size("embedding"))).first()[0]
    return good.where(F.size("embedding") == F.lit(length))


class Pivots:
    """Pivots chosen from a sample of vectors, and the order in which a vector meets them."""

    def __init__(self, sample: np.ndarray, count: int):
        self.mean = sample.mean(axis=0)
        squares = ((sample - self.mean) ** 2).sum(axis=1)
        # A few very long vectors must not make all others look alike.
        self.square = np.quantile(squares, 0.9)
        _, first = np.unique(sample, axis=0, return_index=True)
        self.points = self._levelled(sample[np.sort(first)[:count]])

    def _levelled(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors off the mean with a further component, all of length 1."""
        centred = vectors - self.mean
        rest = np.sqrt(np.maximum(self.square - (centred**2).sum(axis=1), 0))
        levelled = np.column_stack([centred, rest])
        return levelled / np.maximum(np.linalg.norm(levelled, axis=1, keepdims=True), 1e-300)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Pivots of each vector, nearest first."""
        return np.argsort(-(self._levelled(vectors) @ self.points.T), axis=1, kind="stable")

    def order_of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Pivots of each query, those with the largest inner product first."""
        return np.argsort(-(vectors @ self.points[:, :-1].T), axis=1, kind="stable")


def matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """A column of lists or of binary rows of numbers as one matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind).reshape(len(column), -1)


def binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def with_orders(vectors: DataFrame, kind: str, orders) -> DataFrame:
    """vec_id, ``files`` it is posted in or visits, its order of pivots and its numbers.

    ``orders`` takes a matrix of vectors and returns for each the pivots and the number of files.
    """

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = matrix(batch.column("embedding"), kind)
                pivots, n_files = orders(numbers.astype(np.float64))
                columns = [
                    pa.array([row[:n].tolist() for row, n in zip(pivots, n_files)], pa.list_(pa.int32())),
                    binary(pivots.astype("<i4")),
                    binary(numbers),
                ]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *columns], ["vec_id", "files", "pivots", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(rank, "vec_id long, files array<int>, pivots binary, vector binary")


def file_sizes(ordered: DataFrame, n_pivots: int) -> np.ndarray:
    """How many rows name each file; one number per pivot."""
    sizes = np.zeros(n_pivots, np.int64)
    for file, size in ordered.select(F.explode("files").alias("file")).groupBy("file").count().collect():
        sizes[file] = size
    return sizes


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, visited: float | None = None) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding and went through ``usable``. A query never
    finds its own vec_id, and finds ``count`` others wherever there are as many. Ties go to
    the smaller vec_id. ``visited`` is the share of all postings that a query visits; by
    default 2 divided by the fourth root of the number of vectors. At 1 every query meets
    every vector.
    """
    spark, path = vectors.sparkSession, work_folder(vectors.sparkSession, "neighbours")
    kind = "<f4" if "float" in vectors.schema["embedding"].dataType.simpleString() else "<f8"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    total = vectors.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    pivots = Pivots(matrix(sample["embedding"].combine_chunks(), kind).astype(np.float64), 1 + int(2 * total**0.5))
    n_pivots = len(pivots.points)

    def post(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pivots.order(numbers)[:, :ORDERED], np.full(len(numbers), min(POSTED, n_pivots))

    index = stored(with_orders(vectors, kind, post), "index")
    sizes = file_sizes(index, n_pivots)
    share = max(visited or 2 / max(total, 1) ** 0.25, (count + 1) / max(total, 1))

    def visit(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = pivots.order_of_queries(numbers)
        met = np.cumsum(sizes[order], axis=1)
        n_files = (met < min(share, 1) * sizes.sum()).sum(axis=1) + 1
        return order[:, : max(n_files.max(), 2 * ORDERED)], n_files

    asked = stored(with_orders(queries, kind, visit), "queries")
    blocks = np.column_stack([np.arange(n_pivots), 1 + sizes // BLOCK, 1 + file_sizes(asked, n_pivots) // BLOCK])
    dealt = spark.createDataFrame(blocks.tolist(), "file int, parts int, query_parts int")

    def deal(rows: DataFrame, own: str, other: str):
        own_part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        rows = rows.select("vec_id", "pivots", "vector", F.explode("files").alias("file"))
        return rows.join(dealt, "file").select("file", "vec_id", "pivots", "vector", own_part, copies).groupBy(
            "file", "part", "query_part"
        )

    def search(key: tuple, posted: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(posted) and len(asked):
            posted, file = posted.sort_by("vec_id"), key[0].as_py()
            ids, orders = posted["vec_id"].to_numpy(), matrix(posted["pivots"], "<i4")
            numbers = matrix(posted["vector"], kind).astype(np.float64)
            places = np.arange(orders.shape[1], dtype=np.int32)
            visitors = zip(
                asked["vec_id"].to_numpy(), asked["pivots"].to_pylist(), matrix(asked["vector"], kind).astype(np.float64)
            )
            for query, order, vector in visitors:
                order = np.frombuffer(order, "<i4")
                rank = np.full(n_pivots, len(order), np.int32)
                rank[order] = np.arange(len(order))
                ranks = rank[orders]
                # A pair that shares several files meets in the one nearest to the query.
                here = np.flatnonzero((ranks[:, :POSTED].min(axis=1) == rank[file]) & (ids != query))
                footrule = np.abs(ranks[here] - places).sum(axis=1, dtype=np.int32)
                keep = max(LEAST_RERANKED, int(len(here) * RERANKED))
                here = here[np.argsort(footrule, kind="stable")[:keep]]
                # Summed row by row, so equal vectors get equal scores.
                scores = (numbers[here] * vector).sum(axis=1)
                best = np.lexsort((ids[here], -scores))[:count]
                found.append((np.full(len(best), query), ids[here][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    pairs = deal(index, "part", "query_part").cogroup(deal(asked, "query_part", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every 20th one."""
    vectors = usable(table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
