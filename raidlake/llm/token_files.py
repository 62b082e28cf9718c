"""Token ids of a corpus in compact shard files, and back.

A shard is one file of the folder and holds documents in ascending doc_id order. Its
rows are chunks of whole documents. A chunk stores its ids in blocks of fixed size;
each block is transposed into byte planes (all low bytes, then all next bytes, ...)
and every plane is compressed with zstandard on its own, since bytes of one plane
resemble each other. ``plane_sizes`` is the chunk's index: it locates any block
without reading the others. The files are written by Spark, so a lost task is
repeated without leaving parts behind, in any storage that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.llm.tokens import tokenizer_file, word_encoder
from raidlake.session import work_folder

END_TOKEN = 2
TOKENIZER = "word_bpe_49k.json"
# Ids per transposed block, and ids after which a chunk is closed.
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18

CHUNKS = (
    "shard int, chunk int, start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "plane_sizes array<int>, planes binary"
)


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of each block of ids, and their sizes, four per block."""
    packer = zstandard.ZstdCompressor(level=3)
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [packer.compress(plane.tobytes()) for plane in block.T]
    return [len(plane) for plane in planes], b"".join(planes)


def from_planes(n_ids: int, sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpacker = zstandard.ZstdDecompressor()
    ids, at = np.empty((n_ids, 4), np.uint8), 0
    for number, size in enumerate(sizes):
        block, plane = divmod(number, 4)
        data = unpacker.decompress(planes[at : at + size])
        ids[block * BLOCK_IDS : block * BLOCK_IDS + len(data), plane] = np.frombuffer(data, np.uint8)
        at += size
    return ids.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Write the ids of ``docs`` (doc_id, text), an end token after each, to a new folder.

    A null text counts as empty. Null doc_ids come first; rows that share a doc_id
    stand in the order of their texts.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        encoder = word_encoder(definition)
        for batch in small_batches(batches):
            ids = [np.append(found, END_TOKEN) for found in encoder.encode(texts_of(batch))]
            lengths = np.array([len(found) for found in ids], np.int64)
            group = np.cumsum(lengths) // CHUNK_IDS
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(ids)]
            doc_ids = batch.column("doc_id").to_pylist()
            for a, b in zip(bounds, bounds[1:]):
                joined = np.concatenate(ids[a:b])
                sizes, planes = to_planes(joined)
                row = (shard, chunk, start, len(joined), doc_ids[a:b], lengths[a:b].tolist(), sizes, planes)
                yield chunk_batch([row])
                chunk, start = chunk + 1, start + len(joined)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, CHUNKS).write.parquet(path)


def chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["shard", "chunk", "start", "n_ids", "doc_ids", "doc_lengths", "plane_sizes", "planes"]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the ids per shard, one
    row for each file, are added up in one task.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = from_planes(chunk["n_ids"], chunk["plane_sizes"], chunk["planes"])
                ends = np.cumsum(chunk["doc_lengths"])
                starts = ends - chunk["doc_lengths"]
                data = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk["doc_ids"], pa.int64()), pa.array(starts + chunk["start"]), pa.array(data, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")
    )
    placed = chunks.join(shards, "shard").withColumn("start", F.col("start") + F.col("shard_start"))
    return placed.select("start", "n_ids", "doc_ids", "doc_lengths", "plane_sizes", "planes").mapInArrow(
        decode, "doc_id long, start long, ids binary"
    )


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, read them back and describe each document's ids."""
    path = work_folder(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), tokenizer_file(TOKENIZER), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
