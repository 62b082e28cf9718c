"""Hashes of runs of items, and their comparison across a whole corpus.

Documents are dealt into blocks of a few megabytes. A block sends each fingerprint once,
however often it occurs in it, so a passage that half the corpus shares costs one entry
per block. Fingerprints of one range meet in one bucket, and the answer goes back to the
blocks that asked. Entries travel as sorted arrays, not as rows.

Fingerprints have 64 bits. Two given different runs collide with a chance of 5e-20.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20
# Text bytes hashed at once.
PART_BYTES = 1 << 20

ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_TOO = np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> HALF)) * ODD
    return (x ^ (x >> HALF)) * ODD_TOO


def join_runs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * ODD_TOO + second)


def runs(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items, from the hashes of the items."""
    if len(items) < length:
        return np.empty(0, np.uint64)
    size = 1
    while 2 * size <= length:
        items = join_runs(items[:-size], items[size:])
        size *= 2
    return join_runs(items[: len(items) - (length - size)], items[length - size :]) if size < length else items


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text and block of every document, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    key: Column = F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block")
    return docs.select(key, F.col("doc_id").cast("long"), "text"), count


def by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """(bucket, place) of the parts of a sorted array; a bucket is a range of hashes."""
    owner = ((hashes >> HALF) * np.uint64(buckets)) >> HALF
    starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(buckets)))
    ends = [*starts[1:].tolist(), len(hashes)]
    return [(int(owner[start]), slice(start, end)) for start, end in zip(starts.tolist(), ends)]


def numbers(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(data, kind) for data in column.to_pylist()]


def to_planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones, ...; Spark compresses alike bytes well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The values that ``to_planes`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def contains(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` are in the sorted array ``wanted``."""
    if not len(wanted):
        return np.zeros(len(hashes), bool)
    seen = np.zeros(1 << 22, bool)  # settles most hashes without a search
    seen[wanted >> np.uint64(42)] = True
    found = seen[hashes >> np.uint64(42)]
    maybe = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(wanted, hashes[maybe]), len(wanted) - 1)
    found[maybe] = wanted[place] == hashes[maybe]
    return found
