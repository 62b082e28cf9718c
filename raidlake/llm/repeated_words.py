"""Removing every passage of words that occurs more than once in a corpus.

A passage counts from ``WINDOW`` words on. Comparing the windows at all positions would
move several times the corpus, so a difference cover finds where to look: for any two
positions there is a shift of less than ``PERIOD`` that brings both to positions of the
cover modulo the period. Any two equal windows hence share an aligned anchor, a shorter
run of words that starts at a cover position. Only windows around anchors that occur
twice are compared in full length, and these decide which words go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.llm.corpus import table
from raidlake.llm.fingerprints import PART_BYTES, by_bucket, contains, in_blocks, mix, numbers, runs

WINDOW = 35
PERIOD = 13
COVER = (0, 1, 3, 9)  # every number modulo 13 is a difference of two of these

ENTRIES = "bucket int, block long, hashes binary, repeated binary"


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end, hash) of every word; start and end count bytes of the document."""
    parts = []
    first = 0
    while first < len(texts):
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) < PART_BYTES:
            size += len(texts[last])
            last += 1
        parts.append(_word_hashes(texts[first:last], first))
        first = last
    empty = np.empty(0, np.int64)
    return tuple(np.concatenate(columns) for columns in zip(*parts)) if parts else (empty, empty, empty, empty.view(np.uint64))


def _word_hashes(texts: list[bytes], first: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    # Each byte counts by its value and its place in the word; a word is their sum.
    length = ends - starts
    total = np.cumsum(length)
    place = np.arange(total[-1]) - np.repeat(total - length, length)
    letters = data[~space].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)
    hashes = mix(np.add.reduceat(mix(letters), total - length))
    begins = 1 + np.cumsum([0, *[len(text) + 1 for text in texts]])
    doc = np.searchsorted(begins, starts, side="right") - 1
    return doc + first, starts - begins[doc], ends - begins[doc], hashes


def windows(doc: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of ``length`` words from each word on, and whether it fits its document."""
    found = runs(hashes, length)
    return found, doc[: len(found)] == doc[length - 1 :]


def entries(block: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Each distinct hash once, with a mark if it occurs several times."""
    distinct, counts = np.unique(hashes, return_counts=True)
    rows = [
        (bucket, block, distinct[part].tobytes(), np.packbits(counts[part] > 1).tobytes())
        for bucket, part in by_bucket(distinct, buckets)
    ]
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "block", "hashes", "repeated"])


def answer(group: pa.Table) -> pa.Table:
    """For each block, which of its hashes occur twice anywhere."""
    hashes = numbers(group.column("hashes"), "<u8")
    marks = [
        np.unpackbits(bits, count=len(part)).astype(bool)
        for bits, part in zip(numbers(group.column("repeated"), "u1"), hashes)
    ]
    everything = np.sort(np.concatenate([*hashes, *[part[mark] for part, mark in zip(hashes, marks)]]))
    twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
    replies = [part[contains(twice, part)].tobytes() for part in hashes]
    return pa.table({"block": group.column("block"), "hashes": pa.array(replies, pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the remaining words joined by spaces.

    Words are separated by ASCII white space and compared as they are. A word goes if a
    window that covers it also starts anywhere else, be it in the same document. All
    windows are judged on the input. A null text has no words. Every row counts as a
    document of its own, so repeated rows remove each other's long passages.
    """
    blocks, count = in_blocks(docs)

    def texts(group: pa.Table) -> list[bytes]:
        return [(text or "").encode() for text in group.column("text").to_pylist()]

    def anchors_of(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors; places count from the document's first word."""
        found, fits = windows(doc, hashes, WINDOW - PERIOD + 1)
        first = np.searchsorted(doc, doc[: len(found)])
        covered = np.isin((np.arange(len(found)) - first) % PERIOD, COVER)
        at = np.flatnonzero(fits & covered)
        return at, found[at]

    def send_anchors(key: tuple, group: pa.Table) -> pa.Table:
        doc, _, _, hashes = word_hashes(texts(group))
        return entries(key[0].as_py(), anchors_of(doc, hashes)[1], count)

    def known(group: pa.Table) -> np.ndarray:
        return np.sort(np.concatenate([np.empty(0, np.uint64), *numbers(group.column("hashes"), "<u8")]))

    def send_windows(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        doc, _, _, hashes = word_hashes(texts(group))
        at, anchors = anchors_of(doc, hashes)
        found, fits = windows(doc, hashes, WINDOW)
        # A window is looked at if a repeated anchor starts within a period from its start.
        hit = np.zeros(len(hashes) + 1, np.int64)
        hit[at[contains(known(replies), anchors)] + 1] = 1
        before = np.cumsum(hit)
        near = before[np.minimum(np.arange(len(found)) + PERIOD, len(hashes))] > before[: len(found)]
        return entries(key[0].as_py(), found[fits & near], count)

    def cut(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        own = texts(group)
        doc, start, end, hashes = word_hashes(own)
        found, fits = windows(doc, hashes, WINDOW)
        at = np.flatnonzero(fits & contains(known(replies), found))
        change = np.zeros(len(hashes) + 1, np.int64)
        change[at] += 1
        change[at + WINDOW] -= 1
        gone = np.cumsum(change[:-1]) > 0
        bounds = np.searchsorted(doc, np.arange(len(own) + 1))
        kept = []
        for text, a, b in zip(own, bounds, bounds[1:]):
            stay = a + np.flatnonzero(~gone[a:b])
            kept.append(b" ".join([text[i:j] for i, j in zip(start[stay].tolist(), end[stay].tolist())]).decode())
        removed = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": group.column("doc_id"),
            "n_words": np.diff(bounds),
            "n_removed": removed[bounds[1:]] - removed[bounds[:-1]],
            "kept": pa.array(kept, pa.string()),
        })

    grouped = blocks.groupBy("block")
    repeated_anchors = grouped.applyInArrow(send_anchors, ENTRIES).groupBy("bucket").applyInArrow(answer, "block long, hashes binary")
    asked = grouped.cogroup(repeated_anchors.groupBy("block")).applyInArrow(send_windows, ENTRIES)
    repeated = asked.groupBy("bucket").applyInArrow(answer, "block long, hashes binary")
    return grouped.cogroup(repeated.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
