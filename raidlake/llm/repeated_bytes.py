"""Removing every string of bytes that already occurs in an earlier document.

A string counts from ``LENGTH`` bytes on. As in induced suffix sorting, only sampled
suffixes are sorted, and the rest follows from them. A window of ``LENGTH`` bytes is
represented by the smallest ``SEED``-byte string in it. Neighbouring windows mostly have
the same seed; such a stretch is compared as a whole, by seed and content, in sorted
order. Where equal seeds stand in different stretches, at the ends of common passages,
the single windows are compared. All comparisons are sorts of bounded buckets that
Spark's disk-backed shuffle fills, so no task ever holds the suffixes of the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.llm.corpus import table
from raidlake.llm.fingerprints import by_bucket, contains, from_planes, in_blocks, join_runs, mix, numbers, to_planes

LENGTH = 50
SEED = 20
BLOCK_BYTES = 8 << 20
PART_BYTES = 1 << 17  # hashed at once; small enough for the processor's cache
STRETCH = 40  # windows compared as a whole at most; their first and last overlap
# Smallest hashes crowd near zero, so seeds are mixed again to fill all buckets alike. Their
# lowest bits are not sent: two seeds taken for one only cause more single windows to be compared.
SEED_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)

LETTERS = mix(np.arange(1, 257, dtype=np.uint64))

ASKED = "bucket int, block long, seeds binary, contents binary, docs binary, marks binary"
ZONE_REPLY = "block long, first int, known binary, open binary"
WINDOW_REPLY = "block long, windows binary, lowest binary, marks binary"


class Block:
    """The texts of a block, one after the other in order of doc_id, and their windows."""

    def __init__(self, group: pa.Table):
        self.rows = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [(text or "").encode() for text in self.rows.column("text").to_pylist()]
        self.ids = self.rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        fits = np.zeros(len(self.data) + 1, np.int8)
        long = np.diff(self.bounds) >= LENGTH
        np.add.at(fits, self.bounds[:-1][long], 1)
        np.add.at(fits, self.bounds[1:][long] - LENGTH + 1, -1)
        self.fits = np.cumsum(fits[:-1], dtype=np.int8).astype(bool)
        self.windows = np.zeros(len(self.data), np.uint64)
        parts = [self._scan(at) for at in range(0, len(self.data) - LENGTH + 1, PART_BYTES)]
        self.start, self.count, self.seed = (
            np.concatenate([np.empty(0, kind), *[part[i] for part in parts]])
            for i, kind in enumerate((np.int64, np.int64, np.uint64))
        )

    def _scan(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash the windows from ``at`` on; start, number of windows and seed of the stretches."""
        run = LETTERS[self.data[at : at + PART_BYTES + LENGTH - 1]]
        for size in (1, 2, 4, 8):
            run = join_runs(run[:-size], run[size:])
        seed = join_runs(run[: 16 - SEED], run[SEED - 16 :])
        run = join_runs(run[:-16], run[16:])
        windows = join_runs(run[: 32 - LENGTH], run[LENGTH - 32 :])
        self.windows[at : at + len(windows)] = windows
        for size in (1, 2, 4, 8):
            seed = np.minimum(seed[:-size], seed[size:])
        rest = LENGTH - SEED + 1 - 16
        seed = np.minimum(seed[:-rest], seed[rest:])

        fits = self.fits[at : at + len(windows)]
        same = fits[1:] & fits[:-1] & (seed[1:] == seed[:-1])
        first = np.flatnonzero(fits & ~np.concatenate([[False], same]))
        count = np.flatnonzero(fits & ~np.concatenate([same, [False]])) + 1 - first
        if len(count) and count.max() > STRETCH:  # repetitive text
            pieces = -(-count // STRETCH)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first, left = np.repeat(first, pieces) + number * STRETCH, np.repeat(count, pieces) - number * STRETCH
            count = np.minimum(left, STRETCH)
        return first + at, count, mix(seed[first]) & SEED_BITS

    def doc_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Content of every stretch, the distinct ones in order of their seeds, and each one's number there.

        A distinct stretch is given by its first place, which is in the smallest doc_id.
        """
        last = self.windows[self.start + self.count - 1]
        content = join_runs(self.windows[self.start], last + self.count.astype(np.uint64))
        _, first, which = np.unique(content, return_index=True, return_inverse=True)
        order = np.argsort(self.seed[first], kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        return content, first[order], number[which]


def packed(ids: np.ndarray) -> bytes:
    """doc_ids in four bytes each if they fit, else in eight."""
    small = len(ids) and ids.min() >= 0 and ids.max() < 1 << 32
    return to_planes(ids.astype("<u4" if small else "<i8"))


def unpacked(data: bytes, count: int) -> np.ndarray:
    return from_planes(data, "<u4" if len(data) == 4 * count else "<i8").astype(np.int64)


def asked(rows: list[tuple]) -> pa.Table:
    names = ["bucket", "block", "seeds", "contents", "docs", "marks"]
    kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=names)


def compare_stretches(group: pa.Table) -> pa.Table:
    """For each block: stretches that a smaller doc_id has too, and those left open.

    A stretch is open if this block has its smallest doc_id but its seed also stands in
    another stretch, so that some of its windows may be found there.
    """
    seeds, contents = (
        np.concatenate([from_planes(data, "<u8") for data in group.column(name).to_pylist()]) for name in ("seeds", "contents")
    )
    sizes = [len(data) // 8 for data in group.column("seeds").to_pylist()]
    docs = np.concatenate([unpacked(data, size) for data, size in zip(group.column("docs").to_pylist(), sizes)])
    order = np.lexsort((docs, contents, seeds))
    seeds, contents = seeds[order], contents[order]
    new_seed = np.concatenate([[True], seeds[1:] != seeds[:-1]])
    new = new_seed | np.concatenate([[True], contents[1:] != contents[:-1]])
    lowest = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    seed_number = np.cumsum(new_seed) - 1
    several = (np.bincount(seed_number, new) > 1)[seed_number]
    known, is_open = np.empty(len(order), bool), np.empty(len(order), bool)
    known[order] = lowest < docs[order]
    is_open[order] = several
    is_open &= ~known
    ends = np.cumsum(sizes)
    places = [(np.flatnonzero(mark[end - size : end]).astype("<u4").tobytes()) for mark in (known, is_open) for end, size in zip(ends, sizes)]
    first = [int.from_bytes(data, "little") for data in group.column("marks").to_pylist()]
    return pa.table({
        "block": group.column("block"),
        "first": pa.array(first, pa.int32()),
        "known": pa.array(places[: len(sizes)], pa.binary()),
        "open": pa.array(places[len(sizes) :], pa.binary()),
    })


def compare_windows(group: pa.Table) -> pa.Table:
    """For each block, the windows that other documents have too, with their smallest doc_id."""
    windows = [from_planes(data, "<u8") for data in group.column("seeds").to_pylist()]
    docs = [unpacked(data, len(part)) for data, part in zip(group.column("docs").to_pylist(), windows)]
    everything, ids = np.concatenate(windows), np.concatenate(docs)
    order = np.lexsort((ids, everything))
    everything = everything[order]
    new = np.concatenate([[True], everything[1:] != everything[:-1]])[: len(everything)]
    distinct, lowest = everything[new], ids[order][new]
    shared = np.bincount(np.cumsum(new) - 1, minlength=len(distinct)) > 1
    replies = []
    for part in windows:
        at = np.unique(np.searchsorted(distinct, part))
        at = at[shared[at]]
        replies.append((distinct[at].tobytes(), lowest[at].astype("<i8").tobytes()))
    found, least = zip(*replies)
    return pa.table({
        "block": group.column("block"),
        "windows": pa.array(found, pa.binary()),
        "lowest": pa.array(least, pa.binary()),
        "marks": group.column("marks"),
    })


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + count, count)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the remaining bytes.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document
    with a smaller doc_id. Strings are judged on the input and never cross documents. A
    null text is empty and a null doc_id the smallest; rows that share a doc_id do not
    remove each other's strings.
    """
    blocks, buckets = in_blocks(docs, BLOCK_BYTES)

    def send_stretches(key: tuple, group: pa.Table) -> pa.Table:
        block = Block(group)
        content, first, _ = block.stretches()
        seeds, contents, ids = block.seed[first], content[first], block.ids[block.doc_of(block.start[first])]
        return asked([
            (bucket, key[0].as_py(), to_planes(seeds[at]), to_planes(contents[at]), packed(ids[at]), at.start.to_bytes(4, "little"))
            for bucket, at in by_bucket(seeds, buckets)
        ])

    def send_windows(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(group)
        _, first, number = block.stretches()
        known, is_open = np.zeros(len(first), bool), np.zeros(len(first), bool)
        for mark, name in ((known, "known"), (is_open, "open")):
            for base, places in zip(replies.column("first").to_pylist(), numbers(replies.column(name), "<u4")):
                mark[base + places.astype(np.int64)] = True
        doc = block.ids[block.doc_of(block.start)]
        gone = known[number] | (doc > doc[first][number])
        marks = np.stack([block.start[gone], block.count[gone]]).astype("<u4")
        if marks.shape[1]:  # join stretches that follow each other
            new = np.concatenate([[True], marks[0, 1:] != marks[0, :-1] + marks[1, :-1]])
            marks = np.stack([marks[0, new], np.add.reduceat(marks[1], np.flatnonzero(new))])
        own = key[0].as_py()
        rows = [(own % buckets, own, b"", b"", b"", marks.astype("<u4").tobytes())]
        at = ranges(block.start[first[is_open]], block.count[first[is_open]])
        windows, ids = block.windows[at], block.ids[block.doc_of(at)]
        order = np.lexsort((ids, windows))
        windows, ids = windows[order], ids[order]
        new = np.ones(len(order), bool)
        new[1:] = (windows[1:] != windows[:-1]) | (ids[1:] != ids[:-1])
        windows, ids = windows[new], ids[new]
        rows += [(bucket, own, to_planes(windows[at]), b"", packed(ids[at]), b"") for bucket, at in by_bucket(windows, buckets)]
        return asked(rows)

    def cut(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block(group)
        change = np.zeros(len(block.data) + 1, np.int32)
        for marks in numbers(replies.column("marks"), "<u4"):
            start, count = marks.reshape(2, -1).astype(np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + count + LENGTH - 1, -1)
        wanted = np.concatenate([np.empty(0, np.uint64), *numbers(replies.column("windows"), "<u8")])
        lowest = np.concatenate([np.empty(0, np.int64), *numbers(replies.column("lowest"), "<i8")])
        order = np.argsort(wanted)
        wanted, lowest = wanted[order], lowest[order]
        at = np.flatnonzero(block.fits & contains(wanted, block.windows))
        at = at[lowest[np.searchsorted(wanted, block.windows[at])] < block.ids[block.doc_of(at)]]
        change[at] += 1
        change[at + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
        begins[block.bounds[:-1][np.diff(block.bounds) > 0]] = gone[block.bounds[:-1][np.diff(block.bounds) > 0]]
        removed, spans = (np.concatenate([[0], np.cumsum(mark)])[block.bounds] for mark in (gone, begins))
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.bounds, block.bounds[1:])]
        return pa.table({
            "doc_id": block.rows.column("doc_id"),
            "n_bytes": np.diff(block.bounds),
            "n_removed": np.diff(removed),
            "n_spans": np.diff(spans),
            "kept": pa.array(kept, pa.binary()),
        })

    grouped = blocks.groupBy("block")
    stretches = grouped.applyInArrow(send_stretches, ASKED).groupBy("bucket").applyInArrow(compare_stretches, ZONE_REPLY)
    windows = grouped.cogroup(stretches.groupBy("block")).applyInArrow(send_windows, ASKED)
    repeated = windows.groupBy("bucket").applyInArrow(compare_windows, WINDOW_REPLY)
    return grouped.cogroup(repeated.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
