"""Packing documents into training sequences of a fixed number of tokens.

Every document gets its token ids and an end token. Only a document longer than a
sequence is cut, into full sequences after a first piece that may be shorter. The
pieces, a few bytes each, are then dealt evenly over the tasks. Each task packs them
in large blocks: best fit first (longest piece first, into the fullest sequence that
takes it), then a local search that empties further sequences by moving and
exchanging pieces. A block ends at most about one sequence above what its tokens
need, so the loss does not depend on the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.llm.tokens import byte_encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER = "byte_bpe_50k.json"
# Pieces packed together by one task at a time.
BLOCK_PIECES = 200_000
# The local search ends after this many sequences in a row that it cannot improve.
PATIENCE = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """One row per piece of each row of ``docs`` (doc_id, text).

    ``start`` counts the document's ids before the piece. ``ids`` holds the piece's
    ids as little-endian unsigned 32-bit integers, or null without ``with_ids``. A
    null or empty text gives one piece with the end token alone. Repeated rows and
    null doc_ids are kept as documents of their own.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(definition)
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts_of(batch))):
                ids = np.append(ids, END_TOKEN).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data if with_ids else None))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; longest item first, into the fullest bin that takes it."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    rooms = 0  # bit f is set if a bin has f free
    bins: list[list[int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        if fits := rooms >> length:
            free = length + (fits & -fits).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if free > length:
            with_room[free - length].append(chosen)
            rooms |= 1 << (free - length)
    return bins


def best_exchange(own: list[int], other: list[int], free: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The exchange that fills ``other`` most, by at most ``free``: (gain, given, taken).

    One length or two of ``own`` go for one of ``other``, or one moves for nothing.
    """
    best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())
    own = sorted(own)
    given = [(length,) for length in set(own)]
    given += {(a, b) for i, a in enumerate(own) for b in own[i + 1 :]}
    for taken in [(), *((length,) for length in set(other))]:
        for lengths in given:
            gain = sum(lengths) - sum(taken)
            if best[0] < gain <= free and len(lengths) <= 1 + len(taken):
                best = (gain, lengths, taken)
                if gain == free:
                    return best
    return best


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, patience: int = PATIENCE) -> list[list[int]]:
    """Local search: shift fill from the emptiest bins into fuller ones until bins empty.

    Every step moves a positive amount from a bin to one at least as full, so the sum
    of squared fills grows and the search ends. It stops early when no fewer bins
    could hold the items, or after ``patience`` bins in a row that nothing improves.
    """
    fill = [sum(lengths[i] for i in items) for items in bins]
    spare = len(bins) + (-sum(fill) // capacity)  # bins beyond the fewest possible
    underfull = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    stuck = 0
    for donor in underfull:
        if not spare or stuck == patience:
            break
        before = fill[donor]
        improving = True
        while bins[donor] and improving:
            improving = False
            for target in reversed(underfull):
                free = capacity - fill[target]
                if target == donor or not free or fill[target] < fill[donor]:
                    continue
                gain, given, taken = best_exchange(
                    [lengths[i] for i in bins[donor]], [lengths[i] for i in bins[target]], free
                )
                if gain:
                    for source, sink, moved in ((donor, target, given), (target, donor, taken)):
                        for length in moved:
                            item = next(i for i in bins[source] if lengths[i] == length)
                            bins[source].remove(item)
                            bins[sink].append(item)
                    fill[target] += gain
                    fill[donor] -= gain
                    improving = True
                    if not bins[donor]:
                        spare -= 1
                        break
        stuck = 0 if fill[donor] < before else stuck + 1
    return [items for items in bins if items]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, block: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` up to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0. Columns of
    these two names are replaced; a null length counts as 0.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for rows in blocks(batches, block):
            lengths = rows.column("length").fill_null(0).to_pylist()
            if lengths and max(lengths) > capacity:
                raise ValueError(f"a piece of {max(lengths)} tokens does not fit into {capacity}")
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for items in empty_bins(best_fit(lengths, capacity), lengths, capacity):
                at = 0
                for item in items:
                    sequence[item], offset[item] = number, at
                    at += lengths[item]
                number += 1
            placed = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from placed.to_batches(max_chunksize=10_000)

    return pieces.hint("rebalance").mapInArrow(place, schema)


def blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``size`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file(TOKENIZER), with_ids=False)
    return pack(pieces.drop("ids"))
