"""Finding and collapsing stretches of text that repeat themselves over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, with
no smaller period, and which no neighbouring word extends. Runs are found with a
dictionary of basic factors: every stretch of 1, 2, 4, ... words gets a name, equal
stretches the same one, and each name is made of two names of half the length. Where a
name's next occurrence follows at the same distance from place to place, the occurrences
form an arithmetic progression, and the distance is a period.

A period is settled at the first length that is no shorter than it. There the next
occurrence inside a run is exactly one period away, so an unbroken progression covers
the whole run, to both of its ends, and no run is found twice. A stretch that does not
recur in its document cannot be part of a longer one that does, so it gets no name, and
ordinary text drops out after few rounds.

Each text is handled whole, in one task; a task needs about 100 bytes for each word of
its longest text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidlake.llm.corpus import small_batches, texts_of

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = "array<struct<start: long, length: long, period: long>>"


def progressions(at: np.ndarray, gap: np.ndarray, size: int) -> np.ndarray:
    """(start, length, period) of unbroken stretches of places with the same gap.

    ``gap`` is the distance from a place to the next occurrence of its factor of ``size``
    words, 0 if there is none. Only gaps above half of ``size`` and up to ``size`` count.
    """
    places = np.flatnonzero((2 * gap > size) & (gap <= size))
    at, gap = at[places], gap[places]
    first = np.ones(len(at), bool)
    first[1:] = (at[1:] != at[:-1] + 1) | (gap[1:] != gap[:-1])
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(at)) - 1 if len(at) else starts
    return np.column_stack([at[starts], at[ends] - at[starts] + size + gap[starts], gap[starts]])


def find_runs(
    words: np.ndarray, document: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> np.ndarray:
    """(start, length, period) of every run, by start, then period.

    ``words`` numbers the words of some documents one after the other, equal words alike;
    ``document`` numbers each word's document. ``least_periods`` is 3 at least.
    """
    total, size, found = len(words), 1, []
    at = np.arange(total)
    names = document * (int(words.max(initial=0)) + 1) + words  # runs never leave their document
    while len(at):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        before, after = order[:-1][same], order[1:][same]
        gap = np.zeros(len(at), np.int64)
        gap[before] = at[after] - at[before]
        found.append(progressions(at, gap, size))
        # Only factors that recur can be halves of the next ones.
        recurs = np.zeros(len(at), bool)
        recurs[before] = recurs[after] = True
        short = np.empty(len(at), np.int64)
        short[order] = np.append(0, np.cumsum(~same))
        name_at = np.full(total + size, -1, np.int64)
        name_at[at[recurs]] = short[recurs]
        at = at[recurs]
        at = at[name_at[at + size] >= 0]
        names = name_at[at] * total + name_at[at + size]
        size *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def covered(runs: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words stand in a run after its first period."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def add_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs`` (text).

    Words are separated by ASCII white space. ``runs`` lists start (number of the first
    word, from 0), length and period in words, by start, then period. ``collapsed`` holds
    the text's words joined by single spaces, without those that stand in a run after its
    first period. A null or empty text has no runs and an empty ``collapsed``. Rows are
    judged one by one, so repeated ids do no harm. Columns of the two names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType.fromDDL(f"runs {RUNS}, collapsed string")
    names = [*docs.columns, *schema.names]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [text.encode().split() for text in texts_of(batch)]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            ends = np.cumsum(lengths)
            total = int(lengths.sum())
            known = defaultdict(count().__next__)
            words = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, total)
            runs = find_runs(words, np.repeat(np.arange(len(texts)), lengths), least_words, least_periods)
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            dropped = covered(runs, total)
            for row in np.unique(owner):
                keep = ~dropped[ends[row] - lengths[row] : ends[row]]
                texts[row] = [texts[row][place] for place in np.flatnonzero(keep)]
            columns = [runs[:, 0] - (ends - lengths)[owner], runs[:, 1], runs[:, 2]]
            found = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"]),
            )
            collapsed = pa.array([b" ".join(text).decode() for text in texts], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, collapsed], names)

    return docs.mapInArrow(find, T.StructType([*docs.schema, *schema]))


def described_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of each document (doc_id, text), the longest one, and digests.

    Of equally long runs the first counts, then that with the smallest period. A document
    without runs has nulls there and the digests of an empty list and of its own words.
    """
    found = add_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
