"""Finding and removing benchmark text in a corpus.

Words are compared after lower-casing A-Z. A benchmark item contributes every run of
``window`` consecutive words, or all its words if it has fewer. The items' words form
a generalised suffix automaton; a document's words stream through it while the length
of the longest match so far is tracked, so one pass finds every window of every item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.session import checkpoint_root

WINDOW_WORDS = 10
# A document with a larger share of benchmark words than this is dropped as a whole.
COVERAGE_LIMIT = 0.5
# Benchmark words searched for in one pass over the documents. A larger benchmark is
# searched for in several passes, so a task holds one automaton of bounded size.
PASS_WORDS = 500_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HIT = T.StructType().add("start", "integer").add("end", "integer").add("items", T.ArrayType(T.StringType()))
FOUND = T.StructType().add("n_words", "long").add("hits", T.ArrayType(HIT))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


class Automaton:
    """Suffix automaton of several word sequences that finds their windows of one length.

    State 0 is the start. ``step[s]`` leads on by word, ``link[s]`` to the longest
    suffix in another state and ``size[s]`` is the longest sequence of the state.
    """

    def __init__(self, window: int):
        self.window = window
        self.step: list[dict[str, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.items: dict[int, set[str]] = {}  # by the state that stands for a window

    def _add_state(self, size: int, step: dict[str, int], link: int) -> int:
        self.step.append(step)
        self.size.append(size)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: str, after: int) -> int:
        """The state of exactly the sequences of ``state`` followed by ``word``."""
        if self.size[after] == self.size[state] + 1:
            return after
        copy = self._add_state(self.size[state] + 1, dict(self.step[after]), self.link[after])
        self.link[after] = copy
        while state >= 0 and self.step[state].get(word) == after:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            if word in self.step[last]:
                last = self._split(last, word, self.step[last][word])
                continue
            state, last = last, self._add_state(self.size[last] + 1, {}, 0)
            while state >= 0 and word not in self.step[state]:
                self.step[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._split(state, word, self.step[state][word])

    def matches(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """(end, state) of every position where the longest match covers a window."""
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            if length >= self.window:
                while self.size[self.link[state]] >= self.window:
                    state = self.link[state]
                    length = self.size[state]
                yield end, state

    def name_windows(self, item: str, words: list[str]) -> None:
        """Note ``item`` at the state of each of its windows."""
        for _, state in self.matches(words):
            self.items.setdefault(state, set()).add(item)


def automata(items: list[tuple[str, str]], window: int) -> list[Automaton]:
    """One automaton for each window length; shorter items are windows of their own."""
    by_length: dict[int, list[tuple[str, list[str]]]] = {}
    for item, text in items:
        if words := words_of(text):
            by_length.setdefault(min(window, len(words)), []).append((item, words))
    found = []
    for length, entries in sorted(by_length.items()):
        automaton = Automaton(length)
        for _, words in entries:
            automaton.add(words)
        for item, words in entries:
            automaton.name_windows(item, words)
        found.append(automaton)
    return found


def windows_in(words: list[str], searched: list[Automaton], vocabulary: set[str]) -> list[tuple[int, int, list[str]]]:
    """(start, end, items) of every window that occurs in ``words``.

    Only stretches of benchmark words can hold a window, so the automata see no others.
    """
    known = np.fromiter(map(vocabulary.__contains__, words), bool, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        for automaton in searched:
            if end - start >= automaton.window:
                for at, state in automaton.matches(words[start:end]):
                    found.append((start + at - automaton.window, start + at, sorted(automaton.items[state])))
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words`` and ``hits`` (start, end, items of each window, in words) to ``docs``.

    A null text has no words. Items with a null item_id or without words are ignored;
    items of equal text are all named. Columns called n_words or hits are replaced.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // (4 * PASS_WORDS)) or 1  # a word and its space take four characters or more
    docs = docs.drop("n_words", "hits")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        if number:  # one automaton at a time in a task
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        docs = search(docs, [(row["item"], row["text"]) for row in part], window)
    return docs


def search(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    """One pass of ``find_contamination``; adds to the hits of an earlier pass."""
    schema = T.StructType([field for field in docs.schema if field.name not in FOUND.names] + FOUND.fields)
    hit_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("items", pa.list_(pa.string()))]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = automata(items, window)
        vocabulary = {word for automaton in searched for word in automaton.step[0]}
        for batch in small_batches(batches):
            earlier = batch.column("hits").to_pylist() if "hits" in batch.schema.names else [[]] * len(batch)
            counts, hits = [], []
            for text, before in zip(texts_of(batch), earlier):
                words = words_of(text)
                counts.append(len(words))
                found = windows_in(words, searched, vocabulary)
                hits.append(before + [{"start": a, "end": b, "items": names} for a, b, names in found])
            kept = [name for name in schema.names if name not in FOUND.names]
            columns = [batch.column(name) for name in kept] + [pa.array(counts, pa.int64()), pa.array(hits, hit_type)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *FOUND.names])

    return docs.mapInArrow(scan, schema)


def hit_words(hits: str = "hits") -> F.Column:
    """Number of words inside any hit; overlapping hits count once."""
    return F.expr(
        f"""aggregate(array_sort({hits}), struct(0L AS n, 0 AS done),
            (a, h) -> struct(a.n + greatest(h.end - greatest(h.start, a.done), 0) AS n,
                             greatest(a.done, h.end) AS done), a -> a.n)"""
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, coverage: float = COVERAGE_LIMIT
) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    Words inside a benchmark window are cut out of the text. A document is dropped when
    more than ``coverage`` of its words are. All other documents stay as they are.
    """
    rest = F.struct(F.lit(0).alias("_"), *[docs[name] for name in docs.columns if name != "text"]).alias("rest")
    found = find_contamination(docs.select(rest, "text"), benchmark, window)
    kept = found.where(hit_words() <= coverage * F.col("n_words"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, hits in enumerate(batch.column("hits").to_pylist()):
                if hits:
                    texts[row] = without_words(texts[row], [(hit["start"], hit["end"]) for hit in hits])
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    clean = kept.mapInArrow(cut, found.select("rest", "text").schema)
    return clean.select(*[F.col("text") if name == "text" else F.col(f"rest.`{name}`") for name in docs.columns])


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    places = [match.span() for match in WORD.finditer(text.encode().lower().decode())]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at : max(at, places[start][0])])
        at = max(at, places[end - 1][1])
    return "".join([*kept, text[at:]])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
