"""Repeated passages and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from raidlake.llm import near_duplicates, repeated_bytes, repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_bytes(docs, rows):
    lowest: dict[bytes, int] = {}
    expected = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if lowest.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone.update(range(at, at + 50))
        spans = sum(1 for i in gone if i - 1 not in gone)
        expected[doc_id] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeats(docs).collect()}
    assert found == expected
    assert sum(removed for _, removed, _, _ in expected.values()) > 1000


def test_repeated_words(docs, rows):
    split = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    count = Counter(tuple(words[i : i + 35]) for words in split.values() for i in range(len(words) - 34))
    expected = {}
    for doc_id, words in split.items():
        gone = {j for i in range(len(words) - 34) if count[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_words.remove_repeats(docs).collect()}
    assert found == expected


def components(rows) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("tile", [10_000, 2])
def test_near_duplicates(docs, rows, monkeypatch, tile):
    """Also with groups split into many tiles."""
    monkeypatch.setattr(near_duplicates, "TILE_CLASSES", tile)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile * 100)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    expected = components(rows)
    assert found == expected
    assert sum(doc_id != label for doc_id, label in expected.items()) >= 15


def test_keep_one_per_group_keeps_columns(docs, rows):
    from pyspark.sql import functions as F

    kept = near_duplicates.keep_one_per_group(docs.withColumn("component", F.lit(1)).withColumn("n_shingles", F.lit("x")))
    assert kept.columns == ["doc_id", "text", "component", "n_shingles"]
    assert {r.doc_id for r in kept.collect()} == {doc_id for doc_id, label in components(rows).items() if doc_id == label}


def test_no_rows_and_no_ids(spark, nothing):
    for operator in (repeated_bytes.remove_repeats, repeated_words.remove_repeats, near_duplicates.near_duplicate_groups):
        assert operator(nothing).collect() == []
    text = "one two three four five six seven eight nine ten eleven twelve"
    unnamed = spark.createDataFrame([(None, text), (None, text), (3, text)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(unnamed).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in found) == [("3", "3", True)] + [("None", "None", True)] * 2
    assert {r.n_removed for r in repeated_bytes.remove_repeats(unnamed).where("doc_id IS NULL").collect()} == {0}
