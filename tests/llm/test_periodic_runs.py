"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

from raidlake.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(6, 4 * period):
                run = words[start:end]
                if not any(run[smaller:] == run[:-smaller] for smaller in range(1, period)):
                    found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[str]) -> str:
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    """Texts over few words, with stretches repeated in place, some inside others."""
    chance = random.Random(11)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "\xa0 \xa0 \xa0 \xa0 \xa0 \xa0", "x y z " * 3000]
    for _ in range(300):
        words = [chance.choice("abcdefgh"[: chance.randint(2, 8)]) for _ in range(chance.randint(1, 60))]
        for _ in range(chance.randint(0, 3)):
            at, size = chance.randrange(len(words)), chance.randint(1, 20)
            words[at : at + size] = words[at : at + size] * chance.randint(1, 7)
        texts.append(chance.choice([" ", "\t", "\r\n"]).join(words))
    return texts + texts[-5:]


def test_runs_equal_those_of_a_full_search(spark):
    texts = made_up_texts()
    rows = [(i // 2, text, i) for i, text in enumerate(texts)]  # every doc_id stands twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumnRenamed("runs", "place")
    found = {r.place: r for r in periodic_runs.add_runs(docs).collect()}
    assert len(found) == len(texts)
    n_runs = 0
    for place, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = all_runs(words)
        assert [tuple(run) for run in found[place].runs] == expected
        assert found[place].collapsed == collapse([word.decode() for word in words])
        n_runs += len(expected)
    assert n_runs > 200


def test_description(spark):
    docs = spark.createDataFrame([(1, "a " * 8 + "b c " * 4), (2, None), (3, "one two")], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs.described_runs(docs).collect()}
    assert found == {
        1: (2, 0, 8, 1, 8000, sha("0,8,1\n8,8,2\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
        3: (0, None, None, None, None, sha(""), sha("one two")),
    }
    assert periodic_runs.described_runs(docs.limit(0)).collect() == []


def test_existing_columns_are_replaced(spark):
    docs = spark.createDataFrame([("a " * 7, 1, "x")], "text string, runs int, collapsed string")
    assert [r.collapsed for r in periodic_runs.add_runs(docs).collect()] == ["a"]
