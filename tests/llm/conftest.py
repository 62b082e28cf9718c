"""Small corpora with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " ", "word", "a\tb\nc", "é" * 60, "x" * 3000, "End. end, END", "日本 語"]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text) with exact and near copies, shared passages, odd texts and repeated rows."""
    chance = random.Random(7)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(chance.randint(1, 150))) for _ in range(60)]
    texts += [texts[i] for i in (0, 0, 1, 2)]
    for i in range(20):
        words = texts[i].split()
        words[chance.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [f"{word()} {passage} {word()}" for _ in range(5)] + [f"{passage} {word()} {passage}"]
    texts += ODD_TEXTS
    chance.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")
