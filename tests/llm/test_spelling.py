"""Spelling variants against a comparison of all pairs of words. All words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from raidlake.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0] if near and -near[0][0] >= 5 * n else (None, None)
        found[word] = (form[1], n, len(near), form[0] and -form[0])
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = (found[word][0], root, *found[word][1:])
    return roots


def test_groups_equal_those_of_all_pairs(spark):
    chance = random.Random(4)
    words = ["".join(chance.choice("abcé") for _ in range(chance.randint(5, 8))) for _ in range(150)]
    for word in words[:100]:  # variants with one edit, some of them of variants
        at = chance.randrange(len(word))
        words.append(word[:at] + chance.choice(["", "x", word[at] + "b"]) + word[at + 1 :])
        words.append(words[-1] + chance.choice("ab"))
    texts = [None, "", "12 - 3"]
    for word in words:
        texts += [" ".join([chance.choice([word, word.upper().replace("É", "é")])] * chance.choice([1, 2, 5, 30, 200]))]
    # Signs between U+00C0 and U+00FF belong to words; other ones end them.
    texts += ["Ünique×s, Ünique×s\nünique×s " * 4, "œuvres-œuvres " * 5, "same same " * 3, "İstanbul " * 6]
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(run.encode().lower().decode() for run in runs)
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    found = spelling.group_spellings(spelling.count_words(docs)).collect()
    assert len(found) == len(counts) > 150
    expected = expected_groups(counts)
    assert {r.word: tuple(r)[1:] for r in found} == expected
    assert sum(form is not None for form, *_ in expected.values()) > 10


def test_chains_and_ties(spark):
    rows = [("aaaaaa", 5), ("aaaaab", 25), ("aaaabb", 125), ("aaabbb", 625), ("aaacbb", 625), ("zzzzzz", 9)]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long"))
    assert {r.word: (r.form, r.root, r.form_n) for r in found.collect()} == {
        "aaaaaa": ("aaaaab", "aaabbb", 25),
        "aaaaab": ("aaaabb", "aaabbb", 125),
        "aaaabb": ("aaabbb", "aaabbb", 625),
        "aaabbb": (None, "aaabbb", None),
        "aaacbb": (None, "aaacbb", None),
        "zzzzzz": (None, "zzzzzz", None),
    }


def test_no_words(spark, nothing):
    assert spelling.group_spellings(spelling.count_words(nothing)).collect() == []
