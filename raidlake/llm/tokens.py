"""Fast token ids for batches of texts, equal to those of the ``tokenizers`` library.

Both encoders take the text of a tokenizer file, so the driver reads the file once
and ships it with the tasks. Ids of special tokens never come from text.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Distinct words kept between batches; the table starts afresh beyond this number.
REMEMBERED = 1_000_000
# Unicode white space, as the tokenizers' split patterns understand it.
SPACE = r"\t-\r \x85\xa0  -     　"
# Letters before a full stop or comma, or anything up to the next white space. (The
# lower case of a dotted capital I ends in a mark, which would join the full stop.)
WORD = re.compile(rf"[^\W\d_]++(?<!İ)(?=[.,])|[^{SPACE}]+")
# The split pattern of byte-level vocabularies.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A stretch this long without a break is left to the tokenizers library.
LONG_RUN = re.compile(r"\S{20000}|\s{20000}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def library_tokenizer(definition: str) -> Tokenizer:
    # Spark runs a task per core; threads of the library would only compete with them.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_lower(text: str) -> str:
    """``text`` with A-Z in lower case, which leaves fewer distinct words and changes no id.

    A text with combining marks (U+0300 to U+037F) stays as it is: a mark may join a small
    letter to one character but not the capital.
    """
    data = text.encode()
    return text if b"\xcc" in data or b"\xcd" in data else data.lower().decode()


class WordEncoder:
    """For tokenizers that lower-case, drop white space and never join words.

    Each distinct word of a batch is encoded once and its ids are gathered wherever
    the word stands. Texts repeat their words, so this is several times faster than
    encoding them one by one.
    """

    def __init__(self, definition: str):
        self.tokenizer = library_tokenizer(definition)
        self._forget()

    def _forget(self) -> None:
        self.known = defaultdict(count().__next__)  # numbers words as they come
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # the ids of word i end at ends[i + 1]

    def _learn(self, words: list[str], n: int) -> None:
        """Encode the words numbered from n on."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        start = self.ends[n]
        end = start + int(lengths.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(end, np.uint32)])
        if n + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(n + len(words), np.int64)])
        self.ids[start:end] = np.fromiter(chain.from_iterable(found), np.uint32, end - start)
        self.ends[n + 1 : n + 1 + len(words)] = start + np.cumsum(lengths)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        n = len(self.known)
        words = [WORD.findall(plain_lower(text)) for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(texts))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        if len(self.known) > n:
            self._learn(list(islice(self.known, n, None)), n)
        lengths = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], lengths)]
        return np.split(ids, ends[np.cumsum(counts)])[:-1]


class ByteEncoder:
    """For byte-level vocabularies whose merges run in the order of their ids."""

    def __init__(self, definition: str):
        self.tokenizer = library_tokenizer(definition)
        # Such files write a byte as itself if it prints, else as a character from 256 on.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [byte for byte in range(256) if byte not in prints]
        byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}
        model = json.loads(definition)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): rank
            for token, rank in model["model"]["vocab"].items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("from-file", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [self._one(text) for text in texts]

    def _one(self, text: str) -> np.ndarray:
        if len(text) > 20_000 and LONG_RUN.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(definition)


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> ByteEncoder:
    """One encoder per Python worker, kept from task to task."""
    return ByteEncoder(definition)
