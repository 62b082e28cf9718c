"""Finding secrets in texts: keys of known form, and credentials that are hard to guess.

Keys of known form are found by patterns. Beyond them, whatever stands where a credential
belongs (``passphrase: ...``, ``scheme://user:...@host``) is judged by the guesses that it
would cost an attacker. A value is put together from common words, dates, repeats,
keyboard walks and single characters; the cheapest way to do so, found by dynamic
programming over the value, is its cost. "changeme" in a manual is no secret, a random
string is. Common words come from a tokenizer's vocabulary, which lists frequent words
first; a word that it lacks counts as hard to guess.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.llm.tokens import tokenizer_file

VOCABULARY = "word_bpe_49k.json"

# Kinds of known form, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_LENGTH = 12  # of the value, at least
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")

# Where a credential belongs, in settings and in addresses; one of the groups is its value.
CREDENTIAL = "credential"
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[\x20_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)|://[^\s:/@]+:([^\s/@]+)@""",
    re.ASCII | re.IGNORECASE,
)
# Every text that ASSIGN or CONTEXT matches holds one of these.
SIGNS = ("pass", "pwd", "secret", "token", "credential", "key", "://")

# A value is a secret from this many guesses on. All guesses are decimal logarithms.
HARD = 10.0
NEXT_KIND = log10(5)  # guessing which kind of part comes next
YEAR, DAY = log10(200), log10(200 * 365)
STYLED = log10(2)  # a word with capitals, or with signs for letters
FIRST_KEY, TURN = log10(47), log10(8)  # of a keyboard walk

LETTER_OF_SIGN = str.maketrans("4@301$57", "aaeoisst")
DATE = re.compile(r"(?=((?:19|20)\d\d([-/.]?)\d\d?\2\d\d?|\d\d?([-/.]?)\d\d?\3(?:19|20)\d\d))", re.ASCII)
YEARS = re.compile(r"(?=((?:19|20)\d\d))", re.ASCII)
REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
KEY_PLACE = {key: (row, column) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}


def common_words(definition: str) -> dict[str, int]:
    """Rank of each whole word of three letters or more in a tokenizer file with word ends."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    whole = [token.removesuffix("</w>") for token in sorted(vocabulary, key=vocabulary.get) if token.endswith("</w>")]
    return {word: rank for rank, word in enumerate((word for word in whole if len(word) > 2 and word.isalpha()), 1)}


def single(sign: str) -> float:
    """Guesses for one character, given its kind."""
    if not sign.isascii():
        return 2.0
    return 1.0 if sign.isdigit() else log10(26) if sign.isalpha() else log10(33)


def walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Stretches of three characters or more that are neighbours on the keyboard or in the alphabet."""
    start, turns, last = 0, 0, None
    for at in range(1, len(value) + 1):
        step = None
        if at < len(value):
            (row, column), (to_row, to_column) = (KEY_PLACE.get(value[i], (-9 - 9 * i, 0)) for i in (at - 1, at))
            step = (to_row - row, to_column - column)
            if step == (0, 0) or max(map(abs, step)) > 1:
                letters = value[at - 1 : at + 1].isalpha() and abs(ord(value[at]) - ord(value[at - 1])) == 1
                step = ord(value[at]) - ord(value[at - 1]) if letters else None
        if step is None:
            if at - start > 2:
                yield start, at, FIRST_KEY + log10(at - start) + TURN * turns
            start, turns = at, 0
        elif step != last:
            turns += 1
        last = step


def parts(value: str, words: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, guesses) of everything in ``value`` that is easier than its characters."""
    small = value.encode().lower().decode()
    plain = small.translate(LETTER_OF_SIGN)
    longest = max(map(len, words), default=0)
    for start in range(len(value)):
        for end in range(start + 3, min(start + longest, len(value)) + 1):
            if rank := words.get(plain[start:end]):
                styles = (value[start:end] != small[start:end]) + (small[start:end] != plain[start:end])
                yield start, end, log10(rank) + STYLED * styles
    for pattern, guesses in ((DATE, DAY), (YEARS, YEAR)):
        for found in pattern.finditer(value):
            yield *found.span(1), guesses
    for found in REPEAT.finditer(value):
        block = found[1]
        yield *found.span(), cost_of_guessing(block, words) + log10(len(found[0]) // len(block))
    yield from walks(small)


def cost_of_guessing(value: str, words: dict[str, int]) -> float:
    """Decimal logarithm of the guesses for ``value``, put together in the cheapest way."""
    ending = defaultdict(list)
    for start, end, guesses in parts(value, words):
        ending[end].append((start, guesses + NEXT_KIND))
    best = [0.0]
    for end, sign in enumerate(value, 1):
        best.append(min([best[-1] + single(sign), *[best[start] + guesses for start, guesses in ending[end]]]))
    return best[-1]


def spans_of(text: str, words: dict[str, int]) -> tuple[list[tuple], list[tuple]]:
    """(kind, start, end, guesses) of the secrets of known form, and of further credentials.

    ``guesses`` is given where a value stands in its context, else None. A credential that
    overlaps a secret of known form is not listed again.
    """
    known = [("access", *found.span(), None) for found in ACCESS.finditer(text)]
    known += [("hex", *found.span(), None) for found in HEX.finditer(text)]
    added = []
    small = text.lower()
    if any(sign in small for sign in SIGNS):
        for found in ASSIGN.finditer(text):
            if len(found[2]) >= ASSIGN_LENGTH:
                known.append(("assign", *found.span(), cost_of_guessing(found[2], words)))
        for found in CONTEXT.finditer(text):
            value, start = found[found.lastindex].rstrip(".!?)]}"), found.start(found.lastindex)
            end = start + len(value)
            if any(start < other_end and other_start < end for _, other_start, other_end, _ in known):
                continue
            if (guesses := cost_of_guessing(value, words)) >= HARD:
                added.append((CREDENTIAL, start, end, guesses))
    return sorted(known, key=lambda span: (span[1], KINDS.index(span[0]))), added


SPANS = "array<struct<kind: string, start: int, end: int, guesses: double>>"


def find_secrets(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """Add known_secrets and credentials, two lists of spans, to every row of ``docs`` (text).

    ``words`` ranks common words, as ``common_words`` does. Places are code points, the end
    exclusive. Null and empty texts have empty lists. Columns of the two names are replaced.
    """
    docs = docs.drop("known_secrets", "credentials")
    schema = T.StructType.fromDDL(f"known_secrets {SPANS}, credentials {SPANS}")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())]))
    fields, names = kind.value_type.names, [*docs.columns, *schema.names]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = zip(*[spans_of(text, words) for text in texts_of(batch)])
            lists = [pa.array([[dict(zip(fields, span)) for span in spans] for spans in column], kind) for column in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names)

    return docs.mapInArrow(find, T.StructType([*docs.schema, *schema]))


def mask_secrets(docs: DataFrame, words: dict[str, int], mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single one."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        kept, at = [], 0
        for _, start, end, _ in sorted(sum(spans_of(text, words), []), key=lambda span: span[1]):
            if start >= at:
                kept += [text[at:start], mask]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array(list(map(clean, batch.column("text").to_pylist())), pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(replace, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    words = common_words(tokenizer_file(VOCABULARY))
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"), words)
    count = lambda kind: F.size(F.filter("known_secrets", lambda span: span["kind"] == kind)).cast("long")
    kinds = F.array(*map(F.lit, (*KINDS, CREDENTIAL)))
    order = lambda span: F.struct(
        span["start"].alias("start"), F.array_position(kinds, span["kind"]).alias("kind"), span.alias("span")
    )
    every = F.transform(F.array_sort(F.transform(F.concat("known_secrets", "credentials"), order)), lambda item: item["span"])
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("known_secrets")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )
