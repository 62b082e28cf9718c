"""Finding and masking personal data with Spark's own functions.

Regular expressions propose spans. Validators then confirm them: number ranges, digit
counts, the Luhn checksum of cards and the mod-97 checksum of bank accounts. Numbers
that prove little by themselves need a fitting word shortly before them to reach the
score at which a span counts.

All patterns are possessive wherever that changes no match, so time grows with the
length of a text and not with the square of a long run of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.llm.corpus import table

# Score from which a span counts, and what a fitting word nearby adds to a score.
LEAST_SCORE = 0.7
NEARBY_WORD = 0.4
# Characters before a span in which such a word is looked for.
NEARBY = 40
# Items folded at once; keeps the cost of growing an array low for texts with many spans.
FOLD = 512

SPAN = "array<struct<start:int,end:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(least, most)


def passes_luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    backwards = F.reverse(digits(value))
    digit = lambda i: F.ascii(F.substring(backwards, i, F.lit(1))) - 48
    counted = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0), lambda sum_, i: sum_ + counted(i))
    return F.when(digit_count(13, 19)(value), total % 10 == 0).otherwise(False)


def passes_mod97(value: Column) -> Column:
    """An international bank account number: moved and spelled in digits, it is 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))
    code = lambda i: F.ascii(F.substring(moved, i, F.lit(1)))
    step = lambda rest, i: F.when(code(i) < 65, rest * 10 + code(i) - 48).otherwise(rest * 100 + code(i) - 55) % 97
    rest = F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step)
    return F.length(compact).between(15, 34) & (rest == 1)


def parts_fit_a_byte(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    score: float = 1.0
    nearby: str = ""  # words that raise the score, as a regular expression
    hint: str = ""  # text without this character has no such span


BASE = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", parts_fit_a_byte, hint="."),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", passes_luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", digit_count(9, 15), hint="+"),
)
ADDED = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", passes_mod97),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        nearby=r"\b(?:ssn|social security|tax id|national id)\b",
        hint="-",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        score=0.4,
        nearby=r"\b(?:call|phone|tel|telephone|mobile|cell|fax)\b",
    ),
)


def fold(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Array of what ``step(state, item)`` gives for each item, its first result being the next state."""
    nothing = F.array().cast(kind)

    def one(so_far: Column, item: Column) -> Column:
        after, out = step(so_far["state"], item)
        return F.struct(after.alias("state"), F.concat(so_far["out"], F.array(out)).cast(kind).alias("out"))

    def some(so_far: Column, at: Column) -> Column:
        return F.aggregate(
            F.slice(items, at + 1, F.lit(FOLD)),
            F.struct(so_far["state"].alias("state"), nothing.alias("out")),
            one,
            lambda end: F.struct(end["state"].alias("state"), F.concat(so_far["out"], end["out"]).alias("out")),
        )

    start = F.struct(state.alias("state"), nothing.alias("out"))
    return F.aggregate(F.sequence(F.lit(0), F.size(items), F.lit(FOLD)), start, some, lambda end: end["out"])


def proposed(text: Column, kind: Kind) -> Column:
    """Pairs (gap, value): each match and the text between it and the match before."""
    pairs = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value")
    )
    possible = F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)
    return F.when(possible, pairs).otherwise(F.array().cast("array<struct<gap:string,value:string>>"))


def confirmed(text: Column, pairs: Column, kind: Kind) -> Column:
    """The spans (kind, start, end, score) of ``pairs`` that the validators let pass."""

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.coalesce(end, at), F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))

    # The last gap has no match after it, so its value and end are null.
    spans = F.filter(fold(pairs, F.lit(0), place, SPAN), lambda span: span["value"].isNotNull())
    if kind.confirm:
        spans = F.filter(spans, lambda span: kind.confirm(span["value"]))
    score = lambda span: F.lit(kind.score)
    if kind.nearby:
        before = lambda span: F.substring(
            text, F.greatest(span["start"] - NEARBY, F.lit(0)) + 1, F.least(span["start"], F.lit(NEARBY))
        )
        score = lambda span: kind.score + F.when(F.lower(before(span)).rlike(kind.nearby), NEARBY_WORD).otherwise(0.0)
    scored = F.transform(
        spans,
        lambda span: F.struct(
            F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score(span).alias("score")
        ),
    )
    return F.filter(scored, lambda span: span["score"] >= LEAST_SCORE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``added_spans``, ordered by kind and start, to ``docs``.

    Spans count code points and their end is exclusive. Added kinds give way where they
    overlap a span of the base kinds. A null text has no spans. Columns of these two
    names are replaced.
    """
    kinds = [*BASE, *ADDED]
    docs = docs.drop("base_spans", "added_spans")
    rest = [F.col(f"`{name}`") for name in docs.columns]
    text = F.coalesce("text", F.lit(""))
    pairs = docs.select(*rest, *[proposed(text, kind).alias(f"pairs of {kind.name}") for kind in kinds])
    spans = pairs.select(*rest, *[confirmed(text, F.col(f"pairs of {kind.name}"), kind).alias(f"spans of {kind.name}") for kind in kinds])
    of = lambda group: F.concat(*[F.col(f"spans of {kind.name}") for kind in group])
    both = spans.select(*rest, of(BASE).alias("base_spans"), of(ADDED).alias("added_spans"))
    overlaps = lambda a: F.exists("base_spans", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    return both.withColumn("added_spans", F.filter("added_spans", lambda a: ~overlaps(a)))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets, such as <email>.

    The columns stay the same. Where spans overlap, the one that starts first is masked
    and then the rest of the other. A text without spans stays as it is, null included.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    found = find_personal_data(docs.select(row.alias("row"), "text"))
    spans = F.array_sort(F.concat("base_spans", "added_spans"), lambda a, b: F.coalesce(
        F.nullif(F.sign(a["start"] - b["start"]), F.lit(0.0)), F.sign(b["end"] - a["end"])).cast("int"))

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        kept = F.substring(F.col("text"), at + 1, F.greatest(span["start"] - at, F.lit(0)))
        mask = F.when(span["end"] > at, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        part = F.struct(F.concat(kept, mask).alias("part"), F.greatest(at, span["end"]).alias("end"))
        return F.greatest(at, span["end"]), part

    parts = found.select("row", "text", spans.alias("spans")).select(
        "row", "text", fold(F.col("spans"), F.lit(0), cut, "array<struct<part:string,end:int>>").alias("parts")
    )
    tail = F.substring(F.col("text"), F.element_at("parts", -1)["end"] + 1, F.length("text"))
    masked = F.when(F.size("parts") > 0, F.concat(F.array_join("parts.part", ""), tail)).otherwise(F.col("text"))
    return parts.select(*[masked.alias(n) if n == "text" else F.col(f"row.`{n}`") for n in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[count(kind.name) for kind in BASE],
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.concat("base_spans", "added_spans")).alias("spans"),
    )
