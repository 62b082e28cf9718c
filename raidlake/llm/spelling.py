"""Grouping spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced character turns one into the
other. A word that has a far more frequent near word counts as a variant of it. Near
words are found with asymmetric chunks: of each pair the shorter word contributes two
disjoint chunks, its halves, and the longer one its grams of the same sizes at all places
where a half can be found again. One edit leaves a half as it is, in its place or shifted
by one. Many words share a half, though, so the other one is cut in two again: one of
its halves is left as well. The two words meet in an equi-join on these three quarters
and their place, and the edit distance confirms them.

Words travel, not their occurrences, so a frequent word costs no more than a rare one.
The join tests the distance while it matches rows, so only near pairs leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidlake.session import checkpoint_root, work_folder

# Runs of letters from A-Z, a-z and U+00C0 to U+00FF.
WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of one that occurs this many times as often.
RATIO = 5
# Parts of a word, of which an edit leaves all but one: two halves, each cut in two.
QUARTERS = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all texts: words of ``least_length`` characters or more, A-Z in lower case.

    Null and empty texts have no words. Repeated rows count each time.
    """
    words = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0)))
    return (
        docs.select(words.alias("word"))
        .where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def left_by_edit(word: Column, shorter: Column, quarter: int, longer: int) -> Column:
    """``word`` without the place that quarter number ``quarter`` has in the shorter word.

    What stands behind that place is looked up ``longer`` characters further on.
    """
    cut = lambda number: F.floor(shorter * number / QUARTERS).cast("int")
    return F.concat_ws("|", F.substring(word, F.lit(1), cut(quarter)), F.substring(word, cut(quarter + 1) + 1 + longer, F.length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every ordered pair of near words in ``words`` (word, n).

    ``words`` has distinct words of two characters or more.
    """
    length = F.length("word")

    def keys(longer: int) -> list[Column]:
        return [
            F.struct((length - longer).alias("shorter"), F.lit(quarter).alias("quarter"),
                     left_by_edit(F.col("word"), length - longer, quarter, longer).alias("text"))
            for quarter in range(QUARTERS)
        ]

    short = words.select("word", "n", F.inline(F.array(*keys(0))))
    long = words.select(F.col("word").alias("long"), F.col("n").alias("long_n"), F.inline(F.array(*keys(0), *keys(1))))
    pairs = (
        short.join(long, ["shorter", "quarter", "text"])
        .where((F.length("long") > F.col("shorter")) | (F.col("word") < F.col("long")))
        .where(F.levenshtein("word", "long", 1) == 1)
        .select("word", "n", "long", "long_n")
        .distinct()  # an edit between two quarters leaves both
    )
    return pairs.select("word", F.col("long").alias("near"), F.col("long_n").alias("near_n")).union(
        pairs.select("long", "word", "n")
    )


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the end of the chain that starts at each word.

    Every round doubles the steps taken, so their number grows with the logarithm of the
    longest chain. Chains have no cycles, as each form is more frequent than its word.
    """
    checkpoint_root(forms.sparkSession)
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not found.where("moved").isEmpty():
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
    return found.select("word", "root")


def group_spellings(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word of ``words`` (word, n) with the form and the root it is a variant of.

    ``form`` is the most frequent near word (the first in code-point order of several) if it
    occurs at least ``ratio`` times as often, else null, and ``form_n`` its count. ``root``
    follows the forms to the last one; a word without form is its own root. ``n_near``
    counts the near words. ``ratio`` is above 1. Without words the result is empty.
    """
    spark, path = words.sparkSession, work_folder(words.sparkSession, "spelling")
    words.write.parquet(f"{path}/words")
    words = spark.read.schema("word string, n long").parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    found = words.join(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    variant = -F.col("best.less") >= ratio * F.col("n")
    found.select(
        "word",
        F.when(variant, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(variant, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    found = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{path}/forms")
    roots = follow(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
