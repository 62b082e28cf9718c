"""Rejecting junk and toxic documents by their text and by where they come from.

A document's own evidence is the log-likelihood ratio of a sparse logistic regression
on the beginnings and endings of its words and on a few proportions. It is trained on
a bounded sample of labelled documents. Each site and each section of a site then
gets a rate of bad documents by empirical Bayes: grouped sums over all documents,
shrunk towards the level above, so that a site with few documents is judged like the
corpus as a whole. How far they shrink follows from how much the sites differ. Evidence
and rate add up to the posterior that decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.session import work_folder

# Labelled documents that the classifier is trained on, at most.
SAMPLE = 10_000
# Columns that name a site and a section of it, from coarse to fine.
LEVELS = ("source", "lang")
# Scatter between the groups of a level that is assumed at least; 0.001 makes the rate
# above worth 999 documents.
LEAST_SCATTER = 0.001
# A document is rejected from this posterior probability on.
REJECT_FROM = 0.5

TARGETS = ("junk", "toxic")
BITS = 18  # word features share 2**BITS weights
PROPORTIONS = 4  # what is counted per word besides them
STEPS = 16  # of each proportion


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every feature occurrence; a feature may repeat within a row."""
    parts = [b"\n" + text.encode() + b"\n" * 8 for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    row_end = np.cumsum([len(part) for part in parts])
    space = data <= 32
    start = np.flatnonzero(~space[1:] & space[:-1]) + 1
    end = np.flatnonzero(space[1:] & ~space[:-1])  # last byte of each word
    row = np.searchsorted(row_end, start, side="right")
    upper = (data >= 65) & (data <= 90)
    lower = np.where(upper, data + 32, data)

    found, code = [], np.zeros(len(start), np.uint64)
    for size in range(1, 7):
        at = start + size - 1
        code = code * np.uint64(256) + np.where(at <= end, lower[np.minimum(at, end)], 0)
        if size >= 4:
            found.append(code * np.uint64(8) + np.uint64(size))
    last = sum(data[np.maximum(end - back, start)].astype(np.uint64) << np.uint64(8 * back) for back in range(3))
    found.append(last * np.uint64(8))
    mixed = [((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64) for x in found]

    words = np.maximum(np.bincount(row, minlength=len(texts)), 1)
    letter = lambda place: (lower[place] >= 97) & (lower[place] <= 122) | (data[place] >= 128)
    again = np.zeros(len(start), bool)
    again[1:] = (code[1:] == code[:-1]) & (row[1:] == row[:-1])
    marks = [again, upper[start] & upper[np.minimum(start + 1, end)], ~letter(end), ~letter(start)]
    shares = [
        (1 << BITS) + number * STEPS + np.minimum(np.bincount(row[mark], minlength=len(texts)) * STEPS // words, STEPS - 1)
        for number, mark in enumerate(marks)
    ]
    rows = np.concatenate([np.tile(row, len(mixed)), np.tile(np.arange(len(texts)), len(shares))])
    return rows, np.concatenate([*mixed, *shares])


def distinct_features(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << 20 | features)
    return both >> 20, both & (1 << 20) - 1


N_FEATURES = (1 << BITS) + PROPORTIONS * STEPS


def telling(documents: list[np.ndarray], bad: np.ndarray, least: float = 3.0, most: int = 10_000) -> np.ndarray:
    """Marks the ``most`` features whose shares in bad and in good documents differ most.

    The shares must lie ``least`` standard errors apart. ``documents`` holds the distinct
    features of each document; they are counted in small lots to save memory.
    """
    counts = np.zeros((2, N_FEATURES))
    for kind, chosen in enumerate((~bad, bad)):
        places = np.flatnonzero(chosen)
        for lot in np.array_split(places, len(places) // 256 + 1):
            if len(lot):
                counts[kind] += np.bincount(np.concatenate([documents[i] for i in lot]), minlength=N_FEATURES)
    n_good, n_bad = (~bad).sum(), bad.sum()
    share = counts.sum(axis=0) / len(bad)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_bad + 1 / n_good))
    apart = np.abs(counts[1] / n_bad - counts[0] / n_good) / error
    return apart >= max(least, np.partition(apart, -most)[-most])


def fit(documents: list[np.ndarray], bad: np.ndarray, rounds: int = 120, penalty: float = 2e-4) -> np.ndarray:
    """Weights of a logistic regression with few non-zero weights; the last is the intercept.

    Proximal gradient steps with a step size per weight. Both classes weigh the same, so
    the result is a log-likelihood ratio. Without rows of both classes it speaks for good
    in every case.
    """
    weights, sums = np.zeros(N_FEATURES + 1), np.full(N_FEATURES + 1, 1e-8)
    if not 0 < bad.sum() < len(bad):
        weights[-1] = -10
        return weights
    used = telling(documents, bad)
    documents = [features[used[features]] for features in documents]
    rows, features = np.repeat(np.arange(len(bad)), list(map(len, documents))), np.concatenate(documents)
    share = np.where(bad, 0.5 / bad.sum(), 0.5 / (~bad).sum())
    for _ in range(rounds):
        score = np.bincount(rows, weights[features], len(bad)) + weights[-1]
        error = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - bad)
        slope = np.append(np.bincount(features, error[rows], N_FEATURES), error.sum())
        sums += slope**2
        step = 0.5 / np.sqrt(sums)
        weights -= step * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - step[:-1] * penalty, 0)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Weights per target from at most ``sample`` labelled documents, chosen by hash.

    ``labels`` has doc_id, quality (0: junk) and toxic (1: toxic). Rows with a null
    are not used; without usable labels every document counts as good.
    """
    chosen = labels.select("doc_id", "quality", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, features = distinct_features(*word_features(texts_of(batch)))
            cuts = np.searchsorted(rows, np.arange(1, len(batch)))
            data = [part.astype(np.int32).tobytes() for part in np.split(features, cuts)]
            columns = [batch.column("quality"), batch.column("toxic"), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["quality", "toxic", "features"])

    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("quality").cast("int"), F.col("toxic").cast("int"), "text")
        .mapInArrow(extract, "quality int, toxic int, features binary")
        .toArrow()
    )
    documents = [np.frombuffer(data.as_buffer(), np.int32) for data in found["features"]]
    bad = {"junk": found["quality"].to_numpy() == 0, "toxic": found["toxic"].to_numpy() == 1}
    return {target: fit(documents, bad[target]) for target in TARGETS}


def add_evidence(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Add junk_evidence and toxic_evidence (log-likelihood ratios) to every row.

    A null or empty text has evidence 0. Columns of these names are replaced.
    """
    names = [f"{target}_evidence" for target in TARGETS]
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema, *[T.StructField(name, T.DoubleType()) for name in names]])
    used = {target: np.flatnonzero(weights[target]) for target in TARGETS}
    sparse = {target: (used[target], weights[target][used[target]]) for target in TARGETS}

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((len(TARGETS), N_FEATURES + 1))
        for line, (places, values) in zip(tables, sparse.values()):
            line[places] = values
        relevant = tables.any(axis=0)
        for batch in small_batches(batches):
            texts = texts_of(batch)
            rows, features = word_features(texts)
            known = relevant[features]
            rows, features = distinct_features(rows[known], features[known])
            filled = np.array([bool(text.strip()) for text in texts])
            scores = [np.where(filled, np.bincount(rows, line[features], len(texts)) + line[-1], 0.0) for line in tables]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, scores)], schema.names)

    return docs.mapInArrow(score, schema)


def logit(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def site_sums(scored: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Documents and summed evidence of each finest group of ``levels`` (site_0, site_1, ...).

    A document counts by its probability at even odds. Nulls form a group of their own.
    """
    keys = [F.col(f"`{level}`").alias(f"site_{depth}") for depth, level in enumerate(levels)]
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.sum(1 / (1 + F.exp(-F.col(f"{t}_evidence")))).alias(f"{t}_sum") for t in TARGETS]
    )


def trust_in_rate_above(groups: DataFrame) -> dict[str, float]:
    """How many documents the rate above is worth to each group of a level, by target.

    Moment estimate of the beta distribution that the groups' own rates are drawn from:
    the more they scatter beyond what chance explains, the less the rate above counts.
    ``groups`` has n, and a sum and the rate above (``junk_sum``, ``junk_above``, ...).
    """
    scatter = lambda t: F.pow(F.col(f"{t}_sum") / F.col("n") - F.col(f"{t}_above"), 2)
    found = groups.agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        *[F.sum(F.col("n") * scatter(t) / (F.col(f"{t}_above") * (1 - F.col(f"{t}_above")))).alias(t) for t in TARGETS],
    ).first()
    spare = max((found["n"] or 0) - found["groups"], 1)
    shares = {t: ((found[t] or 0.0) - found["groups"]) / spare for t in TARGETS}
    return {t: 1 / min(max(share, LEAST_SCATTER), 0.5) - 1 for t, share in shares.items()}


def site_rates(sums: DataFrame, levels: int = len(LEVELS)) -> DataFrame:
    """Rates of junk and toxic documents for each row of ``site_sums``.

    The corpus rate starts from one bad and nine good documents. Each level adds its own
    sums to as many documents of the rate above as ``trust_in_rate_above`` finds. ``sums``
    is read several times, so store it first; it has one row per group.
    """
    total = sums.agg(F.sum("n").alias("n"), *[F.sum(f"{t}_sum").alias(t) for t in TARGETS]).first()
    corpus = {f"{t}_above": F.lit(((total[t] or 0.0) + 1) / ((total["n"] or 0) + 10)) for t in TARGETS}
    rates = None
    for depth in range(1, levels + 1):
        keys = [f"site_{number}" for number in range(depth)]
        groups = sums.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(f"{t}_sum").alias(f"{t}_sum") for t in TARGETS])
        if rates is None:
            groups = groups.withColumns(corpus)
        else:
            above = rates.select(
                *[F.col(key).alias(f"above_{key}") for key in keys[:-1]], *[F.col(f"{t}_rate").alias(f"{t}_above") for t in TARGETS]
            )
            groups = groups.join(above, [F.col(key).eqNullSafe(F.col(f"above_{key}")) for key in keys[:-1]])
        trust = trust_in_rate_above(groups)
        rate = lambda t: (F.col(f"{t}_sum") + trust[t] * F.col(f"{t}_above")) / (F.col("n") + trust[t])
        rates = groups.select(*keys, *[rate(t).alias(f"{t}_rate") for t in TARGETS])
    return rates


def judge(scored: DataFrame, rates: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Add p_junk, p_toxic and ``keep`` to scored documents."""
    same = [scored[level].eqNullSafe(rates[f"site_{depth}"]) for depth, level in enumerate(levels)]
    chance = lambda t: 1 / (1 + F.exp(-(F.col(f"{t}_evidence") + logit(F.col(f"{t}_rate")))))
    return (
        scored.join(rates, same, "left")
        .select(*[scored[name] for name in scored.columns], *[chance(t).alias(f"p_{t}") for t in TARGETS])
        .withColumn("keep", (F.col("p_junk") < REJECT_FROM) & (F.col("p_toxic") < REJECT_FROM))
    )


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so its size is known."""
    path = work_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are neither junk nor toxic, with the same columns.

    Every text is scored twice: once for the sums of its site, once for the decision.
    """
    weights = train(docs, labels)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    scored = add_evidence(docs.select(row.alias("row"), "text", *LEVELS), weights)
    sums = stored(site_sums(add_evidence(docs.select("text", *LEVELS), weights)), "site_sums")
    kept = judge(scored, stored(site_rates(sums), "site_rates")).where("keep")
    return kept.select(*["text" if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of junk and of toxic text for every document, and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text", *LEVELS)
    scored = stored(add_evidence(docs, train(docs, table(spark, folder, "labels"))).drop("text"), "evidence")
    sums = stored(site_sums(scored), "site_sums")
    return judge(scored, stored(site_rates(sums), "site_rates")).select("doc_id", *LEVELS, "p_junk", "p_toxic", "keep")
