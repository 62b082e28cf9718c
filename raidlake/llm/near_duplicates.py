"""Groups of near-duplicate documents by b-bit MinHash.

Documents are compared by their distinct shingles, runs of five words. The steps:

1. Each document gets MinHash minima of its shingles. Groups of minima form the band keys
   under which candidates meet. Of every minimum only the low bits are kept, packed.
2. Documents with equal shingle sets collapse into one class, so copies cost nothing more.
3. Classes under one band key are compared by counting equal low bits, corrected for
   chance agreement. A search that drops a class from the pool once it is linked finds
   what hangs together without listing pairs.
4. Classes that hang together by this estimate, which errs on the side of too many links,
   meet once with their full shingle sets, which confirm or refute every link that
   matters for what hangs together.

Large groups are split into tiles; every two tiles of a group meet in some task, so no
task holds a group of unbounded size and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlake.functions.components import connected_components
from raidlake.llm.corpus import small_batches, table, texts_of
from raidlake.llm.fingerprints import join_runs, mix, runs
from raidlake.llm.repeated_words import word_hashes
from raidlake.session import work_folder

SHINGLE_WORDS = 5
LEAST_PERCENT = 75  # intersection as a share of the union
# 32 bands of 4 minima miss a pair at the least similarity with a chance of 5e-6.
BANDS, BAND_MINIMA = 32, 4
LOW_BITS = 4
# Seven standard errors below the least similarity, so that no link is lost here.
LEAST_ESTIMATE = 0.48
# Classes, and shingles, of one group that a task holds of each of two tiles.
TILE_CLASSES = 10_000
TILE_SHINGLES = 2_000_000

MINIMA = BANDS * BAND_MINIMA
FACTORS, OFFSETS = (mix(np.arange(at, at + MINIMA, dtype=np.uint64)).astype(np.uint32) for at in (1, 1001))
NIBBLES = np.uint64(0x1111111111111111)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of the distinct shingles, sorted by both.

    A-Z are lower-cased and words separated by ASCII white space. A document of fewer
    than five words has its whole word sequence as one shingle, one without words none.
    """
    doc, _, _, words = word_hashes([text.encode().lower() for text in texts])
    found = runs(words, SHINGLE_WORDS)
    owner = doc[: len(found)]
    whole = owner == doc[SHINGLE_WORDS - 1 :]
    count = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(count) - count
    for short in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        sequence = np.uint64(count[short])
        for word in words[first[short] : first[short] + count[short]]:
            sequence = join_runs(np.array([sequence]), np.array([word]))[0]
        found, owner, whole = np.append(found, sequence), np.append(owner, short), np.append(whole, True)
    found, owner = found[whole], owner[whole]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, identity of the shingle set, band keys and packed low bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, limit=1 << 20):
            owner, found = shingles(texts_of(batch))
            count = np.bincount(owner, minlength=len(batch))
            some = np.flatnonzero(count)
            starts = (np.cumsum(count) - count)[some]
            short = (found >> np.uint64(32)).astype(np.uint32)
            minima = np.zeros((MINIMA, len(batch)), np.uint32)
            identity = np.zeros((2, len(batch)), np.uint64)
            if len(some):
                for line, factor, offset in zip(minima, FACTORS | np.uint32(1), OFFSETS):
                    line[some] = np.minimum.reduceat(short * factor + offset, starts)
                for line, part in zip(identity, (mix(found), mix(~found))):
                    line[some] = np.add.reduceat(part, starts)
            keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(batch), 1)
            for at in range(BAND_MINIMA):
                keys = join_runs(keys, minima[at::BAND_MINIMA].astype(np.uint64))
            low = (minima & np.uint32(15)).astype(np.uint8).T
            bits = low[:, ::2] | low[:, 1::2] << 4
            flat = pa.array(np.ascontiguousarray(keys.T).view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(count.astype(np.int64)),
                    pa.array([row.tobytes() for row in np.ascontiguousarray(identity.T)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
                    pa.array([row.tobytes() for row in np.ascontiguousarray(bits)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "identity", "bands", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, identity binary, bands array<long>, bits binary"
    )


def in_tiles(members: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Repeat the members of large groups so that every two tiles of a group meet once.

    Adds ``tile`` and ``other``, which with ``group`` name the meeting. A group is split
    by the sum of ``weight``; small groups have one tile and no repetition.
    """
    sizes = members.groupBy(group).agg((F.ceil(F.sum(weight) / most)).alias("tiles"), F.count("*").alias("size"))
    split = members.join(sizes.where("size > 1").drop("size"), group)
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    return (
        split.withColumns({"own": own, "with": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))})
        .withColumns({"tile": F.least("own", "with"), "other": F.greatest("own", "with")})
        .drop("own", "with", "tiles")
    )


def linked(count: int, links_of: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that keep together what hangs together among ``count`` members.

    ``links_of(member, pool)`` says which of the pool are linked with the member. Each
    member leaves the pool when first reached, so tight groups take few comparisons.
    """
    found, pool = [], np.arange(count)
    while len(pool):
        waiting, pool = [int(pool[0])], pool[1:]
        while waiting and len(pool):
            member = waiting.pop()
            hit = links_of(member, pool)
            found += [(member, int(other)) for other in pool[hit]]
            waiting += pool[hit].tolist()
            pool = pool[~hit]
    return found


def edges(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.Table:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def link_by_bits(group: pa.Table) -> pa.Table:
    """Links between classes whose packed low bits suggest enough similarity."""
    bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(len(group), -1)
    chance = 2.0**-LOW_BITS
    most_different = MINIMA * (1 - chance) * (1 - LEAST_ESTIMATE)

    def similar(member: int, pool: np.ndarray) -> np.ndarray:
        differ = bits[pool] ^ bits[member]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        return np.bitwise_count(differ & NIBBLES).sum(axis=1) <= most_different

    return edges(group.column("doc_id").to_numpy(), linked(len(group), similar))


def link_by_shingles(group: pa.Table) -> pa.Table:
    """Links between documents whose full shingle sets are similar enough."""
    owner, found = shingles(texts_of(group))
    size = np.bincount(owner, minlength=len(group))
    order = np.argsort(found, kind="stable")
    owner, number = owner[order], np.cumsum(np.diff(found[order], prepend=found[order][:1]) != 0)
    # Shingles of each document, and documents of each shingle that are still in the pool.
    by_doc = number[np.argsort(owner, kind="stable")]
    first = np.cumsum(size) - size
    postings = {"pool": len(group), "doc": owner, "number": number}

    def similar(member: int, pool: np.ndarray) -> np.ndarray:
        if len(pool) < 0.7 * postings["pool"]:
            stays = np.zeros(len(group), bool)
            stays[pool] = True
            keep = stays[postings["doc"]]
            postings.update(pool=len(pool), doc=postings["doc"][keep], number=postings["number"][keep])
        own = by_doc[first[member] : first[member] + size[member]]
        start, end = (np.searchsorted(postings["number"], own, side=side) for side in ("left", "right"))
        length = end - start
        at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        both = np.bincount(postings["doc"][at], minlength=len(group))[pool]
        return 100 * both >= LEAST_PERCENT * (size[pool] + size[member] - both)

    return edges(group.column("doc_id").to_numpy(), linked(len(group), similar))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read again; cuts its lineage."""
    path = work_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked if the intersection of their shingle sets is at least 75
    percent of the union; ``component_id`` is the smallest doc_id that links lead to.
    Empty documents are linked with nothing. Rows with one doc_id count as linked. A row
    without doc_id keeps a null component_id and is kept.
    """
    signed = stored(signatures(docs), "signatures")
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = F.struct("doc_id", "n_shingles", "bands", "bits")
    classes = usable.groupBy("identity").agg(F.min_by(first, "doc_id").alias("first")).select("identity", "first.*")
    classes = stored(classes, "classes")

    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    candidates = in_tiles(keys, "key", F.lit(1), TILE_CLASSES).join(classes.select("doc_id", "bits"), "doc_id")
    likely = candidates.groupBy("key", "tile", "other").applyInArrow(link_by_bits, "a long, b long")
    clusters = connected_components(likely)

    members = stored(clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), "component", "n_shingles"), "clusters")
    meetings = in_tiles(members, "component", F.col("n_shingles"), TILE_SHINGLES).drop("n_shingles")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(meetings.hint("shuffle_hash"), "doc_id")
    confirmed = texts.groupBy("component", "tile", "other").applyInArrow(link_by_shingles, "a long, b long")
    groups = connected_components(confirmed)

    found = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "identity", F.coalesce("component", "doc_id").alias("component")
    )
    same_class = (signed["identity"] == found["identity"]) & (signed["n_shingles"] > 0)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "identity")
        .join(found, same_class, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of smallest doc_id.

    All columns stay. Rows with one doc_id stay or go together.
    """
    gone = near_duplicate_groups(docs).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    gone = stored(gone, "near_duplicates")
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == gone["gone"], "left_anti")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))
