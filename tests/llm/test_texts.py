"""Token files, packing, decontamination, personal data, URL rules, quality and neighbours."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from raidlake.llm import decontamination, neighbours, packing, personal_data, quality, token_files, tokens, url_filters
from raidlake.session import work_folder


@pytest.mark.parametrize("kind, name", [(tokens.ByteEncoder, packing.TOKENIZER), (tokens.WordEncoder, token_files.TOKENIZER)])
def test_encoders_equal_the_library(rows, kind, name):
    chance = random.Random(3)
    # Capitals with combining marks are among them; some of these pairs have a composed form.
    signs = " \n\t\xa0\x1c a'sB1é.,!ßİΣ²_-<|>endoftext́日TYJtyj\u0308\u030a\u030c\u0331"
    texts = [text or "" for _, text in rows] + ["<|endoftext|> x", " " * 30_000, "a" * 30_000]
    texts += ["".join(chance.choice(signs) for _ in range(chance.randint(1, 50))) for _ in range(500)]
    encoder = kind(tokens.tokenizer_file(name))
    expected = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected


def test_token_files_round_trip(spark, docs, rows, nothing):
    definition = tokens.tokenizer_file(token_files.TOKENIZER)
    path = work_folder(spark, "round_trip")
    token_files.write_token_files(docs, definition, path)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()}
    library, start, expected = tokens.library_tokenizer(definition), 0, {}
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = (start, ids.tobytes())
        start += len(ids)
    assert found == expected
    empty = work_folder(spark, "round_trip")
    token_files.write_token_files(nothing, definition, empty)
    assert token_files.read_token_files(spark, empty).collect() == []


def test_planes_keep_any_ids():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 3 * token_files.BLOCK_IDS + 5, dtype=np.uint32)
    assert (token_files.from_planes(len(ids), *token_files.to_planes(ids)) == ids).all()


def test_packing(docs, rows, nothing):
    definition = tokens.tokenizer_file(packing.TOKENIZER)
    pieces = packing.token_pieces(docs, definition, capacity=64)
    packed = packing.pack(pieces, capacity=64).collect()
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)
    sequences, documents = {}, {}
    for r in packed:
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)]).tolist()]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    for parts in documents.values():
        assert all(length == 64 for _, _, length in sorted(parts)[1:])
    assert len(documents) == len(rows)
    assert packing.pack(packing.token_pieces(nothing, definition)).collect() == []


def test_local_search_empties_a_bin():
    """6 goes for 3, which then fits with 7; no single move would free a bin."""
    bins = packing.empty_bins([[0], [2], [1, 3]], [7, 3, 6, 4], 10)
    assert sorted(sorted(items) for items in bins) == [[0, 1], [2, 3]]


def test_decontamination(spark, docs, rows, nothing):
    chance = random.Random(5)
    long = max((text or "" for _, text in rows), key=lambda text: len(text.split())).split()
    items = [("1", " ".join(long[5:20]).upper()), ("2", "word"), ("3", None), ("4", " ".join(chance.choice(long) for _ in range(12)))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for doc_id, text in rows:
        words, hits = decontamination.words_of(text), {}
        for item, wanted in items:
            wanted = decontamination.words_of(wanted)
            size = min(10, len(wanted))
            runs = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in runs:
                    hits.setdefault((at, at + size), set()).add(item)
        assert {(h.start, h.end): set(h["items"]) for h in found[doc_id].hits} == hits
        assert found[doc_id].n_words == len(words)
    clean = decontamination.remove_contamination(docs.withColumn("hits", F.lit(1)), benchmark)
    assert clean.columns == ["doc_id", "text", "hits"]
    assert not [r for r in decontamination.find_contamination(clean, benchmark).collect() if r.hits]
    untouched = {r.doc_id: r.text for r in clean.collect()}
    assert all(untouched[doc_id] == text for doc_id, text in rows if not found[doc_id].hits)
    assert decontamination.remove_contamination(nothing, benchmark).collect() == []


def test_personal_data(spark):
    # Addresses, numbers and accounts are made up or published as examples.
    texts = {
        1: "é mail ann@site.example.com, or a@b; bob.b@x.org_c@y.net",
        2: "at 10.0.0.256 and 1.2.3.4.5.6.7.8, call +1 (743) 555-3824 now",
        3: "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
        4: "account GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32",
        5: "ssn 078-05-1120, order 078-05-1121" + " " * 50 + "078-05-1122",
        6: None,
        7: "",
        8: "a" * 200_000 + "1" * 200_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start : s.end]) for s in r.base_spans + r.added_spans]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "ann@site.example.com"), ("email", "bob.b@x.org"), ("email", "_c@y.net")]
    assert found[2] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (743) 555-3824")]
    assert found[3][0] == ("card", "4111 1111 1111 1111") and len(found[3]) == 1
    assert found[4] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[5][0] == ("national_id", "078-05-1120") and ("national_id", "078-05-1122") not in found[5]
    assert found[6] == found[7] == found[8] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "é mail <email>, or a@b; <email><email>"
    assert masked[6] is None and masked[8] == texts[8]


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/x?q", "https://www.example.com/en/", "http://example.com", "no url", None,
            "http://badexample.com/en/1", "http://x.net/fr/#a", "http://x.net/de/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_filters.RULES, "host string, path string, verdict string")
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).fillna("-").collect())
    assert found == [
        (0, "a.example.com", "/en/x", "example.com/en/", "block"),
        (0, "a.example.com", "/en/x", "example.com/en/", "block"),
        (1, "www.example.com", "/en/", "www.example.com/en/", "allow"),
        (2, "example.com", "", "-", "allow"),
        (3, "", "", "-", "allow"),
        (4, "", "", "-", "allow"),
        (5, "badexample.com", "/en/1", "com/", "allow"),
        (6, "x.net", "/fr/", "net/fr/", "block"),
        (7, "x.net", "/de/", "-", "allow"),
    ]
    assert {r.verdict for r in url_filters.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("digits", [1, url_filters.SHORT_HASH])
def test_url_rules_equal_a_search_of_all_rules(spark, monkeypatch, digits):
    """With a hash of one digit most expressions meet rules that only the digest tells apart."""
    monkeypatch.setattr(url_filters, "SHORT_HASH", digits)
    chance = random.Random(12)
    host = lambda: ".".join(chance.choice(["a", "b", "c.d", "E"]) for _ in range(chance.randint(1, 3)))
    path = lambda: "".join(chance.choice(["/", "x", "y/", "é"]) for _ in range(chance.randint(0, 3)))
    rules = {(host().lower(), path()): chance.choice(["allow", "block"]) for _ in range(40)}
    urls = [chance.choice(["http://", "", "s://"]) + host() + "/" + path() + chance.choice(["", "?q/", "#/"]) for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame([(*place, verdict) for place, verdict in rules.items()], "host string, path string, verdict string")
    n_ruled = 0
    for r in url_filters.judge_urls(pages, table).collect():
        after = urls[r.page_id].partition("://")[2]
        own_host = re.match("[^/?#]*", after)[0]
        own_path = re.match("[^?#]*", after[len(own_host) :])[0]
        own_host = own_host.lower()
        assert (r.host, r.path) == (own_host, own_path)
        fitting = [
            (len(h) + len(p), len(h), verdict == "block", h + p, verdict) for (h, p), verdict in rules.items()
            if (own_host == h or own_host.endswith("." + h)) and own_path.startswith(p)
        ]
        assert (r.rule, r.verdict) == (max(fitting)[3:] if fitting else (None, "allow"))
        n_ruled += bool(fitting)
    assert n_ruled > 100


def test_quality_on_held_out_documents(spark):
    """Made-up texts: junk shouts, toxic ones hold one of a few words."""
    chance = random.Random(9)
    rows, labels = [], []
    for doc_id in range(600):
        words = ["".join(chance.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
        kind = chance.choice(["good", "good", "junk", "toxic"])
        if kind == "junk":
            words = [word.upper() + "!!" for word in words]
        if kind == "toxic":
            words[chance.randrange(40)] = chance.choice(["zzvile", "zzfoul"])
        rows.append((doc_id, " ".join(words), f"site{doc_id % 7}", None, kind))
        if doc_id < 400:
            labels.append((doc_id, int(kind != "junk"), int(kind == "toxic")))
    rows += [(600, None, None, None, "good"), (601, "", "site1", "en", "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, keep string")
    kept = quality.keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect()}
    held_out = [row for row in rows if row[0] >= 400]
    assert np.mean([(row[0] in found) == (row[4] == "good") for row in held_out]) >= 0.97
    unlabelled = quality.keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert unlabelled.count() > 0


def recall_at_20(numbers: np.ndarray, found) -> float:
    """Share of the 20 nearest rows of ``numbers`` found; every query has 20 rows."""
    lists: dict[int, list] = {}
    for r in found.collect():
        lists.setdefault(r.query_id, []).append(r.vec_id)
    recall = []
    for query, ids in lists.items():
        assert len(set(ids)) == 20 and query not in ids
        scores = (numbers * numbers[query]).sum(axis=1)
        scores[query] = -np.inf
        recall.append(len(set(ids) & set(np.lexsort((np.arange(len(numbers)), -scores))[:20].tolist())) / 20)
    return float(np.mean(recall))


def test_neighbours(spark):
    numbers = np.random.default_rng(2).normal(size=(3000, 16))
    numbers /= np.linalg.norm(numbers, axis=1, keepdims=True)
    numbers[100:200] = numbers[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] + [0.0] * 14), (None, rows[0][1])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found: dict[int, list] = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    recall = []
    for query in range(0, 3000, 20):
        scores = (numbers * numbers[query]).sum(axis=1)
        scores[query] = -np.inf
        recall.append(len(set(found[query]) & set(np.lexsort((np.arange(3000), -scores))[:20].tolist())) / 20)
    assert np.mean(recall) >= 0.9
    assert found[120] == list(range(100, 120))
    for other in [numbers * np.random.default_rng(3).uniform(0.3, 3, (3000, 1)), 1 + 0.3 * numbers]:  # of mixed length; one way
        others = neighbours.usable(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(other)], "vec_id long, embedding array<double>"))
        assert recall_at_20(other, neighbours.nearest(others, others.where("vec_id % 20 = 0"))) >= 0.9
    assert recall_at_20(numbers, neighbours.nearest(vectors, vectors.where("vec_id % 200 = 0"), visited=1)) > 0.97
    few = vectors.where("vec_id < 5")
    assert len(neighbours.nearest(few, few.where("vec_id = 0")).collect()) == 4
