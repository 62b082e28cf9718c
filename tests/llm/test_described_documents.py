"""What each corpus query says about every document, against plain Python on a small corpus."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from raidlake.llm import decontamination, near_duplicates, packing, repeated_bytes, repeated_words, token_files, tokens

sha = lambda data: hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    """The small corpus and a benchmark that shares passages with it; all texts are made up."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "x", "web") for i, text in rows], "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(benchmark(rows), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def benchmark(rows) -> list[tuple]:
    texts = sorted((text or "" for _, text in rows), key=len)[-20:]
    parts = [" ".join(text.split()[3:20]) for text in texts]
    return [(f"i{n}", part.upper()) for n, part in enumerate(parts)] + [("short", "end end"), ("none", None), ("empty", ".")]


def found(frame, key="doc_id") -> dict:
    return {r[key]: r.asDict() for r in frame.collect()}


def test_contaminated_documents(spark, rows, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    items = [(item, words(text)) for item, text in benchmark(rows)]
    result, n_hit = found(decontamination.contaminated_documents(spark, folder)), 0
    for doc_id, text in rows:
        own, hit, ids = words(text), set(), set()
        for item, wanted in items:
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids.add(item)
        r = result[doc_id]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(own), len(hit), len(ids), bool(hit))
        assert r["items_sha256"] == sha(",".join(sorted(ids)))
        n_hit += bool(hit)
    assert n_hit > 10


def test_repeated_bytes(spark, rows, folder):
    first: dict[bytes, int] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], doc_id)
    result, total = found(repeated_bytes.documents_without_repeats(spark, folder)), 0
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < doc_id:
                gone[at : at + 50] = True
        r, n_spans = result[doc_id], int((gone[1:] < gone[:-1]).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), gone.sum(), n_spans)
        assert r["kept_sha256"] == sha(bytes(byte for byte, drop in zip(data, gone) if not drop))
        total += n_spans
    assert total > 20


def test_repeated_words(spark, rows, folder):
    texts = {doc_id: WORDS.findall(text or "") for doc_id, text in rows}
    windows = Counter(tuple(words[i : i + 35]) for words in texts.values() for i in range(len(words) - 34))
    result = found(repeated_words.documents_without_repeats(spark, folder))
    for doc_id, words in texts.items():
        gone = {i for at in range(len(words) - 34) if windows[tuple(words[at : at + 35])] > 1 for i in range(at, at + 35)}
        r = result[doc_id]
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_sha256"] == sha(" ".join(word for i, word in enumerate(words) if i not in gone))
    assert max(windows.values()) > 2


def test_near_duplicates(spark, rows, folder):
    sets = {}
    for doc_id, text in rows:
        words = WORDS.findall((text or "").encode().lower().decode())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {doc_id: new if group == old else group for doc_id, group in component.items()}
    result = found(near_duplicates.grouped_documents(spark, folder))
    for doc_id, own in sets.items():
        r = result[doc_id]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(own), component[doc_id], component[doc_id] == doc_id)
    assert len(set(component.values())) < len(component) - 5


@pytest.mark.parametrize("query, name", [(token_files.token_file_documents, token_files.TOKENIZER), (packing.packed_documents, packing.TOKENIZER)])
def test_token_ids(spark, rows, folder, query, name):
    library, start = tokens.library_tokenizer(tokens.tokenizer_file(name)), 0
    pieces: dict[int, list] = {}
    for r in query(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        if query is token_files.token_file_documents:
            (r,) = pieces[doc_id]
            assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        else:
            at = 0
            for number, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
                assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(ids[at : at + r.length].tobytes()))
                at += r.length
            assert at == len(ids)
        start += len(ids)
