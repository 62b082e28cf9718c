"""Every operator gives an empty result for an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from raidlake.llm import neighbours, personal_data, quality, repeated_bytes, repeated_words, secret_scan, url_filters

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    quality.judged_documents, personal_data.personal_data_spans, url_filters.judged_pages, neighbours.nearest_vectors,
    repeated_bytes.documents_without_repeats, repeated_words.documents_without_repeats, secret_scan.secret_spans, corpus_pipeline.run,
])
def test_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
