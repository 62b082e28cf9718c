"""A corpus made ready for training in five steps, from raw documents to packed sequences.

Every stage takes (spark, docs, folder) and returns a DataFrame. All but the last return
the columns of ``docs``. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidlake.llm import decontamination, near_duplicates, packing, personal_data, quality
from raidlake.llm.corpus import table
from raidlake.llm.tokens import tokenizer_file
from raidlake.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return quality.keep_good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them."""
    return decontamination.remove_contamination(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' token pieces in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(packing.TOKENIZER), with_ids=False).drop("ids"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is stored and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
