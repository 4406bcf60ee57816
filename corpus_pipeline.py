"""Prepare a table of documents for training a language model.

Five stages in order: drop documents that the quality classifier rejects, drop
those that break the quality rules, keep one document of each group of
near-duplicates, black out secrets, and pack what is left into sequences.
Each stage's result is written as Parquet in the session's shared folder and
read again by the next, so a failure later on repeats one stage at most.

    corpus_pipeline.run(spark, "/data/corpus")   # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.lake import new_run_folder
from trendlake.llm import packing, quality, rules, secrets
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.queries import END_ID
from trendlake.llm.texts import keep_texts, read, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, takes for good ones."""
    model = quality.fit(docs, read(spark, folder, "labels", "doc_id", "quality"))
    return keep_texts(docs, lambda texts: model.score(quality.described(texts)) >= 0.5)


def keep_regular(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""

    def keep(texts: list[str | None]) -> list[bool]:
        pack = zstandard.ZstdCompressor(level=3)
        return [rules.judge(t, pack).kept for t in texts]

    return keep_texts(docs, keep)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents are told apart by their place in the stored table, which each
    scan numbers alike, so rows without an id or with equal ids are documents too.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    return numbered.join(rows.where("kept").select(F.col("doc_id").alias("_row")), "_row").select(docs.columns)


def black_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's token pieces stand in sequences of 1024 tokens."""
    return packing.pack(packing.cut_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), END_ID))


STAGES = [
    ("quality_classifier", keep_good),
    ("quality_rules", keep_regular),
    ("near_duplicates", keep_one_of_each),
    ("secrets", black_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the rows of the last."""
    work = new_run_folder(spark, "corpus")
    docs = read(spark, folder, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
