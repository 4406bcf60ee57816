"""The operators applied to the whole tables of a folder.

Each function takes a session and a folder with one Parquet table per name.
Vocabulary files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.lake import new_run_folder
from trendlake.llm import bpe, conversations, language, lexical_search, line_dedup, packing, quality, rules, secrets, toxicity
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.similar_vectors import similar_vectors
from trendlake.llm.texts import id_remainder, read, saved, tokenizer_file

END_ID = 2
LOADS = 3


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Chat text of every logged conversation that is not the beginning of a longer one."""
    turns = read(spark, folder, "conversations", "conv_id", "turn", "role", "text")
    return conversations.render(turns, conversations.maximal_conversations(turns))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with its probability."""
    model = language.fit(read(spark, folder, "documents", "doc_id", "text", "lang"))
    return language.identify(read(spark, folder, "pages", "page_id", "url", "html"), model)


def _scored(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs, held_out = read(spark, folder, "documents", "doc_id", "text"), id_remainder("doc_id", 5) == 0
    model = toxicity.fit(docs, read(spark, folder, "labels", "doc_id", "toxic").where(~held_out))
    return _scored(toxicity.score_toxicity(docs, model), held_out)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from training."""
    docs, held_out = read(spark, folder, "documents", "doc_id", "text"), id_remainder("doc_id", 3) == 1
    model = quality.fit(docs, read(spark, folder, "labels", "doc_id", "quality").where(~held_out))
    return _scored(quality.score_quality(docs, model), held_out)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each known form in every document, and the places of all secrets found."""
    found = secrets.find_secrets(read(spark, folder, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places("known"), 256).alias("base_sha256"), places("spans").alias("spans")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1024 tokens."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    return packing.pack(packing.cut_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), END_ID))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read(spark, folder, "documents", "doc_id", "text"), vocabulary)
    ids = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(ids, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates(read(spark, folder, "documents", "doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    return similar_vectors(read(spark, folder, "embeddings", "vec_id", "embedding"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge_quality(read(spark, folder, "documents", "doc_id", "text"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for every item of ``benchmark``."""
    return lexical_search.search(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped, and a digest of the text left.

    The index takes the documents in ``LOADS`` loads, as those of a growing corpus arrive.
    """
    docs, run = read(spark, folder, "documents", "doc_id", "text"), new_run_folder(spark, "lines")
    added, index = saved(line_dedup.references(docs)), line_dedup.LineIndex()
    for load in range(LOADS):
        part = added.where(F.pmod(F.xxhash64("doc_id"), F.lit(LOADS)) == load)
        index = line_dedup.add_documents(spark, index, part, f"{run}/load-{load}")
    left = line_dedup.drop_repeated_lines(docs, index)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
