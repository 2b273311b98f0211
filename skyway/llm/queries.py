"""Ready-to-run queries over a folder of tables: each takes `(spark, folder)`.

`folder` holds `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality, toxic) and `embeddings` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyway.llm import (
    bpe, fill_in_middle, language, line_chunks, mixing, neighbours, packing, quality, repeats, simhash, top_k, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text."""
    return bpe.token_digests(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    return language.predict_held_out(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of several lines that repeat in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.source_mix(_table(spark, folder, "documents"))


def ten_largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact search: the 10 rows with the largest integer inner product for every hundredth vector."""
    return top_k.ten_largest_products(_table(spark, folder, "embeddings"))


def twenty_nearest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate search: the 20 nearest rows found for every twentieth vector."""
    return neighbours.twenty_nearest_rows(_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learned from the labels that are not held out."""
    return toxicity.score_held_out(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    return quality.score_held_out(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once byte strings that repeat in the corpus are removed."""
    return repeats.repeat_digests(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is arranged for fill-in-the-middle training, with digests of the result."""
    return fill_in_middle.arrangement_digests(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1024 tokens."""
    return packing.packed_pieces(_table(spark, folder, "documents"))
