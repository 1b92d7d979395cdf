"""The operators of this package applied to the whole tables of a data folder.

Each function takes the session and the folder that holds documents, embeddings, pages and
labels as Parquet, and returns one row per input row (per query and result for the search,
per piece for packing). Tokenizer files are read from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (
    html_text, language_model, mixing, near_duplicates, packing, sharding, token_counts, toxicity, vector_duplicates, vector_search,
)
from panelspark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A repeatable split of documents into parts, by a checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier learned from the labelled documents outside fold 1 of 3."""
    labels = read_table(spark, data_dir, "labels").where(fold(3) != 1)
    return toxicity.fit_on_labels(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is; fold 1 of 3 is held out from learning."""
    scored = toxicity.with_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    rows = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(rows, rows.where(F.col("vec_id") % 20 == 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document; fold 1 of 5 is held out from learning."""
    scored = language_model.document_scores(read_table(spark, data_dir, "documents"), fold(5) != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), 40)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.page_texts(read_table(spark, data_dir, "pages"))
