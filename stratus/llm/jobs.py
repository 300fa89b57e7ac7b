"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (
    attention_lm, bit_sliced_topk, cotraining, hard_negatives, licenses, minhash, packing, pieces, repetition, shards, spotsigs, token_counts, vector_codes,
)
from stratus.llm.subwords import default_path
from stratus.session import ship_package

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_OF_TEXT = 49407  # "<|endoftext|>" in WORD_BPE


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table; also readies the executors for this package's functions."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by its sets of four-word shingles, and whether it is the one to keep."""
    return minhash.near_duplicates(documents(spark, tables_dir), size=4, percent=80)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot-signature fingerprints of all documents, and how far an edit or another document moves them."""
    return spotsigs.edited_fingerprints(documents(spark, tables_dir))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.licenses(documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    return token_counts.token_counts(documents(spark, tables_dir), default_path(WORD_BPE), limit=2048)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    placed = shards.balanced_shards(documents(spark, tables_dir), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, checked against the library and by decoding them."""
    return pieces.encoded(documents(spark, tables_dir), default_path(PIECE_BPE))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to the attention model and by word frequencies."""
    return attention_lm.lm_scores(documents(spark, tables_dir), default_path(WORD_BPE), END_OF_TEXT)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind it."""
    return repetition.repetition_rules(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return cotraining.quality_scores(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    placed = packing.packed(documents(spark, tables_dir), default_path(WORD_BPE), end_id=1, max_tokens=4096, with_ids=False)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table; also readies the executors for this package's functions."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, where each seventh one counts for the next of ten labels."""
    return hard_negatives.hard_negatives(embeddings(spark, tables_dir), label="CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth one."""
    return bit_sliced_topk.nearest_by_product(embeddings(spark, tables_dir), every=50, k=5)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with what it loses."""
    return vector_codes.vector_codes(embeddings(spark, tables_dir))
