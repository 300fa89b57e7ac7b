"""From raw documents to packed training sequences.

Documents that repeat themselves or look bad are dropped, one document of each
group of near copies stays, and what is left is packed. Every stage is written
before the next one reads it, so that a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import cotraining, jobs, minhash, packing, repetition
from stratus.llm.subwords import default_path
from stratus.session import ship_package, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat themselves too much."""
    ship_package(spark)
    return repetition.passing(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, finds good."""
    ship_package(spark)
    return cotraining.passing(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: 80 % of their five-word shingles in common."""
    ship_package(spark)
    return minhash.deduplicated(docs, size=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 4096 tokens: which piece of which document stands where, with its ids."""
    ship_package(spark)
    return packing.packed(docs, default_path(jobs.WORD_BPE), end_id=1, max_tokens=4096)


STAGES = [("quality_rules", quality_rules), ("quality_classifier", quality_classifier), ("near_dedup", near_dedup), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed sequences."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
