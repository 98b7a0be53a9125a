"""Pipeline that filters toxic text, near duplicates and benchmark leaks, then mixes and shards the training corpus.

Each stage takes the session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All stages preserve their input columns and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm import decontamination, mixing, sharding, simhash, toxicity
from farehouse.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    load_training_labels,
)
from farehouse.scratch import materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop the rows it flags. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID in each cluster.

    Exact duplicates are removed too, and all null and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item, in any order. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each row appears up to three times with its original ID. Null is treated as a separate source.
    """
    weights = mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, mixing.word_count(docs["text"]), weights)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the `slot` and `shard` columns. Rows with the same ID, including null, share a shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir))
    return docs
