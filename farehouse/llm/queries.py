"""Run the corpus operators with production parameters on the full tables in a data directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding). Each query returns one row per input row, with primitive-typed columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
)

from farehouse.llm import (
    decontamination,
    embeddings,
    licenses,
    likelihood,
    mixing,
    secret_scan,
    sharding,
    simhash,
)
from farehouse.llm.arrays import format_spans
from farehouse.llm.lattice import Vocabulary
from farehouse.llm.surrogates import replace_personal_data
from farehouse.llm.toxicity import fit_toxicity, score_toxicity
from farehouse.scratch import materialized

# Surrogates protect the original values only while the key is secret. The default key is public and for demos only.
SURROGATE_KEY_SETTING = "spark.farehouse.surrogateSecret"
DEMO_SURROGATE_SECRET = "farehouse trial key"

VOCABULARY_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = range(64)

# Documents are split into five folds by ID. Each model holds out one fold from training.
FOLDS = 5
TOXICITY_TEST_FOLD = 0
LIKELIHOOD_TEST_FOLD = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual toxicity labels, excluding the test fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with the surrogate spans."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_SECRET)
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), secret_key
    ).select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        format_spans(col("surrogates")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's log probability. Uses the SentencePiece model in `$TOKENIZER_DIR` by default."""
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_path or f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return likelihood.compute_text_likelihoods(
        docs, vocabulary, in_fold(LIKELIHOOD_TEST_FOLD)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of the pattern-matched spans, and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    samples = secret_scan.generate_synthetic_samples(spark).unionByName(
        secret_scan.extract_corpus_samples(docs)
    )
    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.MODEL_KIND
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(
        docs, secret_scan.train_markov_ratio(samples)
    ).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.MODEL_KIND),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its assigned slot and shard."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash, its near-duplicate cluster, and whether deduplication keeps it."""
    return simhash.group_by_simhash(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        expr("doc_id <=> component_id AS kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose budget equals the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialized(
        docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("words"))
    )
    plan = mixing.plan_mix(
        doc_sizes,
        doc_sizes["words"],
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
    )
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "row.source",
        "copies",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, its template coverage, and the spans of all matches."""
    matches = licenses.find_licenses(
        read_corpus_table(spark, data_dir, "documents"), licenses.standard_templates()
    )
    best_match = expr(
        "array_max(transform(licenses, found -> struct(found.matched_words, found.coverage, found.license)))"
    )
    return matches.select(
        "doc_id",
        best_match["license"].alias("license"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        size("licenses").cast("long").alias("n_matches"),
        format_spans(col("licenses"), "license").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, its highest-coverage benchmark item, and all matched spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_spans_sql = (
        "transform(leak.tiles, tile -> struct(leak.item_id, tile.start, tile.end))"
    )
    spans = expr(f"flatten(transform(leaks, leak -> {item_spans_sql}))")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        expr("size(leaks) > 0 AS contaminated"),
        expr("CAST(size(leaks) AS long) AS n_items"),
        expr("get(leaks, 0).item_id AS item_id"),
        expr("coalesce(get(leaks, 0).coverage, 0) AS coverage"),
        format_spans(spans, "item_id").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster, and whether deduplication keeps it."""
    return embeddings.group_by_embedding(
        read_corpus_table(spark, data_dir, "embeddings")
    )
