"""Document log-likelihoods under a subword unigram model and a baseline word-count model.

Pieces never cross word boundaries, so a text's sum over all segmentations is the product of its per-word sums. Each
distinct word in the corpus is therefore scored on the lattice only once. Frequent words are looked up in a size-limited
broadcast table, which also keeps hot keys out of the shuffle, and only rare words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from farehouse.llm.batches import look_up, slice_text_batches
from farehouse.llm.lattice import Lattice, Vocabulary
from farehouse.llm.rows import with_unique_ids
from farehouse.llm.words import split_on_whitespace
from farehouse.scratch import materialized

# Additive smoothing for the baseline model, applied to every token plus one out-of-vocabulary token.
SMOOTHING = 0.5

# Weight of the vocabulary's original scores relative to the training data, in number of pieces.
PRIOR_PSEUDOCOUNT = 100_000

# Capacity of the broadcast table: number of word slots and bytes per slot.
MAX_COMMON_WORDS = 500_000
COMMON_WORD_BYTES = 64

WORD_COUNT_SLICE_BYTES = 1 << 23
SUM_COLUMNS = ("n_known", "base_score", "score")


def compute_text_likelihoods(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    adapt: bool = True,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended; null or blank text has only the
    end token. Every row, including duplicates, is used for training unless `held_out` is true.

    `score` is the log10 probability summed over all segmentations, using the vocabulary's scores. With `adapt`, those
    scores are first blended with the expected piece counts in the training data. `base_score` is the log10 probability
    under smoothed whole-token counts, and `n_known` is the number of the row's tokens seen in training.

    Long texts are not truncated, IDs may be null, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        coalesce("text", lit("")).alias("text"),
    )
    word_counts = materialized(
        texts.mapInArrow(_count_words, "word string, uses long, trained long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )
    n_train_docs = texts.filter("NOT held_out").count()
    n_train_words, n_distinct_words = word_counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()
    n_train_tokens = n_train_words + n_train_docs
    smoothed_total = n_train_tokens + SMOOTHING * (
        n_distinct_words + (n_train_docs > 0) + 1
    )
    if adapt:
        vocabulary = _adapt_vocabulary(
            vocabulary, word_counts.filter("trained > 0"), n_train_docs
        )

    scored = word_counts.mapInArrow(
        partial(_score_words, vocabulary=vocabulary),
        f"{word_counts.schema.toDDL()}, score double",
    )
    word_scores = (
        materialized(scored)
        .withColumn("n_known", (col("trained") > 0).cast("double"))
        .withColumn("base_score", log10((col("trained") + SMOOTHING) / smoothed_total))
    )
    return _aggregate_word_scores(texts, word_scores, common_words).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (
            col("base_score") + math.log10((n_train_docs + SMOOTHING) / smoothed_total)
        ).alias("base_score"),
        (col("score") + float(vocabulary.scores[-1]) / math.log(10)).alias("score"),
    )


def select_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return the words with the most `uses` per slot that fit in `limit` slots, using frequency buckets about 20% wide.

    Long words take multiple slots, so even a very frequent URL or blob is broadcast and does not become a hot key.
    """
    slots = ceil(octet_length("word") / COMMON_WORD_BYTES)
    bucketed = words.withColumn("grade", floor(log2(col("uses") / slots) * 4))
    used_slots = 0
    for bucket, bucket_slots in sorted(
        bucketed.groupBy("grade").agg(F.sum(slots)).collect(), reverse=True
    ):
        if (used_slots := used_slots + bucket_slots) > limit:
            return bucketed.filter(col("grade") > bucket)
    return bucketed


def _adapt_vocabulary(
    vocabulary: Vocabulary, word_counts: DataFrame, n_end_tokens: int
) -> Vocabulary:
    partial_counts = word_counts.mapInArrow(
        partial(_expected_piece_counts, vocabulary=vocabulary),
        "piece long, uses double",
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(vocabulary.pieces))
    piece_counts[totals["piece"].to_numpy()], piece_counts[-1] = (
        totals["uses"].to_numpy(),
        n_end_tokens,
    )
    return vocabulary.adapted(piece_counts, PRIOR_PSEUDOCOUNT)


def _aggregate_word_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Return `n_words` for each text, with the `SUM_COLUMNS` of `word_scores` summed over its words."""
    common = texts.sparkSession.sparkContext.broadcast(
        select_frequent_words(word_scores, common_words)
        .select("word", *SUM_COLUMNS)
        .toArrow()
    )
    schema = f"{texts.drop('text').schema.toDDL()}, n_words long, rare array<string>, {' double, '.join(SUM_COLUMNS)} double"
    common_sums = with_unique_ids(
        texts.mapInArrow(partial(_sum_common_words, common=common), schema), "row"
    )
    rare_scores = common_sums.selectExpr("row", "explode(rare) AS word").join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS)
    )
    return common_sums.join(rare_sums, "row", "left").withColumns(
        {name: expr(f"{name} + coalesce(rare_{name}, 0)") for name in SUM_COLUMNS}
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, limit=WORD_COUNT_SLICE_BYTES):
        words, row_indices = split_on_whitespace(pc.ascii_lower(batch["text"]))
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        train_counts = np.bincount(
            codes[~np.asarray(batch["held_out"])[row_indices]],
            minlength=len(encoded.dictionary),
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "uses": np.bincount(codes),
                "trained": train_counts,
            }
        )


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(vocabulary.scores))
    for batch in slice_text_batches(batches, "word"):
        piece_counts += Lattice(batch["word"], vocabulary).expected_uses(
            batch["trained"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _score_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "word"):
        scores = Lattice(batch["word"], vocabulary).log_probabilities() / math.log(10)
        yield batch.append_column("score", pa.array(scores))


def _sum_common_words(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookup_words = common.value["word"].combine_chunks()
    columns = {name: common.value[name].to_numpy() for name in SUM_COLUMNS}
    for batch in slice_text_batches(batches, limit=WORD_COUNT_SLICE_BYTES):
        words, row_indices = split_on_whitespace(pc.ascii_lower(batch["text"]))
        hits, lookup_indices = look_up(words, lookup_words)
        misses = np.delete(np.arange(len(words)), hits)
        offsets = np.searchsorted(
            row_indices[misses], np.arange(len(batch) + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": np.bincount(row_indices, minlength=len(batch)),
                "rare": pa.ListArray.from_arrays(offsets, words.take(misses)),
                **{
                    name: np.bincount(
                        row_indices[hits], columns[name][lookup_indices], len(batch)
                    ).astype(float)
                    for name in SUM_COLUMNS
                },
            }
        )
