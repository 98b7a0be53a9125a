"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Mine two extra lexicons from hand labels, if available, to cover languages that the fixed lexicons do not.
2. Apply about twenty lexicon and pattern voters (labelling functions) to every document.
3. Fit a label model on all votes to learn voter accuracies and correlations and produce posterior labels.
4. Train a logistic regression on the posteriors, with words and stems as features. Scores come from this classifier
   alone, so they generalize to words that only co-occur with the voters' terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    row_number,
    xxhash64,
)

from farehouse.llm.batches import look_up, map_texts, slice_text_batches
from farehouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from farehouse.llm.toxicity_voters import STEM_BIT, VoterEnsemble, is_stem, terms
from farehouse.llm.words import TokenizedBatch
from farehouse.operators.dedupe import deduplicate_by_key
from farehouse.operators.sizing import broadcast_if_small
from farehouse.scratch import materialized

THRESHOLD = 0.5

# The lexicons and the classifier are each fitted on at most this many documents. Voting and scoring cover all of them.
MAX_EXAMPLES = 30_000

# A term indicates toxicity if over this fraction of its texts is toxic, with about a 1 in e^7 probability by chance.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 7.0

# Shingle size in words. Texts with the same minimum shingle hash are treated as duplicates of one example.
NEAR_DUPLICATE_WORDS = 5

# The classifier's L1 penalty, L2 penalty and number of coordinate descent passes.
LASSO, RIDGE, SWEEPS = 0.05, 0.02, 60


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on log1p-transformed term counts and total word count."""

    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        tokens = TokenizedBatch(texts)
        rows, term_ids, counts = _count_term_occurrences(tokens, self.terms)
        term_logits = np.bincount(
            rows, self.weights[term_ids] * np.log1p(counts), len(texts)
        )
        return sigmoid(
            self.bias + self.length_weight * np.log1p(tokens.counts) + term_logits
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: list[str]
    label_model: LabelModel
    classifier: Classifier

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic, based on the text alone. Null and empty texts score low."""
        return map_texts(self.classifier.scores, text, "double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a toxicity model on all documents, with optional hand `labels` (`doc_id`, `toxic`) for a subset.

    Null labels and null ids are ignored. Duplicate texts form one example with the mean of their labels. A model
    fitted on empty input predicts nothing as toxic.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").withColumn(
        "digest", xxhash64("text")
    )
    if labels is None:
        labels = docs.selectExpr("doc_id", "0 AS toxic").limit(0)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("avg(CAST(toxic AS int)) AS target"))
    )
    labelled = materialized(
        texts.join(doc_labels, "doc_id")
        .groupBy("digest")
        .agg(avg("target").alias("target"))
    )
    mined = _select_discriminative_terms(
        _sample_training_examples(
            texts, labelled.orderBy("digest").limit(max_examples)
        ),
        per_text=2,
    )
    ensemble = VoterEnsemble(
        {"mined_words": mined[~is_stem(mined)], "mined_stems": mined[is_stem(mined)]}
    )

    vote_mask = map_texts(ensemble.ballots, texts["text"], "long")
    votes = materialized(texts.select("digest", vote_mask.alias("ballot")).distinct())
    label_model, posteriors = _compute_posteriors(
        votes.join(labelled, "digest", "left"), ensemble
    )
    examples = _sample_training_examples(
        texts,
        votes.orderBy("digest")
        .limit(max_examples)
        .join(broadcast(posteriors), "ballot"),
    )
    vocabulary = np.union1d(
        ensemble.abusive_terms, _select_discriminative_terms(examples, per_text=4)
    )
    return ToxicityModel(
        ensemble.names,
        label_model,
        _fit_classifier(examples, vocabulary, ensemble.abusive_terms),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) for each row.

    Long texts are not truncated, and null and empty texts are scored as having no words. Duplicate rows are preserved,
    ids may be null, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score(docs["text"]).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving all columns and duplicate rows.

    Texts are scored as in `score_toxicity`, and empty input returns no rows.
    """
    return docs.filter(model.score(docs["text"]) < THRESHOLD)


def _compute_posteriors(
    votes: DataFrame, ensemble: VoterEnsemble
) -> tuple[LabelModel, DataFrame]:
    """Return the label model and its posterior `target` per vote mask (`ballot`), at most 2^n rows for n voters."""
    patterns = (
        votes.groupBy("ballot", F.round("target").alias("label")).count().toArrow()
    )
    patterns = patterns.sort_by([("ballot", "ascending"), ("label", "ascending")])
    vote_masks, labels, counts = (column.to_numpy() for column in patterns.columns)
    model = fit_label_model(
        ensemble.fired(vote_masks), counts, labels, ensemble.votes_for
    )
    unique_masks = np.unique(vote_masks)
    targets = pa.table(
        {
            "ballot": unique_masks,
            "target": model.posterior(ensemble.fired(unique_masks)),
        }
    )
    return model, votes.sparkSession.createDataFrame(targets)


def _sample_training_examples(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Return `text` and `target` for a bounded sample of digests, dropping near duplicates so they cannot dominate."""
    examples = (
        texts.join(broadcast(materialized(sample.select("digest", "target"))), "digest")
        .withColumn("family", map_texts(_group_near_duplicates, col("text"), "long"))
        .withColumn("label", F.round("target"))
    )
    return materialized(
        deduplicate_by_key(examples, ["family", "label"], ["digest"]).select(
            "digest", "text", "target"
        )
    )


def _group_near_duplicates(texts: pa.Array) -> np.ndarray:
    tokens = TokenizedBatch(texts)
    shingle_starts, shingles = tokens.phrases(NEAR_DUPLICATE_WORDS)
    group_keys = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(group_keys, tokens.rows[shingle_starts], shingles)
    in_short_text = tokens.counts[tokens.rows] < NEAR_DUPLICATE_WORDS
    np.add.at(group_keys, tokens.rows[in_short_text], tokens.hashes[in_short_text])
    return group_keys


def _select_discriminative_terms(examples: DataFrame, per_text: int) -> np.ndarray:
    """Return the terms that rank among the `per_text` most discriminative words, or stems, of any toxic example.

    Keeping only each text's top terms drops those that merely co-occur with an abusive term. It also bounds the result
    size by the number of examples, so every selected term can be kept.
    """
    base_rate = examples.agg(
        (coalesce(F.sum("target"), lit(0)) + 0.5) / (count("*") + 1)
    ).first()[0]
    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    texts = col("texts")
    log_ratio = toxic * log(toxic / texts / base_rate) + coalesce(
        clean * log(clean / texts / (1 - base_rate)), lit(0)
    )
    candidates = (
        examples.mapInArrow(_count_terms, "term long, texts long, toxic double")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .filter(
            (toxic > texts * max(MIN_PRECISION, base_rate))
            & (log_ratio >= MIN_EVIDENCE)
        )
        .select("term", (toxic / (clean + 2)).alias("odds"))
    )
    rank_window = Window.partitionBy(
        "digest", col("term").bitwiseAND(STEM_BIT)
    ).orderBy(desc("odds"), "term")
    top_terms = (
        examples.filter(col("target") >= THRESHOLD)
        .mapInArrow(_extract_distinct_terms, "digest long, term long")
        .join(broadcast_if_small(candidates), "term")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_text)
    )
    return np.sort(top_terms.select("term").distinct().toArrow()["term"].to_numpy())


def _count_term_occurrences(
    tokens: TokenizedBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse term counts as (row indices, vocabulary indices, counts), sorted by row and vocabulary index."""
    hashes, token_indices = terms(tokens)
    hits, term_ids = look_up(hashes, vocabulary)
    pairs, counts = np.unique(
        tokens.rows[token_indices[hits]] << 32 | term_ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_term_index(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of `texts` and the row and vocabulary indices of each distinct (text, term) pair."""
    tokens = TokenizedBatch(texts)
    vocabulary = pa.array(terms(tokens)[0]).unique().to_numpy()
    rows, term_ids, _ = _count_term_occurrences(tokens, vocabulary)
    return vocabulary, rows, term_ids


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in slice_text_batches(batches):
        vocabulary, rows, term_ids = _build_term_index(examples["text"])
        toxic_counts = np.bincount(
            term_ids, examples["target"].to_numpy()[rows]
        ).astype(float)
        yield pa.record_batch(
            {"term": vocabulary, "texts": np.bincount(term_ids), "toxic": toxic_counts}
        )


def _extract_distinct_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for examples in slice_text_batches(batches):
        vocabulary, rows, term_ids = _build_term_index(examples["text"])
        yield pa.record_batch(
            {"digest": examples["digest"].take(rows), "term": vocabulary[term_ids]}
        )


def _extract_features(
    batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for examples in slice_text_batches(batches):
        tokens = TokenizedBatch(examples["text"])
        rows, term_ids, counts = _count_term_occurrences(tokens, vocabulary)
        offsets = np.searchsorted(rows, np.arange(len(examples) + 1)).astype(np.int32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (term_ids, counts)
        ]
        columns = [
            examples["digest"],
            examples["target"],
            pa.array(tokens.counts),
            *list_columns,
        ]
        yield pa.record_batch(
            columns, ["digest", "target", "words", "entries", "counts"]
        )


def _fit_classifier(
    examples: DataFrame, vocabulary: np.ndarray, abusive_terms: np.ndarray
) -> Classifier:
    """Fit the classifier on term counts collected to the driver. Both the sample and the vocabulary are bounded.

    Lexicon terms also share one weight, so those missing from the sample still contribute to the score.
    """
    schema = (
        "digest long, target double, words long, entries array<int>, counts array<int>"
    )
    table = (
        examples.mapInArrow(partial(_extract_features, vocabulary=vocabulary), schema)
        .toArrow()
        .sort_by("digest")
    )
    term_lists = table["entries"].combine_chunks()
    rows = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    values = np.log1p(table["counts"].combine_chunks().flatten().to_numpy())
    in_lexicon = np.isin(vocabulary, abusive_terms)
    log_lengths = np.log1p(table["words"].to_numpy())
    mean_log_length = log_lengths.sum() / max(len(table), 1)

    all_rows = np.arange(len(table))
    dense_features = [
        np.ones(len(table)),
        log_lengths - mean_log_length,
        np.bincount(rows, values * in_lexicon[term_ids], len(table)),
    ]
    indices_by_term = np.split(
        np.argsort(term_ids, kind="stable"),
        np.cumsum(np.bincount(term_ids, minlength=len(vocabulary)))[:-1],
    )
    columns = [(all_rows, column) for column in dense_features] + [
        (rows[idx], values[idx]) for idx in indices_by_term
    ]
    bias, length_weight, lexicon_weight, *term_weights = _run_coordinate_descent(
        columns, table["target"].to_numpy()
    )
    return Classifier(
        vocabulary,
        np.array(term_weights) + lexicon_weight * in_lexicon,
        length_weight,
        bias - length_weight * mean_log_length,
    )


def _run_coordinate_descent(
    columns: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> np.ndarray:
    """Fit elastic net logistic regression by coordinate descent over sparse columns. The first is the intercept."""
    # Regularization shrinks the weights towards a model that predicts every text as non-toxic.
    prior_logit = -3.0
    weights = np.zeros(len(columns))
    margins = np.full(len(targets), prior_logit)
    for _ in range(SWEEPS):
        for feature, (rows, values) in enumerate(columns):
            predicted = sigmoid(margins[rows])
            curvature = values**2 @ (predicted * (1 - predicted))
            linear_term = curvature * weights[feature] - values @ (
                predicted - targets[rows]
            )
            proposed_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - LASSO, 0)
                / (curvature + RIDGE)
            )
            step = min(max(proposed_weight - weights[feature], -1), 1)
            weights[feature] += step
            margins[rows] += step * values
    weights[0] += prior_logit
    return weights
