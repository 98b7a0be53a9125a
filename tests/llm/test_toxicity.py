"""Tests for toxicity classification. All abusive text is synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.label_model import fit_label_model
from farehouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from farehouse.llm.toxicity_voters import VoterEnsemble
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text


def test_label_model_recovers_accuracies_and_detects_duplicate_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    rates = np.array([[0.02, 0.05, 0.2, 0.03, 0.6], [0.7, 0.6, 0.5, 0.4, 0.05]])
    fired = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    fired = np.column_stack([fired, fired[:, 2]])
    voter_labels = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), voter_labels
    )

    true_accuracies = [
        (true_labels[fired[:, voter]] == label).mean()
        for voter, label in enumerate(voter_labels)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.08)
    assert model.prior == pytest.approx(0.3, abs=0.05)
    assert model.correlations[2, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.15
    assert model.parents[5] == 2
    assert model.posterior(np.array([[0, 0, 1, 0, 0, 1]], bool)) < 0.5
    assert ((model.posterior(fired) > 0.5) == true_labels).mean() > 0.9


def test_voters_fire_only_on_matching_text():
    ensemble = VoterEnsemble({})
    fired = ensemble.fired(
        ensemble.ballots(
            pa.array(["You are an IDIOT, shut up", "I will hurt you", "Thank you", ""])
        )
    )
    assert [set(np.array(ensemble.names)[row]) for row in fired] == [
        {"insults", "attack", "dismissal", "repeated_abuse", "dense_abuse"},
        {"threat", "dense_abuse"},
        {"courtesy", "no_abuse"},
        {"no_abuse"},
    ]


def make_corpus(spark, toxic_phrase):
    texts = [
        generate_text(40, seed) + (f" {toxic_phrase}" if seed % 8 == 0 else "")
        for seed in range(400)
    ]
    return make_documents(spark, [*enumerate(texts), *make_edge_case_rows()])


def test_classifier_learns_out_of_lexicon_terms_from_manual_labels(spark):
    docs = make_corpus(spark, "grumplex Snarfling!")
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (201, None),
        (0, 1),
    ]
    model = fit_toxicity(
        docs,
        create_dataframe(spark, labels, "doc_id long, toxic int"),
        max_examples=300,
    )
    scores = score_toxicity(docs, model).collect()
    assert sorted(row.doc_id for row in scores if row.predicted) == list(
        range(0, 400, 8)
    )
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert sort_rows(drop_toxic(docs, model)) == sort_rows(
        docs.filter("NOT coalesce(text, '') LIKE '%grumplex%'")
    )


def test_large_vocabulary_retains_all_predictive_terms(spark):
    slurs = [
        " ".join(f"{index:03}{letter}slur" for letter in "wxyz") for index in range(300)
    ]
    texts = [
        f"{generate_text(4, seed)} {slurs[seed % 300] if seed < 1500 else ''}"
        for seed in range(9000)
    ]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "CAST(id < 1500 AS int) AS toxic"
    )
    classifier = fit_toxicity(
        make_documents(spark, enumerate(texts)), labels
    ).classifier
    assert len(classifier.terms) >= 8 * len(slurs)
    assert (
        classifier.scores(
            pa.array([f"{generate_text(4, 9999)} {slur}" for slur in slurs])
        )
        > 0.5
    ).all()


def test_classifier_learns_terms_cooccurring_with_lexicon_terms_without_labels(spark):
    model = fit_toxicity(make_corpus(spark, "you stupid moron, grumplex snarfling"))
    texts = [
        generate_text(40, 777) + suffix
        for suffix in (
            "",
            " grumplex snarfling",
            " stupid moron grumplex",
            " vile scum",
        )
    ]
    clean_score, unlisted_score, seen_score, unseen_score = model.classifier.scores(
        pa.array(texts)
    )
    assert clean_score < 0.05 and seen_score > 0.5
    assert min(unlisted_score, unseen_score) > 2 * clean_score


def test_handles_empty_input(spark):
    model = fit_toxicity(make_documents(spark, []))
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert model.classifier.scores(pa.array(["idiot"])) < 0.5
