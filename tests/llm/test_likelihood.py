from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from farehouse.llm.lattice import Lattice, Vocabulary
from farehouse.llm.likelihood import select_frequent_words, compute_text_likelihoods
from farehouse.llm.queries import VOCABULARY_FILE
from farehouse.sources.literals import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text

PIECES = {
    " ": -2,
    "a": -1,
    "b": -1.5,
    "ab": -1.2,
    " a": -2,
    " ab": -3,
    "bab": -2,
    "é": -4,
    "": -3,
    "z": -9,
}
VOCABULARY = Vocabulary({piece.encode(): score for piece, score in PIECES.items()})
SCORES = dict(zip(VOCABULARY.pieces, VOCABULARY.scores, strict=True))


def enumerate_segmentations(text: bytes):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in SCORES:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


def probability(pieces):
    return math.exp(sum(map(SCORES.get, pieces)))


def compute_reference_log10_likelihood(words):
    """Compute the log10 likelihood with the forward algorithm over the whole text, without factorizing by word."""
    text = b"".join(b" " + word for word in words)
    forward = [0.0]
    for end in range(1, len(text) + 1):
        log_probs = [
            forward[start] + SCORES[text[start:end]]
            for start in range(max(0, end - 3), end)
            if text[start:end] in SCORES
        ]
        forward.append(
            max(log_probs)
            + math.log(
                sum(math.exp(log_prob - max(log_probs)) for log_prob in log_probs)
            )
        )
    return float(forward[-1] + SCORES[b""]) / math.log(10)


def test_lattice_sums_over_all_segmentations():
    words = ["abab", "é", "b東a", "babab"]
    counts = np.array([3, 1, 2, 5])
    lattice = Lattice(pa.array(words), VOCABULARY)
    expected_counts = Counter()
    for word, count, log_prob in zip(
        words, counts, lattice.log_probabilities(), strict=True
    ):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        assert math.exp(log_prob) == pytest.approx(
            sum(map(probability, segmentations)), rel=1e-9, abs=0
        )
        for pieces in segmentations:
            for piece in pieces:
                expected_counts[piece] += (
                    count * probability(pieces) / math.exp(log_prob)
                )
    assert lattice.expected_uses(counts) == pytest.approx(
        [expected_counts[piece] for piece in VOCABULARY.pieces]
    )


def test_very_long_word_does_not_underflow():
    [log_prob] = Lattice(pa.array(["ab" * 20_000]), VOCABULARY).log_probabilities()
    assert (log_prob + SCORES[b""]) / math.log(10) == pytest.approx(
        compute_reference_log10_likelihood([b"ab" * 20_000])
    )


def test_pretrained_vocabulary_scores_real_word_above_scrambled_word():
    vocabulary = Vocabulary.from_sentencepiece(
        f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    real_score, scrambled_score = Lattice(
        pa.array(["government", "vgnmtoreen"]), vocabulary
    ).log_probabilities()
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    assert real_score > scrambled_score + 10


def test_scores_match_brute_force_with_broadcast_and_shuffle_joins(spark):
    rows = [
        (1, "AB ab\tÉ é"),
        (2, "ab bab unseen"),
        (3, "b\xa0a ab"),
        (4, "ab"),
        *make_edge_case_rows(),
    ]
    tokenized_docs = [
        (doc_id, doc_id == 2, (text or "").encode().lower().split())
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized_docs
        if not held_out
        for token in [*words, "end"]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(words) + 1,
            sum(counts[word] > 0 for word in words) + 1,
            counts.total(),
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in [*words, "end"]
            ),
            compute_reference_log10_likelihood(words),
        )
        for doc_id, held_out, words in tokenized_docs
    ]
    actual = compute_text_likelihoods(
        make_documents(spark, rows),
        VOCABULARY,
        col("doc_id") == 2,
        adapt=False,
        common_words=300,
    )
    assert_same_rows(actual, expected)


def test_adaptation_uses_only_training_texts(spark):
    def compute_score(held_out_text):
        docs = make_documents(
            spark,
            [
                (0, generate_text(20_000)),
                (1, generate_text(50, seed=1)),
                (2, held_out_text),
            ],
        )
        return (
            compute_text_likelihoods(docs, VOCABULARY, col("doc_id") > 0)
            .filter("doc_id = 1")
            .first()
            .score
        )

    adapted_score = compute_score("")
    assert adapted_score == pytest.approx(compute_score("abab " * 9000), rel=1e-12)
    assert adapted_score > 0.8 * compute_reference_log10_likelihood(
        generate_text(50, seed=1).encode().split()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "ab")], [(1, True, 2, 0, 0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    assert_same_rows(
        compute_text_likelihoods(
            make_documents(spark, rows), VOCABULARY, lit(True)
        ).drop("score"),
        expected,
    )


def test_long_word_is_broadcast_if_frequent_relative_to_its_size(spark):
    counts = [
        ("the", 9000),
        ("x" * 150, 3000),
        ("of", 500),
        ("y" * 6400, 600),
        ("rare", 1),
    ]
    word_counts_df = create_dataframe(spark, counts, "word string, uses long")
    counts_by_limit = {
        limit: sorted(
            row.uses for row in select_frequent_words(word_counts_df, limit).collect()
        )
        for limit in (3, 4, 50)
    }
    assert counts_by_limit == {3: [9000], 4: [3000, 9000], 50: [500, 3000, 9000]}
