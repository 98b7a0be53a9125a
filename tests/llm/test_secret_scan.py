"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from farehouse.llm.secret_scan import (
    extract_corpus_samples,
    find_secrets,
    generate_synthetic_samples,
    train_markov_ratio,
)
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.plans import recorded_plans

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean calculate_monthly_invoice_total XMLHttpRequestUpload MAXIMUM_PENDING_CONNECTIONS
    internationalization src/main/resources/templates getElementsByTagName content-security-policy
    readUInt32LittleEndian
""".split()


def find_reference_pattern_spans(text):
    spans = [
        (match.start(group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return train_markov_ratio(generate_synthetic_samples(spark))


def test_pattern_spans_match_reference_without_udfs_or_shuffles(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "A1B2C3",
        "0123456789abcdef",
        "ſecret",
        "\n",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=secret: longenough",
        f"secret='{'a1' * 16}'",
        "password=12345678 " * 5000,
    ]
    with recorded_plans() as plans:
        spans_by_id = dict(
            find_secrets(make_documents(spark, enumerate(texts)), model).collect()
        )
    assert not re.search("Python|Arrow|Pandas|Exchange", plans.text())
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_id[doc_id] if span.kind != "random"
        ] == find_reference_pattern_spans(text)


def test_model_adds_only_secrets_not_covered_by_patterns(spark, model):
    key = "q7Zx0PvK2mW9rT4bYh8LcN3d"
    text = f"é {key}, my_service_api_key={key}.{key} {' '.join(IDENTIFIERS)} 4000123412341234"
    [row] = find_secrets(make_documents(spark, [(1, text)]), model).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.secrets] == [
        ("random", key),
        ("assign", f"{key}.{key}"),
    ]
    assert all(span.log_ratio > 10 for span in row.secrets)


def test_detects_held_out_keys(spark, model):
    rng = random.Random(4)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44)))
        for _ in range(500)
    ]
    assert (
        find_secrets(make_documents(spark, enumerate(keys)), model)
        .where("size(secrets) = 1")
        .count()
        >= 485
    )


def test_model_scores_follow_training_labels(spark):
    samples = [
        ("abab" * 50, True, "own"),
        ("aabb" * 50, False, "own"),
        (None, True, "own"),
        ("ba", None, "own"),
    ]
    model = train_markov_ratio(
        create_dataframe(
            spark, samples, "value string, is_secret boolean, origin string"
        )
    )
    secret_score, non_secret_score = (
        spark.range(1)
        .select(model.score(lit("ababab")), model.score(lit("aabbaa")))
        .first()
    )
    assert secret_score > 0 > non_secret_score


def test_extract_corpus_samples_returns_only_rule_labeled_values(spark):
    text = f"Donaudampfschifffahrt {'5e' * 16} {'5e' * 16} q7Zx0PvK2mW9rT4bYh8LcN3d short counterrevolutionary"
    samples = extract_corpus_samples(
        make_documents(spark, [(1, text), (2, None)])
    ).drop("origin")
    assert sort_rows(samples) == [
        ("5e" * 16, True),
        ("Donaudampfschifffahrt", False),
        ("counterrevolutionary", False),
    ]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_rows_without_secrets(spark, model, rows):
    assert sort_rows(find_secrets(make_documents(spark, rows), model)) == sort_rows(
        (doc_id, []) for doc_id, _ in rows
    )


def test_pattern_spans_match_reference_for_boundary_lengths_and_edge_cases(
    spark, model
):
    texts = [
        None,
        "",
        "token=1234567",
        "token=12345678",
        "token\t=12345678",
        "toKen=12345678",
        "APIKEY'  :'========",
    ]
    texts += [
        f"\0﻿\U00010041\r\nAKIA{'Z' * length} akia{'Z' * 16}" for length in (11, 12, 16)
    ]
    texts += [
        f"AKIAAKIA{'7' * length} {'f' * length} {'F' * length}" for length in (31, 32)
    ]
    texts += ["é😀 " * 100_000 + f"secret=AKIA{'0' * 40}", "ab" * 20_000]
    spans_by_id = dict(
        find_secrets(make_documents(spark, enumerate(texts)), model).collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_id[doc_id] if span.kind != "random"
        ] == find_reference_pattern_spans(text)
