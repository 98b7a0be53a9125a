from __future__ import annotations

import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm.licenses import (
    Template,
    TemplateIndex,
    banded_alignment,
    find_licenses,
    standard_templates,
    winnow,
)
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text

TEMPLATES = standard_templates()
INDEX = TemplateIndex(TEMPLATES)
MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan(text):
    return INDEX.scan(pa.array(["All rights", text, "reserved"]))[1]


def test_winnow_selects_minimum_hash_in_each_window():
    hashes = np.random.default_rng(0).permutation(500)
    assert winnow(hashes, 6).tolist() == sorted(
        {start + hashes[start : start + 6].argmin() for start in range(495)}
    )


def test_banded_alignment_score_matches_smith_waterman_within_band():
    rng = random.Random(2)
    for _ in range(200):
        template, text = (
            [rng.randrange(3) for _ in range(length)] for length in (9, 14)
        )
        low, high = sorted(rng.sample(range(-6, 10), 2))
        scores = {}
        for i, j in (
            (i, j) for i in range(9) for j in range(14) if low <= j - i <= high
        ):
            match_score = 2 if template[i] == text[j] else -1
            scores[i, j] = max(
                0,
                scores.get((i - 1, j - 1), 0) + match_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
        pairs = banded_alignment(np.array(template), np.array(text), low, high)
        penalty = sum(
            max(i - prev[0], j - prev[1]) - 1
            for prev, (i, j) in zip(pairs, pairs[1:], strict=False)
        )
        assert all(template[i] == text[j] for i, j in pairs)
        assert 2 * len(pairs) - penalty == max(scores.values())


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        for text in (
            template.text,
            f"{generate_text(20)}. {template.text.upper()} {generate_text(20, seed=1)}",
        ):
            assert [(match.license, match.coverage) for match in scan(text)] == [
                (template.license, 1.0)
            ], text


def test_detects_modified_license_in_comment_with_correct_span():
    modified_license = MIT.replace(
        "THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ACME WIDGETS LTD"
    ).replace("sublicense, ", "")
    text = (
        "😀 code\n"
        + textwrap.indent(textwrap.fill(modified_license.strip(), 50), " * ")
        + "\nmore code"
    )
    [match] = scan(text)
    assert match.license == "MIT" and 0.9 < match.coverage < 1
    assert text[: match.start] == "😀 code\n * " and text[match.end :] == ".\nmore code"


@pytest.mark.parametrize(
    "text", ["Released under the Artistic License.", "all rights", "", MIT[:200]]
)
def test_ignores_near_misses_and_fragments(text):
    assert scan(text) == []


def test_reports_every_notice_in_document():
    matches = scan("All rights reserved. " * 30 + "Released under the MIT License.")
    assert [match.license for match in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 30 + ["MIT"]


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="letters"):
        TemplateIndex([Template("X", "GPL")])


def test_find_licenses_handles_long_text_edge_cases_and_empty_input(spark):
    long_text = generate_text(60_000) + " Licensed under CC BY-NC 4.0."
    actual = sort_rows(
        find_licenses(
            make_documents(spark, [(1, long_text), *make_edge_case_rows()]), TEMPLATES
        )
    )
    assert actual[0] == (
        1,
        [("CC-BY-NC-4.0", len(long_text) - 28, len(long_text) - 1, 1.0, 7)],
    )
    assert actual[1:] == sort_rows((doc_id, []) for doc_id, _ in make_edge_case_rows())
    assert find_licenses(make_documents(spark, []), TEMPLATES).collect() == []
