"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.literals import create_dataframe

WORDS = [
    first + vowel + last
    for first in "bdfgklmnprstvz"
    for vowel in ("aa", "ee", "ö", "oo", "uu")
    for last in "gkqxz"
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "node",
    "copies",
    "digest",
    "target",
    "place",
    "Shard",
    "a.b",
)


def generate_text(num_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text[, source]) rows, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*row, *["web"] * (3 - len(row)), *CONFLICTING_COLUMNS) for row in rows
    ]
    columns_ddl = ", ".join(
        f"`{name}` string" for name in ("text", "source", *CONFLICTING_COLUMNS)
    )
    return create_dataframe(spark, padded_rows, f"doc_id long, {columns_ddl}").coalesce(
        3
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, a null ID and a duplicate.

    None of the texts contains content that a detector should flag.
    """
    texts = [None, "", " \t\n", "😀 東京", generate_text(60_000, seed=99)]
    return [
        *enumerate(texts, first_id),
        (None, generate_text(9, seed=98)),
        *2 * [(first_id + len(texts), generate_text(30, seed=97))],
    ]
