from __future__ import annotations

import random
from itertools import product

import numpy as np

from farehouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text

BOILERPLATE_PHRASE = "which of the following is"


def compute_reference_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def match_sort_key(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(text)
            and item[i + length] == text[j + length]
        ):
            length += 1
        return -length, i, j

    while True:
        neg_length, i, j = min(
            (
                match_sort_key(i, j)
                for i, j in product(range(len(item)), range(len(text)))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_length:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = [
            "marked item"
        ] * -neg_length, ["marked text"] * -neg_length


def make_benchmark(spark, rows):
    return create_dataframe(spark, rows, "item_id long, text string")


def test_greedy_string_tiling_matches_brute_force_including_ties():
    rng = random.Random(1)
    for _ in range(300):
        item, text = (
            [rng.randint(1, 3) for _ in range(rng.randint(0, max_length))]
            for max_length in (20, 40)
        )
        assert greedy_string_tiling(
            np.array(item, int), np.array(text, int), 2
        ) == compute_reference_tiles(item, text, 2)


def test_find_contamination_matches_brute_force(spark, either_size):
    rng = random.Random(2)
    items = [
        f"{BOILERPLATE_PHRASE} {generate_text(rng.randint(4, 30), seed)}"
        for seed in range(12)
    ]
    texts = []
    for seed in range(100, 160):
        words, step = rng.choice(items).split(), rng.randint(3, 8)
        chunks = [
            " ".join(words[start : start + step])
            for start in range(0, len(words), step)
            if rng.random() < 0.7
        ]
        texts.append(
            f" {generate_text(3, seed)} ".join(rng.sample(chunks, len(chunks)))
        )
    coverages = [
        (
            doc_id,
            item_id,
            sum(
                tile[2]
                for tile in compute_reference_tiles(item.split(), text.split(), 4)
            )
            / len(item.split()),
        )
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
    ]
    actual = find_contamination(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    ).collect()
    leaks = [
        (row.doc_id, leak.item_id, leak.coverage)
        for row in actual
        for leak in row.leaks
    ]
    assert len(actual) == len(texts) and len(leaks) > 20
    assert sorted(leaks) == [pair for pair in coverages if pair[2] >= 0.5]


def test_detects_reordered_item_among_edge_case_rows(spark):
    item = "How many moons has Mars? It has two small ones."
    benchmark_df = make_benchmark(
        spark,
        [
            (7, item),
            (7, item),
            (None, "never seen in any text"),
            (8, None),
            (9, ""),
            (10, "東京"),
        ],
    )
    contaminated_text = (
        f"😀 IT HAS two small ones! {generate_text(50_000)} So, how many moons has Mars"
    )
    docs = make_documents(
        spark,
        [
            (1, contaminated_text),
            (1, contaminated_text),
            (None, contaminated_text),
            (1, "clean"),
            *make_edge_case_rows(),
        ],
    )
    actual = find_contamination(docs, benchmark_df).collect()
    assert sort_rows(row[:1] for row in actual if row.leaks) == [(1,), (1,), (None,)]
    [leak] = next(row.leaks for row in actual if row.leaks)
    assert (leak.item_id, leak.coverage) == (7, 1.0)
    assert [contaminated_text[start:end] for start, end in leak.tiles] == [
        "IT HAS two small ones",
        "how many moons has Mars",
    ]
    assert sort_rows(drop_contaminated(docs, benchmark_df)) == sort_rows(
        make_documents(spark, [(1, "clean"), *make_edge_case_rows()])
    )


def test_empty_benchmark_reports_no_contamination(spark):
    assert sort_rows(
        find_contamination(
            make_documents(spark, [(1, generate_text(9))]), make_benchmark(spark, [])
        )
    ) == [(1, [])]
