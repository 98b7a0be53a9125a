from __future__ import annotations

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from farehouse.llm.arrays import find_matches_with_offsets, prefix_scan
from farehouse.llm.batches import slice_by_size
from farehouse.llm.linking import connected_components, assign_tiles
from farehouse.llm.rows import document_key, with_group_row_number, exclude_documents
from farehouse.llm.words import TokenizedBatch, count_words
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING
from farehouse.session import clone_session
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows


def test_slice_by_size_respects_limit_without_splitting_rows():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_count_words_splits_on_ascii_whitespace_only():
    assert count_words(
        pa.array(["", " a\x0bb\x0cc\r\n", "a\xa0b\x1cc\x85d", " "])
    ).tolist() == [0, 3, 1, 0]


def test_tokenization_ignores_case_and_punctuation_and_tracks_offsets():
    texts = ["😀 Élan, vital!", "", "élan 東京x"]
    batch = TokenizedBatch(pa.array(texts))
    tokens = [
        texts[row][start:end]
        for row, start, end in zip(batch.rows, batch.starts, batch.ends, strict=True)
    ]
    assert tokens == ["Élan", "vital", "élan", "東", "京", "x"]
    assert batch.hashes[0] == batch.hashes[2] and len(set(batch.hashes)) == 5
    assert batch.phrases(2)[0].tolist() == [0, 2, 3, 4]
    assert batch.phrases(9)[0].tolist() == []


def test_prefix_scan_and_regex_offsets_match_reference(spark):
    texts = ["", "none", "1", "😀 12é345 " * 37]
    df = create_dataframe(
        spark,
        [(text, list(range(len(text)))) for text in texts],
        "text string, numbers array<int>",
    )
    actual = df.select(
        prefix_scan(col("numbers"), lambda a, b: a + b),
        find_matches_with_offsets(col("text"), r"\d+"),
    ).collect()
    for text, (sums, matches) in zip(texts, actual, strict=True):
        assert sums == list(accumulate(range(len(text))))
        assert matches == [
            (match[0], match.end()) for match in re.finditer(r"\d+", text)
        ]


def test_assign_tiles_puts_each_pair_of_skewed_cell_in_exactly_one_small_tile(spark):
    rows = assign_tiles(
        spark.range(200).selectExpr("id AS node", "0 AS cell"), ["cell"], 20
    ).collect()
    tiles = {}
    for row in rows:
        tiles.setdefault(row.tile, []).append(row)
    pairs = [
        (a.node, b.node)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.node < b.node and a.side == -b.side
    ]
    assert len(pairs) == len(set(pairs)) == 200 * 199 // 2
    assert max(map(len, tiles.values())) < 70


def test_connected_components_merges_chain_and_star_across_partitions(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, leaf) for leaf in range(-200, -1)]
        + [(900, 901)] * 2
    )
    random.Random(1).shuffle(edges)
    components = {}
    for node, component in connected_components(
        create_dataframe(spark, edges, "a long, b long").repartition(6), 90
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        list(range(-200, 0)),
        list(range(301)),
        [900, 901],
    ]


@pytest.mark.parametrize("group", [[], ["team"]])
def test_group_row_number_matches_window_function_when_ties_span_partitions(
    spark, group
):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(900).selectExpr(
        "if(id < 800, 0, id % 7) AS team", "if(id < 700, NULL, id % 31) AS points"
    )
    order_by = [asc_nulls_last("points"), col("team")]
    actual = with_group_row_number(df, group, order_by)
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert len(actual.inputFiles()) == 8


def test_exclude_documents_handles_hot_and_shuffled_keys(spark):
    session = clone_session(spark, {BROADCAST_ROWS_SETTING: "3"})
    excluded_rows = [
        *[(None, "again")] * 40,
        *((doc_id, "once") for doc_id in range(9)),
    ]
    excluded_df = make_documents(session, excluded_rows)
    actual = exclude_documents(
        make_documents(session, excluded_rows + make_edge_case_rows()),
        excluded_df.select(document_key(excluded_df).alias("key")),
    )
    assert sort_rows(actual) == sort_rows(
        make_documents(session, make_edge_case_rows())
    )
