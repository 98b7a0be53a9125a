from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farehouse.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    find_fingerprint_links,
    group_by_simhash,
)
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def is_close(pair):
    return ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 4


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


@pytest.mark.parametrize(
    ("distance", "length"), [(0, 1), (1, 2), (3, 4), (4, 2), (4, 4), (4, 6), (4, 8)]
)
def test_probes_cover_all_differences_within_hamming_distance(distance, length):
    ring = SegmentRing(distance)
    bit_masks = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0))
    differences = np.zeros(1, np.uint64)
    for _ in range(distance):
        differences = np.unique(differences[:, None] | bit_masks)
    is_covered = np.zeros(len(differences), bool)
    for start, mask in ring.probes(length):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        is_covered[
            candidates[
                ring.close(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert is_covered.all()


def test_key_length_grows_with_corpus_size():
    assert [
        SegmentRing(4).key_length(10**exponent) for exponent in (3, 8, 10, 15)
    ] == [2, 4, 6, 8]


@pytest.mark.parametrize(("key_length", "block_size"), [(2, 8), (4, 2048)])
def test_fingerprint_links_yield_same_components_as_brute_force(
    spark, key_length, block_size
):
    rng = random.Random(1)
    centers = [0, *(rng.getrandbits(64) for _ in range(4))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for _ in range(400)
    )
    nodes = {(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks}
    nodes_df = create_dataframe(spark, [(node,) for node in nodes], "node long")
    edges = find_fingerprint_links(
        nodes_df, SegmentRing(4), key_length, block_size
    ).collect()
    assert groups(nodes, edges) == groups(
        nodes, filter(is_close, combinations(nodes, 2))
    )


def test_group_by_simhash_matches_brute_force(spark):
    base_words = generate_text(900).split()
    rows = [(i, " ".join(base_words[: 900 - 9 * i])) for i in range(30)]
    rows += [
        (40, "Two\tWORDS"),
        (41, "two words"),
        (42, "TWO WÖRDS"),
        (43, "two wörds"),
        (None, "two words"),
        *make_edge_case_rows(),
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = groups(fingerprints, filter(is_close, combinations(fingerprints, 2)))
    doc_fingerprints = [
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 3
    assert sort_rows(group_by_simhash(make_documents(spark, rows))) == sort_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    long_text = generate_text(3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, "same"),
        (7, "same"),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    expected = [(3, long_text + " more"), (7, "same"), (7, "other"), (8, None)]
    assert sort_rows(drop_near_duplicates(make_documents(spark, rows))) == sort_rows(
        make_documents(spark, expected)
    )


def test_duplicate_row_does_not_force_shuffle_of_other_rows(spark):
    rows = [
        *((doc_id, generate_text(20, doc_id)) for doc_id in range(50)),
        (7, generate_text(20, 7), "books"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(50))
    assert sort_rows(
        spark.read.parquet(*deduplicated_df.inputFiles()).select("row.doc_id")
    ) == [(7,), (7,)]
