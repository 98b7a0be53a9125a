"""Tests for the predefined corpus queries and the pipeline, using the test datasets and edge-case tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from farehouse.llm import queries
from farehouse.session import map_concurrently
from farehouse.sources.literals import create_dataframe
from tests.comparing import values
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.llm.test_secret_scan import find_reference_pattern_spans

EXPECTED_SCHEMAS = {
    queries.surrogate_texts: "doc_id:bigint,text:string,n_replaced:bigint,spans:string",
    queries.document_toxicity: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,",
    queries.document_secrets: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:",
    queries.document_shards: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,slot:bigint,shard:int",
    queries.near_duplicate_documents: "doc_id:bigint,fingerprint:string,component_id:bigint,kept:boolean",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.document_licenses: "doc_id:bigint,license:string,coverage:double,n_matches:bigint,spans:string",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_items:bigint,item_id:bigint,coverage:double",
    queries.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def texts(spark, medium_tables):
    return dict(
        queries.read_corpus_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def results(spark, medium_tables):
    def run_query(query):
        df = query(spark, medium_tables)
        assert df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        return query, df.collect()

    return dict(map_concurrently(spark, run_query, EXPECTED_SCHEMAS))


def test_text_queries_return_one_row_per_document(results, texts):
    for query in EXPECTED_SCHEMAS.keys() - {queries.near_duplicate_embeddings}:
        assert sorted(row.doc_id for row in results[query]) == sorted(texts)


def test_replaces_all_emails_phone_numbers_and_ip_addresses(results, texts):
    for row in results[queries.surrogate_texts]:
        pii_values = re.findall(
            r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", texts[row.doc_id]
        )
        assert row.n_replaced >= len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)


def test_toxicity_on_held_out_labels(spark, medium_tables, results):
    labels = dict(
        queries.read_corpus_table(spark, medium_tables, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    predictions = results[queries.document_toxicity]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_secret_digests_and_counts_match_reference(results, texts):
    for row in results[queries.document_secrets]:
        spans = find_reference_pattern_spans(texts[row.doc_id])
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
            ).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_detects_license_notices_and_benchmark_contamination(
    spark, medium_tables, results, texts
):
    for row in results[queries.document_licenses]:
        assert ("Apache-2.0" in row.spans) == ("Apache" in texts[row.doc_id])
    items = values(queries.read_corpus_table(spark, medium_tables, "benchmark"), "text")
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id for row in results[queries.benchmark_leaks] if row.contaminated
    }
    assert contaminated_ids <= flagged_ids and len(flagged_ids) < 1.2 * len(
        contaminated_ids
    )


def write_corpus_tables(spark, data_dir, document_rows, benchmark_items):
    make_documents(spark, document_rows).write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_dataframe(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_item = generate_text(20, seed=500)
    short_rows = [(i, generate_text(40, i), None) for i in range(100)]
    # Synthetic toxic documents, a near-duplicate, and a document contaminated with a benchmark item.
    rows_to_drop = [
        (200 + i, f"{generate_text(30, 200 + i)} you stupid idiot", None)
        for i in range(12)
    ]
    rows_to_drop += [
        (300, short_rows[0][1].upper().replace("Ö", "ö"), None),
        (301, f"{generate_text(30, 301)} {benchmark_item}", None),
    ]
    long_rows = [(400 + i, generate_text(3000, 400 + i), "large") for i in range(20)]
    docs = corpus_pipeline.run(
        spark,
        write_corpus_tables(
            spark,
            tmp_path,
            short_rows + rows_to_drop + long_rows + make_edge_case_rows(),
            [benchmark_item],
        ),
    )
    rows = docs.collect()
    counts_by_id = Counter(row.doc_id for row in rows)
    assert {counts_by_id[doc_id] for doc_id, *_ in short_rows} == {3}
    assert not any(counts_by_id[doc_id] for doc_id, *_ in rows_to_drop)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(counts_by_id)
    assert docs.columns == [
        *make_documents(spark, []).drop("shard").columns,
        "slot",
        "shard",
    ]
    assert {(row["row"], row["size"], row["copies"]) for row in rows} == {
        ("row", "size", "copies")
    }


def test_text_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_corpus_tables(spark, tmp_path, [], [])
    text_queries = EXPECTED_SCHEMAS.keys() - {queries.near_duplicate_embeddings}
    assert not any(
        map_concurrently(
            spark, lambda query: query(spark, data_dir).collect(), text_queries
        )
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
