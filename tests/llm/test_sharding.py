from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from farehouse.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparing import sort_rows
from tests.llm.corpus import make_documents, make_edge_case_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(range(64))
    assert set(Counter(lookup_table).values()) == {1024, 1025}
    assert lookup_table == build_lookup_table([*range(63, -1, -1), 5])


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(64))
    after = build_lookup_table([shard for shard in range(64) if shard != 9])
    assert sum(
        old != new for old, new in zip(before, after, strict=True) if old != 9
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(range(3), 100), ([], 7), (range(8), 7), (range(3), 2**31 - 1)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_rows_are_sharded_by_id_hash_and_written_once(spark, tmp_path):
    docs = make_documents(
        spark,
        [*((doc_id, "text") for doc_id in range(-50, 50)), *make_edge_case_rows()],
    )
    sharded_df = assign_shards(docs, [3, 5, 8], table_size=101)
    lookup_table = build_lookup_table([3, 5, 8], 101)
    rows = sharded_df.collect()
    for row in rows:
        digest = (
            42
            if row.doc_id is None
            else xxhash.xxh64_intdigest(
                row.doc_id.to_bytes(8, "little", signed=True), 42
            )
        )
        assert row.shard == lookup_table[(digest - (digest >> 63 << 64)) % 101]
    assert sort_rows(sharded_df.drop("slot", "shard")) == sort_rows(docs.drop("shard"))

    manifest = write_shards(sharded_df, f"{tmp_path}/shards")
    assert sort_rows(manifest) == [
        (shard, count, 1)
        for shard, count in sorted(Counter(row.shard for row in rows).items())
    ]
    assert sort_rows(spark.read.parquet(f"{tmp_path}/shards")) == sort_rows(rows)


def test_handles_empty_table(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents(spark, []), [0], table_size=2),
            f"{tmp_path}/shards",
        ).collect()
        == []
    )
