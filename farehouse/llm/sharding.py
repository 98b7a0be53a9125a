"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Slots are distributed almost evenly across shards, and adding or removing a shard moves few documents among the
others. Assigning a document takes one hash and one lookup in the broadcast table, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct, lit, pmod, xxhash64

from farehouse.llm.rows import pack_documents, unpack_documents

TABLE_SIZE = 65_537

# Limits the broadcast size. At 100 slots per shard, this supports 40,000 shards.
MAX_TABLE_SIZE = 1 << 22


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table round-robin, giving each shard the next free slot in its permutation."""
    shard_ids = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table's size must be a prime of at most {MAX_TABLE_SIZE}, not {size}."
        )
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(f"A table of {size} slots needs from 1 to {size} shards.")

    shard_by_slot: dict[int, int] = {}
    for shard, permutation in islice(
        cycle((shard, _slot_permutation(shard, size)) for shard in shard_ids), size
    ):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` to every row, replacing any existing columns with those names.

    Both depend only on `key_col`: rows with the same key share a shard, as do all rows with a null key. Texts of any
    length and all other columns are passed through without inspection, and empty input returns no rows.
    """
    slot_table = pa.table(
        {
            "slot": range(table_size),
            "shard": pa.array(build_lookup_table(shards, table_size), pa.int32()),
        }
    )
    lookup = broadcast(docs.sparkSession.createDataFrame(slot_table))
    docs_with_slot = pack_documents(
        docs, slot=pmod(xxhash64(docs[key_col]), lit(table_size))
    )
    return unpack_documents(docs_with_slot.join(lookup, "slot"), "slot", "shard")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory and return `documents` and `files` counts per shard.

    Each shard is a partition directory `shard=<number>`. Large shards are written by multiple tasks.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select("shard", "_metadata.file_path")
    )
    return written.groupBy("shard").agg(
        count("*").alias("documents"), count_distinct("file_path").alias("files")
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return a shard-specific permutation of the slots. Any stride visits every slot because `size` is prime."""
    offset = xxhash.xxh64_intdigest(f"offset {shard}".encode()) % size
    stride = xxhash.xxh64_intdigest(f"stride {shard}".encode()) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
