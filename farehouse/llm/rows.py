"""Helpers for joining results back to documents, supporting arbitrary columns and null or duplicate IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from farehouse.operators.sizing import fits_broadcast, is_hot_key, join_summary
from farehouse.scratch import eager_checkpoint, materialized


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key from the document ID and text hash. Keys sort by ID, nulls last."""
    return struct(
        docs["doc_id"].isNull().alias("unnamed"),
        docs["doc_id"].alias("id"),
        xxhash64(docs["text"]).alias("digest"),
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` matches a `key` in `rejected`, which has one entry per rejected row.

    If there are too many keys to broadcast, rows with hot keys are still dropped before the shuffle.
    """
    key_counts = eager_checkpoint(rejected.groupBy("key").count())
    exclusion_dfs = (
        [broadcast(key_counts)]
        if fits_broadcast(key_counts)
        else [broadcast(key_counts.filter(is_hot_key(key_counts, "count"))), key_counts]
    )
    packed_docs = pack_documents(docs, key=document_key(docs))
    for exclusion_df in exclusion_dfs:
        packed_docs = packed_docs.join(exclusion_df, "key", "left_anti")
    return unpack_documents(packed_docs)


def with_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID column. The result is materialized eagerly because recomputation could assign different IDs."""
    return materialized(df.withColumn(id_col, monotonically_increasing_id()))


def with_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add `place`, the 1-based `row_number` within each group, without sending a whole group to one task.

    Rows are range-partitioned with a unique tiebreaker, so even equal rows can be split across partitions, and then
    sorted. The window runs only over each group's per-partition row counts.
    """
    partitioned = materialized(
        with_unique_ids(df, "place")
        .repartitionByRange(*group_cols, *order_by, "place")
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"place": monotonically_increasing_id(), "range": spark_partition_id()}
        )
    )
    cumulative_count = F.sum("in_range").over(
        Window.partitionBy(*group_cols).orderBy("range")
    )
    partition_offsets = (
        partitioned.groupBy(*group_cols, "range")
        .agg(count("*").alias("in_range"), F.max("place").alias("last_place"))
        .withColumn("shift", cumulative_count - col("last_place"))
    )
    with_offsets = join_summary(
        partitioned,
        eager_checkpoint(partition_offsets),
        [*group_cols, "range"],
        "in_range",
    )
    return with_offsets.select(*df.columns, expr("place + shift AS place"))


def pack_documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest each document in a `row` struct alongside `extra_cols` to avoid column name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_documents(packed_docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten `pack_documents` output and append `extra_cols`, replacing any original columns of the same name."""
    original_cols = [
        name
        for name in packed_docs.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_docs.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
