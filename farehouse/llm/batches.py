"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this package's task code by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

SLICE_BYTES = 1 << 19


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `mapInArrow` batches into slices of about `limit` bytes of text. `column` must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], Sequence], text: Column, return_type: str
) -> Column:
    """Apply `func` to slices of a text column, treating nulls as empty. `func` must return one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        chunks = [pa.array(func(texts[row_slice]), arrow_type) for row_slice in slices]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type)(coalesce(text, lit("")))


def look_up(
    values: np.ndarray | pa.Array, table: np.ndarray | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `table`, and their corresponding indices in `table`."""
    indices = pc.index_in(
        values, pa.array(table) if isinstance(table, np.ndarray) else table
    )
    return (
        np.flatnonzero(indices.is_valid().to_numpy(zero_copy_only=False)),
        indices.drop_null().to_numpy(),
    )
