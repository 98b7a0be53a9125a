"""Per-row array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it at every reference, even once per array element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the offset takes O(n log n), whereas appending would take O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= offset, combine(get(acc, i - offset), value)
            ).otherwise(value),
        )

    def step_indices(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(step_indices(array), array, scan_step))


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (`value`, `end`) structs, with offsets in code points."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        end_offsets = prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return zip_with(
            values,
            end_offsets,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: when(size(values) > 0, add_end_offsets(values)).otherwise(
            F.array()
        ),
    )


def format_spans(spans: Column, label_field: str = "kind") -> Column:
    """Format an array of spans as the string `label:start:end,label:start:end`."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
