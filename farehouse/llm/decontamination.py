"""Detect benchmark contamination using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiles are non-overlapping word sequences shared by a benchmark item and a document, matched longest first. They can
appear in any order, so an item is detected even if its sentences were reordered or interleaved with other text.

Every tile starts with a seed, a shared n-gram of `min_match` words. A size-bounded bitmap filter reduces each document
to the words that may belong to a seed. A join on seeds then selects candidate pairs, and only those are tiled.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.batches import slice_text_batches
from farehouse.llm.rows import document_key, with_unique_ids, exclude_documents
from farehouse.llm.words import RollingHash, TokenizedBatch
from farehouse.operators.sizing import fits_broadcast, join_summary
from farehouse.scratch import eager_checkpoint

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Filter size per seed, capped at 32 MB in total. A fuller filter has more false positives, but no false negatives.
FILTER_BITS_PER_SEED = 1024
MAX_FILTER_BITS = 1 << 28

# Seeds found in more items than this (e.g. question boilerplate) are excluded from the join when it is safe to do so.
COMMON_SEED_ITEM_THRESHOLD = 8

# When the benchmark is too large to broadcast, documents that share a seed or item are salted across this many tasks.
NUM_SALT_BUCKETS = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`: the items (`item_id`, `text`) with tile coverage >= `min_coverage`.

    Leaks are (`coverage`, `item_id`, `tiles`) structs sorted by descending coverage. Each tile is a (`start`, `end`)
    span of code points in the document. Matching ignores case and punctuation. Texts that are null, empty or shorter
    than `min_match` words never match. Duplicate documents each get a result, duplicate items count once, and ids may
    be null. Long texts are not truncated, and other columns are ignored. Empty `docs` produces no rows, and an empty
    `benchmark` produces no leaks.
    """
    excerpts, leaks = _find_leaks(docs, benchmark, min_match, min_coverage)
    sorted_leaks = sort_array(
        collect_list(struct("coverage", "item_id", "tiles")), asc=False
    )
    return excerpts.join(
        leaks.groupBy("row").agg(sorted_leaks.alias("leaks")), "row", "left"
    ).select(col("key.id").alias("doc_id"), coalesce("leaks", array()).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no leaks, preserving all columns and duplicate rows."""
    return exclude_documents(
        docs, _find_leaks(docs, benchmark, min_match, min_coverage)[1]
    )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two sequences as (start in `item`, start in `text`, length). Ties go to earlier starts."""
    item_seq = _UnmarkedSequence(item)
    text_seq = _UnmarkedSequence(text)
    tiles = []
    length = min(len(item), len(text))
    while (
        length := _longest_match_length(item_seq, text_seq, min_match, length)
    ) >= min_match:
        item_starts, item_hashes = item_seq.windows(length)
        text_starts, text_hashes = text_seq.windows(length)
        is_shared = np.isin(text_hashes, item_hashes)
        starts_by_hash = defaultdict(deque)
        for text_start, window_hash in zip(
            text_starts[is_shared].tolist(),
            text_hashes[is_shared].tolist(),
            strict=True,
        ):
            starts_by_hash[window_hash].append(text_start)
        for item_start, window_hash in zip(
            item_starts.tolist(), item_hashes.tolist(), strict=True
        ):
            while starts_by_hash[window_hash] and item_seq.is_free(item_start, length):
                text_start = starts_by_hash[window_hash].popleft()
                if (
                    text_seq.is_free(text_start, length)
                    and (item[item_start:][:length] == text[text_start:][:length]).all()
                ):
                    item_seq.mark(item_start, length)
                    text_seq.mark(text_start, length)
                    tiles.append((item_start, text_start, length))
        length -= 1
    return tiles


class _UnmarkedSequence:
    """Tracks which tokens of a sequence are not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._hashes = RollingHash(tokens)
        self._marked = np.zeros(len(tokens), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_counts = np.cumsum(np.append(0, self._marked))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hashes.between(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        return not self._marked[start : start + length].any()

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True


def _longest_match_length(
    left: _UnmarkedSequence, right: _UnmarkedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash, or `min_length - 1` if none do."""
    best_length, length = min_length - 1, min_length
    while best_length < max_length:
        if set(left.windows(length)[1].tolist()).isdisjoint(
            right.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length = length
        length = (best_length + max_length + 1) // 2
    return best_length


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every document's excerpt with its `row` id and `key`, and one row per leak."""
    texts = benchmark.filter("text IS NOT NULL").select("item_id", "text").distinct()
    schema = f"{texts.select('item_id').schema.toDDL()}, item_words array<long>, seeds array<long>"
    items = with_unique_ids(
        texts.mapInArrow(partial(_extract_item_seeds, min_match=min_match), schema),
        "item",
    )
    benchmark_size = items.selectExpr("coalesce(sum(size(item_words) + 1), 0)").first()[
        0
    ]
    item_seeds = items.selectExpr(
        "item", "size(item_words) AS length", "explode(seeds) AS seed"
    )

    texts = docs.select(
        document_key(docs).alias("key"), coalesce("text", lit("")).alias("text")
    )
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("seeds", "places", "words", "starts", "ends")
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds, benchmark_size)
    )
    extract = partial(
        _extract_candidate_excerpts, seed_filter=seed_filter, min_match=min_match
    )
    excerpts = with_unique_ids(
        texts.mapInArrow(
            extract, f"{texts.select('key').schema.toDDL()}, {array_fields}"
        ),
        "row",
    )

    doc_seeds = excerpts.selectExpr("row", "explode(array_distinct(seeds)) AS seed")
    candidates = (
        _join_benchmark(
            doc_seeds,
            _select_join_seeds(item_seeds, min_match, min_coverage),
            "seed",
            benchmark_size,
        )
        .groupBy("row", "item", "needed")
        .agg(F.sum("reach").alias("reach"))
        .filter("reach >= needed")
        .join(excerpts.filter("size(places) > 0").drop("seeds"), "row")
    )
    candidates = _join_benchmark(
        candidates, items.drop("seeds"), "item", benchmark_size
    )
    passthrough_fields = candidates.select("row", "key", "item_id").schema.toDDL()
    schema = f"{passthrough_fields}, coverage double, tiles array<struct<start: long, end: long>>"
    tiled_pairs = candidates.mapInArrow(
        partial(_tile_pairs, min_match=min_match), schema
    )
    return excerpts, tiled_pairs.filter(col("coverage") >= min_coverage)


def _select_join_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds with the number of words each can cover (`reach`) and a leak must cover (`needed`).

    Common seeds are pruned as long as they cannot amount to a leak on their own. Pruned seeds are assumed to match
    every document.
    """
    distinct_seeds = seeds.groupBy("item", "length", "seed").agg(
        (count("*") * min_match).alias("reach")
    )
    common_seeds = (
        distinct_seeds.groupBy("seed")
        .agg(count("*").alias("items"))
        .filter(col("items") > COMMON_SEED_ITEM_THRESHOLD)
    )
    by_item = Window.partitionBy("item")
    min_words = floor(col("length") * min_coverage)
    is_pruned = col("items").isNotNull() & (
        F.sum("reach").over(by_item.orderBy(desc("items"), "seed")) < min_words
    )
    return (
        join_summary(
            distinct_seeds, eager_checkpoint(common_seeds), ["seed"], "items", "left"
        )
        .withColumn("spared", when(is_pruned, col("reach")).otherwise(0))
        .withColumn("needed", min_words - F.sum("spared").over(by_item))
        .filter("spared = 0")
        .select("seed", "item", "reach", "needed")
    )


def _join_benchmark(
    df: DataFrame, benchmark_df: DataFrame, join_key: str, benchmark_size: int
) -> DataFrame:
    """Join to a table no larger than the benchmark, using a broadcast join if it fits and a salted join otherwise.

    The join key can be heavily skewed: a single value may appear in a third of all documents.
    """
    if fits_broadcast(benchmark_df, benchmark_size):
        return df.join(broadcast(benchmark_df), join_key)
    salted_df = df.withColumn("salt", pmod(xxhash64("row"), lit(NUM_SALT_BUCKETS)))
    replicated_df = benchmark_df.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def _build_seed_filter(seeds: DataFrame, max_seeds: int) -> np.ndarray:
    """Build a bitmap, packed into an int64 array, with bit `seed % num_bits` set for every seed."""
    num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SEED << max_seeds.bit_length())
    seeds_by_block = seeds.groupBy(expr(f"(seed & {num_bits - 1}) div 64 AS place"))
    blocks = seeds_by_block.agg(
        expr("bit_or(shiftleft(1L, CAST(seed & 63 AS int))) AS bits")
    ).toArrow()
    seed_filter = np.zeros(num_bits // 64, np.int64)
    seed_filter[blocks["place"].to_numpy()] = blocks["bits"].to_numpy()
    return seed_filter


def _extract_item_seeds(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for items in slice_text_batches(batches):
        words = TokenizedBatch(items["text"])
        item_words = words.lists(np.arange(len(words.hashes)), words.hashes)
        yield pa.record_batch(
            {
                "item_id": items["item_id"],
                "item_words": item_words,
                "seeds": words.lists(*words.phrases(min_match)),
            }
        )


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    bitmap = seed_filter.value
    for docs in slice_text_batches(batches):
        words = TokenizedBatch(docs["text"])
        seed_starts, seeds = words.phrases(min_match)
        is_hit = bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1 == 1
        positions = np.unique(seed_starts[is_hit, None] + np.arange(min_match))
        columns = {
            "places": positions,
            "words": words.hashes[positions],
            "starts": words.starts[positions],
            "ends": words.ends[positions],
        }
        arrays = {
            name: words.lists(positions, values) for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "key": docs["key"],
                "seeds": words.lists(seed_starts[is_hit], seeds[is_hit]),
                **arrays,
            }
        )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for pairs in batches:
        coverages, spans = [], []
        for pair in zip(
            *(
                pairs[name]
                for name in ("item_words", "places", "words", "starts", "ends")
            ),
            strict=True,
        ):
            item_words, positions, words, starts, ends = (
                scalar.values.to_numpy() for scalar in pair
            )
            # Insert a zero sentinel where words were filtered out so that no tile spans the gap.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            words, starts, ends = np.insert([words, starts, ends], gaps, 0, axis=1)
            tiles = greedy_string_tiling(item_words, words, min_match)
            coverages.append(sum(length for _, _, length in tiles) / len(item_words))
            spans.append(
                sorted(
                    (starts[text_start], ends[text_start + length - 1])
                    for _, text_start, length in tiles
                )
            )
        result = pairs.select(["row", "key", "item_id"]).append_column(
            "coverage", pa.array(coverages, pa.float64())
        )
        yield result.append_column("tiles", pa.array(spans, spans_type))
