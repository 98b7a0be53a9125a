"""Mix sources to target weights by sampling whole documents to match each source's token budget as closely as possible.

Each source is repeated in full as many times as its budget allows. Filling the remainder is a subset-sum problem over
document counts per exact length, solved as a bounded knapsack. A seeded hash selects the documents of each length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from farehouse.llm.batches import map_texts
from farehouse.llm.rows import pack_documents, with_group_row_number, unpack_documents
from farehouse.llm.words import count_words
from farehouse.operators.sizing import broadcast_if_small, join_summary
from farehouse.scratch import eager_checkpoint, materialized

MAX_REPEATS = 3

# Approximate number of tokens per budget left to the knapsack. The rest are sampled proportionally across lengths.
KNAPSACK_TOKENS = 1 << 15

# Number of hash buckets (the `lane` column) per source and length. At most one of them needs sorting.
NUM_HASH_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(count_words, text, "long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights` in source name order, nulls last."""
    sources = with_group_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    budget: float | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each document as a `row` struct with its `size`, `source_size`, `target` and number of `copies`.

    `weights` maps each `source` to a `weight`. Null is a valid source, and sources without a positive weight get no
    tokens. Sources share `budget` tokens, which defaults to the corpus size. Each target is capped at `max_repeats`
    times the source size, and the excess is redistributed to the other sources by weight.

    A null size is treated as 0, and such documents get one copy per full pass over their source. Duplicate rows count
    separately, and ties between equal or null IDs are broken by row content. Documents are never truncated. Input
    columns may have any names, and empty input returns no rows.
    """
    sample_hash = xxhash64(lit(seed), docs["doc_id"])
    packed_docs = pack_documents(
        docs,
        source=struct(docs["source"].alias("name")),
        size=coalesce(size.cast("long"), lit(0)),
        draw=sample_hash,
        lane=pmod(sample_hash, lit(NUM_HASH_BUCKETS)),
    )
    bucket_counts = materialized(
        packed_docs.groupBy("source", "size", "lane").agg(count("*").alias("in_lane"))
    )
    size_counts = bucket_counts.groupBy("source", "size").agg(
        F.sum("in_lane").alias("documents")
    )
    quotas = _compute_quotas(
        size_counts.join(
            broadcast_if_small(
                _compute_source_targets(bucket_counts, weights, budget, max_repeats)
            ),
            "source",
        ),
        seed,
    )
    with_cutoffs = join_summary(
        packed_docs,
        eager_checkpoint(_compute_bucket_cutoffs(bucket_counts, quotas)),
        ["source", "size"],
        "documents",
    )

    in_boundary_bucket = (col("lane") == col("last_lane")) & (col("from_last_lane") > 0)
    # Rows with a duplicate or null ID hash to the same bucket, so even one bucket may be too large for a single task.
    boundary_rows = with_group_row_number(
        with_cutoffs.filter(in_boundary_bucket),
        ["source", "size"],
        [col("draw"), xxhash64(to_json("row"))],
    )
    boundary_rows = boundary_rows.withColumn(
        "drawn", col("place") <= col("from_last_lane")
    ).drop("place")
    other_rows = with_cutoffs.filter(~in_boundary_bucket).withColumn(
        "drawn", col("lane") < col("last_lane")
    )
    return other_rows.unionByName(boundary_rows).selectExpr(
        "row", "size", "source_size", "target", "passes + CAST(drawn AS int) AS copies"
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each document in a `plan_mix` result `copies` times and restore its original columns."""
    return unpack_documents(
        plan.select(explode(array_repeat("row", col("copies"))).alias("row"))
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each distinct size to select to best match a budget below their total size.

    Budgets up to `KNAPSACK_TOKENS` are solved optimally. Larger ones are first reduced to about that by sampling the
    same fraction of every size, which preserves the source's length distribution and keeps the knapsack table small.
    """
    selected = np.zeros_like(counts)
    if budget > KNAPSACK_TOKENS:
        fraction = (budget - KNAPSACK_TOKENS) / int(sizes @ counts)
        token_deficit = 0.0
        for size_index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
            token_deficit += fraction * sizes[size_index] * counts[size_index]
            selected[size_index] = min(
                counts[size_index], token_deficit // sizes[size_index]
            )
            token_deficit -= selected[size_index] * sizes[size_index]
    return selected + _solve_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum. Sums above twice the budget are pruned because selecting nothing is closer."""
    bundles = list(_split_into_binary_bundles(sizes, counts, 2 * budget, seed))
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_index, (size_index, n_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        n_tokens = n_docs * sizes[size_index]
        new_sums = n_tokens + np.flatnonzero(
            reachable[:-n_tokens] & ~reachable[n_tokens:]
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while remaining:
        size_index, n_docs = bundles[last_bundle[remaining]]
        selected[size_index] += n_docs
        remaining -= n_docs * sizes[size_index]
    return selected


def _split_into_binary_bundles(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Yield bundles of 1, 2, 4, ... documents per size, which can sum to any count. Sizes are shuffled by `seed`."""
    for size_index in np.random.default_rng(seed).permutation(np.flatnonzero(sizes)):
        remaining = min(counts[size_index], capacity // sizes[size_index])
        n_docs = 1
        while remaining > 0:
            yield size_index, min(n_docs, remaining)
            remaining, n_docs = remaining - n_docs, 2 * n_docs


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, budget: float | None, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target, raising the tokens per unit weight until no more sources hit their cap."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        struct(col("source").alias("name")).alias("source")
    )
    sources = materialized(
        bucket_counts.groupBy("source")
        .agg(expr("sum(size * in_lane) AS source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    cap = col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = cap < col("weight") * scale
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            ((total_tokens if budget is None else budget) - capped_tokens)
            / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                least(cap, col("weight") * scale).alias("target"),
            )
        scale = next_scale


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Add the number of full `passes` per source and the `quota` of documents per length that get one extra copy.

    Each task receives one row per distinct length in a source, which is at most about √(2t) rows for t tokens.
    """

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source_size = table["source_size"][0].as_py()
        budget = math.floor(table["target"][0].as_py() + 0.5)
        passes, remainder = divmod(budget, max(source_size, 1))
        quota = fit_budget(
            table["size"].to_numpy(), table["documents"].to_numpy(), remainder, seed
        )
        table = table.append_column(
            "passes", pa.array([passes] * len(table), pa.int32())
        )
        return table.append_column("quota", pa.array(quota))

    output_template = size_counts.selectExpr(
        "*", "CAST(NULL AS int) AS passes", "CAST(NULL AS long) AS quota"
    )
    return size_counts.groupBy(col("source.name").alias("name")).applyInArrow(
        compute_source_quotas, output_template.schema
    )


def _compute_bucket_cutoffs(bucket_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Convert each quota to a cutoff: all buckets below `last_lane`, plus that bucket's first `from_last_lane` rows."""
    cumulative_count = F.sum("in_lane").over(
        Window.partitionBy("source", "size").orderBy("lane")
    )
    return (
        bucket_counts.withColumn("through", cumulative_count)
        .join(quotas, ["source", "size"])
        .groupBy(*quotas.columns)
        .agg(
            expr(f"min(if(through > quota, lane, {NUM_HASH_BUCKETS})) AS last_lane"),
            expr("quota - max(if(through <= quota, through, 0)) AS from_last_lane"),
        )
    )
