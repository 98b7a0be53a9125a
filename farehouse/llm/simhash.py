"""Near-duplicate detection with SimHash (Charikar, 2002) and exact pigeonring search (Qin and Xiao, 2018).

Split 64 bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments has at most l * d / m differing bits. The chain's prefix can differ
in only a few ways, so it serves as a join key. The rest of the chain prunes candidates before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from farehouse.llm.batches import map_texts, slice_by_size
from farehouse.llm.linking import (
    UnionFind,
    assign_tiles,
    with_component_representatives,
)
from farehouse.llm.rows import (
    document_key,
    pack_documents,
    unpack_documents,
    exclude_documents,
)
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint, materialized

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Join keys are lengthened until a fingerprint collides with about this many unrelated ones. Does not affect results.
RANDOM_COLLISION_BUDGET = 256
BLOCK_SIZE = 2048
NODES_PER_SLICE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[int]:
        return [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(fingerprint_batch, text, "long")


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. Null and blank texts have fingerprint 0 and
    are linked like any other. Duplicate rows are preserved. `component_id` is null only if every id in the component
    is null. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, block_size)
    return grouped.selectExpr(
        "key.id AS doc_id", "node AS fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_by_simhash` group, with all columns: the one with the lowest id, nulls last.

    Ties on id are broken by row content, so results are deterministic. Only tied rows are sorted.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, BLOCK_SIZE).filter(
        "copies IS NOT NULL"
    )
    candidates = materialized(grouped.selectExpr("key", "key = leader AS leads"))
    duplicate_keys = candidates.filter("NOT leads").select("key")
    tied_keys = eager_checkpoint(
        candidates.filter("leads").groupBy("key").count().filter("count > 1")
    )
    if tied_keys.isEmpty():
        return exclude_documents(docs, duplicate_keys)
    tied_rows = materialized(
        join_summary(
            pack_documents(docs, key=document_key(docs)), tied_keys, ["key"], "count"
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = unpack_documents(
        tied_rows.withColumn("place", row_number).filter("place = 1")
    )
    return exclude_documents(docs, duplicate_keys.union(tied_rows.select("key"))).union(
        deduplicated
    )


class SegmentRing:
    """Segment and chain bitmasks for pigeonring search at a given maximum Hamming distance."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < BITS // 2:
            raise ValueError(f"The distance must be from 0 to {BITS // 2 - 1} bits.")
        self.max_distance = max_distance
        self.size = 2 * max_distance + 1
        boundaries = [BITS * segment // self.size for segment in range(self.size + 1)]
        segments = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        self._turns = [
            segments[start:] + segments[:start] for start in range(self.size)
        ]
        self._chains = np.array(
            [list(accumulate(rotation, initial=0)) for rotation in self._turns],
            np.uint64,
        ).T.copy()
        # The budget increases at every odd length, so only even-length chains can be the first to exceed it.
        self._lengths = range(2, self.size, 2)

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.size

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length that meets `RANDOM_COLLISION_BUDGET`, or the longest if none does."""
        for length in self._lengths:
            if (
                num_fingerprints
                <= RANDOM_COLLISION_BUDGET
                << (length - self.budget(length)) * BITS // self.size
            ):
                return length
        return max(self._lengths, default=1)

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return (start segment, mask of bits that must match) for each way a chain can stay within its budgets."""
        return [
            (start, sum(rotation[pos] for pos in range(length) if pos not in differing))
            for differing in combinations(range(length), self.budget(length))
            if all(
                distance <= self.budget(pos + 1)
                for distance, pos in enumerate(differing, 1)
            )
            for start, rotation in enumerate(self._turns)
        ]

    def close(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that are within every chain budget from their start and within `max_distance`."""
        candidates = np.arange(len(differences))
        for length in self._lengths[1:]:
            distances = np.bitwise_count(
                differences[candidates] & self._chains[length][starts[candidates]]
            )
            candidates = candidates[distances <= self.budget(length)]
        return candidates[
            np.bitwise_count(differences[candidates]) <= self.max_distance
        ]


def find_fingerprint_links(
    nodes: DataFrame, ring: SegmentRing, key_length: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all near duplicates among the distinct fingerprints in `node`."""
    probes = [
        struct(
            lit(probe_id).alias("probe"),
            lit(start).alias("start"),
            col("node").bitwiseAND(int(np.uint64(mask).view(np.int64))).alias("bits"),
        )
        for probe_id, (start, mask) in enumerate(ring.probes(key_length))
    ]
    members = nodes.select("node", inline(array(*probes)))
    tiles = (
        assign_tiles(members, ["probe", "bits"], block_size)
        .groupBy("probe", "start", "bits", "tile")
        .agg(
            collect_list(when(col("side") < 0, col("node"))).alias("facing"),
            collect_list(when(col("side") >= 0, col("node"))).alias("others"),
        )
        .selectExpr(
            "start", "size(facing) AS facing", "concat(facing, others) AS nodes"
        )
        .filter("size(nodes) > 1")
    )
    return tiles.mapInArrow(partial(_link_tiles, ring=ring), "a long, b long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's `key`, fingerprint (`node`) and representative (`leader`). `copies` is null for singletons."""
    ring = SegmentRing(max_distance)
    rows = materialized(
        docs.select(
            document_key(docs).alias("key"),
            fingerprint(docs["text"], shingle_words).alias("node"),
        )
    )
    nodes = materialized(
        rows.groupBy("node").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    links = eager_checkpoint(
        find_fingerprint_links(nodes, ring, ring.key_length(nodes.count()), block_size)
    )
    joined = join_summary(
        rows,
        eager_checkpoint(with_component_representatives(nodes, links)),
        ["node"],
        "copies",
        "left",
    )
    return joined.withColumn("leader", coalesce("leader", "key"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), NODES_PER_SLICE):
        bit_counts += (
            np.unpackbits(hashes[start : start + NODES_PER_SLICE].view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["nodes"].value_lengths().to_numpy(), NODES_PER_SLICE
        ):
            yield _find_spanning_links(batch[row_slice], ring)


def _find_spanning_links(tiles: pa.RecordBatch, ring: SegmentRing) -> pa.RecordBatch:
    """Compare each tile's candidate pairs in vectorized steps and return at most one edge per tile member."""
    nodes = tiles["nodes"].flatten().to_numpy()
    sizes = tiles["nodes"].value_lengths().to_numpy()
    start_segments, left_sizes = (
        np.repeat(tiles[name].to_numpy(), sizes) for name in ("start", "facing")
    )
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    right_starts = tile_ends - np.repeat(sizes, sizes) + left_sizes

    left_idx = np.arange(len(nodes))
    right_idx = np.select(
        [left_sizes == 0, left_idx < right_starts],
        [left_idx + 1, right_starts],
        tile_ends,
    )
    forest = UnionFind(len(nodes))
    while (active := right_idx < tile_ends[left_idx]).any():
        left_idx = left_idx[active]
        right_idx = right_idx[active]
        matches = ring.close(
            (nodes[left_idx] ^ nodes[right_idx]).view(np.uint64),
            start_segments[left_idx],
        )
        forest.link(left_idx[matches], right_idx[matches])
        right_idx += 1
    linked = np.flatnonzero(nodes != nodes[forest.roots])
    return pa.record_batch({"a": nodes[linked], "b": nodes[forest.roots[linked]]})
