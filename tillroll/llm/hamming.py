"""Link near-duplicate 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each fingerprint is split into segments, and each segment keys a hash table. Two fingerprints within the distance
threshold must be within a smaller radius in at least one segment. It is therefore enough to probe the small Hamming
ball around each key and verify the full distance of the candidates. There are no false negatives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillroll.llm.batches import positions_within_runs, chunk_slices
from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

FINGERPRINT_BITS = 64
# Oversized buckets are split into blocks of about this many fingerprints.
BLOCK_SIZE = 256

_COMPARISON_BATCH_SIZE = 1_000_000
# Shuffling one probe costs about as much as this many comparisons.
_PROBE_COST = 5


@dataclass(frozen=True)
class Segment:
    """A range of `width` bits starting at bit `shift`, searched within Hamming distance `radius`."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return all masks with at most `radius` bits set."""
        bit_combinations = (
            bits
            for flips in range(self.radius + 1)
            for bits in combinations(range(self.width), flips)
        )
        return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def split_into_segments(count: int, max_distance: int) -> list[Segment]:
    """Return `count` segments, omitting unneeded ones. Exceeding every radius takes `max_distance` + 1 bit flips."""
    widths = [(FINGERPRINT_BITS + i) // count for i in reversed(range(count))]
    radii = [(max_distance + 1 + i) // count - 1 for i in reversed(range(count))]
    return [
        Segment(sum(widths[:n]), widths[n], radius)
        for n, radius in enumerate(radii)
        if radius >= 0
    ]


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest segmentation. Wider segments need more probes but yield fewer false candidates at scale.

    The segment count is capped at what a radius of 1 requires. Narrower segments would put whole clusters of
    near-duplicates in one bucket.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            segment.ball_size() * (_PROBE_COST + n_fingerprints / 2**segment.width)
            for segment in segments
        )

    return min(
        (
            split_into_segments(count, max_distance)
            for count in range(2, max(3, max_distance // 2 + 2))
        ),
        key=estimate_cost,
    )


def _build_hash_tables(
    fingerprints: DataFrame, segments: Sequence[Segment]
) -> DataFrame:
    """Return rows of `bucket`, `block` and `members`. A bucket id is the segment index followed by a 32-bit key."""
    buckets = [
        shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
            2**segment.width - 1
        )
        + (segment_index << 32)
        for segment_index, segment in enumerate(segments)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > BLOCK_SIZE)
    )
    oversized_buckets = materialize(
        sizes.withColumn("blocks", ceil(col("size") / BLOCK_SIZE)), "crowded-buckets"
    )
    block = pmod(xxhash64("fingerprint"), coalesce("blocks", lit(1))).alias("block")
    entries = join_lookup(entries, oversized_buckets, "bucket", rows_per_key="size")
    return entries.groupBy("bucket", block).agg(
        collect_list("fingerprint").alias("members")
    )


def _find_matching_blocks(
    hash_tables: DataFrame, segments: Sequence[Segment], max_distance: int
) -> DataFrame:
    """Return each block pair (`seekers`, `members`) containing a match within `max_distance`, exactly once."""
    ball_masks = array(
        *(lit(np.array(segment.ball(), np.int64)) for segment in segments)
    )
    probes = hash_tables.select(
        struct("bucket", "block").alias("origin"),
        col("members").alias("seekers"),
        explode(ball_masks[shiftright("bucket", 32).cast("int")]).alias("mask"),
    )
    probes = probes.withColumn(
        "bucket", col("origin.bucket").bitwiseXOR(col("mask"))
    ).drop("mask")
    probes = probes.filter(col("bucket") >= col("origin.bucket"))

    # The block is part of the join key, so comparisons within an oversized bucket are spread across tasks.
    last_blocks = (
        hash_tables.filter("block > 0")
        .groupBy("bucket")
        .agg(F.max("block").alias("last_block"))
    )
    probes = join_lookup(
        probes, materialize(last_blocks, "last-blocks"), "bucket", keys_from=hash_tables
    )
    probes = probes.withColumn(
        "block", explode(sequence(lit(0), coalesce("last_block", lit(0))))
    )
    probes = probes.filter(struct("bucket", "block") >= col("origin")).select(
        "bucket", "block", "seekers"
    )

    def has_match(query):
        return exists(
            "members",
            lambda member: bit_count(query.bitwiseXOR(member)).between(1, max_distance),
        )

    return (
        probes.join(hash_tables, ["bucket", "block"])
        .filter(exists("seekers", has_match))
        .select("seekers", "members")
    )


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the given edges to a spanning forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node_a": nodes[roots[has_parent]], "node_b": nodes[has_parent]}
    )


def _verify(matches: pa.RecordBatch, max_distance: int) -> Iterator[pa.RecordBatch]:
    queries, members = (
        matches[name].flatten().to_numpy() for name in ("seekers", "members")
    )
    n_queries, n_members = (
        matches[name].value_lengths().to_numpy() for name in ("seekers", "members")
    )
    offsets = np.repeat(np.cumsum(n_members) - n_members, n_queries)
    counts = np.repeat(n_members, n_queries)
    for chunk in chunk_slices(counts, _COMPARISON_BATCH_SIZE):
        src = np.repeat(queries[chunk], counts[chunk])
        dst = members[
            np.repeat(offsets[chunk], counts[chunk])
            + positions_within_runs(counts[chunk])
        ]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield _spanning_edges(src[is_match], dst[is_match])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, n_segments: int | None = None
) -> DataFrame:
    """Return edges (`node_a`, `node_b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` is a materialized table of distinct `fingerprint` values. Tasks reduce their verified pairs to a
    spanning forest, so a dense cluster of near-duplicates is never written out pairwise. `n_segments` must be at least
    two and is chosen from the table size by default; it affects the cost but not the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or (
        n_segments is not None and not 2 <= n_segments <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"cannot search {FINGERPRINT_BITS} bits within a distance of {max_distance} in {n_segments} segments"
        )
    segments = (
        split_into_segments(n_segments, max_distance)
        if n_segments
        else plan_segments(fingerprints.count(), max_distance)
    )
    hash_tables = materialize(
        _build_hash_tables(fingerprints, segments), "segment-tables"
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify(batch, max_distance)

    return _find_matching_blocks(hash_tables, segments, max_distance).mapInArrow(
        verify, "node_a long, node_b long"
    )
