"""A sharded log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that one. A
lookup probes levels 1, 2, ... until the first miss. Levels are never underestimated, and each level of overestimation
requires another false positive. All bits of a key are in one small block of one shard, so shards can be probed
independently.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tillroll.llm.batches import to_list_array, mix_hash_bits

_BLOCK_WORDS = 32
_BLOCK_BYTES = 8 * _BLOCK_WORDS
_SINGLE_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIRS = np.bitwise_or.outer(_SINGLE_BITS, _SINGLE_BITS).ravel()
_LEVEL_STEP = 0x9E3779B97F4A7C15
_FLUSH_THRESHOLD_KEYS = 2_000_000


def count_keys(
    key_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct keys and their partial counts within a task, flushing whenever the buffer is full."""
    buffer = []
    for batch in key_batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _FLUSH_THRESHOLD_KEYS:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


@dataclass(frozen=True)
class Codebook:
    """Quantizes counts to levels. Level 0 means absent; the lower bounds of the others grow by a factor of `base`."""

    base: float = 2.0

    def _floors(self) -> np.ndarray:
        return np.unique(
            np.ceil(float(self.base) ** np.arange(math.log(2**63, self.base) + 2))
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._floors(), counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = self._floors()
        return np.append(0, (lower_bounds[:-1] + lower_bounds[1:] - 1) / 2).take(
            levels, mode="clip"
        )


def _shard_index(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def _local_block_index(keys: np.ndarray, n_blocks: np.ndarray | int) -> np.ndarray:
    return (keys & 0xFFFFFFFF).view(np.int64) * n_blocks >> 32


def _global_block_index(keys: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    shard_ids = _shard_index(keys, len(block_offsets) - 1)
    return block_offsets[shard_ids] + _local_block_index(
        keys, block_offsets[shard_ids + 1] - block_offsets[shard_ids]
    )


def _word_indices_and_masks(
    keys: np.ndarray, block_ids: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the 64-bit word, and the mask of five bits in it, that encode each key at `level`."""
    hashes = mix_hash_bits(keys + np.uint64(level * _LEVEL_STEP % 2**64)).view(np.int64)
    masks = (
        _BIT_PAIRS[hashes & 4095]
        | _BIT_PAIRS[hashes >> 12 & 4095]
        | _SINGLE_BITS[hashes >> 24 & 63]
    )
    return block_ids * _BLOCK_WORDS + (hashes >> 32 & _BLOCK_WORDS - 1), masks


def _insert(
    bitset: np.ndarray, keys: np.ndarray, block_ids: np.ndarray, levels: np.ndarray
) -> None:
    for level in range(1, levels.max(initial=0) + 1):
        keys, block_ids, levels = (
            values[levels >= level] for values in (keys, block_ids, levels)
        )
        np.bitwise_or.at(bitset, *_word_indices_and_masks(keys, block_ids, level))


def _probe(
    bitset: np.ndarray, keys: np.ndarray, block_ids: np.ndarray, top_level: int
) -> np.ndarray:
    levels = np.zeros(len(keys), np.int16)
    active_indices = np.arange(len(keys))
    for level in range(1, top_level + 1):
        word_indices, masks = _word_indices_and_masks(keys, block_ids, level)
        hits = np.flatnonzero(bitset[word_indices] & masks == masks)
        keys = keys[hits]
        block_ids = block_ids[hits]
        active_indices = active_indices[hits]
        levels[active_indices] = level
    return levels


@dataclass(frozen=True)
class BroadcastFilter:
    """A complete filter, broadcast to every worker for in-memory lookups."""

    words: Broadcast
    first_blocks: np.ndarray
    top_level: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return _probe(
            self.words.value,
            unique_keys,
            _global_block_index(unique_keys, self.first_blocks),
            self.top_level,
        )[inverse]


class ShardedFilter:
    """A filter backed by a materialized table with one row per `shard`, holding its `bits` and `top_level`."""

    def __init__(self, table: DataFrame, shards: int):
        self.table, self.shards = table, shards
        metadata = table.select("shard", "n_blocks", "top_level").toArrow()
        block_counts = np.ones(shards, np.int64)
        block_counts[metadata["shard"].to_numpy()] = metadata["n_blocks"].to_numpy()
        self._first_blocks = np.append(0, np.cumsum(block_counts))
        self._top_level = int(metadata["top_level"].to_numpy().max(initial=0))
        self.n_bytes = int(self._first_blocks[-1]) * _BLOCK_BYTES

    def broadcast(self) -> BroadcastFilter:
        """Stream the shards to the driver and broadcast the full filter. Callers must check `n_bytes` first."""
        bitset = np.zeros(self.n_bytes // 8, np.uint64)
        for shard, bits in self.table.select("shard", "bits").toLocalIterator():
            start, stop = self._first_blocks[shard : shard + 2] * _BLOCK_WORDS
            bitset[start:stop] = np.frombuffer(bits, np.uint64)
        bitset_broadcast = self.table.sparkSession.sparkContext.broadcast(bitset)
        return BroadcastFilter(bitset_broadcast, self._first_blocks, self._top_level)

    def answer(self, probes: DataFrame, n_bundles: int) -> DataFrame:
        """Look up `levels` for each `PROBES_SCHEMA` row by shard. Matches the in-memory lookup at any filter size.

        The cogroup key is salted with `lane`, and the filter is replicated per lane. A task therefore holds one shard
        and about one bundle's worth of keys, even when the probing corpus is much larger than the filter.
        """
        n_salts = math.ceil(n_bundles / self.shards)
        top_level = self._top_level

        def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
            bitset = np.frombuffer(
                shard["bits"][0].as_py() if shard.num_rows else bytes(_BLOCK_BYTES),
                np.uint64,
            )
            keys = _flatten(shard_probes["keys"]).view(np.uint64)
            levels = _probe(
                bitset,
                keys,
                _local_block_index(keys, len(bitset) // _BLOCK_WORDS),
                top_level,
            )
            lengths = pc.list_value_length(shard_probes["keys"]).to_numpy()
            return shard_probes.select(["bundle", "shard"]).append_column(
                "levels", to_list_array(levels, lengths)
            )

        salted_probes = probes.withColumn("lane", col("bundle") % n_salts).groupBy(
            "shard", "lane"
        )
        all_salts = explode(sequence(lit(0).cast("long"), lit(n_salts - 1))).alias(
            "lane"
        )
        replicated_shards = self.table.select("shard", "bits", all_salts).groupBy(
            "shard", "lane"
        )
        return salted_probes.cogroup(replicated_shards).applyInArrow(
            probe_shard, "bundle long, shard long, levels array<short>"
        )


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


PROBES_SCHEMA = "bundle long, shard long, keys array<long>"


def build_shard_probes(bundle_id: int, keys: np.ndarray, shards: int) -> pa.Table:
    """Group a bundle's keys by shard into `PROBES_SCHEMA` rows. Keys are deduplicated to avoid skew from hot keys."""
    unique_keys, _ = np.unique(keys, return_counts=True)
    shard_ids, lengths = np.unique(
        _shard_index(unique_keys, shards), return_counts=True
    )
    key_lists = to_list_array(unique_keys.view(np.int64), lengths)
    return pa.table(
        {
            "bundle": np.full(len(shard_ids), bundle_id),
            "shard": shard_ids,
            "keys": key_lists,
        }
    )


def resolve_probe_levels(keys: np.ndarray, probe_results: pa.Table) -> np.ndarray:
    """Map a bundle's probe results back to one level per key. Relies on sorted keys also being in shard order."""
    _, inverse = np.unique(keys, return_inverse=True)
    return _flatten(probe_results.sort_by("shard")["levels"])[inverse]


SHARD_COUNTS_SCHEMA = "shard long, keys array<long>, counts array<long>"


def split_into_shards(
    keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack sorted keys and counts into `SHARD_COUNTS_SCHEMA` rows, which shuffle much faster than one row per key."""
    shard_ids, lengths = np.unique(_shard_index(keys, shards), return_counts=True)
    list_columns = {
        "keys": to_list_array(keys.view(np.int64), lengths),
        "counts": to_list_array(counts, lengths),
    }
    return pa.record_batch({"shard": shard_ids, **list_columns})


def merge_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate `SHARD_COUNTS_SCHEMA` rows into distinct keys and their total counts."""
    unique_keys, inverse = np.unique(
        _flatten(partial_counts["keys"]), return_inverse=True
    )
    return unique_keys.view(np.uint64), np.bincount(
        inverse, _flatten(partial_counts["counts"])
    ).astype(np.int64)


SHARD_BITS_SCHEMA = "bits binary, n_blocks long, top_level long"


def build_shard(keys: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> dict:
    """Build a shard's `SHARD_BITS_SCHEMA` fields. It is sized to its contents, so the error rate is corpus-independent."""
    n_blocks = math.ceil(levels.sum() * bits_per_entry / (8 * _BLOCK_BYTES))
    bitset = np.zeros(n_blocks * _BLOCK_WORDS, np.uint64)
    _insert(bitset, keys, _local_block_index(keys, n_blocks), levels)
    return {
        "bits": bitset.tobytes(),
        "n_blocks": n_blocks,
        "top_level": int(levels.max()),
    }
