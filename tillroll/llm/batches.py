"""Task-local text utilities: size-bounded chunking, vectorized tokenization and a fixed-size word cache."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A chunk's intermediate arrays take about 20x its size and should fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

_MEMO_BYTES = 64 * 1024**2
_SHORT_WORD_BYTES = 24
_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_ROLL = np.uint64(0x9E3779B97F4A7C15)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def pieces(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield `texts` in order, in chunks that never split a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for chunk_slice in chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[chunk_slice]


def map_chunks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply `func` chunk by chunk and return one result per text."""
    return pa.concat_arrays([func(chunk) for chunk in pieces(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def mix_hash_bits(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit keys with the SplitMix64 finalizer, which is bijective."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of `values` with the given lengths. An empty run sums to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the length of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


@dataclass(frozen=True)
class WordBatch:
    """Tokenized texts: `starts` and `ends` are word offsets into `data`, and `lengths` is the word count per text.

    `data` has at least eight bytes of padding after the last word.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    def spell(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the words at `indices` as bytes."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Vectorized in eight-byte steps; only long words are hashed individually."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = sizes.view(np.uint64) * _ROLL
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = uint64_view[self.starts[pending] + offset] & _PREFIX_MASKS.take(
                sizes[pending] - offset, mode="clip"
            )
            hashes[pending] = mix_hash_bits(hashes[pending] ^ block)
            pending = np.flatnonzero(sizes > offset + 8)
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(pending)), np.uint64
        )
        return hashes


def split_words(texts: Sequence[bytes]) -> WordBatch:
    """Split texts on ASCII whitespace."""
    data = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(data, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return WordBatch(
        data, starts, ends, np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )


def window_hashes(
    hashes: np.ndarray, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the rolling hash starting at every word. Windows can cross text boundaries."""
    rolling_hashes = hashes
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * _ROLL + hashes[size:]


class WordCache:
    """A fixed-size, direct-mapped cache of results keyed by word hash. A slot collision evicts the older entry."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray]):
        self._compute, empty_result = compute, compute([])
        n_slots = _MEMO_BYTES // (
            8 + empty_result.itemsize * math.prod(empty_result.shape[1:])
        )
        self._hashes = np.zeros(n_slots, np.uint64)
        self._results = np.zeros((n_slots, *empty_result.shape[1:]), empty_result.dtype)

    def __call__(self, words: WordBatch) -> np.ndarray:
        """Return the result for each word. Cache misses are deduplicated and computed in a single call."""
        hashes = words.hashes() | 1
        slots = (hashes >> 32).view(np.int64) * len(self._hashes) >> 32
        results = self._results.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        results[misses] = self._compute(words.spell(unique_misses))[inverse]
        self._hashes[slots[unique_misses]], self._results[slots[unique_misses]] = (
            hashes[unique_misses],
            results[unique_misses],
        )
        return results
