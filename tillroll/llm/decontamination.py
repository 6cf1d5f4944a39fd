"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task computes a rolling hash over its documents
and verifies every match against the actual words, so hash collisions cannot cause false positives. The corpus is not
shuffled.

Texts are compared as words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

import math
import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.batches import as_bytes, map_chunks, split_words, window_hashes
from tillroll.llm.broadcasts import broadcast_object
from tillroll.llm.documents import unwrap_documents, text_or_empty
from tillroll.llm.expressions import let, lower_ascii
from tillroll.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 * 1024**2

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Lowercases word bytes and maps all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if re.match(_WORD.encode(), bytes([byte])) else 32
    for byte in bytes(range(256)).lower()
)
# Worker memory overhead per index entry, excluding the window text and item id.
_ENTRY_BYTES = 250

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct pairs of `window` (space-joined words) and `item_id` (cast to string).

    An item shorter than `window_words` yields one window, or none if it has no words. A null id becomes an empty string.
    """

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_words), " ")
        )

    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD), 0)
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    return (
        benchmark.select(explode(let(words, build_windows)).alias("window"), item_id)
        .filter("window != ''")
        .distinct()
    )


class _WindowIndex:
    """An index of benchmark windows, with hashes for fast candidate lookup and text for exact verification."""

    def __init__(self, windows: pa.Table):
        self.items: dict[bytes, list[str]] = {}
        for window, item_id in zip(
            as_bytes(windows["window"]), windows["item_id"].to_pylist()
        ):
            self.items.setdefault(window, []).append(item_id)
        words = split_words(list(self.items))
        offsets = np.cumsum(words.lengths) - words.lengths
        self.sizes = set(words.lengths.tolist())
        hashes_by_size = window_hashes(words.hashes(), self.sizes)
        benchmark_hashes = [
            hashes[offsets[words.lengths == size]] for size, hashes in hashes_by_size
        ]
        self.hashes = np.unique(
            np.concatenate([np.empty(0, np.uint64), *benchmark_hashes])
        )
        # Prefilter: a sparse table of hash prefixes rejects most windows with a single lookup.
        self.shift = 64 - (32 * len(self.hashes) + 1).bit_length()
        self.occupied = np.zeros(2 ** (64 - self.shift), bool)
        self.occupied[self.hashes >> self.shift] = True

    def _matches(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(self.occupied[(hashes >> self.shift).view(np.int64)])
        return starts[
            self.hashes.take(np.searchsorted(self.hashes, hashes[starts]), mode="clip")
            == hashes[starts]
        ]

    def _verify(
        self, words: list[bytes], candidates: list[tuple[int, int]]
    ) -> tuple[list[int], list[str]]:
        is_hit = np.zeros(len(words), bool)
        matched_windows = set()
        for start, stop in candidates:
            if (
                stop <= len(words)
                and (window := b" ".join(words[start:stop])) in self.items
            ):
                is_hit[start:stop] = True
                matched_windows.add(window)
        return np.flatnonzero(is_hit).tolist(), sorted(
            {item_id for window in matched_windows for item_id in self.items[window]}
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        normalized = [text.translate(_NORMALIZATION_TABLE) for text in as_bytes(texts)]
        words = split_words(normalized)
        ends = np.cumsum(words.lengths)
        candidates: dict[int, list[tuple[int, int]]] = {}
        for size, hashes in window_hashes(words.hashes(), self.sizes):
            starts = self._matches(hashes)
            rows = np.searchsorted(ends, starts, "right")
            for row, start in zip(
                rows.tolist(), (starts - (ends - words.lengths)[rows]).tolist()
            ):
                candidates.setdefault(row, []).append((start, start + size))
        hits = {
            row: self._verify(normalized[row].split(), spans)
            for row, spans in candidates.items()
        }
        return pa.array(
            [
                (n, *hits.get(row, ([], [])))
                for row, n in enumerate(words.lengths.tolist())
            ],
            _HITS_ARROW_TYPE,
        )


def _find_hits(text: Column, index_broadcast: Broadcast) -> Column:
    @arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, index_broadcast.value.scan)

    return scan(text)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return each `document` with its `hits`, using multiple passes if the benchmark exceeds the broadcast limit."""
    windows = materialize(
        benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    [[index_bytes]] = windows.agg(
        F.sum(octet_length("window") + octet_length("item_id") + _ENTRY_BYTES)
    ).collect()
    n_passes = math.ceil((index_bytes or 1) / max_broadcast_bytes)

    hits_df = docs.select(struct("*").alias("document"))
    for pass_index in range(n_passes):
        partition = windows.filter(
            pmod(xxhash64("window", "item_id"), lit(n_passes)) == pass_index
        )
        hits = _find_hits(
            col("document.text"),
            broadcast_object(docs.sparkSession, _WindowIndex(partition.toArrow())),
        )
        if pass_index == 0:
            hits_df = hits_df.withColumn("hits", hits)
        else:
            merged_cols = [
                array_union(f"hits.{name}", hits[name]).alias(name)
                for name in ("hit_words", "item_ids")
            ]
            hits_df = materialize(hits_df, "benchmark-hits").withColumn(
                "hits", struct("hits.n_words", *merged_cols)
            )
    return hits_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` and `item_ids` per row, given a `benchmark` of `item_id` and `text`.

    `hit_words` holds the zero-based positions of words in any matching window. `item_ids` holds the distinct ids of the
    matched items, sorted as strings. Null and empty texts have no words and no hits. Duplicate rows get the same
    result, and other columns are ignored. `max_broadcast_bytes` does not affect the result.
    """
    hits_df = _with_hits(
        docs.select("doc_id", "text"), benchmark, window_words, max_broadcast_bytes
    )
    sorted_cols = [
        sort_array(f"hits.{name}").alias(name) for name in ("hit_words", "item_ids")
    ]
    return hits_df.select("document.doc_id", "hits.n_words", *sorted_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows with a benchmark hit. Other rows are unchanged, including duplicates and null or empty texts."""
    return unwrap_documents(
        _with_hits(docs, benchmark, window_words, max_broadcast_bytes).filter(
            F.size("hits.hit_words") == 0
        )
    )


def _remove_words(text: bytes, positions: list[int]) -> str:
    spans = [word.span() for word in re.finditer(_WORD.encode(), text.lower())]
    to_remove = set(positions)
    starts = [
        spans[position][0]
        for position in sorted(to_remove)
        if position - 1 not in to_remove
    ]
    ends = [
        spans[position][1]
        for position in sorted(to_remove)
        if position + 1 not in to_remove
    ]
    return b"\n".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, None])
    ).decode(errors="replace")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace each contaminated span with a newline, keeping all rows. Null texts and texts without hits are unchanged.

    The words around a removed span can form a new matching window; run `drop_contaminated` afterwards to rule that out.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, positions: pa.Array) -> pa.Array:
        pairs = zip(as_bytes(texts), positions.to_pylist())
        return pa.array(
            [_remove_words(text, hits) if hits else None for text, hits in pairs],
            pa.string(),
        )

    hits_df = _with_hits(docs, benchmark, window_words, max_broadcast_bytes)
    text = col("document.text")
    positions = col("hits.hit_words")
    hits_df = hits_df.withColumn(
        "rest", remove_spans(when(F.size(positions) > 0, text), positions)
    )
    return unwrap_documents(hits_df, coalesce("rest", text))
