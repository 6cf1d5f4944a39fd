"""Token counting with a cache keyed by content digest, so the same tokenizer never re-encodes a text.

The cache is a Parquet dataset of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest`. It is append-only
and each row is independently valid, so an interrupted run only costs recomputation and duplicate rows are harmless.
"""

import hashlib
import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.llm.batches import (
    WordCache,
    WordBatch,
    as_bytes,
    map_chunks,
    chunk_slices,
    sum_runs,
)
from tillroll.llm.broadcasts import broadcast_object
from tillroll.llm.documents import text_or_empty
from tillroll.operators.lookups import join_lookup
from tillroll.sources.files import Location
from tillroll.sources.schemas import create_empty_df
from tillroll.sources.scratch import materialize

_LIBRARIES_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = StructType().add("content_digest", "binary").add("n_tokens", "long")
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_BYTES_PER_CALL = 10_000


def _decode(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check whether a `tokenizers` definition is plain byte-level BPE, whose token counts can be summed per word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


class TokenCounter:
    """Counts tokens using a `.json` (tokenizers) or `.model` (sentencepiece) file, loaded lazily on each worker.

    No special tokens, truncation or padding are applied. Special token strings in a text follow the library's defaults.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in _LIBRARIES_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self._library = _LIBRARIES_BY_EXTENSION[Path(path).suffix]
        self._definition = Path(path).read_bytes()
        library_version = f"{self._library} {version(self._library)}\n"
        self.digest = hashlib.sha256(
            library_version.encode() + self._definition
        ).hexdigest()

    @cached_property
    def count(self) -> Callable[[list[bytes]], Sequence[int]]:
        """A function that maps UTF-8 texts to their token counts."""
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._definition
            )
            return lambda texts: [
                len(processor.encode(text)) for text in _decode(texts)
            ]

        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _is_plain_byte_level_bpe(json.loads(self._definition)):
            return _make_cached_word_counter(tokenizer)
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in _decode(texts)
        ]


def _pretokenize(texts: list[bytes]) -> WordBatch:
    """Split texts where a space or newline follows a visible character. No byte-level token spans such a boundary."""
    data = b"".join([b"  ", *texts, bytes(8)])
    codes = np.frombuffer(data, np.uint8)
    boundaries = (
        np.flatnonzero(((codes[1:] == 32) | (codes[1:] == 10)) & (codes[:-1] > 32)) + 1
    )
    boundaries = boundaries[
        (codes[boundaries - 1] < 128)
        | ~np.isin(codes[boundaries - 2], _UNICODE_SPACE_BYTES)
    ]
    text_starts = np.cumsum([2, *map(len, texts)])
    is_boundary = np.zeros(len(codes), bool)
    is_boundary[boundaries] = is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordBatch(
        data,
        boundaries[:-1],
        boundaries[1:],
        np.diff(np.searchsorted(boundaries, text_starts)),
    )


def _make_cached_word_counter(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[list[bytes]], np.ndarray]:
    """Build a token counter that encodes each distinct word only once, which is several times faster."""

    def count_word_tokens(words: list[bytes]) -> np.ndarray:
        counts = np.zeros(len(words), np.int32)
        for chunk in chunk_slices(
            np.fromiter(map(len, words), np.int64), _BYTES_PER_CALL
        ):
            word_ids = tokenizer.encode(
                _decode(words[chunk]), is_pretokenized=True, add_special_tokens=False
            ).word_ids
            counts[chunk] = np.bincount(
                np.array(word_ids, np.int64), minlength=chunk.stop - chunk.start
            )
        return counts

    word_cache = WordCache(count_word_tokens)

    def count_text_tokens(texts: list[bytes]) -> np.ndarray:
        words = _pretokenize(texts)
        return sum_runs(word_cache(words), words.lengths)

    return count_text_tokens


def read_cache(spark: SparkSession, cache: str, counter: TokenCounter) -> DataFrame:
    """Read a tokenizer's cached `content_digest` and `n_tokens`, or return an empty DataFrame if nothing is cached."""
    partition = _cache_partition_path(spark, cache, counter)
    return (
        spark.read.schema(_CACHE_SCHEMA).parquet(partition.path)
        if partition.exists()
        else create_empty_df(spark, _CACHE_SCHEMA)
    )


def _cache_partition_path(
    spark: SparkSession, cache: str, counter: TokenCounter
) -> Location:
    return Location(spark, cache) / f"tokenizer_digest={counter.digest}"


def _encode(contents: DataFrame, counter: TokenCounter) -> DataFrame:
    broadcast_counter = broadcast_object(contents.sparkSession, counter)

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts,
            lambda chunk: pa.array(
                broadcast_counter.value.count(as_bytes(chunk)), pa.int64()
            ),
        )

    return contents.select(
        "content_digest", "copies", token_count_udf("content").alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cache_hit` (whether it was cached before this call) for each row.

    Text is normalized before hashing and counting: null becomes an empty string, which has no tokens, and then
    `normalize` is applied. It defaults to a no-op, since any other change could alter the count. Distinct texts missing
    from the `cache` directory are encoded and their counts appended to it. The cache join uses only digests; texts are
    re-read only if there are cache misses, and shuffled only if the list of misses is too large to broadcast.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    spark = docs.sparkSession
    contents = docs.select("doc_id", normalize(text_or_empty()).alias("content"))
    contents = contents.withColumn("content_digest", unhex(sha2("content", 256)))
    # Among documents with identical content, encode the one with the lowest row hash.
    row_hash = xxhash64("doc_id", "content_digest")
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    doc_digests = materialize(
        contents.select("doc_id", "content_digest", n_bytes), "content-digests"
    )

    lookups = doc_digests.groupBy("content_digest").agg(
        F.min(row_hash).alias("ticket"), F.count("*").alias("copies")
    )
    cached_counts = (
        read_cache(spark, cache, counter)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    lookups = materialize(
        lookups.join(cached_counts, "content_digest", "left"), "cache-lookups"
    )
    counts = (
        lookups.filter("n_tokens IS NOT NULL")
        .drop("ticket")
        .withColumn("cache_hit", lit(True))
    )

    misses = lookups.filter("n_tokens IS NULL")
    if not misses.isEmpty():
        keyed_contents = contents.withColumn("ticket", row_hash)
        miss_keys = misses.select("ticket", "copies", col("copies").alias("most_rows"))
        uncached_contents = join_lookup(
            keyed_contents, miss_keys, "ticket", "inner", rows_per_key="most_rows"
        )
        new_counts = materialize(
            _encode(uncached_contents, counter).distinct(), "new-token-counts"
        )
        new_counts.drop("copies").write.mode("append").parquet(
            _cache_partition_path(spark, cache, counter).path
        )
        counts = counts.unionByName(new_counts.withColumn("cache_hit", lit(False)))
    return join_lookup(
        doc_digests, counts, "content_digest", rows_per_key="copies"
    ).drop("content_digest")
