"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into words (with A-Z lowercased) followed by one end token. Every n-gram in the training data is
counted, without pruning. The filter stores neither words nor keys, and uses about two bytes per distinct n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.llm.batches import (
    as_bytes,
    map_chunks,
    pieces,
    positions_within_runs,
    mix_hash_bits,
    split_words,
    sum_runs,
)
from tillroll.llm.bloom import (
    PROBES_SCHEMA,
    SHARD_BITS_SCHEMA,
    SHARD_COUNTS_SCHEMA,
    Codebook,
    ShardedFilter,
    build_shard_probes,
    resolve_probe_levels,
    count_keys,
    build_shard,
    merge_counts,
    split_into_shards,
)
from tillroll.llm.documents import deduplicate_documents, document_key, text_or_empty
from tillroll.operators.lookups import join_lookup
from tillroll.sources import tables
from tillroll.sources.scratch import materialize

MAX_BROADCAST_BYTES = 128 * 1024**2
# Additive smoothing constant, added to the count of every token, including unseen ones.
PSEUDO_COUNT = 0.1

# A newline is safe to use as the end token because no word contains one.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b"\n")
# Target shard size, measured as text bytes times n-gram order. Yields up to about two million n-grams per shard.
_TEXT_BYTES_PER_SHARD = 12 * 1024**2
# The same target for a bundle of documents that probe the filter together. Every row, even an empty one, adds overhead.
_TEXT_BYTES_PER_BUNDLE = 12 * 1024**2
_ROW_BYTES = 32


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit token hashes for all texts, and the token count of each text."""
    words = split_words([text.lower() for text in as_bytes(texts)])
    return (
        np.insert(words.hashes(), np.cumsum(words.lengths), _END_TOKEN_HASH),
        words.lengths + 1,
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram keys and the number of rows per text.

    Entry (i, k) is the key of the k + 1 tokens ending at token i. An end token is prepended to each text as the context
    for its first word. Only unigram keys are odd.
    """
    tokens, lengths = tokenize(texts)
    tokens = np.insert(tokens, np.cumsum(lengths) - lengths, _END_TOKEN_HASH)
    columns = [tokens | 1]
    while len(columns) < order:
        columns.append(
            mix_hash_bits(mix_hash_bits(np.roll(columns[-1], 1)) ^ tokens) << 1
        )
    return np.column_stack(columns), lengths + 1


def _valid_ngram_mask(lengths: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the `_ngram_keys` entries that predict a token without crossing a text boundary."""
    return positions_within_runs(lengths)[:, None] >= np.maximum(1, np.arange(order))


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation: a seen context gets `context_weight`, and the next lower order gets the rest."""

    order: int
    context_weight: float
    codebook: Codebook
    train_tokens: int
    vocabulary: int

    def log10_probabilities(
        self, levels: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the log10 probability of each text from the quantized count levels of its `_ngram_keys`."""
        counts = self.codebook.counts(levels)
        valid_mask = _valid_ngram_mask(lengths, self.order)
        ngram_counts = np.minimum(counts[:, 0], self.train_tokens)
        probs = (ngram_counts + PSEUDO_COUNT) / (
            self.train_tokens + PSEUDO_COUNT * (self.vocabulary + 1)
        )
        for context_len in range(1, self.order):
            context_counts = np.roll(ngram_counts, 1) * valid_mask[:, context_len]
            # An n-gram cannot be more frequent than its prefix or suffix, so capping removes many false positives.
            ngram_counts = np.minimum(
                counts[:, context_len], np.minimum(context_counts, ngram_counts)
            )
            weight = self.context_weight * (context_counts > 0)
            probs = (
                weight * ngram_counts / np.maximum(context_counts, 1)
                + (1 - weight) * probs
            )
        return sum_runs(np.log10(probs) * valid_mask[:, 0], lengths)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Its filter is stored in the application's scratch space until the model is saved."""

    counts: ShardedFilter
    smoothing: Smoothing

    def save(self, table: str) -> None:
        tables.publish_version(
            self.counts.table,
            table,
            notes={"shards": self.counts.shards, **asdict(self.smoothing)},
        )

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> "LanguageModel":
        version = tables.latest(spark, table)
        metadata = {**version.notes, "codebook": Codebook(**version.notes["codebook"])}
        return cls(
            ShardedFilter(version.read(), metadata.pop("shards")), Smoothing(**metadata)
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    context_weight: float = 0.5,
    codebook: Codebook = Codebook(),
    bits_per_entry: int = 12,
) -> LanguageModel:
    """Count the n-grams of up to `order` tokens in the `text` column and store the counts in a Bloom filter.

    Counts are pre-aggregated before the shuffle and sharded by hash, so frequent words do not create hot keys. With
    `bits_per_entry=12`, the false positive rate is about 1 in 80. A null text counts as a single end token, and
    duplicate rows are counted each time. A model trained on empty input assigns probability 1 to every text.
    """
    if order < 1 or not 0 <= context_weight < 1:
        raise ValueError(
            "the order must be positive, and the context weight from 0 to below 1"
        )
    texts_df = docs.select("text")
    [[text_bytes]] = texts_df.agg(F.sum(octet_length("text"))).collect()
    n_shards = math.ceil((text_bytes or 1) * order / _TEXT_BYTES_PER_SHARD)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_chunks = (
            _ngram_keys(chunk, order)
            for batch in batches
            for chunk in pieces(batch["text"])
        )
        for distinct_keys, counts in count_keys(
            keys[_valid_ngram_mask(lengths, order)] for keys, lengths in key_chunks
        ):
            yield split_into_shards(distinct_keys, counts, n_shards)

    def build_shard_row(partial_counts: pa.Table) -> pa.Table:
        keys, counts = merge_counts(partial_counts)
        unigrams = counts[keys & 1 == 1]
        stats = {
            "shard": partial_counts["shard"][0].as_py(),
            "tokens": int(unigrams.sum()),
            "vocabulary": len(unigrams),
        }
        return pa.Table.from_pylist(
            [stats | build_shard(keys, codebook.levels(counts), bits_per_entry)]
        )

    counts_by_shard = texts_df.mapInArrow(count_ngrams, SHARD_COUNTS_SCHEMA).groupBy(
        "shard"
    )
    shards_df = counts_by_shard.applyInArrow(
        build_shard_row,
        f"shard long, tokens long, vocabulary long, {SHARD_BITS_SCHEMA}",
    )
    filter_df = materialize(shards_df, "ngram-filter")
    [[n_tokens, vocab_size]] = (
        filter_df.agg(F.sum("tokens"), F.sum("vocabulary")).na.fill(0).collect()
    )
    return LanguageModel(
        ShardedFilter(filter_df, n_shards),
        Smoothing(order, context_weight, codebook, n_tokens, vocab_size),
    )


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_filter = model.counts.broadcast()
    smoothing = model.smoothing

    def score_chunk(texts: pa.Array) -> pa.Array:
        keys, lengths = _ngram_keys(texts, smoothing.order)
        scores = smoothing.log10_probabilities(broadcast_filter.levels(keys), lengths)
        return pa.StructArray.from_arrays([lengths - 1, scores], ["n_tokens", "score"])

    @arrow_udf("n_tokens long, score double")
    def score(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    return docs.select("doc_id", score("text").alias("scored")).select(
        "doc_id", "scored.*"
    )


def _score_by_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents in bundles, shuffling each bundle's distinct keys to the filter shards as batched lookups.

    Documents are assigned to bundles deterministically by id and text, so a retried task probes and reads the same keys.
    """
    smoothing = model.smoothing
    n_shards = model.counts.shards
    docs = docs.select("doc_id", "text")
    sizes_df = materialize(
        docs.select(document_key(), octet_length(text_or_empty()).alias("n_bytes")),
        "text-sizes",
    )
    [[total_bytes]] = sizes_df.agg(F.sum("n_bytes") + count("*") * _ROW_BYTES).collect()
    n_bundles = math.ceil((total_bytes or 1) * smoothing.order / _TEXT_BYTES_PER_BUNDLE)

    def compute_bundle_keys(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        key_chunks = (
            _ngram_keys(chunk, smoothing.order)
            for chunk in pieces(bundle["text"].combine_chunks())
        )
        keys, lengths = zip(*key_chunks)
        return np.concatenate(keys), np.concatenate(lengths)

    def build_probes(bundle: pa.Table) -> pa.Table:
        return build_shard_probes(
            bundle["bundle"][0].as_py(), compute_bundle_keys(bundle)[0], n_shards
        )

    def score_bundle(bundle: pa.Table, probe_results: pa.Table) -> pa.Table:
        keys, lengths = compute_bundle_keys(bundle)
        scores = smoothing.log10_probabilities(
            resolve_probe_levels(keys, probe_results), lengths
        )
        return pa.table(
            {"identity": bundle["identity"], "n_tokens": lengths - 1, "score": scores}
        )

    bundle_id = pmod(xxhash64("identity"), lit(n_bundles)).alias("bundle")
    texts_df = deduplicate_documents(docs, document_key(), sizes_df).select(
        bundle_id, "identity", "document.text"
    )
    probe_results_df = model.counts.answer(
        texts_df.groupBy("bundle").applyInArrow(build_probes, PROBES_SCHEMA), n_bundles
    )
    schema = (
        StructType([texts_df.schema["identity"]])
        .add("n_tokens", "long")
        .add("score", "double")
    )
    scores_df = (
        texts_df.groupBy("bundle")
        .cogroup(probe_results_df.groupBy("bundle"))
        .applyInArrow(score_bundle, schema)
    )
    return join_lookup(sizes_df, materialize(scores_df, "scores"), "identity").select(
        "identity.doc_id", "n_tokens", "score"
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `score` (the log10 probability of the text) for each input row.

    Filters of up to `max_broadcast_bytes` are broadcast to avoid a shuffle. For larger filters, the probes are shuffled
    to the shards, which is slower but gives the same scores. A null or blank text is scored as a single end token.
    Duplicate rows and rows with null ids are preserved, and other columns are ignored.
    """
    can_broadcast = model.counts.n_bytes <= max_broadcast_bytes
    return (
        _score_by_broadcast(docs, model)
        if can_broadcast
        else _score_by_shuffle(docs, model)
    )
