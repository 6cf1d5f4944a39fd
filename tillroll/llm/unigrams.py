"""Unigram scoring with unquantized counts: a baseline for the Bloom filter model that also counts unknown tokens.

Tokens come from `language_model.tokenize` and are identified by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
)

from tillroll.llm.batches import to_list_array, map_chunks, pieces, sum_runs
from tillroll.llm.bloom import count_keys
from tillroll.llm.language_model import PSEUDO_COUNT, tokenize
from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

MAX_FREQUENT_TOKENS = 4_000_000


def count_unigrams(docs: DataFrame) -> DataFrame:
    """Return the total `count` of each `token` across the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, counts in count_keys(
            tokenize(chunk)[0] for batch in batches for chunk in pieces(batch["text"])
        ):
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _score_frequent_tokens(docs: DataFrame, frequent_counts: pa.Table) -> DataFrame:
    """Sum the log counts of each row's frequent tokens and collect its remaining tokens in an array."""
    frequent_counts = frequent_counts.sort_by("token")
    log_counts = np.log10(frequent_counts["count"].to_numpy() + PSEUDO_COUNT)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (frequent_counts["token"].to_numpy(), np.append(log_counts, 0))
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        (vocab, vocab_log_counts), (tokens, lengths) = broadcast_counts.value, tokenize(
            texts
        )
        encoded = pc.dictionary_encode(tokens.view(np.int64))
        start, stop = (
            np.searchsorted(vocab, encoded.dictionary.to_numpy(), side)
            for side in ("left", "right")
        )
        indices = np.where(start < stop, start, len(vocab))[encoded.indices.to_numpy()]
        is_rare = indices == len(vocab)
        rare_tokens = to_list_array(
            tokens[is_rare].view(np.int64), sum_runs(is_rare, lengths)
        )
        log_sums = sum_runs(vocab_log_counts[indices], lengths)
        return pa.StructArray.from_arrays(
            [lengths, log_sums, rare_tokens], ["n_tokens", "logs", "rare"]
        )

    @arrow_udf("n_tokens long, logs double, rare array<long>")
    def score_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, score_chunk)

    return docs.select("doc_id", score_udf("text").alias("scored")).select(
        "doc_id", "scored.*"
    )


def score_unigrams(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `score` per row, using counts from `train_docs`.

    The score is the sum of log10((count + 0.1) / (total tokens + 0.1 * (distinct tokens + 1))). Tokens with a relative
    training frequency above 1 / `max_frequent` are broadcast; there are at most `max_frequent` of them. The rest are
    joined, so the limit does not affect the result. A null or blank text consists of just the end token. Duplicate rows
    and null ids are preserved, and other columns are ignored.
    """
    counts = materialize(count_unigrams(train_docs), "unigrams")
    [[total_tokens, vocab_size]] = (
        counts.agg(F.sum("count"), count("*")).na.fill(0).collect()
    )
    is_frequent = col("count") > total_tokens / max_frequent

    frequent_scores = _score_frequent_tokens(docs, counts.filter(is_frequent).toArrow())
    frequent_scores = materialize(
        frequent_scores.withColumn("row", monotonically_increasing_id()),
        "frequent-scores",
    )
    rare_scores = join_lookup(
        frequent_scores.select("row", explode("rare").alias("token")),
        counts.filter(~is_frequent),
        "token",
    )
    rare_scores = rare_scores.groupBy("row").agg(
        count_if(isnull("count")).alias("n_unknown"),
        F.sum(log10(coalesce("count", lit(0)) + PSEUDO_COUNT)).alias("rare_logs"),
    )
    log_total = log10(lit(total_tokens + PSEUDO_COUNT * (vocab_size + 1)))
    return frequent_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - coalesce("n_unknown", lit(0))).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            col("logs") + coalesce("rare_logs", lit(0.0)) - col("n_tokens") * log_total
        ).alias("score"),
    )
