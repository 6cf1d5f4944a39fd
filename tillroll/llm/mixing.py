"""Mix data sources according to target weights, using blocks with a fixed word count.

1. The total word budget is split between sources by weight, with each source capped at `max_epochs` epochs.
2. The mix is divided into equal blocks, allocated to sources by Sainte-Laguë apportionment (one seat per block).
   Blocks fill the shards in quotient order, so every shard has integer quotas in the same proportions.
3. Each source's documents are put in a seeded random order, and its blocks are filled sequentially from that order,
   wrapping around at the end of each epoch. A document is only split at the boundary of a shard's quota.

Only DataFrame operations are used. The plan is computed from sizes alone, and large sources are spread over many tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from tillroll.llm.documents import deduplicate_documents, document_key, unwrap_documents
from tillroll.llm.expressions import (
    WHITESPACE,
    NON_WHITESPACE,
    count_words,
    named_struct,
)
from tillroll.operators.lookups import join_lookup
from tillroll.operators.running_totals import add_exclusive_running_totals
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for the size of the mix and its division into blocks and shards."""

    # Word count of the mix, as a multiple of the corpus word count.
    scale: float = 1.5
    max_epochs: int = 2
    # Maximum block size. Reduced until the smallest target spans `min_blocks`, so that rounding never drops a source.
    block_words: int = 1024
    min_blocks: int = 64
    shard_words: int = 2**24
    seed: int = 0


@dataclass(frozen=True)
class Allocation:
    """The allocation of blocks to sources and shards.

    `sources` is a materialized table of `party` (the source as a struct), `source_size`, `target` and `seats` (the
    number of blocks allocated).
    """

    sources: DataFrame
    block_words: int
    shards: int

    def shard_of(self, block_index: Column) -> Column:
        """Return the shard of a source's block. A lower quotient, seats / (2 * block_index + 1), means a later shard."""
        return _integer_divide(
            _to_decimal(2 * block_index + 1) * self.shards, 2 * col("seats")
        )

    def first_seat(self, shard: Column) -> Column:
        """Return a source's block offset for `shard`, i.e. the number of its blocks in earlier shards."""
        return _integer_divide(
            _to_decimal(2 * shard) * col("seats") + (self.shards - 1),
            lit(2 * self.shards),
        )

    def shards_between(self, first_block: Column, last_block: Column) -> Column:
        """Return the shards containing a source's blocks from `first_block` to `last_block`, inclusive."""
        shard_range = sequence(self.shard_of(first_block), self.shard_of(last_block))
        shard_per_block = transform(
            sequence(first_block, last_block),
            lambda block_index: self.shard_of(block_index),
        )
        return when(col("seats") >= self.shards, shard_range).otherwise(shard_per_block)

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `source` and `shard`, omitting pairs with no blocks."""
        shards = explode(self.shards_between(lit(0), col("seats") - 1))
        n_blocks = self.first_seat(col("shard") + 1) - self.first_seat(col("shard"))
        allocated_df = self.sources.filter("seats > 0")
        return allocated_df.withColumn("shard", shards).select(
            "party.source", "shard", n_blocks.alias("blocks")
        )


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _source_join_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct("source").alias("party")


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, ordering sources by code point, nulls last."""
    sources_df = materialize(docs.select("source").distinct(), "sources")
    ranked_df = add_exclusive_running_totals(
        sources_df, [asc_nulls_last("source")], {"rank": lit(1)}
    )
    return ranked_df.select(
        "source",
        lit(list(weight_cycle))[(col("rank") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def allocate_blocks(
    sizes_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> Allocation:
    """Allocate blocks to sources, given `sizes_df` (`source`, `size`) and `weights_df` (`source`, `weight`).

    Weights are summed per source. A source without a positive weight gets no blocks.
    """
    totals_df = sizes_df.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = totals_df.join(
        weights_df.groupBy(_source_join_key()).agg(F.sum("weight").alias("weight")),
        "party",
        "left",
    )
    limit_cols = {
        "weight": greatest("weight", lit(0.0)),
        "cap": col("source_size") * config.max_epochs,
    }
    sources_df = materialize(weighted_df.withColumns(limit_cols), "source-sizes")
    [[corpus_words]] = sources_df.agg(F.sum("source_size")).collect()

    sources_df = allocate_capped_shares(sources_df, config.scale * (corpus_words or 0))
    [[total_target, min_target]] = (
        sources_df.filter("target > 0")
        .agg(F.sum("target"), F.min("target"))
        .na.fill(0)
        .collect()
    )
    block_words = max(1, min(config.block_words, int(min_target / config.min_blocks)))
    allocated_df = apportion_sainte_lague(
        sources_df,
        "target",
        house=(round(total_target) + block_words // 2) // block_words,
    )
    allocated_df = materialize(
        allocated_df.select("party", "source_size", "target", "seats"), "source-seats"
    )
    return Allocation(
        allocated_df,
        block_words,
        shards=max(1, math.ceil(round(total_target) / config.shard_words)),
    )


def _document_slices(allocation: Allocation, max_epochs: int) -> Column:
    """Return a document's slices in the mix, given the `position` of its first word in the source's random order."""
    block_words = lit(allocation.block_words)

    def build_epoch_slices(epoch: Column) -> Column:
        start = col("position") + epoch * col("source_size")
        stop = least(start + col("size"), col("seats") * block_words)

        def build_shard_slice(shard: Column) -> Column:
            slice_start = greatest(start, allocation.first_seat(shard) * block_words)
            n_words = (
                least(stop, allocation.first_seat(shard + 1) * block_words)
                - slice_start
            )
            return named_struct(
                shard=shard,
                epoch=epoch,
                first_word=slice_start - start,
                n_words=n_words,
            )

        shards = allocation.shards_between(
            _integer_divide(start, block_words), _integer_divide(stop - 1, block_words)
        )
        return when(stop > start, transform(shards, build_shard_slice))

    return flatten(
        array_compact(
            transform(sequence(lit(0), lit(max_epochs - 1)), build_epoch_slices)
        )
    )


def _build_plan(docs: DataFrame, weights_df: DataFrame, config: MixConfig) -> DataFrame:
    sizes_df = docs.select(
        document_key("source"),
        _source_join_key(),
        count_words(col("text")).alias("size"),
    )
    # The row id only breaks ties between duplicate rows, which are interchangeable.
    sizes_df = materialize(
        sizes_df.withColumn("row", monotonically_increasing_id()), "document-sizes"
    )
    allocation = allocate_blocks(
        sizes_df.select("party.source", "size"), weights_df, config
    )

    sort_keys = ["party", xxhash64(lit(config.seed), "identity"), "identity", "row"]
    offsets_df = add_exclusive_running_totals(
        sizes_df, sort_keys, {"words_before": col("size")}
    )
    sources_df = add_exclusive_running_totals(
        allocation.sources, ["party"], {"source_start": col("source_size")}
    )
    offsets_df = join_lookup(
        offsets_df,
        materialize(sources_df, "source-starts"),
        "party",
        keys_from=sizes_df,
    )
    offsets_df = offsets_df.withColumn(
        "position", col("words_before") - col("source_start")
    )
    return offsets_df.withColumn(
        "pieces", _document_slices(allocation, config.max_epochs)
    )


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, the source's `target`, `taken` and `pieces` for each input row.

    `pieces` lists the `shard`, `epoch`, `first_word` and `n_words` of each slice, and `taken` is their total word count.
    A null source forms its own group. Null and blank texts have size 0 and are never sampled. Duplicate rows count as
    separate documents, ties in the random order are broken by ascending id, and other columns are ignored. The result
    is deterministic for a given seed, regardless of row order or partitioning.
    """
    sampled_words = aggregate(
        "pieces.n_words", lit(0).cast("long"), lambda acc, x: acc + x
    ).alias("taken")
    plan_df = _build_plan(docs, weights_df, config)
    return plan_df.select(
        "identity.doc_id",
        "party.source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "pieces",
    )


def mix_documents(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per slice, with the document's columns and the slice as `text`.

    Adds `mix_shard`, `mix_epoch` and `mix_words`, overwriting any existing columns with those names.
    """
    plan_df = materialize(
        _build_plan(docs, weights_df, config).select("identity", "size", "pieces"),
        "mix-plan",
    )
    deduped_df = deduplicate_documents(docs, document_key("source"), plan_df)
    slices_df = deduped_df.join(plan_df.filter(size("pieces") > 0), "identity").select(
        "document", "size", inline("pieces")
    )

    text = col("document.text")
    start = col("first_word").cast("int")
    n_words = col("n_words").cast("int")
    words = regexp_extract_all(text, lit(f"{NON_WHITESPACE}+{WHITESPACE}*"), 0)
    slice_text = when(col("n_words") == col("size"), text).otherwise(
        array_join(F.slice(words, start + 1, n_words), "")
    )
    slices_df = slices_df.withColumn("part", slice_text)
    return unwrap_documents(
        slices_df,
        col("part"),
        mix_shard=col("shard"),
        mix_epoch=col("epoch"),
        mix_words=col("n_words"),
    )
