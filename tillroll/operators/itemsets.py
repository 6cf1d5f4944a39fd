"""Frequent itemset mining for itemsets of any size, using prefix growth over projected baskets.

MLlib's FP-growth is not used because it serializes its trees recursively: a single basket with a few hundred
frequent items overflows the stack and crashes the executor.

A projection consists of a frequent `prefix`, the `tail` of later basket items that are each frequent together
with that prefix, and the number of `baskets` with the same prefix and tail. Merging duplicate projections keeps
every level much smaller than the input.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    avg,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

# Count all remaining levels in one pass once the maximum tail length and mean subset count are within these limits.
_SHORT_TAIL = 16
_FEW_SUBSETS = 64


def _merge_duplicate_projections(projections: DataFrame) -> DataFrame:
    extensible = projections.filter(size("tail") > 1)
    return materialize(
        extensible.groupBy("prefix", "tail").agg(F.sum("baskets").alias("baskets")),
        "projections",
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping the items after it as the new tail."""
    return projections.select("*", posexplode("tail").alias("position", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("position") + 2, size("tail")).alias("tail"),
        "baskets",
    )


def _filter_by_support(rows: DataFrame, keys: list[str], min_baskets: int) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _tails_are_short(projections: DataFrame) -> bool:
    [[max_length, avg_subsets]] = projections.agg(
        F.max(size("tail")), avg(F.pow(2, size("tail")))
    ).collect()
    return max_length is None or (
        max_length <= _SHORT_TAIL and avg_subsets <= _FEW_SUBSETS
    )


def _expand_tail_subsets(projections: DataFrame) -> DataFrame:
    """Concatenate each prefix with every subset of two or more of its tail items, as `items`."""
    subset_masks = sequence(lit(1), F.pow(2, size("tail")).cast("int") - 1)
    subset = F.filter("tail", lambda _, position: getbit("choice", position) == 1)
    return (
        projections.withColumn("choice", explode(subset_masks))
        .filter(bit_count("choice") > 1)
        .select(concat("prefix", subset).alias("items"), "baskets")
    )


def frequent_itemsets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return every sorted set of two or more `items` whose support count, `baskets`, is at least `min_baskets`.

    `lines` is a materialized table with one row per `basket` and `item`. Only frequent items are collected per basket.
    Their number is bounded by the line count / `min_baskets`, a constant when `min_baskets` is a fraction of all baskets.
    """
    item_counts = lines.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = materialize(
        item_counts.filter(col("baskets") >= min_baskets), "frequent-items"
    )
    projections = _merge_duplicate_projections(
        join_lookup(lines, frequent_items, "item", "left_semi", rows_per_key="baskets")
        .repartition("basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("baskets"))
    )

    levels = []
    while not _tails_are_short(projections):
        extended = _extend_prefixes(projections)
        candidates = extended.select("prefix", explode("tail").alias("item"), "baskets")
        level = materialize(
            _filter_by_support(candidates, ["prefix", "item"], min_baskets), "itemsets"
        )
        levels.append(
            level.select(array_append("prefix", col("item")).alias("items"), "baskets")
        )
        extensions = level.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        pruned_tail = sort_array(array_intersect("tail", "extensions"))
        projections = _merge_duplicate_projections(
            join_lookup(extended, extensions, "prefix", "inner").withColumn(
                "tail", pruned_tail
            )
        )
    return reduce(
        DataFrame.unionByName,
        levels,
        _filter_by_support(_expand_tail_subsets(projections), ["items"], min_baskets),
    )
