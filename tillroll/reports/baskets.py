"""Market basket analysis of products bought together. Sales with a null basket key produce no pairs."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tillroll.functions.rules import UNKNOWN
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.lookups import join_lookup
from tillroll.operators.pairs import (
    Baskets,
    find_frequent_pairs,
    find_top_weighted_pairs,
    symmetrize_pairs,
)
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

# Minimum support count. Co-occurrence in fewer baskets is treated as noise.
MIN_BASKETS = 5


def _build_baskets(sales: DataFrame, basket: str) -> Baskets:
    return Baskets(
        sales.select(col(basket).alias("basket"), col("product_name").alias("item"))
    )


def _build_known_product_baskets(sales: DataFrame, basket: str) -> Baskets:
    """Build baskets excluding 'Unknown' products, which cannot be bundled."""
    return _build_baskets(sales.filter(col("product_name") != UNKNOWN), basket)


def product_pairs(
    sales: DataFrame, n: int = 10, basket: str = "basket_id"
) -> DataFrame:
    """Return the `n` most frequent ordered pairs of distinct products.

    Pairs of rows are counted, so the basket A, A, B adds 2 to (A, B) and 2 to (B, A). Using `transaction_id` as
    the basket key yields no pairs, since cleaning deduplicates on that column.
    """
    return find_top_weighted_pairs(_build_baskets(sales, basket), n).toDF(
        "product_a", "product_b", "frequency"
    )


def product_association_rules(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, basket: str = "basket_id"
) -> DataFrame:
    """Return support, confidence and lift for each rule A -> B that occurs in at least `min_baskets` baskets."""
    baskets = _build_known_product_baskets(sales, basket)
    expected_pair_count = (
        col("baskets_a").cast("double") * col("baskets_b") / baskets.count
    )
    return symmetrize_pairs(find_frequent_pairs(baskets, min_baskets)).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("basket_count"),
        (col("baskets") / baskets.count).alias("support"),
        (col("baskets") / col("baskets_a")).alias("confidence"),
        (col("baskets") / expected_pair_count).alias("lift"),
    )


def frequent_product_bundles(
    sales: DataFrame,
    min_support: float = 0.001,
    min_baskets: int = MIN_BASKETS,
    basket: str = "basket_id",
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    baskets = _build_known_product_baskets(sales, basket)
    min_support_count = max(
        min_baskets, ceil(Fraction(str(min_support)) * baskets.count)
    )
    return frequent_itemsets(baskets.lines, min_support_count).select(
        col("items").alias("products"),
        size("items").alias("bundle_size"),
        col("baskets").alias("basket_count"),
        (col("baskets") / baskets.count).alias("support"),
    )


def product_links(
    sales: DataFrame,
    min_share: float = 0.05,
    min_baskets: int = MIN_BASKETS,
    basket: str = "basket_id",
) -> DataFrame:
    """Return the materialized edges of the co-purchase graph, with `product_a` < `product_b`.

    Linked products co-occur in at least `min_baskets` baskets and have a Jaccard similarity of at least `min_share`.
    """
    min_jaccard = Fraction(str(min_share))
    pair_count = col("baskets")
    union_count = col("baskets_a") + col("baskets_b") - pair_count
    pairs = find_frequent_pairs(
        _build_known_product_baskets(sales, basket), min_baskets
    )
    edges = pairs.filter(
        pair_count * min_jaccard.denominator >= union_count * min_jaccard.numerator
    ).select("item_a", "item_b")
    return materialize(edges.toDF("product_a", "product_b"), "product-links")


def product_affinity_groups(
    sales: DataFrame,
    min_share: float = 0.05,
    min_baskets: int = MIN_BASKETS,
    basket: str = "basket_id",
) -> DataFrame:
    """Group products into connected components of `product_links`, as candidates for bundling.

    Each group is named after its first product in code point order. Products with no edges are excluded.
    """
    edges = product_links(sales, min_share, min_baskets, basket).toDF(
        "node_a", "node_b"
    )
    degrees = breakdown(
        symmetrize_pairs(edges), col("node_a").alias("node"), link_count=count("*")
    )
    members = materialize(
        connected_components(edges).join(degrees, "node"), "product-groups"
    )
    groups = breakdown(
        members, "component", group_name=F.min("node"), group_size=count("*")
    )
    return join_lookup(members, groups, "component").select(
        col("node").alias("product_name"), "group_name", "group_size", "link_count"
    )
