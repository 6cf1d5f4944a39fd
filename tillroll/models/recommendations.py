"""Cross-sell recommendations based on association rules and each customer's purchase history.

Products are encoded as integer IDs that preserve name order. An offer is a struct of `doubt` (the rule's negated
confidence) and the recommended `product`, so an ascending sort puts the best offers first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.rules import UNKNOWN, as_flag
from tillroll.operators.lookups import join_lookup
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

# Start offsets of a product's rule pages after the first. Page sizes grow, so even the walk-in account needs few pages.
_PAGE_OFFSETS = [64 * 8**exponent for exponent in range(9)]


def _page_number(offset: Column) -> Column:
    return sum(as_flag(offset >= start) for start in _PAGE_OFFSETS)


def _page_key(product_id: Column, page_number: Column | int) -> Column:
    return product_id * (len(_PAGE_OFFSETS) + 1) + page_number


def _index_products(rules: DataFrame) -> DataFrame:
    """Map each product `name` in the rules to an order-preserving integer ID (`number`)."""
    names = (
        rules.select(explode(array("product_a", "product_b")).alias("name"))
        .distinct()
        .orderBy("name")
    )
    return materialize(
        names.withColumn("number", monotonically_increasing_id()), "product-numbers"
    )


def _paginate_rules(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Rank the `offers` for each `bought` product, best first, and split them into pages with a `start` offset."""
    encoded = join_lookup(
        rules, products.toDF("product_a", "bought"), "product_a", "inner"
    )
    encoded = join_lookup(
        encoded,
        products.toDF("product_b", "product"),
        "product_b",
        "inner",
        keys_from=rules,
    )
    offers = encoded.select(
        "bought", struct((-col("confidence")).alias("doubt"), "product").alias("offer")
    )
    ranked = offers.withColumn(
        "place", row_number().over(Window.partitionBy("bought").orderBy("offer")) - 1
    )
    page_key = _page_key(col("bought"), _page_number(col("place"))).alias("page")
    pages = breakdown(
        ranked,
        "bought",
        page_key,
        start=F.min("place"),
        offers=sort_array(collect_list("offer")),
    )
    return materialize(pages, "rule-pages")


def _purchases(sales: DataFrame, products: DataFrame, pages: DataFrame) -> DataFrame:
    """Collect each known customer's distinct `bought` products that appear in a rule, each with its `best` offer."""
    best_offers = pages.filter(col("start") == 0).select(
        "bought", col("offers")[0].alias("best")
    )
    lookup = materialize(
        products.toDF("product_name", "bought").join(best_offers, "bought", "left"),
        "best-offers",
    )
    known_sales = sales.filter(
        col("customer_id").isNotNull() & (col("product_name") != UNKNOWN)
    )
    line_items = join_lookup(
        known_sales.select("customer_id", "product_name"),
        lookup,
        "product_name",
        "inner",
    )
    purchases = breakdown(
        line_items, "customer_id", owned=collect_set(struct("best", "bought"))
    )
    return materialize(purchases, "owned-products")


def _select_candidate_pages(
    purchases: DataFrame, pages: DataFrame, n: int
) -> DataFrame:
    """Select the pages that may hold a customer's top `n` new offers, with a scan limit (`depth`) and cutoff (`bar`).

    The cutoff is the n-th best offer for an unpurchased product in a shortlist: the best offer of each purchased
    product, plus the first page of the one with the best offer overall. It is null if there are fewer than `n`.
    """
    customers = purchases.withColumn(
        "sources", F.filter("owned", lambda item: item["best"].isNotNull())
    ).select(
        "customer_id",
        "owned",
        (size("owned") + (n - 1)).alias("depth"),
        _page_key(array_min("sources")["bought"], 0).alias("page"),
    )
    first_pages = pages.filter(col("start") == 0).select("page", "offers")
    shortlist = sort_array(
        concat(array_compact("owned.best"), F.slice("offers", 1, col("depth")))
    )
    new_products = F.slice(array_except("good.product", "owned.bought"), 1, n)
    best_new_offers = transform(
        "new", lambda product: get("good", array_position("good.product", product) - 1)
    )
    return (
        join_lookup(customers, first_pages, "page", "inner")
        .withColumn("good", shortlist)
        .withColumn("new", new_products)
        .withColumn("bar", when(size("new") == n, array_max(best_new_offers)))
        .select("customer_id", "depth", "bar", inline("owned"))
        .filter(_meets_cutoff("best"))
        .withColumn("number", explode(sequence(lit(0), _page_number(col("depth") - 1))))
        .select(
            "customer_id",
            "depth",
            "bar",
            _page_key(col("bought"), col("number")).alias("page"),
        )
    )


def _meets_cutoff(offer_col: str) -> Column:
    return col(offer_col) <= coalesce("bar", offer_col)


def recommend_products(sales: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """Recommend the top `n` unpurchased products for each known customer.

    `rules` is the output of `product_association_rules`. Products are ranked by their highest-confidence rule from a
    purchased product, with ties broken by name. For a customer with m products, only the top n + m - 1 rules of each
    can qualify, as they already contain `n` unpurchased products. A rule outranked by rules for `n` distinct
    unpurchased products cannot qualify either. Both kinds are pruned before the shuffle without affecting the result.
    """
    rules = materialize(rules.select("product_a", "product_b", "confidence"), "rules")
    products = _index_products(rules)
    pages = _paginate_rules(rules, products)
    purchases = _purchases(sales, products, pages)
    candidate_pages = materialize(
        _select_candidate_pages(purchases, pages, max(n, 1)), "wanted-pages"
    )
    offers = (
        join_lookup(candidate_pages, pages, "page", "inner")
        .withColumn("offer", explode(F.slice("offers", 1, col("depth") - col("start"))))
        .filter(_meets_cutoff("offer"))
        .select("customer_id", "offer.*", "bought")
    )
    purchased = purchases.select(
        "customer_id", explode("owned.bought").alias("product")
    )
    candidates = breakdown(
        offers, *purchased.columns, best=F.min(struct("doubt", "bought"))
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy("best.doubt", "product")
    )
    ranked = candidates.join(purchased, purchased.columns, "left_anti").withColumn(
        "recommendation_rank", rank
    )
    top_n = ranked.filter(col("recommendation_rank") <= n).select(
        *purchased.columns, "recommendation_rank", "best.*"
    )
    top_n = materialize(top_n, "recommendations")

    decoded = join_lookup(
        top_n, products.toDF("product_name", "product"), "product", "inner"
    )
    decoded = join_lookup(
        decoded,
        products.toDF("bought_product", "bought"),
        "bought",
        "inner",
        keys_from=top_n,
    )
    confidence = (-col("doubt")).alias("confidence")
    return decoded.select(
        "customer_id",
        "recommendation_rank",
        "product_name",
        "bought_product",
        confidence,
    )
