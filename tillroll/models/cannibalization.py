"""Estimate how much full-price revenue is cannibalized by discounts and promotions.

Each week is compared only with nearby weeks in the same product's selling period, which controls for launches,
discontinuations and seasonality. Demand moves full-price and promoted revenue together, so promotions are identified by
a higher promoted *share* rather than by promoted revenue. The cannibalization rate is the decrease in full-price
revenue associated with a higher share, divided by the corresponding increase in promoted revenue.

The share is measured on one half of the baskets and revenue on the other, and vice versa. This keeps sampling noise and
co-purchases from being mistaken for an effect: split-sample instrumental variables (Angrist and Krueger, 1995).

The estimates are associations in observational data, not experimental results.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tillroll.functions.rules import UNKNOWN, has_plausible_date, is_discounted
from tillroll.operators.lookups import join_lookup
from tillroll.operators.pairs import symmetrize_pairs
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

_BLOCK_WEEKS = 4
# Significance threshold, in standard errors, for variation in the promoted share.
_SIGNIFICANCE = 2.5
# Prior standard deviation of a product's rate around the pooled rate.
_RATE_SPREAD = 0.2
# A promoted share with a standard deviation below this is classified as steady.
_STEADY_SHARE = 0.1
_MIN_VARIANCE = 1e-12

# Maps each rate to the full-price revenue column whose loss it measures.
_DISPLACED_REVENUE_COLUMNS = {"own": "full_price", "related": "rival_full_price"}
_REVENUE_COLUMNS = ("full_price", "promoted")
_SERIES_COLUMNS = (*_REVENUE_COLUMNS, "rival_full_price", "rival_promoted")
_PERIOD_KEYS = ["week", "half"]


def _filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.filter(
        (col("product_name") != UNKNOWN)
        & (col("transaction_amount") > 0)
        & has_plausible_date()
    )


def find_likely_substitutes(sales: DataFrame, kind: Column | None = None) -> DataFrame:
    """Return each `product_name` with its `kind`, omitting products without one. Products of a kind are substitutes.

    By default the kind is the second word of the name (after the brand), or the word before "made to order".
    Each spelling variant counts as a separate product, so normalize names first with `standardize_categories`.
    """
    if kind is None:
        name = lower("product_name")
        made_to_order_kind = regexp_extract(name, r"^\s*(\S+)\s+made to order\b", 1)
        kind = when(made_to_order_kind != "", made_to_order_kind).otherwise(
            regexp_extract(name, r"^\s*\S+\s+(\S+)", 1)
        )
    products = _filter_valid_sales(sales).select("product_name").distinct()
    return products.withColumn("kind", kind).filter("kind != ''")


def _aggregate_revenue_by_period(sales: DataFrame, basket_col: str) -> DataFrame:
    amount = col("transaction_amount")
    is_promoted = coalesce(is_discounted() | (col("is_promotional") == 1), lit(False))
    revenue = breakdown(
        _filter_valid_sales(sales),
        "product_name",
        floor(unix_date(trunc("transaction_date", "week")) / 7).alias("week"),
        (xxhash64(coalesce(basket_col, "transaction_id")) < 0).alias("half"),
        full_price=F.sum(when(~is_promoted, amount).otherwise(0)),
        promoted=F.sum(when(is_promoted, amount).otherwise(0)),
        full_price_sales=count_if(~is_promoted),
        promoted_sales=count_if(is_promoted),
    )
    return materialize(revenue, "revenue-by-period")


def _build_panel(revenue: DataFrame) -> DataFrame:
    """Build a zero-filled revenue panel by product, week and sample half, from each product's first to last sale."""
    selling_periods = breakdown(
        revenue, "product_name", weeks=sequence(F.min("week"), F.max("week"))
    )
    weeks = selling_periods.select("product_name", explode("weeks").alias("week"))
    padded = weeks.withColumn("half", explode(lit([False, True]))).unionByName(
        revenue, allowMissingColumns=True
    )
    return breakdown(
        padded,
        "product_name",
        *_PERIOD_KEYS,
        **{name: coalesce(F.sum(name), lit(0)) for name in _REVENUE_COLUMNS},
    )


def _add_substitutes_by_kind(
    revenue: DataFrame, kinds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panel with revenue from same-kind substitutes, and substitute counts for products that have any."""
    kinds = materialize(
        kinds.select("product_name", "kind").dropna().distinct(), "kinds"
    )
    aggregates = {f"kind_{name}": F.sum(name) for name in _REVENUE_COLUMNS}
    kind_totals = breakdown(
        revenue.join(kinds, "product_name"), "kind", *_PERIOD_KEYS, **aggregates
    )
    panel = (
        _build_panel(revenue)
        .join(kinds, "product_name", "left")
        .join(kind_totals, ["kind", *_PERIOD_KEYS], "left")
    )
    # Amounts are still exact here, so subtracting a product's own revenue introduces no rounding error.
    panel = panel.withColumns(
        {f"rival_{name}": col(f"kind_{name}") - col(name) for name in _REVENUE_COLUMNS}
    )
    substitute_counts = breakdown(
        kinds, "kind", related_products=count("*") - 1
    ).filter("related_products > 0")
    return panel, join_lookup(kinds, substitute_counts, "kind", "inner").drop("kind")


def _add_substitutes_by_pair(
    revenue: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the panel with revenue from paired substitutes, and substitute counts for products that have any."""
    substitutes = symmetrize_pairs(pairs.select("product_a", "product_b")).toDF(
        "product_name", "rival"
    )
    substitutes = materialize(substitutes, "substitutes")
    aggregates = {f"rival_{name}": F.sum(name) for name in _REVENUE_COLUMNS}
    substitute_revenue = breakdown(
        revenue.join(substitutes, "product_name"),
        col("rival").alias("product_name"),
        *_PERIOD_KEYS,
        **aggregates,
    )
    panel = _build_panel(revenue).join(
        substitute_revenue, ["product_name", *_PERIOD_KEYS], "left"
    )
    return panel, breakdown(substitutes, "product_name", related_products=count("*"))


def _compute_block_stats(panel: DataFrame) -> DataFrame:
    """Compute the promoted `gain` and full-price losses associated with a higher share, per product and week block."""
    panel = panel.withColumns(
        {name: coalesce(col(name).cast("double"), lit(0.0)) for name in _SERIES_COLUMNS}
    )
    panel = panel.withColumn("block", floor(col("week") / _BLOCK_WEEKS)).repartition(
        "product_name"
    )
    week_window = Window.partitionBy("product_name", "week")
    block_window = Window.partitionBy("product_name", "block", "half")

    def compute_other_half_share(prefix: str) -> Column:
        full_price, promoted = (
            F.sum(prefix + name).over(week_window) - col(prefix + name)
            for name in ("full_price", "promoted")
        )
        return when(full_price + promoted > 0.005, promoted / (full_price + promoted))

    shares = {
        "share": compute_other_half_share(""),
        "rival_share": compute_other_half_share("rival_"),
    }
    deviations = {
        name: coalesce(col(name) - avg(name).over(block_window), lit(0.0))
        for name in (*shares, *_SERIES_COLUMNS)
    }
    blocks = breakdown(
        panel.withColumns(shares).withColumns(
            {"compared": count("share").over(block_window) > 1, **deviations}
        ),
        "product_name",
        "block",
        compared=count_if("compared"),
        share_squares=F.sum(col("share") ** 2),
        **{
            f"{share}_by_{name}": F.sum(col(share) * col(name))
            for share in shares
            for name in _SERIES_COLUMNS
        },
    )

    # Control for substitutes promoted in the same weeks by partialling out their promoted share.
    product_window = Window.partitionBy("product_name")
    substitute_gain = col("rival_share_by_rival_promoted")
    substitute_share_varies = F.sum(substitute_gain).over(
        product_window
    ) > _SIGNIFICANCE * sqrt(F.sum(substitute_gain**2).over(product_window))
    overlap = when(
        substitute_share_varies,
        F.sum("share_by_rival_promoted").over(product_window)
        / F.sum(substitute_gain).over(product_window),
    )

    def control_for_substitutes(name: str) -> Column:
        return col(f"share_by_{name}") - overlap.otherwise(0.0) * col(
            f"rival_share_by_{name}"
        )

    losses = (
        -control_for_substitutes(name) for name in _DISPLACED_REVENUE_COLUMNS.values()
    )
    base_cols = ["product_name", "block", "compared", "share_squares"]
    return blocks.select(*base_cols, control_for_substitutes("promoted"), *losses).toDF(
        *base_cols, "gain", *_DISPLACED_REVENUE_COLUMNS
    )


def _build_rate_aggregates() -> dict[str, Column]:
    """Build aggregates over blocks for each `rate` and its `precision`, which nears 0 as `gain` loses significance."""
    gain = col("gain")
    block_count = count_if(col("gain") != 0)
    instrument_strength = greatest(
        F.sum(gain), lit(0.0)
    ) ** 2 - _SIGNIFICANCE**2 * F.sum(gain**2)

    def estimate_rate(loss: Column) -> Column:
        rate = try_divide(F.sum(loss), F.sum(gain))
        residual_sum_squares = (
            F.sum(loss**2) - 2 * rate * F.sum(loss * gain) + rate**2 * F.sum(gain**2)
        )
        variance = greatest(
            try_divide(
                residual_sum_squares * block_count,
                instrument_strength * (block_count - 1),
            ),
            lit(_MIN_VARIANCE),
        )
        return when(
            instrument_strength > 0,
            struct(rate.alias("rate"), (1 / variance).alias("precision")),
        )

    return {name: estimate_rate(col(name)) for name in _DISPLACED_REVENUE_COLUMNS}


def _shrink_to_pooled_rate(
    name: str, pooled: Mapping[str, float] | None
) -> tuple[Column, Column]:
    """Return a product's rate shrunk towards the pooled rate, and its variance. Both are null if neither rate exists."""
    prior_weight = 1 / (_RATE_SPREAD**2 + 1 / pooled["precision"]) if pooled else 0.0
    product_weight, product_rate = (
        coalesce(col(name)[field], lit(0.0)) for field in ("precision", "rate")
    )
    variance = try_divide(lit(1.0), product_weight + prior_weight)
    return (
        product_weight * product_rate
        + prior_weight * (pooled["rate"] if pooled else 0.0)
    ) * variance, variance


def estimate_cannibalization(
    sales: DataFrame, substitutes: DataFrame, basket_col: str = "basket_id"
) -> DataFrame:
    """Estimate the full-price revenue displaced by promotions, for each known product with a dated, positive sale.

    `substitutes` either maps each `product_name` to a single `kind`, as `find_likely_substitutes` does, or lists each
    pair of substitutes once, as `product_a` and `product_b`. All revenue is before discount. `own_loss` applies to the
    product itself and `related_loss` to its `related_products`; a negative loss is a gain. `cannibalization_rate` is
    their sum per unit of `promoted_revenue`, and should be interpreted alongside `rate_standard_error`. `basis`
    indicates the source of the estimate:

        product    the product's own promotions, shrunk towards the pooled rate according to their uncertainty
        pooled     the pooled rate across all products, because the product has too few sales
        steady     none: the promoted share does not vary, so the estimates are null
        unknown    none: no promotions are detected in the product or pooled data, so the estimates are null

    `loss_ceiling` does not require variation in the share. It is the loss if every promoted sale replaced one average
    full-price sale.
    """
    revenue = _aggregate_revenue_by_period(sales, basket_col)
    panel, substitute_counts = (
        _add_substitutes_by_pair
        if "product_a" in substitutes.columns
        else _add_substitutes_by_kind
    )(revenue, substitutes)
    block_stats = materialize(_compute_block_stats(panel), "promotion-evidence")

    def estimate_with_shrinkage(
        name: str, pooled_stats: DataFrame
    ) -> tuple[Column, Column]:
        [[pooled]] = pooled_stats.agg(_build_rate_aggregates()[name]).collect()
        return _shrink_to_pooled_rate(name, pooled)

    own_rate, own_variance = estimate_with_shrinkage("own", block_stats)
    related_estimate = estimate_with_shrinkage(
        "related",
        join_lookup(block_stats, substitute_counts, "product_name", "left_semi"),
    )
    related_rate, related_variance = (
        when(isnull("related_products"), 0.0).otherwise(x) for x in related_estimate
    )

    is_steady = F.sum("share_squares") < _STEADY_SHARE**2 * F.sum("compared")
    product_estimates = breakdown(
        block_stats, "product_name", steady=is_steady, **_build_rate_aggregates()
    )
    avg_full_price_amount = try_divide(F.sum("full_price"), F.sum("full_price_sales"))
    totals = breakdown(
        revenue.withColumns(
            {name: col(name).cast("double") for name in _REVENUE_COLUMNS}
        ),
        "product_name",
        full_price=F.sum("full_price"),
        promoted=F.sum("promoted"),
        ceiling=least(
            F.sum("promoted"), F.sum("promoted_sales") * avg_full_price_amount
        ),
    )
    basis = (
        when(col("own").isNotNull(), "product")
        .when(col("steady") | (col("promoted") == 0), "steady")
        .when(own_rate.isNotNull(), "pooled")
        .otherwise("unknown")
    )
    has_estimate = basis.isin("product", "pooled")
    promoted = col("promoted")
    return (
        totals.join(product_estimates, "product_name")
        .join(substitute_counts, "product_name", "left")
        .select(
            "product_name",
            F.round("full_price", 2).alias("full_price_revenue"),
            F.round(promoted, 2).alias("promoted_revenue"),
            coalesce("related_products", lit(0)).alias("related_products"),
            when(has_estimate, F.round(own_rate * promoted, 2)).alias("own_loss"),
            when(has_estimate, F.round(related_rate * promoted, 2)).alias(
                "related_loss"
            ),
            when(has_estimate, own_rate + related_rate).alias("cannibalization_rate"),
            when(has_estimate, sqrt(own_variance + related_variance)).alias(
                "rate_standard_error"
            ),
            basis.alias("basis"),
            F.round("ceiling", 2).alias("loss_ceiling"),
        )
    )
