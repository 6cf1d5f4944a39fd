"""Missing value imputation. Only nulls count as missing; empty and blank strings are left unchanged."""

from decimal import ROUND_HALF_UP
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
)

from tillroll.functions.aggregates import decimal_ratio
from tillroll.functions.rules import UNKNOWN
from tillroll.operators.lookups import fits_broadcast, join_lookup
from tillroll.operators.ranks import Distribution
from tillroll.sources.scratch import materialize

# Nulls are filled with 'Unknown' in the categorical columns and 0 in the numeric columns.
CATEGORICAL_FILL_COLUMNS = (
    "payment_method",
    "city",
    "store_type",
    "customer_gender",
    "product_name",
)
NUMERIC_FILL_COLUMNS = (
    "loyalty_points",
    "feedback_score",
    "shipping_cost",
    "delivery_time_days",
)


def fill_categories(sales: DataFrame) -> DataFrame:
    """Fill null categories with 'Unknown' so that they appear as a group in reports."""
    return sales.fillna(UNKNOWN, CATEGORICAL_FILL_COLUMNS)


def fill_numerics(sales: DataFrame) -> DataFrame:
    """Fill null loyalty points, feedback scores, shipping costs and delivery times with 0. This lowers their means."""
    return sales.fillna(0, NUMERIC_FILL_COLUMNS)


def impute_age(
    sales: DataFrame,
    strategy: Literal["mean", "median"] = "mean",
    output_col: str = "imputed_customer_age",
) -> DataFrame:
    """Add `output_col`: `customer_age` with nulls imputed by the mean or median, rounded half away from zero."""
    age = col("customer_age")
    if strategy == "mean":
        fill_value = sales.agg(F.round(decimal_ratio(F.sum(age), count(age)))).scalar()
    elif strategy == "median":
        [median] = Distribution(sales, age).quantiles(0.5)
        fill_value = lit(
            None if median is None else median.to_integral_value(ROUND_HALF_UP)
        )
    else:
        raise ValueError(f"strategy must be 'mean' or 'median', not {strategy!r}")
    return sales.withColumn(output_col, coalesce(age, fill_value.cast("int")))


def region_donor() -> Column:
    """Build an aggregate for the minimum (transaction_id, region) among rows with a non-null ID, city and region."""
    is_complete = (
        col("transaction_id").isNotNull()
        & col("city").isNotNull()
        & col("region").isNotNull()
    )
    return F.min(when(is_complete, struct("transaction_id", "region")))


def _donor_region(sales: DataFrame) -> Column:
    return sales.agg(region_donor()["region"]).scalar()


def impute_region(sales: DataFrame) -> DataFrame:
    """Fill all null regions from a single donor row, regardless of each sale's city."""
    return sales.withColumn("region", coalesce("region", _donor_region(sales)))


def impute_region_by_city(sales: DataFrame) -> DataFrame:
    """Fill null regions with the city's most frequent region, with ties going to the smallest.

    Sales with a null city, or in a city with no known region, fall back to the donor region as in `impute_region`.
    """
    city_regions = (
        sales.dropna(subset=["city", "region"])
        .groupBy("city", "region")
        .count()
        .groupBy("city")
        .agg(min_by("region", struct(-col("count"), "region")).alias("usual_region"))
    )
    city_regions = materialize(city_regions, "city-regions")

    def fill_region(joined: DataFrame) -> DataFrame:
        region = coalesce("region", "usual_region", _donor_region(sales))
        return joined.withColumn("region", region).select(sales.columns)

    if fits_broadcast(city_regions):
        return fill_region(sales.join(broadcast(city_regions), "city", "left"))
    # A second scan is cheaper than shuffling the rows that already have a region.
    is_missing = col("region").isNull()
    return sales.filter(~is_missing).unionByName(
        fill_region(join_lookup(sales.filter(is_missing), city_regions, "city"))
    )
