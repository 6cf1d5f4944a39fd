"""Tests that the model recovers effects injected into 100 weeks of synthetic sales and ignores spurious ones."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import (
    rows_from_columns,
    make_cleaned_sales_df,
    collect_tuples,
    write_parquet,
)
from tillroll.models.cannibalization import (
    estimate_cannibalization,
    find_likely_substitutes,
)
from tillroll.queries import models


def synthetic_sales_counts(rng, week):
    """Return (full-price, promoted) sale counts per product, with a 40% self-cannibalization rate."""
    baseline = 100 + week // 2
    seasonality = 1.5 + math.sin(week * math.tau / 52)
    tea, launched, discontinued, red = (rng.choice([0, 0, 100, 200]) for _ in range(4))
    white = rng.choice([red, red, 100])
    return {
        "Tea": (baseline - 0.4 * tea, tea),
        "Coffee": (baseline - 0.2 * tea, 0),
        "Launched": (baseline - 0.4 * launched, launched) if week >= 50 else (0, 0),
        "Discontinued": (
            (baseline - 0.4 * discontinued, discontinued) if week < 50 else (0, 0)
        ),
        "Red wine": (baseline - 0.4 * red, red),
        "White wine": (baseline - 0.4 * white, white),
        "Seasonal": (140 * seasonality, 60 * seasonality),
        "Rare": (week % 31 == 0, week % 37 == 5),
    }


@pytest.fixture(scope="module")
def estimates(spark):
    rng, rows = random.Random(11), []
    for week in range(100):
        day = date(2023, 1, 2) + timedelta(weeks=week)
        for product, counts in synthetic_sales_counts(rng, week).items():
            for discount, count in zip((0, 20), counts):
                rows += [
                    (product, day, 100, discount, len(rows) + i)
                    for i in range(round(count))
                ]
        for basket_id in range(-week * 100 - rng.randint(19, 21), -week * 100):
            amount = rng.choice([1, 1, 1, 500])
            rows += [
                ("Cup", day, amount, rng.choice([0, 5]), basket_id),
                ("Saucer", day, amount, 0, basket_id),
            ]

    columns = [
        "product_name",
        "transaction_date",
        "transaction_amount",
        "discount_percent",
        "basket_id",
    ]
    sales = spark.createDataFrame(pa.table(list(zip(*rows)), columns))
    pairs_sql = "VALUES ('Coffee', 'Tea'), ('Cup', 'Saucer'), ('Red wine', 'White wine') AS pairs (product_a, product_b)"
    sales = sales.selectExpr("*", "0L AS transaction_id", "0 AS is_promotional")
    result = estimate_cannibalization(sales, spark.sql(pairs_sql))
    return {row["product_name"]: row for row in result.collect()}


@pytest.mark.parametrize(
    ("product", "related_rate"),
    [("Tea", 0.2), ("Launched", 0), ("Discontinued", 0), ("Red wine", 0)],
)
def test_recovers_injected_rates(estimates, product, related_rate):
    row = estimates[product]
    assert row["basis"] == "product"
    assert row["own_loss"] / row["promoted_revenue"] == pytest.approx(0.4, abs=0.05)
    assert row["related_loss"] / row["promoted_revenue"] == pytest.approx(
        related_rate, abs=0.05
    )


@pytest.mark.parametrize("product", ["Seasonal", "Coffee"])
def test_constant_promoted_share_yields_null_estimates(estimates, product):
    row = estimates[product]
    assert (row["basis"], row["cannibalization_rate"], row["related_loss"]) == (
        "steady",
        None,
        None,
    )


@pytest.mark.parametrize("product", ["Rare", "Cup"])
def test_sparse_products_and_shared_baskets_use_pooled_rate_with_high_standard_error(
    estimates, product
):
    row = estimates[product]
    assert row["basis"] == "pooled" and row["rate_standard_error"] >= 0.2
    assert row["own_loss"] / row["promoted_revenue"] == pytest.approx(0.4, abs=0.05)


def test_insufficient_data_yields_null_losses_with_upper_bound(spark):
    rows = rows_from_columns(
        product_name=[
            "A Mug",
            "A Mug",
            "B mug XL",
            "B mug XL",
            "C Mug",
            "C Mug",
            "D Mug",
            "A Lamp",
            "A Lamp",
            None,
        ],
        transaction_amount=[10, 30, 21, 21, 50, 50, 20, 20, 20, 20],
        discount_percent=[0, 10] * 5,
        transaction_date=["2024-01-01", "2024-06-01"] * 5,
    )
    sales = make_cleaned_sales_df(spark, rows)
    substitutes = find_likely_substitutes(sales)
    mugs = [(name, "mug") for name in ("A Mug", "B mug XL", "C Mug", "D Mug")]
    assert sorted(collect_tuples(substitutes)) == [("A Lamp", "lamp"), *mugs]
    result = {
        row[0]: row[1:]
        for row in estimate_cannibalization(sales, substitutes).collect()
    }
    assert (
        result["A Mug"] == (10, 30, 3, None, None, None, None, "unknown", 10)
        and "Unknown" not in result
    )


def test_related_loss_covers_all_products_of_same_type_regardless_of_price(spark):
    prices = {f"Brand{i} Mug": 100 + i for i in range(1, 9)}
    rng, rows = random.Random(5), []
    for week in range(100):
        day, promoted = date(2023, 1, 2) + timedelta(weeks=week), rng.choice(
            [0, 0, 100, 200]
        )
        weekly_sales = [
            ("Cheap Mug", 100, 20, promoted),
            ("Cheap Mug", 100, 0, 100 - 0.4 * promoted),
            ("A Lamp", 100, 0, 5),
        ]
        weekly_sales += [
            (product, price, 0, 20 - 0.05 * promoted)
            for product, price in prices.items()
        ]
        for product, price, discount, count in weekly_sales:
            rows += [
                (product, day, price, discount, len(rows) + i)
                for i in range(round(count))
            ]
    columns = [
        "product_name",
        "transaction_date",
        "transaction_amount",
        "discount_percent",
        "basket_id",
    ]
    sales = spark.createDataFrame(pa.table(list(zip(*rows)), columns))
    sales = sales.selectExpr(
        "*", "0L AS transaction_id", "0 AS is_promotional", "1 AS quantity"
    )

    result = {
        row[0]: row
        for row in estimate_cannibalization(
            sales, find_likely_substitutes(sales)
        ).collect()
    }
    cheap_mug = result["Cheap Mug"]
    expected_rate = 0.05 * sum(prices.values()) / 100
    assert cheap_mug["related_loss"] / cheap_mug["promoted_revenue"] == pytest.approx(
        expected_rate, abs=0.02
    )
    assert (cheap_mug["related_products"], result["A Lamp"]["related_products"]) == (
        8,
        0,
    )

    pairs = spark.createDataFrame(
        pa.table(list(zip(*combinations(["Cheap Mug", *prices], 2))), ["a", "b"])
    )
    pairwise_result = collect_tuples(
        estimate_cannibalization(sales, pairs.toDF("product_a", "product_b"))
    )
    assert sorted(map(tuple, result.values())) == [
        pytest.approx(row) for row in sorted(pairwise_result)
    ]


def test_merges_spelling_variants_and_groups_custom_products_by_type(spark, tmp_path):
    # Synthetic names; the first five are spelling variants of the same product.
    names = [
        "Alba Mug",
        "Alba Mug",
        "ALBA MUG",
        " Alba  Mug ",
        "Alba\xa0Mug",
        "Bora Mug",
        "Mug made to order 1F",
    ]
    names += ["Lamp made to order 2F"]
    rows = rows_from_columns(
        transaction_id=range(1, 9),
        product_name=names,
        transaction_amount=[10] * 8,
        discount_percent=[0] * 8,
        is_promotional=[False] * 8,
    )
    write_parquet(tmp_path / "sales_data.parquet", rows)
    result = models.estimate_cannibalization(spark, str(tmp_path))
    assert sorted(
        collect_tuples(
            result.select("product_name", "full_price_revenue", "related_products")
        )
    ) == [
        ("Alba Mug", 50, 2),
        ("Bora Mug", 10, 2),
        ("Lamp made to order 2F", 10, 0),
        ("Mug made to order 1F", 10, 2),
    ]


def test_handles_edge_case_and_empty_data(spark, awkward_dir):
    result = models.estimate_cannibalization(spark, awkward_dir).toPandas()
    assert result["product_name"].is_unique
    assert not np.isinf(result.select_dtypes("number")).any(axis=None)
    empty_sales = make_cleaned_sales_df(spark, [])
    assert estimate_cannibalization(
        empty_sales, find_likely_substitutes(empty_sales)
    ).isEmpty()
