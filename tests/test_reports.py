"""Edge-case tests for the report rules, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import (
    collect_column,
    rows_from_columns,
    raw_sales,
    make_cleaned_sales_df,
    collect_tuples,
)
from tillroll.functions import bands
from tillroll.reports import (
    channels,
    customers,
    dashboard,
    demographics,
    discounts,
    logistics,
    overview,
    products,
)

DISCOUNTS = [-1, 0, 10, 20, 40, 40.01, None]


@pytest.mark.parametrize(
    ("band", "name", "values", "labels"),
    [
        (
            bands.age_group,
            "customer_age",
            [17, 18, 25, 26, 60, 61, None],
            "60+ 18-25 18-25 26-35 46-60 60+ 60+",
        ),
        (
            bands.discount_range,
            "discount_percent",
            DISCOUNTS,
            "40%+ 0-10% 0-10% 10-20% 30-40% 40%+ 40%+",
        ),
        (
            bands.discount_tier,
            "discount_percent",
            DISCOUNTS,
            "0-10% 0-10% 10-20% 20-30% 40%+ 40%+ 40%+",
        ),
        (
            bands.shipping_band,
            "shipping_cost",
            [49.99, 50, 100, 100.01, None],
            "Low Medium Medium High Low",
        ),
    ],
)
def test_band_boundaries(spark, band, name, values, labels):
    banded = make_cleaned_sales_df(
        spark, rows_from_columns(**{name: values})
    ).withColumn("band", band(col(name)))
    assert [
        label.split()[0] for label in collect_column(banded, "band")
    ] == labels.split()


def test_average_order_value_divides_by_transaction_count(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            transaction_id=[1, 2, 3, None], transaction_amount=[10, None, None, 10]
        ),
    )
    assert collect_tuples(overview.revenue_summary(sales)) == [
        (20, 3, Decimal("6.67"), 0)
    ]


def test_mean_avoids_double_rounding(spark):
    amount = when(col("id") < 20_000, 0.01).otherwise(0).cast("decimal(10,2)")
    sales = spark.range(40_001).withColumns(
        {
            "transaction_id": col("id"),
            "transaction_amount": amount,
            "shipping_cost": lit(0),
        }
    )
    assert collect_tuples(logistics.order_value_by_shipping_band(sales)) == [
        ("Low Shipping Cost", 0)
    ]


def test_rankings_break_ties_by_name_and_put_nulls_last(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            city=["A", "c", "D", "B"], transaction_amount=[None, 5, 5, -1]
        ),
    )
    assert [
        city for city, _ in collect_tuples(channels.top_cities_by_revenue(sales))
    ] == ["D", "c", "B", "A"]


@pytest.mark.parametrize(
    ("count", "top"), [(9, []), (10, [0]), (29, [0]), (30, [0, 1])]
)
def test_top_customer_count_rounds_half_up(spark, count, top):
    sales = make_cleaned_sales_df(
        spark, rows_from_columns(customer_id=[*range(count), None])
    )
    assert [
        row["customer_id"] for row in customers.top_customers(sales).collect()
    ] == top


def test_churn_uses_calendar_months(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            customer_id=[1, 2, 3], transaction_date=["2022-02-27", "2022-02-28", None]
        ),
    )
    assert collect_tuples(
        customers.churned_customers(sales, date(2022, 8, 31)).select("customer_id")
    ) == [(1,)]
    assert customers.churned_customers(sales).count() == 2


def test_flags_customers_only_above_fraud_thresholds(spark):
    def make_customer_rows(customer_id, return_count, deep_discount_count):
        returned_sale = {
            "customer_id": customer_id,
            "returned": "Yes",
            "discount_percent": 50,
        }
        return [returned_sale] * return_count + [
            {"customer_id": customer_id, "discount_percent": 50.01}
        ] * deep_discount_count

    sales = make_cleaned_sales_df(
        spark,
        [
            *make_customer_rows(1, 5, 3),
            *make_customer_rows(2, 6, 0),
            *make_customer_rows(None, 0, 4),
        ],
    )
    assert collect_tuples(
        customers.suspicious_customers(sales).select("customer_id")
    ) == [(2,), (None,)]


def test_value_segments_include_anonymous_sales_only_in_means(spark):
    rows = rows_from_columns(
        customer_id=[1, 1, 1, 2, 3, 3, 3, 4, None, None],
        transaction_amount=[100, 100, 100, 200, 1, 1, 1, 5, 10, 10],
    )
    segments = customers.customer_value_segments(
        make_cleaned_sales_df(spark, rows)
    ).select("customer_id", "customer_segment")
    assert collect_tuples(segments) == [
        (1, "High Value"),
        (2, "High Spender"),
        (4, "Low Value"),
        (3, "Frequent Buyer"),
    ]


def test_value_score(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(transaction_amount=[100, 50], loyalty_points=[None, 1000]),
    )
    assert collect_tuples(customers.customer_value_score(sales)) == [
        (1, 150, 2, 500.0, 450.0)
    ]


@pytest.mark.parametrize(
    ("points", "high"), [([1, 2, 3], 2), ([1, 2, 4], 1), ([-3, -2, -2], 2)]
)
def test_high_loyalty_threshold_is_unrounded_mean(spark, points, high):
    split = demographics.loyalty_split(
        make_cleaned_sales_df(spark, rows_from_columns(loyalty_points=points))
    )
    assert {label: count for label, count, _ in collect_tuples(split)} == {
        "High Loyalty": high,
        "Low Loyalty": 3 - high,
    }


def test_slow_product_reports_use_per_sale_and_per_product_means(spark):
    sales = make_cleaned_sales_df(
        spark, rows_from_columns(product_name="ABBCD", quantity=[1, 3, 3, 13, None])
    )
    assert collect_tuples(products.slow_moving_products(sales)) == [("A", 1, 1)]
    assert {
        row["product_name"] for row in products.below_average_products(sales).collect()
    } == {"A", "B"}


def test_refund_percentage_requires_positive_revenue(spark):
    rows = rows_from_columns(
        product_name="AABC",
        transaction_amount=[1, 2, -4, None],
        returned=["No", "Yes", "Yes", "Yes"],
    )
    impact = products.refund_impact(make_cleaned_sales_df(spark, rows)).select(
        "refunded_revenue", "refund_percentage"
    )
    assert set(collect_tuples(impact)) == {(2, Decimal("66.67")), (-4, None), (0, None)}


def test_best_discount_tier_prefers_lower_tier_on_exact_tie(spark):
    rows = rows_from_columns(
        transaction_amount=[0.3, 0.3, 0.6, 0.6, 0.6, 900],
        discount_percent=[0, 0, 50, 50, 50, 25],
    )
    best_tiers = discounts.best_discount_tier(
        make_cleaned_sales_df(spark, rows), min_sales=2
    )
    assert collect_tuples(best_tiers) == [("Mug", "0-10%", 0.3, 2, 2)]


def test_correlation_skips_incomplete_rows_and_is_null_for_constant_column(spark):
    sales = raw_sales(
        spark,
        rows_from_columns(
            shipping_cost=[1, 2, 4, None, 7], feedback_score=[1, 5, 3, 9, None]
        ),
    )
    assert collect_tuples(logistics.feedback_correlations(sales)) == [
        (pytest.approx(0.327327, abs=1e-6), None)
    ]
    constant_cost_sales = raw_sales(
        spark, rows_from_columns(shipping_cost=[0.1] * 21, feedback_score=range(21))
    ).repartition(7)
    assert collect_tuples(
        logistics.shipping_feedback_correlation(constant_cost_sales)
    ) == [(None,)]


def test_dashboard_extract_distinguishes_subtotal_from_null_month(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            customer_id=[1, 1, None],
            transaction_date=["2024-01-31 23:59:59", None, None],
        ),
    )
    months = dashboard.dashboard_extract(sales).filter(col("rolled_up").isin(7, 15))
    assert set(
        collect_tuples(
            months.select("rolled_up", "sale_month", "row_count", "customer_count")
        )
    ) == {
        (7, date(2024, 1, 1), 1, 1),
        (7, None, 2, 1),
        (15, None, 3, 1),
    }
