"""Tests that sketch-based reports match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.helpers import rows_from_columns, make_cleaned_sales_df, collect_tuples
from tillroll.functions.rules import sale_month
from tillroll.queries import dataset
from tillroll.reports import estimates


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def test_approx_amount_thresholds_within_error_bounds(spark, data_dir):
    raw = dataset.raw_sales(spark, data_dir).repartition(7)
    amounts = defaultdict(list)
    for month, amount in (
        raw.select(sale_month(), "transaction_amount")
        .dropna(subset="transaction_amount")
        .collect()
    ):
        amounts[month].append(amount)

    result = collect_tuples(estimates.approx_amount_thresholds(raw))
    assert {row[:2] for row in result} == {
        (month, percentile) for month in amounts for percentile in (25, 50, 75, 90)
    }
    for month, percentile, amount, count in result:
        values = sorted(amounts[month])
        assert count == len(values)
        assert bisect_left(values, amount) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, amount) >= (percentile / 100 - 0.001) * count - 1


def test_approx_active_customers_within_error_bounds(spark, data_dir):
    sales = dataset.cleaned_sales(spark, data_dir)
    customers = defaultdict(list)
    for city, day, customer_id in (
        sales.select("city", "transaction_date", "customer_id").dropna().collect()
    ):
        customers[city, 12 * day.year + day.month].append(customer_id)

    result = collect_tuples(estimates.approx_active_customers(sales))
    assert len(result) == len(customers)
    for city, month_start, row_count, monthly_count, active_count in result:
        month = 12 * month_start.year + month_start.month
        trailing_ids = {
            customer_id
            for lag in range(6)
            for customer_id in customers.get((city, month - lag), [])
        }
        assert row_count == len(customers[city, month])
        assert monthly_count == pytest.approx(
            len(set(customers[city, month])), rel=0.05, abs=2
        )
        assert active_count == pytest.approx(len(trailing_ids), rel=0.05, abs=2)


def test_top_customers_within_error_bounds_after_sketch_compression(spark):
    count = 200_000
    sales = make_cleaned_sales_df(spark, []).unionByName(
        spark.range(count).selectExpr(
            "id AS customer_id", "CAST(id AS DECIMAL(10, 2)) AS transaction_amount"
        ),
        allowMissingColumns=True,
    )
    top_ids = sorted(
        row["customer_id"] for row in estimates.approx_top_customers(sales).collect()
    )
    assert len(top_ids) == pytest.approx(0.05 * count, abs=0.001 * count)
    assert top_ids == list(range(count - len(top_ids), count))


def test_top_customers_includes_ties_and_excludes_null_ids_and_amounts(spark):
    rows = rows_from_columns(
        customer_id=[*range(41), None],
        transaction_amount=[*[9] * 10, *[1] * 30, None, 500],
    )
    result = estimates.approx_top_customers(make_cleaned_sales_df(spark, rows))
    assert sorted(collect_tuples(result)) == [
        (customer_id, 9, 1) for customer_id in range(10)
    ]
