"""End-to-end tests of the composite reports and jobs against hand-calculated results."""

from datetime import date
from decimal import Decimal

from tests.helpers import (
    assert_same_rows,
    rows_from_columns,
    raw_sales,
    make_cleaned_sales_df,
    collect_tuples,
)
from tillroll.plans import ingest, publishing
from tillroll.reports.baskets import product_affinity_groups
from tillroll.reports.customers import customer_profile
from tillroll.reports.retention import cohort_retention
from tillroll.sources import schemas


def test_clock_reset_dates_do_not_change_cohorts_or_drop_revenue(spark):
    reset_date = "2000-01-01"
    rows = rows_from_columns(
        customer_id=[1, 1, 1, 2, 3, 3, 4, None],
        transaction_date=[
            reset_date,
            "2024-01-31",
            "2024-03-01",
            "2024-01-02",
            reset_date,
            None,
            "2024-03-05",
            None,
        ],
        transaction_amount=[1, 2, 4, 8, 16, 32, 64, 128],
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    expected = [
        (january, 0, 2, Decimal("10.00"), 2, 1.0),
        (january, 2, 1, Decimal("4.00"), 2, 0.5),
        (january, None, 1, Decimal("1.00"), 2, 0.5),
        (march, 0, 1, Decimal("64.00"), 1, 1.0),
        (None, None, 1, Decimal("48.00"), 1, 1.0),
    ]
    assert_same_rows(
        cohort_retention(make_cleaned_sales_df(spark, rows)).collect(), expected
    )


def test_customer_profiles(spark):
    """Ten identified customers yield one top customer. Mean amount is 750 / 17; mean sales per customer is 17 / 11."""
    returned_sale = {
        "customer_id": 1,
        "transaction_amount": 5,
        "returned": "Yes",
        "transaction_date": "2024-06-30",
    }
    rows = [
        *(
            {**returned_sale, "payment_method": method}
            for method in ["Cash", "Card"] * 3
        ),
        {
            "customer_id": 2,
            "transaction_amount": 300,
            "transaction_date": "2023-02-01",
            "payment_method": "Wallet",
        },
        {
            "customer_id": 2,
            "transaction_amount": 300,
            "transaction_date": "2024-06-29",
            "payment_method": "Wallet",
        },
        {
            "customer_id": 3,
            "transaction_amount": 45,
            "transaction_date": None,
            "transaction_id": None,
        },
        *(
            {"customer_id": customer_id, "transaction_amount": 10}
            for customer_id in range(4, 11)
        ),
        {"customer_id": None, "transaction_amount": 5},
    ]
    profiles = sorted(
        collect_tuples(
            customer_profile(
                make_cleaned_sales_df(spark, rows), as_of=date(2024, 12, 31)
            )
        )
    )
    assert len(profiles) == 10
    assert profiles[:4] == [
        (
            1,
            6,
            30,
            date(2024, 6, 30),
            date(2024, 6, 30),
            "Card",
            "Regular",
            "Frequent Buyer",
            False,
            False,
            True,
        ),
        (
            2,
            2,
            600,
            date(2023, 2, 1),
            date(2024, 6, 29),
            "Wallet",
            "One-Time",
            "High Value",
            True,
            True,
            False,
        ),
        (3, 0, 45, None, None, "Card", "One-Time", "High Spender", False, False, False),
        (
            4,
            1,
            10,
            date(2024, 3, 9),
            date(2024, 3, 9),
            "Card",
            "One-Time",
            "Low Value",
            False,
            True,
            False,
        ),
    ]


def test_affinity_groups_are_connected_components(spark):
    """C and D fall one basket short of `min_baskets`. F and G share 2 of 9 baskets, which is below `min_share`."""
    baskets = [*["AB", "BC", "DE", "FG", ["A", None]] * 2, "CD", *["G"] * 7]
    rows = [
        {"basket_id": basket_id, "product_name": name}
        for basket_id, basket in enumerate(baskets)
        for name in basket
    ]
    groups = product_affinity_groups(
        make_cleaned_sales_df(spark, rows), min_share=0.25, min_baskets=2
    )
    expected = [
        ("A", "A", 3, 1),
        ("B", "A", 3, 2),
        ("C", "A", 3, 1),
        ("D", "D", 2, 1),
        ("E", "D", 2, 1),
    ]
    assert sorted(collect_tuples(groups)) == expected


def test_publishes_and_restates_key_insights(spark, tmp_path):
    returned_sale = {
        "transaction_amount": 50,
        "discount_percent": 15,
        "returned": "Yes",
        "transaction_date": None,
    }
    sales = make_cleaned_sales_df(spark, [{}, returned_sale])
    assert {
        row[:3]: row[3]
        for row in publishing.publish_key_insights(
            sales, f"{tmp_path}/figures"
        ).collect()
    } == {
        ("revenue_summary", "all", "total_revenue"): 150,
        ("revenue_summary", "all", "total_transactions"): 2,
        ("revenue_summary", "all", "avg_order_value"): 75,
        ("revenue_summary", "all", "avg_discount_applied"): 7.5,
        ("top_payment_method", "Card", "payment_count"): 2,
        ("top_store_type", "Online", "store_count"): 2,
        ("top_cities_by_revenue", "Avon", "total_sales"): 150,
        ("top_products_by_units", "Mug", "total_units_sold"): 2,
        ("daily_sales", "2024-03-09", "daily_sales"): 100,
        ("daily_sales", None, "daily_sales"): 50,
        ("return_rate", "all", "total_returns"): 1,
        ("return_rate", "all", "total_orders"): 2,
        ("return_rate", "all", "return_percentage"): 50,
        ("discount_impact", "Without Discount", "total_sales"): 100,
        ("discount_impact", "With Discount", "total_sales"): 50,
        ("sales_by_gender", "Female", "total_transactions"): 2,
        ("sales_by_gender", "Female", "total_sales"): 150,
        ("sales_by_age_group", "26-35", "total_transactions"): 2,
        ("sales_by_age_group", "26-35", "total_sales"): 150,
        ("order_value_by_shipping_band", "Low Shipping Cost", "avg_order_value"): 75,
    }

    corrected = make_cleaned_sales_df(
        spark,
        [
            {"transaction_amount": 90, "city": "Brill"},
            {**returned_sale, "city": "Brill"},
        ],
    )
    comparison = publishing.restate_key_insights(
        sales, corrected, f"{tmp_path}/comparison"
    )
    restated = {row[:2]: row[3:] for row in comparison.collect()}
    assert restated["daily_sales", "2024-03-09"] == (100, 90, -10, "changed")
    assert restated["daily_sales", None] == (50, 50, 0, "unchanged")
    assert restated["top_cities_by_revenue", "Avon"] == (150, None, None, "removed")
    assert restated["top_cities_by_revenue", "Brill"] == (None, 140, None, "added")


def test_unparseable_values_are_treated_as_null(spark, tmp_path):
    """The imputed age is the mean of 20, 31 and 40, which includes rows dropped during cleaning."""
    rows = rows_from_columns(
        transaction_id=[1, 2, 3, 3],
        transaction_amount=[" 12.505", "1,204.50", "5", "5"],
        discount_percent=["20", "", "0", "0"],
        customer_age=["020", "?", "31.0", "40"],
        is_promotional=["Yes", "maybe", "0", "0"],
    )
    untyped = raw_sales(spark, rows, schemas.UNTYPED_SALE_SCHEMA)
    cleaned = ingest.clean_untyped_sales(
        untyped, f"{tmp_path}/sales", f"{tmp_path}/quarantine"
    ).select(
        "transaction_id",
        "net_revenue",
        "imputed_customer_age",
        "is_promotional",
        "customer_lifetime_value",
    )
    lifetime_value = Decimal("12.51")
    assert sorted(collect_tuples(cleaned)) == [
        (1, Decimal("10.01"), 20, 1, lifetime_value),
        (2, None, 30, None, lifetime_value),
    ]
