"""Unit tests for each cleaning and feature step, using small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    collect_column,
    rows_from_columns,
    raw_sales,
    collect_tuples,
)
from tillroll.operators import (
    casting,
    categories,
    duplicates,
    features,
    imputation,
    outliers,
    profiling,
)
from tillroll.plans.cleaning import clean_sales, find_removed_rows
from tillroll.sources.schemas import CLEANED_COLUMNS, UNTYPED_SALE_SCHEMA

INVALID = "invalid"

# The unparseable strings are synthetic test data.
CONVERSIONS = {
    "transaction_date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "2024-03-09T23:59:59": date(2024, 3, 9),
        "  ": None,
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-3-9",
                "2024-03-09 24:00:00",
                "2024-03-09\n",
                "0000-01-01",
            ],
            INVALID,
        ),
    },
    "transaction_amount": {
        "+12.505": Decimal("12.51"),
        "-12.505": Decimal("-12.51"),
        "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
        "0." + "0" * 60 + "1": Decimal("0.00"),
        **dict.fromkeys(
            ["99999999.995", "1e3", "12.", ".5", "\t12", "\N{ARABIC-INDIC DIGIT ONE}"],
            INVALID,
        ),
    },
    "customer_age": {
        "034": 34,
        "-1.00": -1,
        None: None,
        **dict.fromkeys(["2.5", "2147483648", "3-5"], INVALID),
    },
    "is_promotional": {
        "YES": 1,
        "False": 0,
        "1": 1,
        "": None,
        **dict.fromkeys(["y", "2"], INVALID),
    },
}


@pytest.mark.parametrize("name", CONVERSIONS)
def test_casts_strings_strictly(spark, name):
    cases = CONVERSIONS[name]
    untyped = raw_sales(spark, rows_from_columns(**{name: cases}), UNTYPED_SALE_SCHEMA)
    typed = casting.cast_types(untyped)
    assert collect_column(typed, name) == [
        None if value is INVALID else value for value in cases.values()
    ]
    assert collect_column(typed, "invalid_values") == [
        int(value is INVALID) for value in cases.values()
    ]
    invalid_strings = [text for text, value in cases.items() if value is INVALID]
    assert collect_column(casting.find_invalid_rows(untyped), name) == invalid_strings


def test_parses_custom_date_format(spark):
    date_strings = [
        "09/03/2024",
        "31/02/2024",
        "2024-03-09",
        "09/03/2024 noon",
        "9/3/2024",
    ]
    typed = casting.cast_types(
        raw_sales(
            spark, rows_from_columns(transaction_date=date_strings), UNTYPED_SALE_SCHEMA
        ),
        "dd/MM/yyyy",
    )
    assert collect_column(typed, "transaction_date") == [
        date(2024, 3, 9),
        None,
        None,
        None,
        None,
    ]


def test_return_flag_requires_exact_yes(spark):
    flagged = casting.flag_returns(
        raw_sales(spark, rows_from_columns(returned=["Yes", "yes", "Yes ", "No", None]))
    )
    assert collect_column(flagged, "return_flag") == [1, 0, 0, 0, 0]


def test_only_null_categories_are_filled(spark):
    filled = imputation.fill_categories(
        raw_sales(spark, rows_from_columns(city=[None, "", " "], region=[None] * 3))
    )
    assert collect_column(filled, "city") == ["Unknown", "", " "]
    assert collect_column(filled, "region") == [None] * 3


@pytest.mark.parametrize(
    ("ages", "mean", "median"),
    [([20, 21, 62], 34, 21), ([20, 21], 21, 21), ([-1, 0], -1, -1), ([], None, None)],
)
def test_age_imputation(spark, ages, mean, median):
    sales = raw_sales(spark, rows_from_columns(customer_age=[*ages, None]))
    assert collect_column(imputation.impute_age(sales), "imputed_customer_age") == [
        *ages,
        mean,
    ]
    assert collect_column(
        imputation.impute_age(sales, "median"), "imputed_customer_age"
    ) == [*ages, median]


def test_region_imputation(spark):
    cities = [None, "Xan", "Yar", "Xan", "Xan", "Zed"]
    sales = raw_sales(
        spark,
        rows_from_columns(
            city=cities, region=["North", None, "West", "South", "East", None]
        ),
    )
    assert collect_column(imputation.impute_region(sales), "region")[1::4] == [
        "West",
        "West",
    ]
    assert collect_column(imputation.impute_region_by_city(sales), "region")[1::4] == [
        "East",
        "West",
    ]


def test_deduplication_drops_all_duplicates_or_keeps_earliest(spark):
    sales = raw_sales(
        spark,
        rows_from_columns(
            transaction_id=[1, 2, 2, 2, 2, None, None],
            transaction_date=[
                "2024-01-01",
                None,
                "2024-01-02",
                "2024-01-01",
                "2024-01-01",
                None,
                None,
            ],
            customer_id=[1, 2, 3, None, 5, 6, 6],
        ),
    )
    unique = duplicates.drop_duplicate_transactions(sales).select(
        "transaction_id", "customer_id"
    )
    earliest = duplicates.keep_first_transaction(sales).select(
        "transaction_id", "customer_id"
    )
    assert_same_rows(unique.collect(), [(1, 1), (None, 6), (None, 6)])
    assert_same_rows(earliest.collect(), [(1, 1), (2, 5), (None, 6), (None, 6)])


@pytest.mark.parametrize(
    ("largest", "kept_ids"), [(70, [1, 2, 3, 4, 5, 6]), (70.01, [1, 2, 3, 4, 6])]
)
def test_outlier_upper_bound_is_inclusive(spark, largest, kept_ids):
    sales = raw_sales(
        spark, rows_from_columns(transaction_amount=[10, 20, 30, 40, largest, None])
    )
    assert (
        collect_column(outliers.drop_amount_outliers(sales), "transaction_id")
        == kept_ids
    )


def test_net_revenue_rounds_half_away_from_zero_and_is_null_on_overflow(spark):
    rows = rows_from_columns(
        transaction_amount=[100, 2.01, -2.01, 100, "99999999.99"],
        discount_percent=[12.5, 50, 50, None, -5],
    )
    expected = [Decimal("87.50"), Decimal("1.01"), Decimal("-1.01"), None, None]
    assert (
        collect_column(features.add_net_revenue(raw_sales(spark, rows)), "net_revenue")
        == expected
    )


def test_order_flags(spark):
    sales = raw_sales(
        spark,
        rows_from_columns(
            transaction_amount=[10, 20, 30, 40, None],
            discount_percent=[19.99, 20, None, 0, 80],
        ),
    )
    assert collect_column(
        features.flag_high_value_orders(sales), "high_value_order"
    ) == [0, 0, 0, 1, 0]
    assert collect_column(features.flag_high_discount(sales), "high_discount_flag") == [
        0,
        1,
        0,
        0,
        1,
    ]


def test_frequency_segments(spark):
    purchase_counts = {2: 2, 3: 3, 9: 9, 10: 10, None: 12}
    rows = [
        {"customer_id": customer_id}
        for customer_id, count in purchase_counts.items()
        for _ in range(count)
    ]
    labelled = features.add_frequency_segment(
        raw_sales(spark, [*rows, {"customer_id": 9, "transaction_id": None}])
    )
    segments = set(collect_tuples(labelled.select("customer_id", "customer_segment")))
    assert segments == {
        (2, "One-Time"),
        (3, "Regular"),
        (9, "Regular"),
        (10, "Loyal"),
        (None, "One-Time"),
    }


def test_lifetime_value_can_exceed_amount_precision(spark):
    sales = raw_sales(
        spark,
        rows_from_columns(
            customer_id=[1, 1, 2, None], transaction_amount=[6e7, 6e7, None, 5]
        ),
    )
    assert collect_column(
        features.add_lifetime_value(sales), "customer_lifetime_value"
    ) == [12e7, 12e7, None, None]


def test_standardization_uses_most_common_spelling_and_is_idempotent(spark):
    composed = "Caf\N{LATIN SMALL LETTER E WITH ACUTE} Row"
    spellings = {
        composed: composed,
        " Cafe\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\tRow": composed,
        composed.upper(): composed,
        "Cafe Row": "Cafe Row",
        "tie": "TIE",
        "TIE": "TIE",
        "\N{IDEOGRAPHIC SPACE}": None,
        "": None,
        None: None,
    }
    standardized = categories.standardize_categories(
        raw_sales(spark, rows_from_columns(city=spellings)), ["city"]
    )
    assert collect_column(standardized, "city") == list(spellings.values())
    assert categories.build_spelling_mapping(standardized, ["city"]).isEmpty()


def test_column_profiling(spark):
    sales = raw_sales(
        spark,
        rows_from_columns(city=["A", "A", "a", " ", "", None], customer_age=[None] * 6),
    )
    profile = profiling.profile_columns(sales.select("city", "customer_age"))
    assert_same_rows(
        profile.collect(), [("city", 6, 1, 2, 4, 2), ("customer_age", 6, 6, 0, 0, 0)]
    )


def test_statistics_are_computed_at_correct_cleaning_stage(spark):
    duplicate_row = {
        "transaction_id": 0,
        "transaction_amount": 5000,
        "customer_age": 90,
        "region": "Donor",
    }
    unique_rows = rows_from_columns(
        transaction_amount=[10, 20, 30, 40, 1000],
        customer_age=[None, 30, 30, 30, 30],
        region=[None, *"ABCD"],
    )
    raw = raw_sales(spark, [*unique_rows, duplicate_row, duplicate_row])
    cleaned = clean_sales(raw)
    rows = sorted(cleaned.collect())

    assert cleaned.columns == [*CLEANED_COLUMNS, "basket_id"]
    # Imputation includes rows dropped later, outlier bounds exclude duplicates, and features use only retained rows.
    assert (rows[0]["imputed_customer_age"], rows[0]["region"]) == (50, "Donor")
    assert [row["high_value_order"] for row in rows] == [0, 0, 0, 1]
    assert {
        (row["customer_segment"], row["customer_lifetime_value"]) for row in rows
    } == {("Regular", 100)}
    assert collect_column(find_removed_rows(raw), "reason") == [
        "repeated_id",
        "repeated_id",
        "high_outlier",
    ]
