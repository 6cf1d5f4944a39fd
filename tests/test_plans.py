"""Tests for the physical plan properties that the library relies on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, sha2, when

from tests.helpers import physical_plan, settings
from tillroll.models.fraud import score_fraud_anomalies
from tillroll.operators.duplicates import keep_first_transaction
from tillroll.plans.cleaning import clean_sales
from tillroll.queries import dataset
from tillroll.reports import channels, customers, estimates
from tillroll.reports.suite import HEADLINE_REPORTS, SharedScans, get_standard_reports
from tillroll.sources.scratch import cached

REPORTS = get_standard_reports(date(2024, 12, 31))


@pytest.fixture
def raw(spark, data_root):
    return dataset.raw_sales(spark, f"{data_root}/sf0.01")


@pytest.fixture
def sales(spark, data_root):
    return dataset.cleaned_sales(spark, f"{data_root}/sf0.01")


def columns_read(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_prune_columns_and_avoid_unscalable_operators(sales, name):
    plan = physical_plan(REPORTS[name](sales))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|Window", plan)
    assert max(map(len, columns_read(plan))) <= 6


def test_top_n_report_partially_aggregates_before_single_shuffle(sales):
    plan = physical_plan(channels.top_cities_by_revenue(sales))
    assert columns_read(plan) == [["transaction_amount", "city"]]
    assert (
        "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
        and plan.count("partitioning(") == 1
    )


def test_schema_validation_does_not_block_pushdown(raw):
    plan = physical_plan(raw.filter("quantity > 5").select("city"))
    assert "GreaterThan(quantity,5)" in plan and columns_read(plan) == [
        ["quantity", "city"]
    ]


def test_cleaning_scans_full_rows_once(raw):
    plan = physical_plan(clean_sales(raw))
    assert sorted(map(len, columns_read(plan))) == [2, 3, 20]
    assert "partitioning(" not in plan


def test_partially_deduplicates_before_shuffle(raw):
    assert "row_number(), 1, Partial" in physical_plan(keep_first_transaction(raw))


def test_customer_reports_share_cached_totals(sales):
    with cached(customers.customer_totals(sales)):
        for name in (
            "customer_lifespan",
            "churned_customers",
            "suspicious_customers",
            "customer_value_score",
        ):
            assert "InMemoryTableScan" in physical_plan(REPORTS[name](sales))


def test_headline_reports_read_from_five_summary_tables(sales):
    scans = SharedScans(sales)
    input_dirs = {
        file.rpartition("/")[0]
        for report in HEADLINE_REPORTS
        for file in scans.run(report).inputFiles()
    }
    assert len(input_dirs) == 5 and all(
        "/summary-" in input_dir for input_dir in input_dirs
    )


def test_top_customers_aggregates_before_sorting(sales):
    tree = physical_plan(customers.top_customers(sales)).split("\n\n")[0]
    below_last_sort = tree[tree.rindex("SortAggregate") :]
    assert below_last_sort.index("HashAggregate") < below_last_sort.index(
        "Scan parquet"
    )


def test_percentile_sketches_scan_at_full_parallelism_and_merge_in_two_stages(raw):
    plan = physical_plan(estimates.approx_amount_thresholds(raw))
    assert "Coalesce" not in plan and plan.count("hashpartitioning(") == 2


def test_fraud_scoring_avoids_shuffle_with_high_cardinality_product_names(spark, raw):
    unique_name = when(
        col("transaction_id") % 2 == 0, sha2(col("transaction_id").cast("string"), 512)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        plan = physical_plan(
            score_fraud_anomalies(
                raw.withColumn("product_name", coalesce(unique_name, "product_name"))
            )
        )
    assert "partitioning(" not in plan
