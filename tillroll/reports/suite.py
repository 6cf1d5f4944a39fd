"""The 44 standard reports written by a full analysis."""

import inspect
import threading
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillroll.reports import (
    baskets,
    channels,
    customers,
    demographics,
    discounts,
    logistics,
    overview,
    products,
)
from tillroll.reports.summaries import AMOUNT, DISCOUNTED_AMOUNT, Summary

Report = Callable[[DataFrame], DataFrame]

# Key metrics for initial data exploration.
HEADLINE_REPORTS: tuple[Report, ...] = (
    overview.revenue_summary,
    channels.top_payment_method,
    channels.top_store_type,
    channels.top_cities_by_revenue,
    products.top_products_by_units,
    overview.daily_sales,
    overview.return_rate,
    discounts.discount_impact,
    demographics.sales_by_gender,
    demographics.sales_by_age_group,
    logistics.order_value_by_shipping_band,
)

# Multi-pass reports come first so they do not become stragglers in a concurrent run.
_DETAILED_REPORTS: tuple[Report, ...] = (
    baskets.product_pairs,
    customers.top_customers,
    customers.customer_value_segments,
    customers.customer_purchase_behavior,
    customers.churned_customers,
    customers.customer_lifespan,
    customers.suspicious_customers,
    customers.customer_value_score,
    products.product_revenue,
    products.product_units,
    products.product_avg_discount,
    products.slow_moving_products,
    channels.region_revenue,
    channels.region_product_revenue,
    channels.region_store_product_revenue,
    channels.store_type_revenue,
    channels.city_revenue,
    channels.payment_method_revenue,
    demographics.age_gender_distribution,
    demographics.loyalty_points_distribution,
    demographics.loyalty_split,
    discounts.discount_response,
    discounts.discount_cannibalization,
    discounts.discount_range_performance,
    discounts.discount_tier_net_revenue,
    logistics.avg_shipping_cost,
    logistics.avg_delivery_time,
    logistics.feedback_by_delivery_time,
    logistics.feedback_distribution,
    logistics.orders_by_shipping_band,
    logistics.slowest_delivery_regions,
    logistics.feedback_correlations,
    logistics.shipping_feedback_correlation,
)

# Maps each summary to the reports that can be computed from it.
_SUMMARIES: dict[Summary, tuple[Report, ...]] = {
    Summary(
        ("region", "store_type", "product_name"),
        (AMOUNT, "quantity", "discount_percent"),
    ): (
        products.top_products_by_units,
        products.product_revenue,
        products.product_units,
        products.product_avg_discount,
        products.slow_moving_products,
        channels.top_store_type,
        channels.store_type_revenue,
        channels.region_revenue,
        channels.region_product_revenue,
        channels.region_store_product_revenue,
    ),
    Summary(("city", "payment_method"), (AMOUNT,)): (
        channels.top_cities_by_revenue,
        channels.city_revenue,
        channels.top_payment_method,
        channels.payment_method_revenue,
    ),
    Summary(
        ("transaction_date", "discount_percent"),
        (AMOUNT, DISCOUNTED_AMOUNT, "discount_percent", "return_flag"),
    ): (
        overview.revenue_summary,
        overview.daily_sales,
        overview.return_rate,
        discounts.discount_impact,
        discounts.discount_response,
        discounts.discount_cannibalization,
        discounts.discount_range_performance,
        discounts.discount_tier_net_revenue,
    ),
    Summary(("customer_age", "customer_gender"), (AMOUNT,)): (
        demographics.sales_by_gender,
        demographics.sales_by_age_group,
        demographics.age_gender_distribution,
    ),
    demographics.BY_LOYALTY: (
        demographics.loyalty_points_distribution,
        demographics.loyalty_split,
    ),
    Summary(("shipping_cost",), (AMOUNT, "shipping_cost")): (
        logistics.order_value_by_shipping_band,
        logistics.orders_by_shipping_band,
        logistics.avg_shipping_cost,
    ),
    Summary(
        ("region", "delivery_time_days", "feedback_score"),
        ("delivery_time_days", "feedback_score"),
    ): (
        logistics.avg_delivery_time,
        logistics.feedback_by_delivery_time,
        logistics.feedback_distribution,
        logistics.slowest_delivery_regions,
    ),
}


def get_standard_reports(as_of: date | None = None) -> dict[str, partial[DataFrame]]:
    """Return the standard reports by name, with parameters bound. Churn is measured at `as_of` (default: today)."""
    reports = {
        report.__name__: partial(report)
        for report in (*_DETAILED_REPORTS, *HEADLINE_REPORTS)
    }
    return {
        **reports,
        "churned_customers": partial(customers.churned_customers, as_of=as_of),
    }


class UnknownReport(ValueError):
    """Raised for an unknown report name or an unsupported report parameter."""


def run_report(sales: DataFrame, name: str, **parameters) -> DataFrame:
    """Run the standard report `name` on cleaned sales."""
    reports = get_standard_reports()
    if name not in reports:
        raise UnknownReport(
            f"there is no report {name!r}; the reports are {', '.join(sorted(reports))}"
        )
    if (
        unknown_parameters := parameters.keys()
        - list(inspect.signature(reports[name]).parameters)[1:]
    ):
        raise UnknownReport(f"{name} takes no {', '.join(sorted(unknown_parameters))}")
    return reports[name](sales, **parameters)


class SharedScans:
    """Thread-safe runner for reports on the same sales. Each summary is materialized once, on first use."""

    def __init__(self, sales: DataFrame):
        self._sales = sales
        self._stored: dict[Summary, DataFrame] = {}
        self._locks = {summary: threading.Lock() for summary in _SUMMARIES}

    def run(self, report: Report) -> DataFrame:
        """Return the same result as `report(sales)`, using a shared summary if possible. `report` may be a partial."""
        report_func = report.func if isinstance(report, partial) else report
        summary = next(
            (
                summary
                for summary, reports in _SUMMARIES.items()
                if report_func in reports
            ),
            None,
        )
        if summary is None:
            return report(self._sales)
        with self._locks[summary]:
            if summary not in self._stored:
                self._stored[summary] = summary.of(self._sales)
        return report(self._stored[summary])
