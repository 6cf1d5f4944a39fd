"""Report queries over the cleaned sales in the data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.dataset import REPORTING_DATE, cleaned_sales, raw_sales
from tillroll.reports import (
    baskets,
    channels,
    customers,
    demographics,
    discounts,
    estimates,
    logistics,
    overview,
    products,
    retention,
)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, transaction count, average order value and average discount."""
    return overview.revenue_summary(cleaned_sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day."""
    return overview.daily_sales(cleaned_sales(spark, data_dir))


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of returned sales."""
    return overview.return_rate(cleaned_sales(spark, data_dir))


def top_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method with the most sales."""
    return channels.top_payment_method(cleaned_sales(spark, data_dir))


def top_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store type with the most sales."""
    return channels.top_store_type(cleaned_sales(spark, data_dir))


def top_cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by revenue."""
    return channels.top_cities_by_revenue(cleaned_sales(spark, data_dir))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by revenue."""
    return channels.city_revenue(cleaned_sales(spark, data_dir))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by revenue."""
    return channels.region_revenue(cleaned_sales(spark, data_dir))


def payment_method_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payment methods by revenue."""
    return channels.payment_method_revenue(cleaned_sales(spark, data_dir))


def store_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store type."""
    return channels.store_type_revenue(cleaned_sales(spark, data_dir))


def region_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each region."""
    return channels.region_product_revenue(cleaned_sales(spark, data_dir))


def region_store_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each region and store type."""
    return channels.region_store_product_revenue(cleaned_sales(spark, data_dir))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by units sold."""
    return products.top_products_by_units(cleaned_sales(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue."""
    return products.product_revenue(cleaned_sales(spark, data_dir))


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold."""
    return products.product_units(cleaned_sales(spark, data_dir))


def product_avg_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by average discount."""
    return products.product_avg_discount(cleaned_sales(spark, data_dir))


def slow_moving_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest-moving products with total units below the average quantity per sale."""
    return products.slow_moving_products(cleaned_sales(spark, data_dir))


def below_average_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products that sold fewer units than the average product."""
    return products.below_average_products(cleaned_sales(spark, data_dir))


def refund_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue after discount lost to returns for each product."""
    return products.refund_impact(cleaned_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent ordered pairs of products in the same basket."""
    return baskets.product_pairs(cleaned_sales(spark, data_dir))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for products bought together."""
    return baskets.product_association_rules(cleaned_sales(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products bought together."""
    return baskets.frequent_product_bundles(cleaned_sales(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_affinity_groups(cleaned_sales(spark, data_dir))


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per gender."""
    return demographics.sales_by_gender(cleaned_sales(spark, data_dir))


def sales_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue per age group."""
    return demographics.sales_by_age_group(cleaned_sales(spark, data_dir))


def age_gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by age and gender."""
    return demographics.age_gender_distribution(cleaned_sales(spark, data_dir))


def loyalty_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by loyalty balance."""
    return demographics.loyalty_points_distribution(cleaned_sales(spark, data_dir))


def loyalty_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and average order value for high and low loyalty balances."""
    return demographics.loyalty_split(cleaned_sales(spark, data_dir))


def customer_purchase_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase frequency and average spend per customer."""
    return customers.customer_purchase_behavior(cleaned_sales(spark, data_dir))


def customer_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, revenue and days between first and last purchase."""
    return customers.customer_lifespan(cleaned_sales(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5% of customers by spend."""
    return customers.top_customers(cleaned_sales(spark, data_dir))


def churned_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return customers with no purchases in the six months up to `as_of`."""
    return customers.churned_customers(cleaned_sales(spark, data_dir), as_of)


def suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who exceed the fraud thresholds for returns or high-discount orders."""
    return customers.suspicious_customers(cleaned_sales(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four segments by spend and purchase frequency."""
    return customers.customer_value_segments(cleaned_sales(spark, data_dir))


def customer_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by a score combining spend, purchase frequency and loyalty."""
    return customers.customer_value_score(cleaned_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return retention.cohort_retention(cleaned_sales(spark, data_dir))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue with and without a discount."""
    return discounts.discount_impact(cleaned_sales(spark, data_dir))


def discount_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and transaction count for discounted and full-price sales."""
    return discounts.discount_cannibalization(cleaned_sales(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per discount percentage."""
    return discounts.discount_response(cleaned_sales(spark, data_dir))


def discount_range_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average transaction amount, sales count and revenue per discount range."""
    return discounts.discount_range_performance(cleaned_sales(spark, data_dir))


def discount_tier_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank discount tiers by average revenue after discount."""
    return discounts.discount_tier_net_revenue(cleaned_sales(spark, data_dir))


def best_discount_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount tier with the highest revenue per sale for each product."""
    return discounts.best_discount_tier(cleaned_sales(spark, data_dir))


def order_value_by_shipping_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value for the low, medium and high shipping cost bands."""
    return logistics.order_value_by_shipping_band(cleaned_sales(spark, data_dir))


def orders_by_shipping_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and average order value for the low, medium and high shipping cost bands."""
    return logistics.orders_by_shipping_band(cleaned_sales(spark, data_dir))


def avg_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average shipping cost."""
    return logistics.avg_shipping_cost(cleaned_sales(spark, data_dir))


def avg_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average delivery time."""
    return logistics.avg_delivery_time(cleaned_sales(spark, data_dir))


def feedback_by_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average feedback score per delivery time."""
    return logistics.feedback_by_delivery_time(cleaned_sales(spark, data_dir))


def feedback_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by feedback score."""
    return logistics.feedback_distribution(cleaned_sales(spark, data_dir))


def slowest_delivery_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the longest average delivery time."""
    return logistics.slowest_delivery_regions(cleaned_sales(spark, data_dir))


def feedback_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations of feedback score with shipping cost and delivery time."""
    return logistics.feedback_correlations(cleaned_sales(spark, data_dir))


def shipping_feedback_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of feedback score with shipping cost."""
    return logistics.shipping_feedback_correlation(cleaned_sales(spark, data_dir))


def approx_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles, median and 90th percentile of each month's raw amounts."""
    return estimates.approx_amount_thresholds(raw_sales(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city for each month and its trailing six-month window."""
    return estimates.approx_active_customers(cleaned_sales(spark, data_dir))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximately the top 5% of customers, using an estimated spend cutoff."""
    return estimates.approx_top_customers(cleaned_sales(spark, data_dir))
