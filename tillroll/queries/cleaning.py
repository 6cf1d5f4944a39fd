"""Individual cleaning and feature engineering steps, each applied to all raw sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    casting,
    categories,
    duplicates,
    features,
    imputation,
    outliers,
    profiling,
)
from tillroll.queries.dataset import raw_sales


def profile_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank and duplicate values in every raw column."""
    return profiling.profile_columns(raw_sales(spark, data_dir))


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categorical values with 'Unknown'."""
    return imputation.fill_categories(raw_sales(spark, data_dir))


def fill_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing points, scores, shipping costs and delivery times with 0."""
    return imputation.fill_numerics(raw_sales(spark, data_dir))


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add mean-imputed and median-imputed age columns."""
    with_mean = imputation.impute_age(raw_sales(spark, data_dir))
    return imputation.impute_age(with_mean, "median", "median_imputed_age")


def impute_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing regions from a single donor row."""
    return imputation.impute_region(raw_sales(spark, data_dir))


def impute_region_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing regions with the most frequent region for the city."""
    return imputation.impute_region_by_city(raw_sales(spark, data_dir))


def flag_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the return status from a string to a flag."""
    return casting.flag_returns(raw_sales(spark, data_dir))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize category values that differ only in case, whitespace or Unicode form."""
    return categories.standardize_categories(raw_sales(spark, data_dir))


def spelling_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spellings that standardization replaces, for review."""
    return categories.build_spelling_mapping(raw_sales(spark, data_dir))


def drop_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every row with a duplicated transaction id."""
    return duplicates.drop_duplicate_transactions(raw_sales(spark, data_dir))


def keep_first_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the earliest row."""
    return duplicates.keep_first_transaction(raw_sales(spark, data_dir))


def drop_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose amount is more than 1.5 interquartile ranges outside the quartiles."""
    return outliers.drop_amount_outliers(raw_sales(spark, data_dir))


def add_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add net revenue, the amount after discount."""
    return features.add_net_revenue(raw_sales(spark, data_dir))


def flag_high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts at or above the 90th percentile."""
    return features.flag_high_value_orders(raw_sales(spark, data_dir))


def flag_high_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag discounts of 20% or more."""
    return features.flag_high_discount(raw_sales(spark, data_dir))


def add_frequency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's purchase frequency segment to each sale."""
    return features.add_frequency_segment(raw_sales(spark, data_dir))


def add_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's lifetime value (total spend) to each sale."""
    return features.add_lifetime_value(raw_sales(spark, data_dir))
