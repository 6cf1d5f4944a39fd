"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources import schemas


def _read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Validate the stored schema, then read with `schema`. Spark would otherwise read missing columns as null."""
    schemas.validate_schema(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def read_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read raw, uncleaned sales."""
    return _read_with_schema_check(spark, path, schemas.RAW_SALE_SCHEMA)


def read_untyped_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read sales whose dates, amounts, ages, delivery times and promotion flags are still strings."""
    return _read_with_schema_check(spark, path, schemas.UNTYPED_SALE_SCHEMA)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the point-of-sale message feed as a batch. Redelivered messages appear as exact duplicate rows."""
    return _read_with_schema_check(spark, path, schemas.FEED_MESSAGE_SCHEMA)


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read corrected sales records issued by the back office."""
    return _read_with_schema_check(spark, path, schemas.CORRECTION_SCHEMA)
