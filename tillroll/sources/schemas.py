"""Input table schemas and the column order of the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
PERCENT = DecimalType(5, 2)

# Each CSV export row is one sale of one product. All columns are nullable.
EXPORTED_SALE_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("transaction_amount", MONEY),
        StructField("payment_method", StringType()),
        StructField("quantity", IntegerType()),
        StructField("discount_percent", PERCENT),
        StructField("city", StringType()),
        StructField("store_type", StringType()),
        StructField("customer_age", IntegerType()),
        StructField("customer_gender", StringType()),
        StructField("loyalty_points", IntegerType()),
        StructField("product_name", StringType()),
        StructField("region", StringType()),
        StructField("returned", StringType()),
        StructField("feedback_score", IntegerType()),
        StructField("shipping_cost", MONEY),
        StructField("delivery_time_days", IntegerType()),
        StructField("is_promotional", BooleanType()),
    ]
)

RAW_SALE_SCHEMA = StructType(
    [*EXPORTED_SALE_SCHEMA, StructField("basket_id", LongType())]
)

# Columns that a loader leaves as strings when it cannot infer their types.
UNTYPED_COLUMNS = (
    "transaction_date",
    "transaction_amount",
    "discount_percent",
    "customer_age",
    "shipping_cost",
    "delivery_time_days",
    "is_promotional",
)

UNTYPED_SALE_SCHEMA = StructType(
    [
        (
            StructField(field.name, StringType())
            if field.name in UNTYPED_COLUMNS
            else field
        )
        for field in EXPORTED_SALE_SCHEMA
    ]
)

FEED_MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampNTZType()),
        *RAW_SALE_SCHEMA,
    ]
)

CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        *RAW_SALE_SCHEMA,
    ]
)

# Any additional input columns, such as basket_id, come after these.
CLEANED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "payment_method",
    "quantity",
    "discount_percent",
    "city",
    "store_type",
    "customer_age",
    "imputed_customer_age",
    "customer_gender",
    "loyalty_points",
    "product_name",
    "region",
    "return_flag",
    "feedback_score",
    "shipping_cost",
    "delivery_time_days",
    "is_promotional",
    "net_revenue",
    "high_value_order",
    "customer_segment",
    "customer_lifetime_value",
    "high_discount_flag",
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns in `schema`."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class SchemaMismatch(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaMismatch` listing any expected columns that are missing or have the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
