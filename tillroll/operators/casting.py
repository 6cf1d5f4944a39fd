"""Type casting from raw columns to the cleaned schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tillroll.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_flag,
    parse_integer,
)
from tillroll.functions.rules import as_flag, sale_date, was_returned
from tillroll.sources.schemas import MONEY, PERCENT, UNTYPED_COLUMNS


def _build_cast_expressions(date_format: str | None) -> dict:
    """Build a cast expression for each untyped column, plus the `invalid_values` count."""
    trimmed = {name: trim(name) for name in UNTYPED_COLUMNS}
    parsed = {
        "transaction_date": parse_date(trimmed["transaction_date"], date_format),
        "transaction_amount": parse_decimal(trimmed["transaction_amount"], MONEY),
        "discount_percent": parse_decimal(trimmed["discount_percent"], PERCENT),
        "customer_age": parse_integer(trimmed["customer_age"]),
        "shipping_cost": parse_decimal(trimmed["shipping_cost"], MONEY),
        "delivery_time_days": parse_integer(trimmed["delivery_time_days"]),
        "is_promotional": parse_flag(trimmed["is_promotional"]),
    }
    invalid_count = sum(
        as_flag((trimmed[name] != "") & value.isNull())
        for name, value in parsed.items()
    )
    return {**parsed, "invalid_values": invalid_count}


def cast_types(untyped: DataFrame, date_format: str | None = None) -> DataFrame:
    """Trim the seven untyped string columns and cast them to their target types.

    Blank strings become null. Unparseable values also become null and are counted per row in the added
    `invalid_values` column. Dates are parsed as ISO dates unless `date_format` is given.
    """
    return untyped.withColumns(_build_cast_expressions(date_format))


def find_invalid_rows(untyped: DataFrame, date_format: str | None = None) -> DataFrame:
    """Return rows with values that `cast_types` cannot parse, keeping the raw strings and adding `invalid_values`."""
    with_counts = untyped.withColumn(
        "invalid_values", _build_cast_expressions(date_format)["invalid_values"]
    )
    return with_counts.filter(col("invalid_values") > 0)


def narrow_types(sales: DataFrame) -> DataFrame:
    """Truncate `transaction_date` to a date and cast `is_promotional` to 1, 0 or null."""
    return sales.withColumns(
        {
            "transaction_date": sale_date(),
            "is_promotional": col("is_promotional").cast("int"),
        }
    )


def flag_returns(sales: DataFrame) -> DataFrame:
    """Replace `returned` with `return_flag`: 1 for exactly 'Yes', otherwise 0."""
    return sales.withColumn("returned", as_flag(was_returned())).withColumnRenamed(
        "returned", "return_flag"
    )
