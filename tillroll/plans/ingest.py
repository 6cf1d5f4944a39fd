"""Jobs that ingest and publish sales. Invalid records are written to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.functions.aggregates import revenue
from tillroll.functions.rules import sale_month
from tillroll.operators.casting import cast_types, find_invalid_rows
from tillroll.operators.ranges import Ranges, failed_columns, is_out_of_range
from tillroll.plans.cleaned_table import store_cleaned_sales
from tillroll.reports.shapes import breakdown
from tillroll.sources import tables
from tillroll.sources.catalog import create_named_table
from tillroll.sources.csv_exports import read_exports
from tillroll.sources.scratch import materialize


def load_csv_sales(
    spark: SparkSession, folder: str, quarantine_table: str
) -> DataFrame:
    """Load raw sales from a folder of CSV exports, and overwrite `quarantine_table` with the rejected lines."""
    exports = read_exports(spark, folder)
    tables.publish_version(exports.rejected, quarantine_table)
    return exports.sales


def clean_csv_sales(
    spark: SparkSession, folder: str, table: str, quarantine_table: str
) -> DataFrame:
    """Clean a folder of CSV exports into `table`. Rejected lines are excluded before cleaning."""
    return store_cleaned_sales(load_csv_sales(spark, folder, quarantine_table), table)


def load_untyped_sales(
    untyped: DataFrame, quarantine_table: str, date_format: str | None = None
) -> DataFrame:
    """Apply `cast_types`. Rows with a failed cast are kept, and also overwrite `quarantine_table` as strings."""
    tables.publish_version(find_invalid_rows(untyped, date_format), quarantine_table)
    return cast_types(untyped, date_format)


def clean_untyped_sales(
    untyped: DataFrame,
    table: str,
    quarantine_table: str,
    date_format: str | None = None,
) -> DataFrame:
    """Cast and clean untyped sales into `table`. Unparseable values are treated as missing."""
    typed = load_untyped_sales(untyped, quarantine_table, date_format).drop(
        "invalid_values"
    )
    return store_cleaned_sales(materialize(typed, "typed-sales"), table)


def quarantine_implausible_sales(
    raw: DataFrame, ranges: Ranges, table: str
) -> DataFrame:
    """Write the raw sales within `ranges` to `table`, and return the invalid rows with their `failed_columns`.

    Invalid rows go to the 'quarantine' side table in the same commit, so the two tables always add up to the input.
    """
    invalid_rows = raw.filter(is_out_of_range(ranges)).withColumn(
        "failed_columns", failed_columns(ranges)
    )
    return tables.publish_version(
        raw.filter(~is_out_of_range(ranges)), table, sides={"quarantine": invalid_rows}
    ).read("quarantine")


def write_cleaned_sales(sales: DataFrame, table_name: str, folder: str) -> DataFrame:
    """Write cleaned sales to a new table `table_name` in `folder`, and return monthly control totals read from it.

    Raises `TableExistsError`, and changes nothing, if this or any earlier application has created that table there.
    """
    return breakdown(
        create_named_table(sales, table_name, folder),
        sale_month().alias("sale_month"),
        row_count=count("*"),
        total_amount=revenue(),
        total_net_revenue=F.sum("net_revenue"),
    )
