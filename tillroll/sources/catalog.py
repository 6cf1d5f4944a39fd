"""Named tables for SQL queries. Each name is committed with its data in a folder, so it persists without a metastore."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import tables


class TableExistsError(FileExistsError):
    """Raised when the table already exists in the folder or the session catalog."""


class BadTableName(ValueError):
    """Raised when the table name is not a plain SQL identifier."""


def _table_path(name: str, folder: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise BadTableName(name)
    return f"{folder}/{name.lower()}"


def require_available_name(spark: SparkSession, name: str, folder: str) -> None:
    """Raise `TableExistsError` if the name is already in use (case-insensitive)."""
    if tables.find_latest_version(
        spark, _table_path(name, folder)
    ) or spark.catalog.tableExists(name):
        raise TableExistsError(name)


def create_named_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write `df` under `folder` as the new table `name`, then register and return it.

    The name is committed only after all files are written, so an interrupted write creates no table and does not
    block a retry.
    """
    require_available_name(df.sparkSession, name, folder)
    tables.publish_version(df, _table_path(name, folder))
    return register_named_table(df.sparkSession, name, folder)


def register_named_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register a table under `folder`, written by any application, in the session catalog and return it."""
    version = tables.latest(spark, _table_path(name, folder))
    return spark.catalog.createTable(
        name, path=version.path(), source="parquet", schema=version.read().schema
    )


def query_named_table(
    spark: SparkSession, name: str, folder: str, sql: str
) -> DataFrame:
    """Run a SQL query that references the table under `folder` by its unqualified `name`.

    The name is bound as a CTE, so it is scoped to this statement and shadows any catalog entry. Only a query is valid
    in the wrapped position, so the statement cannot modify the table.
    """
    escaped_path = (
        tables.latest(spark, _table_path(name, folder)).path().replace("`", "``")
    )
    return spark.sql(
        f"WITH `{name.split('.')[-1]}` AS (TABLE parquet.`{escaped_path}`) (\n{sql.strip().rstrip(';')}\n)"
    )
