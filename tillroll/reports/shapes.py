"""Aggregation and ranking helpers shared by most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last


def breakdown(
    sales: DataFrame, /, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Group by `keys` and aggregate `measures`, using each keyword as the output column name."""
    return sales.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def leaderboard(sales: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate by `keys`, then rank the last key by the first measure, descending, within any preceding keys."""
    *group_order, tiebreaker = map(asc_nulls_last, keys)
    measure_order = desc_nulls_last(next(iter(measures)))
    return breakdown(sales, *keys, **measures).orderBy(
        *group_order, measure_order, tiebreaker
    )
