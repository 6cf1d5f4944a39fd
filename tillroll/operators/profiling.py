"""Column profiling for missing and duplicate values before cleaning."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StringType

_COUNT_COLUMNS = (
    "row_count",
    "null_count",
    "blank_count",
    "distinct_count",
    "top_count",
)


def _value_counts(df: DataFrame, positions: list[int], is_string: bool) -> DataFrame:
    """Compute partial profile counts per column and distinct value, for same-typed columns at `positions`."""
    cells = (
        struct(lit(position).alias("position"), df[position].alias("value"))
        for position in positions
    )
    is_blank = "trim(value) = ''" if is_string else "false"
    return (
        df.select(inline(array(*cells)))
        .groupBy("position", "value")
        .count()
        .selectExpr(
            "position",
            "count AS row_count",
            "if(value IS NULL, count, 0) AS null_count",
            f"if({is_blank}, count, 0) AS blank_count",
            "if(value IS NULL, 0, 1) AS distinct_count",
            "if(value IS NULL, 0, count) AS top_count",
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts of rows, nulls, blank strings and distinct values.

    `top_count` is the number of rows with the most frequent value, which reveals hot keys and placeholders.
    Each column is scanned once, and its values are counted in their native type before the shuffle.
    """
    positions_by_type = defaultdict(list)
    for position, field in enumerate(df.schema):
        positions_by_type[field.dataType].append(position)
    partial_counts = [
        _value_counts(df, positions, isinstance(data_type, StringType))
        for data_type, positions in positions_by_type.items()
    ]
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"),
        *(lit(0).alias(name) for name in _COUNT_COLUMNS),
    )
    return (
        reduce(DataFrame.unionByName, partial_counts, zero_counts)
        .groupBy("position")
        .agg(
            *(
                (F.max if name == "top_count" else F.sum)(name).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
        .select(lit(df.columns)[col("position")].alias("column_name"), *_COUNT_COLUMNS)
    )
