"""Standardization of categorical values that differ only in case, whitespace or Unicode normalization form."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    pandas_udf,
    struct,
)

from tillroll.operators.lookups import fits_broadcast, join_lookup
from tillroll.sources.scratch import materialize

CATEGORY_COLUMNS = (
    "payment_method",
    "city",
    "store_type",
    "customer_gender",
    "product_name",
    "region",
    "returned",
)

# Matches runs of characters with the Unicode White_Space property.
_WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def _normalize_spelling(spelling: Column) -> Column:
    """Return the NFC spelling with whitespace collapsed and trimmed (`tidied`) and its lowercase form (`category`).

    Uses a pandas UDF because Spark has no Unicode normalization. The UDF is nested so that it is serialized
    by value and executors do not need this package installed.
    """

    @pandas_udf("tidied string, category string")
    def normalize(spellings: pd.Series) -> pd.DataFrame:
        normalized = (
            spellings.str.normalize("NFC")
            .str.replace(_WHITE_SPACE, " ", regex=True)
            .str.strip(" ")
        )
        return pd.DataFrame({"tidied": normalized, "category": normalized.str.lower()})

    return normalize(spelling)


def build_spelling_mapping(
    sales: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Materialize the mapping from variant to canonical spellings, so that replacements can be reviewed.

    Returns `column_name`, `spelling`, `standard_spelling` and `row_count`. The canonical spelling is the category's
    most frequent normalized spelling, with ties going to the smallest. Blank strings map to null. Only distinct
    spellings are passed to the Python UDF.
    """
    spellings = (
        sales.unpivot([], list(columns), "column_name", "spelling")
        .where(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("forms", _normalize_spelling(col("spelling")))
        .select("column_name", "spelling", "row_count", "forms.*")
    )
    spellings = materialize(spellings, "spellings")
    most_common = min_by("tidied", struct(-col("rows"), "tidied"))
    canonical_spellings = (
        spellings.groupBy("column_name", "category", "tidied")
        .agg(F.sum("row_count").alias("rows"))
        .groupBy("column_name", "category")
        .agg(nullif(most_common, lit("")).alias("standard_spelling"))
    )
    mapping = (
        spellings.join(canonical_spellings, ["column_name", "category"])
        .where(~col("spelling").eqNullSafe(col("standard_spelling")))
        .select("column_name", "spelling", "standard_spelling", "row_count")
    )
    return materialize(mapping, "spelling-changes")


def standardize_categories(
    sales: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Map each value to its category's most common spelling and blanks to null. Matching is accent-sensitive."""
    mapping = build_spelling_mapping(sales, columns)
    can_broadcast = fits_broadcast(mapping)
    joined = sales
    for name in columns:
        # Canonical spellings are never empty, so "" is a safe sentinel for null. A null after the join means no change.
        replacements = mapping.where(col("column_name") == name).select(
            "spelling", "standard_spelling"
        )
        replacements = replacements.fillna("").toDF(name, f"_{name}")
        if can_broadcast:
            joined = joined.join(broadcast(replacements), name, "left")
        else:
            joined = join_lookup(joined, replacements, name, keys_from=sales)
    standardized_columns = {
        name: nullif(coalesce(f"_{name}", name), lit("")) for name in columns
    }
    return joined.withColumns(standardized_columns).select(sales.columns)
