"""Helpers for applying operator results to documents while preserving their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a key that distinguishes documents even when ids are null or reused. Duplicate rows share a key."""
    return struct(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    ).alias("identity")


def wrap_with_result(docs: DataFrame, result: Column) -> DataFrame:
    """Nest each row in a `document` struct to avoid column name collisions, and add `result` as `finding`.

    The result goes through `explode` so that Spark does not recompute it for a downstream filter.
    """
    return docs.select(
        struct("*").alias("document"), explode(array(result)).alias("finding")
    )


def unwrap_documents(
    wrapped_df: DataFrame, text: Column | None = None, **extra_cols: Column
) -> DataFrame:
    """Flatten the `document` struct, replacing `text` if given. `extra_cols` add or overwrite columns by name."""
    document = col("document")
    schema = wrapped_df.schema["document"].dataType
    updates = {} if text is None else {"text": text}
    if updates and "n_chars" in schema.names:
        length = F.length(text).cast(schema["n_chars"].dataType)
        updates["n_chars"] = when(
            text.eqNullSafe(document["text"]), document["n_chars"]
        ).otherwise(length)
    for name, value in (updates | extra_cols).items():
        document = document.withField(name, value)
    return wrapped_df.select(document.alias("document")).select("document.*")


def deduplicate_documents(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one `document` per `identity`, as defined by `key`, so that joins on it have no hot keys.

    `keys_df` is a materialized table with the `identity` of every row, used to find duplicates. Only duplicates are
    aggregated, map-side first, and a corpus without any skips that step.
    """
    wrapped_df = docs.select(key, struct("*").alias("document"))
    duplicate_keys = materialize(
        keys_df.groupBy("identity").count().filter("count > 1"), "repeated-rows"
    )
    if duplicate_keys.isEmpty():
        return wrapped_df
    flagged_df = join_lookup(
        wrapped_df,
        duplicate_keys.withColumn("repeated", lit(True)),
        "identity",
        rows_per_key="count",
    )
    deduplicated_df = (
        flagged_df.filter("repeated")
        .groupBy("identity")
        .agg(min_by("document", to_json("document")))
    )
    return flagged_df.filter("repeated IS NULL").drop("repeated").union(deduplicated_df)
