"""A table range-partitioned by ID, with file pruning for selective lookups."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillroll.sources import tables
from tillroll.sources.schemas import create_empty_df

# Each range predicate is evaluated on every row read, so beyond this limit the cost outweighs the data skipping.
_MAX_RANGES = 16


class IdIndex:
    """Two tables under `folder`: `rows` holds the data, and `files` holds the minimum ID of each data file."""

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self._stored = tables.latest(spark, f"{folder}/rows")
        self._key = key
        self._files = (
            tables.read_table(spark, f"{folder}/files").toArrow().sort_by("first_id")
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return tables.find_latest_version(spark, f"{folder}/files") is not None

    @staticmethod
    def write(df: DataFrame, folder: str, key: str) -> None:
        """Write and index `df` as one sorted file per shuffle partition. `key` must be unique and non-null."""
        stored_df = tables.publish_version(
            df.repartitionByRange(key).sortWithinPartitions(key), f"{folder}/rows"
        ).read()
        files_df = stored_df.groupBy(col("_metadata.file_name").alias("name")).agg(
            F.min(key).alias("first_id")
        )
        tables.publish_version(files_df, f"{folder}/files")

    def look_up(self, ids_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `ids_df`. Note that `ids_df` is evaluated twice."""
        spark = ids_df.sparkSession
        key = self._key
        schema = self._stored.read().schema
        first_ids = self._files["first_id"].to_numpy()

        @arrow_udf("long")
        def find_file_index(lookup_ids: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(first_ids, lookup_ids.to_numpy(), "right") - 1
            )

        ranges = (
            ids_df.select(key, find_file_index(key).alias("file"))
            .groupBy("file")
            .agg(F.min(key), F.max(key))
            .collect()
        )
        paths = [
            f"{self._stored.path()}/{self._files['name'][file_idx]}"
            for file_idx, _, _ in ranges
            if file_idx >= 0
        ]
        if not paths:
            return create_empty_df(spark, schema)
        df = spark.read.schema(schema).parquet(*paths)
        if len(ranges) <= _MAX_RANGES:
            df = df.filter(
                " OR ".join(
                    f"{key} BETWEEN {min_id} AND {max_id}"
                    for _, min_id, max_id in ranges
                )
            )
        return df.join(ids_df, key, "left_semi")
