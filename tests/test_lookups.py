import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, repeat, spark_partition_id

from tests.helpers import assert_same_table, physical_plan, settings
from tillroll.operators import lookups
from tillroll.operators.lookups import fits_broadcast, join_lookup

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame where a third of the rows are duplicates with key 7 and a third have a null key."""
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(9000, numPartitions=48).select(
        lit("sale").alias("note"), key.alias("key")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(1, 5000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, skewed, lookup, how):
    joined = join_lookup(skewed, lookup, "key", how)
    assert joined.columns[:2] == skewed.columns
    assert_same_table(
        joined.toArrow(),
        skewed.join(lookup, "key", how).select(joined.columns).toArrow(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, no_broadcast, skewed, lookup
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_stats = (
            join_lookup(skewed, lookup, "key")
            .groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
        )
        assert (
            max(row_count for _, row_count, _ in partition_stats.collect()) < 9000 / 4
        )


def test_large_lookup_falls_back_to_sort_merge_join(
    no_broadcast, monkeypatch, skewed, lookup
):
    assert "ShuffledHashJoin" in physical_plan(join_lookup(skewed, lookup, "key"))
    monkeypatch.setattr(lookups, "_HASHED_BYTES_PER_PARTITION", 100)
    assert "SortMergeJoin" in physical_plan(join_lookup(skewed, lookup, "key"))


def test_small_lookup_avoids_shuffle(skewed, lookup):
    assert "hashpartitioning" not in physical_plan(join_lookup(skewed, lookup, "key"))


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("30000", False), ("30KB", False), ("1m", True)],
)
def test_broadcast_size_check_accounts_for_string_length(spark, threshold, fits):
    long_names = spark.range(10).select(repeat(lit("x"), 4000).alias("name"))
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert fits_broadcast(long_names) is fits


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("words", "key_type"), [(2**20, "bigint"), (3, "bigint"), (2**20, "int")]
)
def test_filter_by_keys_matches_plain_join(
    no_broadcast, monkeypatch, skewed, lookup, how, words, key_type
):
    monkeypatch.setattr(lookups, "_MAX_FILTER_WORDS", words)
    keys = lookup.select(col("key").cast(key_type))
    expected = skewed.join(keys, "key", how).select(skewed.columns)
    assert_same_table(
        lookups.filter_by_keys(skewed, keys, "key", how).toArrow(), expected.toArrow()
    )
