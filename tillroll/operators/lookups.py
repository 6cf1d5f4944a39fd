"""Skew-aware joins between a large table and a lookup table with one row per key.

Lookups such as customer totals grow with the data, so their size is measured before broadcasting. Above the
session's `spark.sql.autoBroadcastJoinThreshold`, a shuffle join is used instead, with hot and null keys salted.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

# Target number of rows per salt value of a key.
ROWS_PER_SALT = 10_000
_MAX_SALTS = 20_000
# Keys past this limit each hold under 0.01% of the rows and are left to AQE skew join handling.
_MAX_SALTED_KEYS = 10_000

# Maximum lookup size per shuffle partition for a shuffle hash join, which avoids sorting the large side.
_HASHED_BYTES_PER_PARTITION = 32 * 1024**2

# Bloom filter sizing, in 64-bit words. The false positive rate is about 1%, and rises once the size cap is reached.
_KEYS_PER_FILTER_WORD = 4
_BITS_PER_FILTER_KEY = 3
_MAX_FILTER_WORDS = 2**20

_WORD_BYTES = 8
_BYTE_UNITS = "bkmgtp"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(rf"(-?\d+)([{_BYTE_UNITS}]?)b?", setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit or "b")


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            lit(_WORD_BYTES),
        )
    if isinstance(kind, (StringType, BinaryType, ArrayType)):
        return _WORD_BYTES + coalesce(octet_length(value.cast("string")), lit(0))
    return lit(_WORD_BYTES * (3 if isinstance(kind, DecimalType) else 1))


def _measure_bytes(lookup: DataFrame) -> int:
    """Estimate a table's in-memory size, which can be many times the size of its compressed files."""
    [[size_bytes]] = lookup.agg(
        F.sum(_value_bytes(struct(*lookup.columns), lookup.schema))
    ).collect()
    return size_bytes or 0


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    return _measure_bytes(lookup) <= _get_broadcast_threshold(lookup.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    rows_per_key: str | None = None,
    keys_from: DataFrame | None = None,
    hot_keys: bool = True,
    optional: bool = False,
) -> DataFrame:
    """Join `lookup` to `rows` on `key` with a left, inner, left_semi or left_anti join. Null keys never match.

    `lookup` is scanned more than once, so it should be materialized. The columns of `rows` come first, in order.

    Hot keys are detected by counting the keys in `rows`, or in `keys_from` if that has the same keys and is cheaper
    to scan. If the lookup already has the counts, pass that column's name as `rows_per_key`; it is excluded from the
    join. If the non-null keys in `rows` are unique, pass `hot_keys=False` to skip the count.

    An `optional` left join deduplicates the lookup keys, so Spark can eliminate the join if no lookup column is used.
    """
    spark = rows.sparkSession
    lookup_values = lookup.drop(rows_per_key) if rows_per_key else lookup
    size_bytes = _measure_bytes(lookup_values)
    if size_bytes <= _get_broadcast_threshold(spark):
        joined = rows.join(
            broadcast(
                lookup_values.dropDuplicates([key]) if optional else lookup_values
            ),
            key,
            how,
        )
    else:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        join_hint = (
            "shuffle_hash"
            if size_bytes <= num_partitions * _HASHED_BYTES_PER_PARTITION
            else "merge"
        )
        key_source = rows if keys_from is None else keys_from
        key_counts = (
            lookup.select(key, rows_per_key)
            if rows_per_key
            else key_source.groupBy(key).count()
        )
        key_counts = key_counts.toDF(key, "_rows").filter(lit(hot_keys))
        joined = _salted_join(
            rows, lookup_values, key, how, key_counts, join_hint, optional
        )
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches, using a broadcast Bloom filter of `keys`."""
    num_words = min(keys.count() // _KEYS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words))
    offsets = (
        pmod(xxhash64(key, lit(seed)), lit(64)).cast("int")
        for seed in range(_BITS_PER_FILTER_KEY)
    )
    mask = lit(0).cast("bigint")
    for offset in offsets:
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), offset))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col(key).isNotNull() & col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, **options
) -> DataFrame:
    """Run a left_semi or left_anti `join_lookup` with `options`, optimized for keys that match few rows.

    If the key set is too large to broadcast, only the rows that pass a Bloom filter are shuffled and joined. `rows` is
    then scanned more than once, so it should be cheap to read.
    """
    keys = lookup.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, how).select(rows.columns)
    # Skip the Bloom filter on a type mismatch: equal keys of different types hash differently.
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows.join(keys, key, how).select(rows.columns)
    candidates, unmatched = _split_by_bloom_filter(rows, keys, key)
    joined = join_lookup(candidates, lookup, key, how, **options)
    return joined if how == "left_semi" else unmatched.unionByName(joined)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    counts: DataFrame,
    join_hint: str,
    optional: bool,
) -> DataFrame:
    """Shuffle join on (key, salt), replicating each hot key's lookup row once per salt.

    A row's salt is derived from its input partition ID. Unlike a row hash, this also spreads exact duplicates;
    unlike a random number, it is deterministic across task retries.
    """
    # Identify hot keys by hash to bound the broadcast size even for long strings. A collision only salts an
    # extra key, consistently on both sides.
    salt_counts = (
        counts.filter(col("_rows") > ROWS_PER_SALT)
        .select(xxhash64(key).alias("_hash"), "_rows")
        .orderBy(desc("_rows"), "_hash")
        .limit(_MAX_SALTED_KEYS)
        .groupBy("_hash")
        .agg(
            least(ceil(F.max("_rows") / ROWS_PER_SALT), lit(_MAX_SALTS))
            .cast("int")
            .alias("_salts")
        )
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", xxhash64(key)).join(
            broadcast(salt_counts), "_hash", "left"
        )

    num_salts = coalesce("_salts", lit(1))
    partition_id = spark_partition_id()
    left = add_salt_counts(rows).withColumn(
        "_salt",
        when(col(key).isNull(), partition_id).otherwise(partition_id % num_salts),
    )
    right = add_salt_counts(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    left, right = (df.drop("_hash", "_salts") for df in (left, right))
    if optional:
        right = right.dropDuplicates([key, "_salt"])
    return left.join(right.hint(join_hint), [key, "_salt"], how).drop("_salt")
