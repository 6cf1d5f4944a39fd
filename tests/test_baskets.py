"""Compare the pruned and chunked basket operators with brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, when

from tests.helpers import (
    assert_same_rows,
    rows_from_columns,
    make_cleaned_sales_df,
    collect_tuples,
)
from tillroll.operators import itemsets, pairs
from tillroll.operators.components import connected_components
from tillroll.reports import baskets as reports


def random_baskets(seed):
    """Generate many small baskets skewed toward popular items, plus too many large ones for pruning to skip them all."""
    rng = random.Random(seed)
    items = [f"item {index}" for index in range(45)]
    popularity = [1 / rank for rank in range(1, len(items) + 1)]
    sizes = [
        *(rng.randint(1, 4) for _ in range(150)),
        *(rng.randint(10, 18) for _ in range(8)),
    ]
    return [rng.choices(items, popularity, k=size) for size in sizes]


def make_baskets(spark, contents):
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, items in enumerate(contents)
        for item in items
    ]
    null_key_rows = [{"basket": None, "item": item} for item in contents[-1]]
    return pairs.Baskets(
        spark.createDataFrame(pa.Table.from_pylist([*rows, *null_key_rows]))
    )


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK_ITEMS", 4)


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_frequent_pairs(spark, small_chunks, min_baskets):
    contents = random_baskets(min_baskets)
    item_counts = Counter(item for items in contents for item in set(items))
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    baskets = make_baskets(spark, contents)
    assert baskets.count == len(contents)
    assert_same_rows(
        pairs.find_frequent_pairs(baskets, min_baskets).collect(), expected
    )


@pytest.mark.parametrize(
    "contents",
    [
        random_baskets(2),
        [
            ["bulk"] * 400 + [f"one-off {index}" for index in range(60)],
            *random_baskets(3),
        ],
        [*([f"loner {index}"] * 30 for index in range(40)), *random_baskets(4)],
        [
            *([f"z{index}"] for index in range(40)),
            [f"z{index}" for index in range(40)],
            list("badc"),
            list("ez"),
        ],
    ],
    ids=[
        "ordinary",
        "light partners of a heavy item",
        "heavy items that pair with nothing",
        "light ties",
    ],
)
def test_top_weighted_pairs(spark, small_chunks, contents):
    weights = Counter()
    for items in contents:
        for (a, count_a), (b, count_b) in permutations(Counter(items).items(), 2):
            weights[a, b] += count_a * count_b
    expected = sorted(
        ((*pair, weight) for pair, weight in weights.items()),
        key=lambda row: (-row[2], row),
    )
    assert (
        collect_tuples(pairs.find_top_weighted_pairs(make_baskets(spark, contents), 11))
        == expected[:11]
    )


def test_top_pairs_reaggregate_only_oversized_baskets(spark, small_chunks, monkeypatch):
    reaggregated_ids = set()
    original_gather = pairs._gather

    def spy_on_gather(lines, *keys):
        reaggregated_ids.update(row["basket"] for row in lines.collect())
        return original_gather(lines, *keys)

    monkeypatch.setattr(pairs, "_gather", spy_on_gather)
    baskets = make_baskets(spark, ["abcde", "aaaab", "aabb", *["ac"] * 20, "d"])
    assert collect_tuples(pairs.find_top_weighted_pairs(baskets, 3)) == [
        ("a", "c", 21),
        ("c", "a", 21),
        ("a", "b", 9),
    ]
    assert reaggregated_ids == {0, 1}


def test_top_pairs_unchanged_with_broadcast_disabled(spark, small_chunks, no_broadcast):
    baskets = make_baskets(spark, ["abcde", "aaaab", "aabb", *["ac"] * 20, "d"])
    assert baskets.count == 24
    assert collect_tuples(pairs.find_top_weighted_pairs(baskets, 3)) == [
        ("a", "c", 21),
        ("c", "a", 21),
        ("a", "b", 9),
    ]


@pytest.mark.parametrize(
    "short_tail", [1, 5, 16], ids=["level by level", "mixed", "all at once"]
)
def test_frequent_itemsets(spark, monkeypatch, short_tail):
    monkeypatch.setattr(itemsets, "_SHORT_TAIL", short_tail)
    monkeypatch.setattr(itemsets, "_FEW_SUBSETS", 2**16)
    contents = random_baskets(5)
    counts = Counter(
        subset
        for items in contents
        for size in range(2, 17)
        for subset in combinations(sorted(set(items)), size)
    )
    actual = itemsets.frequent_itemsets(
        make_baskets(spark, contents).lines, 3
    ).collect()
    assert_same_rows(
        [(tuple(items), n) for items, n in actual],
        [row for row in counts.items() if row[1] >= 3],
    )
    assert max(len(items) for items, _ in actual) >= 4


def test_skewed_basket_is_not_expanded_into_pairs(spark):
    """All 30,000 products in the largest basket are frequent, so expanding it would generate 450 million pairs."""
    sales = spark.range(150_000).select(
        when(col("id") < 30_000, -1).otherwise(floor(col("id") / 2)).alias("basket_id"),
        (col("id") % 30_000).cast("string").alias("product_name"),
    )
    sales = sales.unionByName(sales.filter("basket_id = -1"))
    rules = reports.product_association_rules(sales)
    assert collect_tuples(rules.groupBy("basket_count", "confidence").count()) == [
        (5, 1.0, 30_000)
    ]


def test_top_pairs_handle_large_basket_with_all_pairs_tied(spark):
    """Brute-force counting would enumerate 800 million pairs."""
    sales = spark.range(10_000, 50_000).select(
        lit(1).alias("basket_id"), col("id").alias("product_name")
    )
    assert collect_tuples(reports.product_pairs(sales)) == [
        (10_000, product_b, 1) for product_b in range(10_001, 10_011)
    ]


def test_bundles_handle_basket_with_1000_frequent_products(spark):
    sales = spark.range(5000).select(
        when(col("id") < 1000, -1).otherwise(floor(col("id") / 2)).alias("basket_id"),
        (col("id") % 1000).cast("string").alias("product_name"),
    )
    bundles = reports.frequent_product_bundles(sales)
    assert collect_tuples(bundles.groupBy("bundle_size", "basket_count").count()) == [
        (2, 5, 500)
    ]


def test_pairs_count_duplicate_lines_and_require_matching_basket_key(spark):
    sales = make_cleaned_sales_df(
        spark, rows_from_columns(basket_id=[1, 1, 1, 2, 2, 2], product_name="AABABC")
    )
    assert collect_tuples(reports.product_pairs(sales, n=3)) == [
        ("A", "B", 3),
        ("B", "A", 3),
        ("A", "C", 1),
    ]
    assert reports.product_pairs(sales, basket="transaction_id").isEmpty()


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(120), range(200, 260), range(300, 302)]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((200, leaf) for leaf in groups[1][1:]),
        (301, 300),
        (300, 301),
    ]
    labels = connected_components(
        spark.createDataFrame(pa.table(dict(zip(["node_a", "node_b"], zip(*edges)))))
    )
    components = (
        labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [list(group) for group in groups]
