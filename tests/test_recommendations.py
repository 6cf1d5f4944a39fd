"""Tests that rule pruning does not change the top recommendations. All purchases and rules are synthetic."""

import random

import pytest

from tests.helpers import collect_tuples
from tillroll.models import recommendations

SALES_SCHEMA = "customer_id bigint, product_name string"
RULES_SCHEMA = "product_a string, product_b string, confidence double"


def reference_recommendations(purchases, rules, n):
    expected = []
    for customer_id, purchased in purchases.items():
        best_by_product = {}
        for antecedent, consequent, confidence in sorted(
            rules, key=lambda rule: (-rule[2], rule[1], rule[0])
        ):
            if antecedent in purchased and consequent not in purchased:
                best_by_product.setdefault(
                    consequent, (consequent, antecedent, confidence)
                )
        expected += [
            (customer_id, rank, *row)
            for rank, row in enumerate(list(best_by_product.values())[:n], start=1)
        ]
    return sorted(expected)


def collect_recommendations(spark, purchases, rules, n):
    sales = spark.createDataFrame(
        [(key, name) for key, purchased in purchases.items() for name in purchased] * 2,
        SALES_SCHEMA,
    )
    return sorted(
        collect_tuples(
            recommendations.recommend_products(
                sales, spark.createDataFrame(rules, RULES_SCHEMA), n
            )
        )
    )


@pytest.mark.parametrize("n", [1, 5])
def test_matches_reference_with_tied_rules_and_large_purchase_histories(
    spark, no_broadcast, n
):
    rng = random.Random(n)
    names = [f"{rng.choice('aZé ')}{number}" for number in range(600)]
    rule_counts = [600, 600, 100, 100, *(rng.randrange(12) for _ in names[4:])]
    rules = [
        (antecedent, consequent, rng.randint(1, 6) / 6)
        for antecedent, rule_count in zip(names, rule_counts)
        for consequent in rng.sample(names, rule_count)
        if consequent != antecedent
    ]
    purchases = {
        key: set(rng.sample(names, rng.choice([1, 2, 6, 70, 597, 600])))
        for key in range(40)
    }
    ranked_rules = sorted(
        (-confidence, consequent)
        for antecedent, consequent, confidence in rules
        if antecedent == names[0]
    )
    purchases |= {
        depth: {names[0], *(product for _, product in ranked_rules[:depth])}
        for depth in (62, 64, 510, 597)
    }
    assert collect_recommendations(
        spark, purchases, rules, n
    ) == reference_recommendations(purchases, rules, n)


def test_aggregation_input_is_linear_in_purchase_count(spark, monkeypatch):
    rng = random.Random(1)
    names = [f"Mug {number}" for number in range(60)]
    rules = [
        (antecedent, consequent, rng.random())
        for antecedent in names
        for consequent in names
        if consequent != antecedent
    ]
    purchases = {key: set(rng.sample(names, 30)) for key in range(100)}
    row_counts = []
    original_breakdown = recommendations.breakdown

    def spy_breakdown(df, *keys, **measures):
        row_counts.append(df.count())
        return original_breakdown(df, *keys, **measures)

    monkeypatch.setattr(recommendations, "breakdown", spy_breakdown)
    assert collect_recommendations(
        spark, purchases, rules, 5
    ) == reference_recommendations(purchases, rules, 5)
    assert max(row_counts) <= 2 * 100 * 30
