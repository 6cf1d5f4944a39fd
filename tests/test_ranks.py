import statistics
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from pyspark.sql.functions import col

from tillroll.operators.ranks import Distribution, Ranking

CENTS = strategies.one_of(
    strategies.integers(-300, 300), strategies.integers(-(10**10) + 1, 10**10 - 1)
)


def make_amounts_df(spark, cents):
    values = [
        None if amount is None else Decimal(amount).scaleb(-2) for amount in cents
    ]
    return spark.createDataFrame(
        pa.table({"amount": pa.array(values, pa.decimal128(10, 2))})
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(cents=strategies.lists(CENTS, min_size=2, max_size=60))
@example(cents=[5] * 9)
@example(cents=[10**10 - 1 - offset for offset in (0, 1, 2, 3, 5, 10**6, 10**7)])
def test_quantiles_match_standard_library(spark, cents):
    percentiles = statistics.quantiles(
        [Fraction(amount, 100) for amount in cents], n=100, method="inclusive"
    )
    result = Distribution(
        make_amounts_df(spark, [*cents, None]), col("amount")
    ).quantiles(0.25, 0.75, 0.9)
    assert [Fraction(value) for value in result] == [
        percentiles[24],
        percentiles[74],
        percentiles[89],
    ]


@pytest.mark.parametrize(
    ("cents", "expected"), [([], None), ([None], None), ([250], Decimal("2.5"))]
)
def test_quantiles_of_empty_null_or_single_value_input(spark, cents, expected):
    assert (
        Distribution(make_amounts_df(spark, cents), col("amount")).quantiles(0, 0.5, 1)
        == [expected] * 3
    )


def test_quantiles_treat_weights_as_frequencies(spark):
    df = spark.createDataFrame(
        pa.table({"value": [1, 2, 9], "weight": [10**12, 1, 10**12]})
    )
    assert Distribution(df, col("value"), col("weight")).quantiles(0.25, 0.5, 0.75) == [
        1,
        2,
        9,
    ]


def test_distinguishes_integers_beyond_double_precision(spark):
    values = [-(2**63), -(2**63) + 1, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    distribution = Distribution(
        spark.createDataFrame(pa.table({"id": values})), col("id")
    )
    assert [run.value for run in distribution.runs_at(range(5))] == values


def test_rejects_out_of_range_quantiles_and_ranks(spark):
    distribution = Distribution(make_amounts_df(spark, [1, 2]), col("amount"))
    with pytest.raises(ValueError):
        distribution.quantiles(90)
    with pytest.raises(IndexError):
        distribution.runs_at([2])


def test_ranking_breaks_ties_and_sorts_nulls_last_at_every_cutoff(spark):
    sorted_rows = [(1, 8), (5, 2), (5, 3), (5, None), (7, 1), (None, 4), (None, 6)]
    df = spark.createDataFrame(pa.table(dict(zip(["value", "id"], zip(*sorted_rows)))))
    ranking = Ranking(df, col("value"), col("id"))
    cutoffs = range(len(sorted_rows) + 2)
    result = df.select("value", "id", *map(ranking.among_first, cutoffs)).collect()
    for value, row_id, *top_n_flags in result:
        assert top_n_flags == [
            sorted_rows.index((value, row_id)) < cutoff for cutoff in cutoffs
        ]
