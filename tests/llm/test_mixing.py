import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    by_id,
    make_documents_df,
    random_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_text_words,
)
from tillroll.llm import queries
from tillroll.llm.apportionment import apportion_sainte_lague
from tillroll.llm.mixing import (
    MixConfig,
    allocate_blocks,
    mix_documents,
    plan_mix,
    round_robin_weights,
)


def make_weights_df(spark, source_weights):
    sources = pa.array(source_weights, pa.string())
    return spark.createDataFrame(
        pa.table({"source": sources, "weight": list(source_weights.values())})
    )


def reference_targets(sizes):
    """Allocate target word counts by weight, redistributing the excess until no source exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        ) / sum(uncapped_weights.values())
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(words_per_weight * weight)
                for source, weight in uncapped_weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_sources
        }


def assert_plan_matches_config(plan, texts, sources):
    sizes, sampled_sizes = Counter(), Counter()
    for row, text, source in zip(plan, texts, sources, strict=True):
        assert (
            row.size == len(split_text_words(text)) and 0 <= row.taken <= 2 * row.size
        )
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
    targets = reference_targets(sizes)
    assert {row.source: row.source_size for row in plan} == dict(sizes)
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)


@pytest.mark.parametrize("house", [0, 7, 1003])
def test_sainte_lague_matches_sequential_allocation(spark, house):
    votes = [53_000, 24_000, 23_000, 23_000, 0, 300, 100, 100, 100, 60, 60, 60, 60]
    divisors = range(1, 2 * house, 2)
    quotients = sorted(
        (-Fraction(count, divisor), party)
        for party, count in enumerate(votes)
        for divisor in divisors
    )
    parties_df = spark.createDataFrame(
        pa.table({"party": list(range(len(votes))), "votes": votes})
    )
    seats = Counter(
        {
            row.party: row.seats
            for row in apportion_sainte_lague(parties_df, "votes", house).collect()
        }
    )
    assert seats == Counter(party for _, party in quotients[:house])


def test_plan_approximates_targets_for_edge_case_texts_and_sources(spark):
    sources = ["empty", "empty", "a", "tiny", None, "😀", "\uffff", "Z", "a"]
    docs = make_documents_df(spark, EDGE_CASE_TEXTS, source=sources)
    assert_plan_matches_config(
        by_id(plan_mix(docs, round_robin_weights(docs, (3, 1, 2)))),
        EDGE_CASE_TEXTS,
        sources,
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [random_prose(seed, rng.randint(1, 300)) for seed in range(60)]
    docs = make_documents_df(
        spark, texts, source=["a", "b", "c", "rare", "unweighted"] * 12
    )
    return docs, make_weights_df(spark, {"a": 30, "b": 20, "c": 10, "rare": 0.5})


def test_every_shard_matches_its_block_quotas(spark, corpus):
    config = MixConfig(scale=0.6, block_words=16, min_blocks=2, shard_words=500)
    plan = plan_mix(*corpus, config)
    quotas = {
        (row.source, row.shard): row.blocks
        for row in allocate_blocks(plan, corpus[1], config).quotas().collect()
    }
    word_counts_df = (
        plan.select("source", inline("pieces"))
        .groupBy("source", "shard")
        .sum("n_words")
    )
    assert {
        (source, shard): n_words / 16
        for source, shard, n_words in word_counts_df.collect()
    } == quotas
    assert {source for source, _ in quotas} == {"a", "b", "c", "rare"}
    for source in "abc":
        source_quotas = [
            blocks for (name, _), blocks in quotas.items() if name == source
        ]
        assert len(source_quotas) > 5 and max(source_quotas) - min(source_quotas) <= 1


def test_plan_depends_on_seed_but_not_partitioning(corpus, no_broadcast):
    docs, weights_df = corpus
    baseline = by_id(plan_mix(docs, weights_df, MixConfig(scale=0.5)))
    assert (
        by_id(plan_mix(docs.repartition(5), weights_df, MixConfig(scale=0.5)))
        == baseline
    )
    assert by_id(plan_mix(docs, weights_df, MixConfig(scale=0.5, seed=1))) != baseline


def test_mix_contains_planned_words_with_duplicate_rows_and_null_ids(
    spark, no_broadcast
):
    texts = [random_prose(1, 700)] * 2 + [" " + random_prose(2, 100), None]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, texts, doc_id=[1, 1, None, None], source=["a", "a", None, None]
        )
    )
    config = MixConfig(scale=2, block_words=2, shard_words=500)
    mixed_df = mix_documents(
        docs.withColumn("mix_epoch", lit("old")),
        make_weights_df(spark, {"a": 1, None: 1}),
        config,
    )
    rows = mixed_df.collect()
    assert all(
        len(split_text_words(row.text)) == row.mix_words
        and row.n_chars == len(row.text)
        for row in rows
    )
    for epoch in (0, 1):
        word_counts = Counter(
            word
            for row in rows
            if row.mix_epoch == epoch
            for word in split_text_words(row.text)
        )
        assert word_counts == Counter(
            word for text in texts for word in split_text_words(text)
        )
    assert_conflicting_columns_preserved(mixed_df, docs)
    assert "Python" not in physical_plan(mixed_df) and "Arrow" not in physical_plan(
        mixed_df
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_plan_allocates_no_words_for_empty_or_blank_corpus(spark, texts):
    docs = make_documents_df(spark, texts)
    plan = plan_mix(docs, round_robin_weights(docs, (1,)))
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(texts)


def test_source_mix_query_on_sample_data(spark, data_root):
    docs = sorted(read_sample_rows(data_root), key=lambda row: row["doc_id"])
    plan = by_id(queries.source_mix(spark, f"{data_root}/sf0.01"))
    assert_plan_matches_config(
        plan, [row["text"] for row in docs], [row["source"] for row in docs]
    )
