import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    lower_ascii,
    random_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_text_words,
)
from tillroll.llm import language_model, queries
from tillroll.llm.bloom import Codebook
from tillroll.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tillroll.llm.unigrams import score_unigrams

END_TOKEN = None
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *["The cat sat on the mat"] * 9,
    "the dog sat on the cat",
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    "mat the on sat cat the",
    "unseen words only",
    random_prose("new"),
]


def tokens_of(text):
    return [*split_text_words(lower_ascii(text)), END_TOKEN]


def reference_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total()
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


def reference_ngram_scores(texts, training_texts, order):
    """Score texts with a reference n-gram model that quantises exact counts from a dictionary."""
    counts = Counter()
    for tokens in ((END_TOKEN, *tokens_of(text)) for text in training_texts):
        for stop in range(2, len(tokens) + 1):
            counts.update(
                tokens[stop - size : stop] for size in range(1, min(order, stop) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)

    def get_quantised_count(ngram):
        quantised = (
            counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2
        )
        return min(quantised, total)

    for tokens in ((END_TOKEN, *tokens_of(text)) for text in texts):
        score = 0
        for stop in range(2, len(tokens) + 1):
            prob = (get_quantised_count(tokens[stop - 1 : stop]) + 0.1) / (
                total + 0.1 * (len(unigram_counts) + 1)
            )
            for size in range(2, min(order, stop) + 1):
                if context_count := get_quantised_count(tokens[stop - size : stop - 1]):
                    prob = (
                        get_quantised_count(tokens[stop - size : stop]) / context_count
                        + prob
                    ) / 2
            score += math.log10(prob)
        yield score


def test_counts_are_quantised_on_a_log_scale():
    levels = Codebook().levels(np.array([0, 1, 2, 3, 4, 7, 8, 2**40]))
    assert list(levels) == [0, 1, 2, 2, 3, 3, 4, 41]
    assert list(Codebook().counts(levels[:6])) == [0, 1, 2.5, 2.5, 5.5, 5.5]


@pytest.mark.parametrize("order", [1, 3])
def test_large_bloom_filter_matches_reference_scores(spark, order):
    model = train_language_model(
        make_documents_df(spark, TRAINING_TEXTS), order, bits_per_entry=2000
    )
    scores = [
        row.score
        for row in by_id(
            score_documents(make_documents_df(spark, SCORING_TEXTS), model)
        )
    ]
    assert scores == pytest.approx(
        list(reference_ngram_scores(SCORING_TEXTS, TRAINING_TEXTS, order)), rel=1e-4
    )


@pytest.mark.parametrize(
    "bundle_bytes", [10**7, 2000], ids=["one bundle", "more bundles than shards"]
)
def test_default_bloom_filter_approximates_reference_with_or_without_broadcast(
    spark, monkeypatch, no_broadcast, bundle_bytes
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 50_000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUNDLE", bundle_bytes)
    model = train_language_model(make_documents_df(spark, TRAINING_TEXTS))
    docs = make_documents_df(spark, SCORING_TEXTS)
    broadcast_rows = by_id(score_documents(docs, model))
    joined_rows = by_id(score_documents(docs, model, max_broadcast_bytes=0))
    assert broadcast_rows == joined_rows
    assert sum(row.score for row in broadcast_rows) == pytest.approx(
        sum(reference_ngram_scores(SCORING_TEXTS, TRAINING_TEXTS, 2)), rel=0.02
    )
    assert model.counts.n_bytes < 3 * 2 * sum(
        len(tokens_of(text)) for text in TRAINING_TEXTS
    )


def test_saved_model_scores_held_out_text_higher_than_shuffled_text(spark, tmp_path):
    rng = random.Random(0)
    sentences = [random_prose(seed, 6) for seed in range(40)]
    texts = [" ".join(rng.choices(sentences, k=10)) for _ in range(60)]
    shuffled_texts = [
        " ".join(rng.sample(split_text_words(text), 60)) for text in texts[50:]
    ]
    train_language_model(make_documents_df(spark, texts[:50])).save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    rows = by_id(
        score_documents(make_documents_df(spark, texts[50:] + shuffled_texts), model)
    )
    assert min(row.score for row in rows[:10]) > max(row.score for row in rows[10:])


@pytest.mark.parametrize("max_frequent", [10**6, 5000])
def test_unigram_scores_are_exact_whether_tokens_are_broadcast_or_joined(
    spark, no_broadcast, max_frequent
):
    rows = by_id(
        score_unigrams(
            make_documents_df(spark, SCORING_TEXTS),
            make_documents_df(spark, TRAINING_TEXTS),
            max_frequent,
        )
    )
    assert [row[1:] for row in rows] == list(
        reference_unigram_scores(SCORING_TEXTS, TRAINING_TEXTS)
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 1)
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a b"] * 3, doc_id=[1, 1, None])
    )
    empty_df = make_documents_df(spark, [])
    model = train_language_model(docs)
    for scored_df in (
        score_documents(docs, model),
        score_documents(docs, model, 0),
        score_unigrams(docs, docs),
    ):
        scores = [row.score for row in scored_df.collect()]
        assert scores == scores[:1] * 3 and scores[0] < 0
    empty_model = train_language_model(empty_df)
    for max_broadcast_bytes in (language_model.MAX_BROADCAST_BYTES, 0):
        assert score_documents(empty_df, model, max_broadcast_bytes).isEmpty()
        assert (
            score_documents(docs, empty_model, max_broadcast_bytes).first().score == 0
        )
    assert score_unigrams(empty_df, docs).isEmpty()
    assert score_unigrams(docs, empty_df).first()[1:] == (3, 0, 0, pytest.approx(0))


def test_language_model_scores_query_on_sample_data(spark, data_root):
    docs = sorted(read_sample_rows(data_root), key=lambda row: row["doc_id"])
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in docs]
    texts = [row["text"] for row in docs]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    rows = by_id(queries.language_model_scores(spark, f"{data_root}/sf0.01"))
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(
        reference_unigram_scores(texts, training_texts)
    )
    relative_errors = [
        abs(row.score / expected - 1)
        for row, expected in zip(rows, reference_ngram_scores(texts, training_texts, 2))
    ]
    assert np.mean(relative_errors) < 0.02
