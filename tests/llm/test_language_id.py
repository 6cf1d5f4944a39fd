import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import language_id, queries
from tillroll.llm.language_id import (
    LanguageProfiles,
    identify_language,
    train_language_profiles,
)
from tillroll.llm.segmentations import Lattice, Vocabulary

VOCABULARY = Vocabulary(
    [b" a", b"ab", b" ab", b"aba", b"ba", b"bab", "é".encode(), b"a b", b"\n\n"]
)
WORDS = [b"ababa", b"b", "éab".encode(), b"zz"]


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 3).T
    lattice = Lattice(VOCABULARY, WORDS)
    expected = [
        sum(
            probs[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(b" " + word)
        )
        for word in WORDS
    ]
    assert lattice.log_likelihoods(np.log(probs)[lattice.pieces]) == pytest.approx(
        np.log(expected)
    )


def test_training_matches_brute_force_expectation_maximisation(spark):
    texts = {"x": "Ababa b ababa", "y": "Éab zz"}
    profiles = train_language_profiles(
        make_documents_df(spark, list(texts.values()), lang=texts),
        VOCABULARY,
        iterations=2,
    )
    for lang_index, text in enumerate(texts.values()):
        probs = np.full(len(VOCABULARY.pieces), 1 / len(VOCABULARY.pieces))
        for _ in range(2):
            piece_counts = np.full(len(probs), 0.01)
            for segmentations in (
                enumerate_segmentations(f" {word}".encode())
                for word in text.lower().split()
            ):
                for piece_ids in segmentations:
                    np.add.at(
                        piece_counts,
                        piece_ids,
                        probs[piece_ids].prod()
                        / sum(probs[other].prod() for other in segmentations),
                    )
            probs = piece_counts / piece_counts.sum()
        assert profiles.log_probabilities[:, lang_index] == pytest.approx(
            np.log(probs), rel=1e-4
        )


def test_handles_edge_case_texts_ties_duplicate_rows_and_conflicting_columns(spark):
    train_df = make_documents_df(
        spark, ["ab", "ab", "zz zz", None, None], lang=["y", "x", None, "x", "y"]
    )
    profiles = train_language_profiles(
        with_conflicting_columns(train_df), VOCABULARY, iterations=1
    )
    predictions = by_id(
        identify_language(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "12 ?! 😀"]), profiles
        )
    )
    assert [row[1:] for row in predictions] == [("und", 0)] * 3 + [
        ("x", pytest.approx(0.5))
    ] * 6 + [("und", 0)]

    duplicates_df = with_conflicting_columns(
        make_documents_df(spark, ["ab"] * 3, doc_id=[1, 1, None], lang=["y", "y", None])
    )
    assert [
        row.lang_pred for row in identify_language(duplicates_df, profiles).collect()
    ] == ["x"] * 3
    assert identify_language(make_documents_df(spark, []), profiles).isEmpty()


def test_save_and_load_preserves_predictions(spark, tmp_path):
    docs = make_documents_df(
        spark, ["ab aba", "éab zz", "zz", "b"], lang=["x", "y", "y", None]
    )
    profiles = train_language_profiles(docs, VOCABULARY, iterations=1)
    profiles.save(spark, str(tmp_path))
    loaded = LanguageProfiles.load(spark, str(tmp_path))
    assert np.array_equal(loaded.log_probabilities, profiles.log_probabilities)
    assert by_id(identify_language(docs, loaded)) == by_id(
        identify_language(docs, profiles)
    )


def test_predicts_undetermined_without_training_labels(spark):
    profiles = train_language_profiles(
        make_documents_df(spark, []), VOCABULARY, iterations=1
    )
    assert identify_language(make_documents_df(spark, ["ab"]), profiles).collect() == [
        (0, "und", 0)
    ]


def test_downsampling_preserves_language_priors(spark):
    docs = make_documents_df(spark, ["ab"] * 300 + ["ab"], lang=["x"] * 300 + ["y"])
    profiles = train_language_profiles(
        docs, VOCABULARY, iterations=1, pseudo_count=1, documents_per_language=20
    )
    assert np.exp(profiles.log_priors) == pytest.approx([300 / 301, 1 / 301])
    seen_log_probs, unseen_log_probs = (
        profiles.log_probabilities[VOCABULARY.pieces.index(piece)]
        for piece in (b" ab", b"z")
    )
    piece_counts = np.exp(seen_log_probs - unseen_log_probs) - 1
    assert 10 < piece_counts[0] / piece_counts[1] < 30


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_profiles(
            make_documents_df(spark, ["a", "b"], lang=["x", "y"]), VOCABULARY
        )


def test_held_out_accuracy_on_sample_data(spark, data_root, tokenizer_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_root)}
    predictions = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 and not math.isnan(row.score) for row in predictions)
    match_counts = Counter(
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    )
    assert (
        len(predictions) == len(labels)
        and match_counts[True] / match_counts.total() > 0.97
    )
