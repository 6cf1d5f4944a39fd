import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import queries, token_counts
from tillroll.llm.token_counts import TokenCounter, count_tokens, read_cache

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\ufeff'a1.é汉😀\x00"]
FRAGMENTS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


def reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, tokenizer_dir, tmp_path, name):
    path = f"{tokenizer_dir}/{name}"
    rows = by_id(
        count_tokens(
            make_documents_df(spark, EDGE_CASE_TEXTS), TokenCounter(path), str(tmp_path)
        )
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]
    assert [row.n_tokens for row in rows] == list(
        map(reference_token_counter(path), EDGE_CASE_TEXTS)
    )


def test_per_word_counting_matches_full_text_tokenization(byte_level):
    counter = TokenCounter(byte_level)
    reference_count = reference_token_counter(byte_level)

    @settings(max_examples=1500, deadline=None, database=None)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
    def assert_counts_match(text):
        assert list(counter.count([text.encode(), b"", text.encode()])) == [
            reference_count(text),
            0,
            reference_count(text),
        ]

    assert_counts_match()


def test_encodes_only_distinct_cache_misses(
    spark, byte_level, tokenizer_dir, tmp_path, monkeypatch, no_broadcast
):
    counter = TokenCounter(byte_level)
    cache_dir = str(tmp_path)
    first_batch = with_conflicting_columns(
        make_documents_df(
            spark, ["a b", "a b", "a b", None, ""], doc_id=[1, 1, None, 2, 2]
        )
    )
    assert [
        row[2:] for row in by_id(count_tokens(first_batch, counter, cache_dir))
    ] == [(n, False) for n in (2, 2, 0, 0, 2)]
    assert read_cache(spark, cache_dir, counter).count() == 2

    second_batch = make_documents_df(spark, ["a b", "c d e"])
    assert [
        row[2:] for row in by_id(count_tokens(second_batch, counter, cache_dir))
    ] == [(2, True), (3, False)]
    assert read_cache(spark, cache_dir, counter).count() == 3
    assert read_cache(
        spark, cache_dir, TokenCounter(f"{tokenizer_dir}/word_bpe_49k.json")
    ).isEmpty()

    monkeypatch.setattr(token_counts, "_encode", None)
    normalized_counts = count_tokens(
        make_documents_df(spark, ["C D E"]), counter, cache_dir, normalize=lower
    )
    assert [(row.n_tokens, row.cache_hit) for row in normalized_counts.collect()] == [
        (3, True)
    ]


def test_duplicate_cache_entries_do_not_affect_results(spark, byte_level, tmp_path):
    counter = TokenCounter(byte_level)
    docs = make_documents_df(spark, ["a b"])
    count_tokens(docs, counter, str(tmp_path))
    read_cache(spark, str(tmp_path), counter).write.mode("append").parquet(
        str(next(tmp_path.iterdir()))
    )
    assert [
        row.n_tokens for row in count_tokens(docs, counter, str(tmp_path)).collect()
    ] == [2]


def test_empty_input(spark, byte_level, tmp_path):
    assert count_tokens(
        make_documents_df(spark, []), TokenCounter(byte_level), str(tmp_path)
    ).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_root, byte_level):
    reference_count = reference_token_counter(byte_level)
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(data_root)}
    expected = [
        (doc_id, len(text.encode()), n_tokens := reference_count(text), n_tokens > 512)
        for doc_id, text in texts.items()
    ]
    assert [
        row[:4] for row in by_id(queries.token_counts(spark, f"{data_root}/sf0.01"))
    ] == sorted(expected)
