from collections import Counter

import pytest
from pyspark.sql.functions import col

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
from tillroll.llm.quality import (
    QualityRules,
    assess_quality,
    first_failed_rule,
    filter_quality,
)

MENU = "Home | Products | About us | Contact"


def reference_statistics(text):
    text, words = text or "", split_text_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in text.split("\n") if split_text_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \n#<>",
        f"{random_prose(1, 12)}\n{random_prose(2, 56)}\n{random_prose(1, 12)}",
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = [
        tuple(row[column] for column in columns)
        for row in by_id(assess_quality(make_documents_df(spark, texts)))
    ]
    assert actual == [reference_statistics(text) for text in texts]
    assert actual[-1][-2:] == (24, False), "exactly 30% of repeated words is allowed"


def test_line_rules_evaluate_each_line_independently(spark):
    expected_failures = {
        "A short sentence.": None,
        'She said: "Stop!"\r': None,
        "这是一句话。": None,
        "a long line of wrapped prose that goes on in the next line without": None,
        "Either this one | or that one.": None,
        "": None,
        "  ": None,
        "Our products": "punctuation",
        "BUY!! NOW!! CHEAP!! OFFER!!": "punctuation",
        "some### words$$$ with%%% noise&&&.": "punctuation",
        MENU: "navigation",
        "Shop > Garden > Tools.": "navigation",
        "Read more...": "navigation",
        "© 2020 Example. All rights reserved.": "boilerplate",
        f"{random_prose(1, 12)} {random_prose(2, 12)} The terms of use were debated. {random_prose(3, 12)}": None,
    }
    result = make_documents_df(spark, list(expected_failures)).select(
        "text", first_failed_rule(col("text"))
    )
    assert dict(result.collect()) == expected_failures


def test_filters_lines_then_drops_documents_with_excessive_text_loss(spark):
    article = random_prose(1)
    menus = "\n".join(
        " | ".join(split_text_words(random_prose(seed, 12))) for seed in range(2, 9)
    )
    texts = [article, f"{MENU}\n{article}\nAll rights reserved."]
    texts += [f"{menus}\n{article}", f"{MENU}\n{random_prose(9, 15)}", None, ""]
    rows = by_id(filter_quality(make_documents_df(spark, texts)))
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == [
        (n, article, len(article)) for n in (0, 1)
    ]


@pytest.mark.parametrize(("limit", "kept"), [(0.5, True), (0.49, False)])
def test_max_lost_share_is_inclusive(spark, limit, kept):
    rules = QualityRules(min_words=1, max_lost_share=limit)
    [row] = assess_quality(
        make_documents_df(spark, ["Fine words.\nNo full end"]), rules
    ).collect()
    assert (row.lost_share, row.line_failures, row.kept) == (0.5, ["punctuation"], kept)


def test_handles_duplicates_nulls_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [random_prose(1)] * 3, doc_id=[1, 1, None], n_chars=[None] * 3
        )
    )
    assert [row.kept for row in assess_quality(docs).collect()] == [True] * 3
    assert by_id(filter_quality(docs)) == by_id(docs)
    assert_conflicting_columns_preserved(filter_quality(docs), docs)
    assert (
        assess_quality(make_documents_df(spark, [])).isEmpty()
        and filter_quality(make_documents_df(spark, [])).isEmpty()
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, data_root):
    docs = queries.read_table(spark, f"{data_root}/sf0.001", "documents")
    plan = physical_plan(filter_quality(docs)).split("\n\n")[0]
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_predictions_agree_with_quality_labels(spark, data_root):
    predictions = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, f"{data_root}/sf0.1").collect()
    }
    labelled = [
        (label["quality"], predictions[label["doc_id"]])
        for label in read_sample_rows(data_root, "labels", "sf0.1")
    ]
    good_passed = [
        row.kept for quality, row in labelled if quality == 1 and not row.base_failed
    ]
    bad_passed = [row.kept for quality, row in labelled if quality == 0]
    assert (
        sum(good_passed) / len(good_passed) > 0.98
        and sum(bad_passed) / len(bad_passed) < 0.05
    )
