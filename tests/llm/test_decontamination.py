import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    by_id,
    make_documents_df,
    lower_ascii,
    random_prose,
    with_conflicting_columns,
)
from tillroll.llm import batches, queries
from tillroll.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

QUESTION = "Which river flows through the old town, and where does it end?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Éa b"),
    (None, "three short words"),
    (4, None),
    (5, "?!"),
    (10, QUESTION),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, item)) for item in items], schema)
    )


def reference_contamination(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, text in items:
        for start in range(max(1, len(tokenize(text)) - 9) if tokenize(text) else 0):
            ngram_index.setdefault(tokenize(text)[start : start + 10], set()).add(
                "" if item_id is None else str(item_id)
            )
    for tokens in map(tokenize, texts):
        spans = [
            (start, start + size)
            for size in set(map(len, ngram_index))
            for start in range(len(tokens) - size + 1)
        ]
        spans = [
            (start, stop) for start, stop in spans if tokens[start:stop] in ngram_index
        ]
        hit_positions = sorted(
            {position for span in spans for position in range(*span)}
        )
        yield len(tokens), hit_positions, sorted(
            {
                item_id
                for start, stop in spans
                for item_id in ngram_index[tokens[start:stop]]
            }
        )


@pytest.mark.parametrize("max_broadcast_bytes", [10**9, 700])
def test_contamination_matches_reference_in_single_or_multiple_passes(
    spark, max_broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_prose(1, 30_000)} {QUESTION.upper()}",
        "which river -- flows\nthrough the OLD town and where does",
        "which river flows through the old town and where",
        "does it end",
        "éa b Éa B three",
        "short words",
        "three short words three short words",
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        make_benchmark_df(spark),
        10,
        max_broadcast_bytes,
    )
    assert [row[1:] for row in by_id(result_df)] == list(
        reference_contamination(texts, BENCHMARK_ITEMS)
    )


def test_hash_collision_does_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(batches, "_ROLL", np.uint64(0))
    assert (
        find_contamination(
            make_documents_df(spark, ["some other words"]), make_benchmark_df(spark)
        )
        .first()
        .hit_words
        == []
    )


def test_removes_contaminated_documents_or_spans(spark):
    texts = [f"Quiz: {QUESTION} Thé end.", "Clean.", "Clean.", None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, doc_id=[1, 2, 2, None])
    )
    filtered_df = drop_contaminated(docs, make_benchmark_df(spark))
    scrubbed_df = remove_contaminated_spans(docs, make_benchmark_df(spark))
    assert [row.text for row in by_id(filtered_df)] == texts[1:]
    assert [row.text for row in by_id(scrubbed_df)] == [
        "Quiz: \n? Thé end.",
        *texts[1:],
    ]
    assert [row.n_chars for row in by_id(scrubbed_df)] == [17, 6, 6, None]
    assert_conflicting_columns_preserved(filtered_df, docs)
    assert_conflicting_columns_preserved(scrubbed_df, docs)
    assert find_contamination(docs, make_benchmark_df(spark)).count() == 4
    assert "Exchange" not in physical_plan(filtered_df)


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
