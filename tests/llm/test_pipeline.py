"""The texts and email address in this corpus are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
)
from tillroll.sources import tables

QUESTION = random_prose("question", 24)
SYNTHETIC_DOCUMENTS = [
    (1, random_prose(1, 3000), "a"),
    (1, random_prose(1, 3000), "a"),
    (2, random_prose(1, 3000) + " One more.", "b"),
    (3, f"Home | News | Help\n{random_prose(3)}", "b"),
    (4, f"{random_prose(4)} {QUESTION}", "b"),
    (5, f"{random_prose(5)} Write to jo@example.org today.", None),
    (6, None, "a"),
    (7, "", "a"),
    (8, random_prose(8).replace(" ", " | "), "a"),
    (None, random_prose(9, 30_000), "c"),
]


def write_dataset(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    ids, texts, sources = zip(*SYNTHETIC_DOCUMENTS)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, texts, doc_id=ids, source=sources, lang=[None] * len(ids)
        )
    )
    data_dir = write_dataset(docs, tmp_path_factory.mktemp("corpus"))
    output_dir = str(tmp_path_factory.mktemp("stages"))
    corpus_pipeline.run(spark, data_dir, output_dir)
    return docs, data_dir, output_dir


def test_each_stage_processes_previous_stage_output(spark, finished):
    docs, _, output_dir = finished
    stages = [
        tables.read_table(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    cleaned, deduplicated, decontaminated, redacted, mixed = map(by_id, stages)

    assert [row.doc_id for row in cleaned] == [1, 1, 2, 3, 4, 5, None] and cleaned[
        3
    ].text == random_prose(3)
    assert [row.doc_id for row in deduplicated] == [1, 3, 4, 5, None]
    assert [row.doc_id for row in decontaminated] == [1, 3, 5, None]
    assert [row.text for row in redacted] == [
        row.text.replace("jo@example.org", "[EMAIL]") for row in decontaminated
    ]
    assert Counter(row.doc_id for row in mixed) == {1: 2, 3: 2, 5: 2, None: 2}
    assert sum(row.mix_words for row in mixed) == pytest.approx(1.5 * 33_164, abs=5)
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    assert_conflicting_columns_preserved(stages[-1], docs)


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    _, data_dir, output_dir = finished
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).count() == 8


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_dataset(make_documents_df(spark, []), tmp_path)
    ).isEmpty()
