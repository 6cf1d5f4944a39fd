import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    by_id,
    make_documents_df,
    lower_ascii,
    random_prose,
    read_sample_rows,
    with_conflicting_columns,
    split_text_words,
)
from tillroll.llm import hamming, queries
from tillroll.llm.simhash import drop_near_duplicates, group_near_duplicates


def plain_fingerprint(text):
    words = split_text_words(lower_ascii(text))
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64(" ".join(words[start : start + 4]).encode(), seed=42).intdigest()
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, max_distance=4):
    pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return reference_components(fingerprints, pairs)


def test_fingerprints_and_groups_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "ONE",
        random_prose("long", 40_000) + " more",
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    rows = by_id(group_near_duplicates(make_documents_df(spark, texts)))
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        fingerprints
    )


@pytest.mark.parametrize(("distance", "segments"), [(4, 2), (4, 3), (4, 5), (7, 4)])
def test_sparse_edges_yield_same_components_as_all_pairs(
    spark, monkeypatch, no_broadcast, distance, segments
):
    monkeypatch.setattr(hamming, "BLOCK_SIZE", 16)
    rng, values = random.Random(segments), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), distance + rng.randint(0, 1))
                )
            )
    values |= {2**64 - 1 - rng.getrandbits(14) for _ in range(400)}

    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(list(values), np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in hamming.build_fingerprint_edges(
            fingerprints_df, distance, segments
        ).collect()
    ]
    assert reference_components(values, edges) == reference_groups(
        {value: value for value in values}, distance
    )
    assert len(edges) < 4 * len(values)


def test_larger_tables_use_fewer_wider_segments():
    assert [
        len(hamming.plan_segments(size, 4)) for size in (10**3, 10**7, 10**10)
    ] == [3, 3, 2]
    for count in range(2, 9):
        assert (
            sum(segment.radius + 1 for segment in hamming.split_into_segments(count, 4))
            == 5
        )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark, no_broadcast):
    long_text = random_prose(1, 3000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
    ]
    rows += [
        (None, random_prose(2)),
        (5, random_prose(3)),
        (5, random_prose(4)),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert sorted(
        rows.index((row.doc_id, row.text)) for row in deduplicated.collect()
    ) == [1, 4, 5, 6, 7]
    assert_conflicting_columns_preserved(deduplicated, docs)
    component_ids = sorted(
        str(row.component_id) for row in group_near_duplicates(docs).collect()
    )
    assert component_ids == ["3"] * 4 + ["5"] * 2 + ["8"] * 2 + ["None"]


def test_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, data_root):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows(data_root)
    }
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert by_id(queries.near_duplicates(spark, f"{data_root}/sf0.01")) == expected
