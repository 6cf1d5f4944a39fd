"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Texts are scanned once to compute fingerprints. Identical fingerprints are deduplicated before the similarity search,
and later stages shuffle only a few bytes per document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct

from tillroll.llm.batches import as_bytes, map_chunks
from tillroll.llm.documents import deduplicate_documents, document_key, unwrap_documents
from tillroll.llm.hamming import FINGERPRINT_BITS, build_fingerprint_edges
from tillroll.operators.components import connected_components
from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: each bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams. Duplicate shingles are counted, and ties give a 0 bit. A text shorter
    than `shingle_words` is a single shingle. Null and blank texts have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts,
            lambda chunk: pa.array(
                [_compute_fingerprint(doc, shingle_words) for doc in as_bytes(chunk)]
            ),
        )

    return fingerprint_udf(text)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (`identity`, `fingerprint`) per row, and (`fingerprint`, `rows`, group `leader`) per fingerprint."""
    doc_fingerprints = materialize(
        docs.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    sort_key = struct(isnull("identity.doc_id").alias("unnamed"), "identity")
    fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    fingerprints = materialize(fingerprints, "fingerprints")

    edges = materialize(
        build_fingerprint_edges(fingerprints.select("fingerprint"), max_distance),
        "links",
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        components.join(fingerprints.drop("rows"), "fingerprint"), "linked-fingerprints"
    )
    leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "group-leaders",
    )
    leader_lookup = join_lookup(members, leaders, "component").select(
        "fingerprint", "leader"
    )
    leader = coalesce("leader", "first")["identity"].alias("leader")
    return doc_fingerprints, fingerprints.join(
        leader_lookup, "fingerprint", "left"
    ).select("fingerprint", "rows", leader)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each row.

    Groups are connected components whose edges link fingerprints within Hamming distance `max_distance`. Null and blank
    texts share fingerprint 0 and therefore a group. Duplicate rows are preserved. `component_id` is null only if every
    id in the group is null. Other columns are ignored.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    groups = materialize(
        groups.select(
            "fingerprint", "rows", col("leader.doc_id").alias("component_id")
        ),
        "groups",
    )
    return join_lookup(
        doc_fingerprints.select("identity.doc_id", "fingerprint"),
        groups,
        "fingerprint",
        rows_per_key="rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest id, deduplicated if needed.

    Different texts that share an id are treated as distinct documents, with ties broken by the smaller hash.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    leader_keys = materialize(
        groups.select(col("leader").alias("identity")).distinct(), "survivors"
    )
    unique_docs = deduplicate_documents(docs, document_key(), doc_fingerprints)
    return unwrap_documents(
        join_lookup(unique_docs, leader_keys, "identity", "left_semi", hot_keys=False)
    )
