"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.lookups import join_lookup
from tillroll.operators.pairs import symmetrize_pairs
from tillroll.sources.scratch import materialize

# At or below this edge count, single-task union-find is faster than further contraction rounds.
LAST_EDGES = 50_000


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node`, its `degree` and its `leader`: the lowest-hash node among itself and its neighbors."""

    def sort_key(name: str) -> Column:
        return struct(xxhash64(name, lit(seed)).alias("hash"), col(name).alias("node"))

    leader = F.min(least(sort_key("node_a"), sort_key("node_b")))["node"]
    edges_by_node = symmetrize_pairs(edges).groupBy(col("node_a").alias("node"))
    return edges_by_node.agg(leader.alias("leader"), count("*").alias("degree"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_cols = ("leader_a", "leader_b")
    for node, leader in zip(("node_a", "node_b"), leader_cols):
        edges = join_lookup(
            edges,
            leaders.toDF(node, leader, "degree"),
            node,
            "inner",
            rows_per_key="degree",
        )
    return (
        edges.filter(col("leader_a") != col("leader_b"))
        .select(
            least(*leader_cols).alias("node_a"), greatest(*leader_cols).alias("node_b")
        )
        .distinct()
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find in a single partition. Expects at most `LAST_EDGES` edges."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for node_a, node_b in zip(
                batch["node_a"].to_pylist(), batch["node_b"].to_pylist()
            ):
                parents[find_root(node_a)] = find_root(node_b)
        if parents:
            yield pa.record_batch(
                [list(parents), [find_root(node) for node in parents]],
                schema=batch.schema,
            )

    return (
        edges.repartition(1)
        .mapInArrow(label_partition, edges.schema)
        .toDF("node", "component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a materialized edge list (`node_a`, `node_b`) with a representative of its `component`.

    Each round merges nodes into their leaders, shrinking the graph by a constant factor on average, so even a long
    chain takes a logarithmic number of rounds. Every round is materialized to truncate the lineage. To avoid skew,
    the edges of high-degree nodes and the nodes of giant components are spread over tasks. The result is materialized.
    """
    rounds = []
    while not rounds or edges.count() > LAST_EDGES:
        rounds.append(
            materialize(_choose_representatives(edges, seed=len(rounds)), "leaders")
        )
        edges = materialize(_contract_edges(edges, rounds[-1]), "contracted-edges")

    labels = materialize(_label_with_union_find(edges), "components")
    for leaders in reversed(rounds):
        joined = join_lookup(leaders, labels.toDF("leader", "component"), "leader")
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component")),
            "components",
        )
    return labels
