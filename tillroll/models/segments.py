"""Customer segmentation by recency, frequency and monetary value (RFM).

Implements k-means (Lloyd's algorithm) initialized from equal-sized spend tiers instead of random points;
`pyspark.ml` does not support custom initialization. Results are deterministic across runs and partitionings,
and never fit worse than the initial tiers. Early iterations run on a coarse grid aggregated in a single pass, so
only the last few scan every customer.
"""

from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillroll.functions.aggregates import has_multiple_values
from tillroll.operators.ranks import Ranking
from tillroll.reports.customers import customer_totals
from tillroll.sources.scratch import materialize

_FEATURE_COLUMNS = ("total_spent", "purchase_frequency", "days_inactive")
_SCALED_COLUMNS = tuple(f"{name}_axis" for name in _FEATURE_COLUMNS)

# Convergence tolerance: the maximum fraction of customers that may be closer to another cluster's centroid.
_SETTLED_SHARE = 0.02
_MAX_STEPS = 100

# Grid cells are a quarter of a standard deviation wide. Out-of-range values are clamped to the outermost cells.
_CELLS_PER_UNIT = 4
_MAX_CELL_INDEX = 12

Centroids = dict[int, np.ndarray]


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the iteration limit."""


def _standardize_features(customers: DataFrame) -> tuple[DataFrame, int]:
    """Return the customers with log-transformed, standardized features added, and the customer count."""
    logs = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURE_COLUMNS
    ]
    stats = (
        struct(avg(log), when(has_multiple_values(log), stddev_pop(log)))
        for log in logs
    )
    [[count, *moments]] = customers.agg(F.count("*"), *stats).collect()
    z_scores = (
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, moments)
    )
    return customers.withColumns(dict(zip(_SCALED_COLUMNS, z_scores))), count


def _squared_distances_sql(centroids: Centroids) -> dict[int, str]:
    """Build SQL for the squared distance to each centroid. Parsing SQL is much faster than composing many Columns."""
    return {
        cluster: " + ".join(
            f"({axis} - {value}D) * ({axis} - {value}D)"
            for axis, value in zip(_SCALED_COLUMNS, centroid)
        )
        for cluster, centroid in sorted(centroids.items())
    }


def _min_distance_sql(centroids: Centroids) -> str:
    return (
        f"least({', '.join(_squared_distances_sql(centroids).values())}, double('inf'))"
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    cases = " ".join(
        f"WHEN {distance} THEN {cluster}"
        for cluster, distance in _squared_distances_sql(centroids).items()
    )
    return expr(f"CASE {_min_distance_sql(centroids)} {cases} END")


def _run_lloyd_on_grid(points: DataFrame, assignment: Column) -> Centroids:
    """Approximate the centroids by running Lloyd's algorithm on customers grouped by grid cell and initial cluster."""
    cell_indices = (
        greatest(
            least(F.round(col(axis) * _CELLS_PER_UNIT), lit(_MAX_CELL_INDEX)),
            lit(-_MAX_CELL_INDEX),
        )
        for axis in _SCALED_COLUMNS
    )
    summary = points.groupBy(assignment.alias("cluster"), *cell_indices).agg(
        F.count("*"), *map(avg, _SCALED_COLUMNS)
    )
    cells = np.array(sorted(summary.collect()))
    clusters, sizes, positions = (
        cells[:, 0].astype(int),
        cells[:, -len(_SCALED_COLUMNS) - 1],
        cells[:, -len(_SCALED_COLUMNS) :],
    )
    for _ in range(_MAX_STEPS):
        labels = np.unique(clusters)
        means = np.array(
            [
                np.average(positions[clusters == label], 0, sizes[clusters == label])
                for label in labels
            ]
        )
        nearest = labels[((positions[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)]
        if (nearest == clusters).all():
            break
        clusters = nearest
    return dict(zip(labels.tolist(), means))


def _run_lloyd_step(
    points: DataFrame, current: Column, proposed: Column
) -> tuple[Centroids, int]:
    """Compute the centroids of the `proposed` assignment and the number of reassigned customers in one pass."""
    transitions = points.groupBy(current.alias("source"), proposed.alias("target")).agg(
        F.count("*"), *map(F.sum, _SCALED_COLUMNS)
    )
    sizes = Counter()
    sums = Counter()
    num_reassigned = 0
    for source, target, size, *feature_sums in sorted(transitions.collect()):
        sizes[target] += size
        sums[target] += np.array(feature_sums)
        num_reassigned += size if source != target else 0
    return {
        cluster: sums[cluster] / sizes[cluster] for cluster in sizes
    }, num_reassigned


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, stopping if that distance is zero."""
    for cluster in sorted(set(range(k)) - set(centroids)):
        [[(distance, *point)]] = points.agg(
            F.max(struct(expr(_min_distance_sql(centroids)), *_SCALED_COLUMNS))
        ).collect()
        if np.isclose(distance, 0, atol=1e-20):
            break
        centroids = {**centroids, cluster: np.array(point)}
    return centroids


def _run_kmeans(points: DataFrame, count: int, assignment: Column, k: int) -> Column:
    """Run Lloyd iterations until convergence and return the assignment that passed the convergence check."""
    means, _ = _run_lloyd_step(points, assignment, assignment)
    for _ in range(_MAX_STEPS):
        centroids = _reseed_empty_clusters(points, means, k)
        none_reseeded = len(centroids) == len(means)
        proposed = _nearest_centroid(centroids)
        means, num_reassigned = _run_lloyd_step(points, assignment, proposed)
        if none_reseeded and num_reassigned <= _SETTLED_SHARE * count:
            return assignment
        assignment = proposed
    raise ConvergenceError(
        f"{num_reassigned} of {count} customers still change segment after {_MAX_STEPS} steps"
    )


def _assign_spend_tiers(customers: DataFrame, count: int, k: int) -> Column:
    """Assign equal-sized spend tiers from 0 (lowest) to `k - 1` (highest). Any remainder goes to the lowest tiers."""
    ranking = Ranking(customers, col("total_spent"), col("customer_id"))
    boundaries = (tier * (count // k) + min(tier, count % k) for tier in range(1, k))
    return sum(
        ((~ranking.among_first(boundary)).cast("int") for boundary in boundaries),
        lit(0),
    )


def cluster_customers(sales: DataFrame, as_of: date, k: int = 4) -> DataFrame:
    """Assign each known customer with a dated sale to one of `k` clusters, numbered by ascending mean spend."""
    features = (
        customer_totals(sales)
        .dropna(subset=["customer_id", "last_purchase_date"])
        .fillna(0, "total_spent")
        .select(
            "customer_id",
            "total_spent",
            col("row_count").alias("purchase_frequency"),
            datediff(lit(as_of), "last_purchase_date").alias("days_inactive"),
        )
    )
    customers = materialize(features, "customer-measures")
    points, count = _standardize_features(customers)
    if not count:
        return customers.withColumn("cluster_id", lit(1))

    initial_centroids = _run_lloyd_on_grid(
        points, _assign_spend_tiers(customers, count, k)
    )
    clustered = points.withColumn(
        "cluster", _run_kmeans(points, count, _nearest_centroid(initial_centroids), k)
    )
    mean_spend = clustered.groupBy("cluster").agg(avg("total_spent")).collect()
    clusters_by_spend = [
        cluster for cluster, _ in sorted(mean_spend, key=lambda row: row[::-1])
    ]
    cluster_id = array_position(lit(clusters_by_spend), col("cluster")).cast("int")
    return clustered.select(*customers.columns, cluster_id.alias("cluster_id"))
