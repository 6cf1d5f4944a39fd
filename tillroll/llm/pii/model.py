"""Train gradient-boosted trees, calibrate their decision thresholds, and compile both into column expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache
from itertools import accumulate, pairwise

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillroll.llm.expressions import let
from tillroll.llm.pii.candidates import KINDS, find_candidate_spans
from tillroll.llm.pii.examples import generate_synthetic_examples
from tillroll.llm.pii.features import extract_span_features
from tillroll.sources.files import Location
from tillroll.sources.scratch import materialize

MAX_TRAINING_SPANS = 100_000

_CALIBRATION_FOLDS = 4
# Minimum intersection over union (IoU) with a labelled span of the same kind for a candidate to count as positive.
_MIN_OVERLAP = 0.8
_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<leaf>\S+)"
)


@dataclass(frozen=True)
class TreeNode:
    """A decision tree split: follow `low` if the feature is at most `limit`, otherwise `high`. Leaves are floats."""

    feature: int
    limit: float
    low: TreeNode | float
    high: TreeNode | float


def _parse_tree(nodes: Iterator[re.Match], weight: float) -> TreeNode | float:
    node = next(nodes)
    if node["leaf"]:
        return weight * float(node["leaf"])
    return TreeNode(
        int(node["feature"]),
        float(node["limit"]),
        _parse_tree(nodes, weight),
        _parse_tree(nodes, weight),
    )


def _evaluate_tree(tree: TreeNode | float, features: Column) -> Column:
    if not isinstance(tree, TreeNode):
        return lit(tree)
    low = _evaluate_tree(tree.low, features)
    high = _evaluate_tree(tree.high, features)
    return when(features[tree.feature] <= tree.limit, low).otherwise(high)


@dataclass(frozen=True)
class PiiDetector:
    """A span classifier made up of gradient-boosted `trees` and a probability threshold for each PII kind."""

    trees: Sequence[TreeNode | float]
    thresholds: Mapping[str, float]

    def selects(self, span: Column) -> Column:
        """Predict whether a span from `find_candidate_spans` is PII."""
        threshold = coalesce(
            *(
                when(span["kind"] == kind, value)
                for kind, value in self.thresholds.items()
            )
        )
        return (
            let(
                extract_span_features(span),
                lambda features: _predict_probability(self.trees, features),
            )
            >= threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as JSON. Trees reference features by index, so retrain if `extract_span_features` changes."""
        Location(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        model_json = Location(spark, path).read_text()
        return cls(
            **json.loads(
                model_json,
                object_hook=lambda fields: (
                    TreeNode(**fields) if "feature" in fields else fields
                ),
            )
        )


def _predict_probability(trees: Sequence[TreeNode | float], features: Column) -> Column:
    return 1 / (1 + exp(-2 * sum(_evaluate_tree(tree, features) for tree in trees)))


def find_min_cost_threshold(
    label_counts: Sequence[tuple[float, int, int]], miss_cost: float
) -> float:
    """Return the threshold with the lowest cost, given (probability, positive count, negative count) tuples.

    A false negative costs `miss_cost` times as much as a false positive. The threshold lies midway between two adjacent
    probabilities. If either class has no examples, fall back to the optimal threshold for a perfectly calibrated model.
    """
    if not (
        any(n_pos for _, n_pos, _ in label_counts)
        and any(n_neg for _, _, n_neg in label_counts)
    ):
        return 1 / (1 + miss_cost)
    label_counts = sorted(label_counts)
    costs = accumulate(
        (miss_cost * n_pos - n_neg for _, n_pos, n_neg in label_counts), initial=0
    )
    thresholds = [
        (low + high) / 2
        for low, high in pairwise([0, *(row[0] for row in label_counts), 1])
    ]
    return min(zip(costs, thresholds))[1]


def _label_candidates(examples_df: DataFrame) -> DataFrame:
    span = col("span")

    def matches_label(label: Column) -> Column:
        intersection = least(span["end"], label["end"]) - greatest(
            span["start"], label["start"]
        )
        union = greatest(span["end"], label["end"]) - least(
            span["start"], label["start"]
        )
        return (span["kind"] == label["kind"]) & (intersection >= _MIN_OVERLAP * union)

    return (
        examples_df.select(
            "text",
            "spans",
            explode_outer(find_candidate_spans(col("text"))).alias("span"),
        )
        .filter(~span["strict"])
        .select(
            "span.kind",
            extract_span_features(span).alias("features"),
            coalesce(exists("spans", matches_label), lit(False))
            .cast("int")
            .alias("label"),
            (pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0).alias("held_out"),
            xxhash64("text", "span").alias("draw"),
        )
    )


def train_detector(
    examples_df: DataFrame,
    max_spans: int = MAX_TRAINING_SPANS,
    n_trees: int = 10,
    max_depth: int = 6,
    miss_cost: float = 2.0,
) -> PiiDetector:
    """Train a detector on rows of `text` and `spans` (`kind`, `start`, `end`), in which all PII must be labelled.

    Uses at most `max_spans` candidates, sampled by hash. Candidates from a quarter of the texts are held out to
    calibrate the thresholds, with a false negative costing `miss_cost` times as much as a false positive.
    """
    sample_df = materialize(
        _label_candidates(examples_df).orderBy("draw").limit(max_spans),
        "labelled-spans",
    )
    train_df = sample_df.filter("NOT held_out").select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    if train_df.isEmpty():
        raise ValueError("the examples hold no candidate spans to learn from")
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    # Train on a single partition so the trees are reproducible on any cluster.
    model = classifier.fit(train_df.coalesce(1))
    nodes_per_tree = (
        _TREE_NODE_PATTERN.finditer(tree.toDebugString) for tree in model.trees
    )
    trees = list(map(_parse_tree, nodes_per_tree, model.treeWeights))

    holdout_groups = sample_df.filter("held_out").groupBy(
        "kind",
        let(col("features"), lambda features: _predict_probability(trees, features)),
    )
    label_counts = holdout_groups.agg(F.sum("label"), F.sum(1 - col("label"))).collect()
    thresholds = {
        kind: find_min_cost_threshold(
            [row[1:] for row in label_counts if row[0] == kind], miss_cost
        )
        for kind in KINDS
    }
    return PiiDetector(trees, thresholds)


@cache
def default_detector(spark: SparkSession) -> PiiDetector:
    """Return a detector trained on `generate_synthetic_examples`. Cached per session, as it is corpus-independent."""
    return train_detector(generate_synthetic_examples(spark))
