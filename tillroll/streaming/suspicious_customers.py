"""Streaming fraud detection job that records the message at which each customer first exceeded a threshold.

Messages arrive out of order, so a late message can move that point earlier. The state for each customer therefore
holds the return and high-discount counts, plus the smallest few message ids of each kind. This is all the rule
needs, and its size is bounded even for the walk-in account. The state is keyed by customer, so a micro-batch
updates only the customers it contains.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tillroll.functions.rules import FraudThresholds, as_flag, was_returned
from tillroll.streaming.feed import Feed
from tillroll.streaming.upserts import UpsertTable

_COUNTS_SCHEMA = "total_returns long, high_discount_orders long"
_EVIDENCE_SCHEMA = (
    f"{_COUNTS_SCHEMA}, first_returns array<long>, first_discounts array<long>"
)


def _get_alerts_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/alerts", "customer_id")


def _build_alerts(incidents_df: DataFrame, thresholds: FraudThresholds) -> DataFrame:
    """Emit an alert for each customer in a micro-batch who exceeds a threshold, pre-aggregating before the shuffle."""
    max_return_ids = thresholds.max_returns + 1
    max_discount_ids = thresholds.max_deep_discounts + 1
    empty_evidence = (0, 0, [], [])
    alert_schema = StructType.fromDDL(
        f"customer_id string, {_COUNTS_SCHEMA}, flagged_message_id long"
    )

    def merge_evidence(left: tuple, right: tuple) -> tuple:
        return (
            int(left[0] + right[0]),
            int(left[1] + right[1]),
            sorted(map(int, [*left[2], *right[2]]))[:max_return_ids],
            sorted(map(int, [*left[3], *right[3]]))[:max_discount_ids],
        )

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            evidence_by_customer = {}
            for (
                customer_id,
                message_id,
                is_return,
                is_high_discount,
            ) in batch.itertuples(index=False, name=None):
                incident = (
                    is_return,
                    is_high_discount,
                    [message_id] * is_return,
                    [message_id] * is_high_discount,
                )
                evidence_by_customer[customer_id] = merge_evidence(
                    evidence_by_customer.get(customer_id, empty_evidence), incident
                )
            yield pd.DataFrame(
                [
                    (customer_id, *evidence)
                    for customer_id, evidence in evidence_by_customer.items()
                ]
            )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        evidence = state.get if state.exists else empty_evidence
        for batch in batches:
            for _, *partial_evidence in batch.to_numpy():
                evidence = merge_evidence(evidence, partial_evidence)
        state.update(evidence)
        return_count, discount_count, return_ids, discount_ids = evidence
        if breach_ids := [
            *return_ids[max_return_ids - 1 :],
            *discount_ids[max_discount_ids - 1 :],
        ]:
            yield pd.DataFrame(
                [(*key, return_count, discount_count, min(breach_ids))],
                columns=alert_schema.names,
            )

    by_customer = incidents_df.mapInPandas(
        pre_aggregate, f"customer_id string, {_EVIDENCE_SCHEMA}"
    ).groupBy("customer_id")
    return by_customer.applyInPandasWithState(
        update_state,
        alert_schema,
        _EVIDENCE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def start(
    feed: Feed, folder: str, thresholds: FraudThresholds = FraudThresholds()
) -> StreamingQuery:
    """Check messages against the fraud thresholds and upsert the alerts. Anonymous sales count as one customer."""
    is_return = was_returned()
    is_high_discount = thresholds.is_deep_discount()
    # Cast the id to string: pandas converts integer columns with nulls to float, losing precision on large ids.
    customer_id = col("customer_id").cast("string")
    incidents_df = (
        feed.messages("customer_id", "returned", "discount_percent")
        .where(is_return | is_high_discount)
        .select(
            customer_id,
            "message_id",
            as_flag(is_return).alias("returned"),
            as_flag(is_high_discount).alias("deep"),
        )
    )
    alerts_df = _build_alerts(incidents_df, thresholds).withColumn(
        "customer_id", col("customer_id").cast("long")
    )
    return feed.start_upserts(alerts_df, _get_alerts_table(feed.spark, folder), folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers flagged so far, with their counts and the id of the message that triggered the alert."""
    return _get_alerts_table(spark, folder).read()
