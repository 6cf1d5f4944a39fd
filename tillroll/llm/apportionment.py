"""Weighted allocation of a total, as capped fractional shares or as integer seats by the Sainte-Laguë method.

Parties are never collected to the driver, so this scales to high-cardinality keys such as web domains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from tillroll.operators.running_totals import add_exclusive_running_totals


def allocate_capped_shares(parties: DataFrame, total: float) -> DataFrame:
    """Add a `target` column with each party's weighted share of `total`, redistributing any excess over its cap.

    `parties` must be materialized and have `party`, `weight` and `cap` columns.

    Uses water-filling: redistribution converges to min(cap, level * weight), and parties reach their caps in order
    of cap / weight. Each possible number of capped parties gives a candidate level. Incorrect candidates
    underestimate the level, so the maximum is the solution.
    """
    weighted = parties.filter("weight > 0")
    [[total_weight]] = weighted.agg(F.sum("weight")).collect()
    running_total_exprs = {"full_cap": col("cap"), "full_weight": col("weight")}
    candidates = add_exclusive_running_totals(
        weighted, [col("cap") / col("weight"), "party"], running_total_exprs
    )
    uncapped_weight = greatest(lit(total_weight) - col("full_weight"), "weight")
    [[level]] = candidates.agg(
        F.max((total - col("full_cap")) / uncapped_weight)
    ).collect()
    return parties.withColumn(
        "target", least(col("cap"), col("weight") * (level or 0.0)).cast("double")
    )


def apportion_sainte_lague(parties: DataFrame, votes_col: str, house: int) -> DataFrame:
    """Add a `seats` column that allocates a total of `house` seats to the highest quotients.

    `parties` must be materialized and have one row per `party`. A party's quotients are its votes divided by
    1, 3, 5, ... Ties are broken by `party` in ascending order.

    To avoid assigning seats sequentially, shares of a slightly smaller and a slightly larger total are rounded to
    give lower and upper bounds for each party. Only the seats between those bounds, about two per party, are ranked.
    """
    [[party_count, total_votes]] = parties.agg(count("*"), F.sum(votes_col)).collect()

    def rounded_share(total_seats: float) -> Column:
        return floor(col(votes_col) * (max(total_seats, 0) / (total_votes or 1)) + 0.5)

    margin = party_count / 2 + 1
    seat_bounds = parties.withColumns(
        {
            "_certain": rounded_share(house - margin),
            "_most": rounded_share(house + margin),
        }
    )
    [[guaranteed_seats]] = seat_bounds.agg(F.sum("_certain")).collect()

    seat_index = explode(sequence("_certain", col("_most") - 1)).alias("held")
    candidate_seats = seat_bounds.filter("_most > _certain").select(
        "party", votes_col, seat_index
    )
    quotient = col(votes_col) / (2 * col("held") + 1)
    ranked = add_exclusive_running_totals(
        candidate_seats, [quotient.desc(), "party"], {"rank": lit(1)}
    )
    extra_seats = (
        ranked.filter(col("rank") < house - (guaranteed_seats or 0))
        .groupBy("party")
        .agg(count("*").alias("_won"))
    )
    seats = col("_certain") + coalesce("_won", lit(0))
    return seat_bounds.join(extra_seats, "party", "left").select(
        *parties.columns, seats.alias("seats")
    )
