"""Distinct counts and quantiles that stay cheap on very large groups.

Both reduce a hot merchant or a busy day in every task before the shuffle, and no group is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def distinct_cards_per_merchant(ledger: DataFrame) -> DataFrame:
    """Distinct paying cards per merchant, counted exactly in two phases.

    Distinct (merchant, card) pairs are spread over all tasks by both keys, so a large merchant is
    counted in parallel; the count per merchant then adds up partial counts.
    """
    pairs = ledger.where(F.col("merchant_account_id").isNotNull() & F.col("card_num").isNotNull()).select(
        "merchant_account_id", "card_num").distinct()
    return pairs.groupBy("merchant_account_id").agg(F.count(F.lit(1)).cast("double").alias("cards"))


def daily_score_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: exact count and approximate p50, p90, p99 of ``fraud_score``.

    ``percentile_approx`` returns values present in the input with rank error
    at most ``count / accuracy``.
    """
    df = scored.where(F.col("fraud_score").isNotNull() & F.col("time_stamp").isNotNull())
    q = F.percentile_approx("fraud_score", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy(F.to_date("time_stamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("scored"), q.alias("q"))
            .select("day", "scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
