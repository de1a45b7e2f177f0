"""Following money from payment to payment in the order in which payments were decided.

Both operators here go one payment further in each step. All they keep of an account is the earliest payment that
brought it there, so a step joins payments with one row per account, and no account's payments are gathered.

``payments`` have ``msg_id``, ``order_key`` (their order, then by ``msg_id``), ``payer`` and ``payee``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.session import materialize, remove_scratch

PLACE = "struct(order_key, msg_id) AS place"


def trace_receipts(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Accounts that money from the ``sources`` (one ``account`` column) reached, directly or through others.

    A trail starts at a source, and each of its payments comes later than the one before and leaves the account
    that the one before reached. Returns ``account``, ``hops`` (the fewest payments of a trail that ends there)
    and ``first`` (``order_key`` and ``msg_id`` of the earliest payment that ends a trail there, however long
    that trail is). Sources are left out. An account is looked at again only when it was reached earlier than known.
    """
    spark = payments.sparkSession
    payments, payments_path = materialize(
        payments.where("payer <> payee").select("payer", "payee", F.expr(PLACE)), "trail-payments")
    start = F.struct(F.lit(-(1 << 63)).alias("order_key"), F.lit(-(1 << 63)).alias("msg_id"))
    reached, path = materialize(sources.select("account").distinct().select(
        "account", start.alias("first"), F.lit(0).alias("hops"), F.lit(0).alias("changed")), "trail-step0")
    step = 0
    while not reached.where(F.col("changed") == step).isEmpty():
        changed = reached.where(F.col("changed") == step).select(F.col("account").alias("payer"), "first")
        step += 1
        arrivals = (payments.join(changed, "payer").where("place > first")
                    .groupBy(F.col("payee").alias("account")).agg(F.min("place").alias("arrival")))
        earlier = F.col("arrival").isNotNull() & (F.col("first").isNull() | (F.col("arrival") < F.col("first")))
        following, following_path = materialize(reached.join(arrivals, "account", "full_outer").select(
            "account", F.when(earlier, F.col("arrival")).otherwise(F.col("first")).alias("first"),
            F.coalesce("hops", F.lit(step)).alias("hops"),
            F.when(earlier, F.lit(step)).otherwise(F.col("changed")).alias("changed")), f"trail-step{step}")
        remove_scratch(spark, path)
        reached, path = following, following_path
    remove_scratch(spark, payments_path)
    return reached.where("hops > 0").select("account", "hops", "first")


def longest_chain(payments: DataFrame) -> int:
    """The most changes of payer in any chain of decided payments that each influenced the next.

    ``payments`` also have ``loan_id`` (null unless a loan is repaid) and ``status``. An accepted payment
    influences later ones of its payer, of its payee and of the same loan. One that froze its payer influences
    later ones from and to that account. Others influence nothing.

    Each step keeps the payments that end a chain with one more change of payer than before.
    """
    spark = payments.sparkSession
    left, path = materialize(payments.select(
        F.expr(PLACE), "payer", "payee", "loan_id", (F.col("status") == config.ACCEPTED).alias("accepted"),
        (F.col("status") == config.POTENTIAL_FRAUD).alias("froze")), "chains0")
    length = 0
    while True:
        influenced = _influenced_by_others(left)
        onwards = (influenced.where("influenced and (accepted or froze)")
                   .groupBy("payer").agg(F.min("place").alias("since")))
        longer, longer_path = materialize(
            influenced.join(onwards, "payer", "left").where("influenced or place > since").select(left.columns),
            f"chains{length + 1}")
        remove_scratch(spark, path)
        left, path = longer, longer_path
        if left.isEmpty():
            remove_scratch(spark, path)
            return length
        length += 1


def _influenced_by_others(payments: DataFrame) -> DataFrame:
    """Adds ``influenced``: whether an earlier payment of another payer influenced this one directly."""
    accepted = payments.where("accepted")
    received = (accepted.where("payer <> payee").groupBy(F.col("payee").alias("payer"))
                .agg(F.min("place").alias("received")))
    frozen = payments.where("froze").groupBy(F.col("payer").alias("payee")).agg(F.min("place").alias("frozen"))
    # The first two payers of a loan suffice: one of them is not the payer in question.
    in_turn = Window.partitionBy("loan_id").orderBy("place")
    repaid = (accepted.where("loan_id is not null").groupBy("loan_id", "payer").agg(F.min("place").alias("place"))
              .withColumn("turn", F.row_number().over(in_turn)).where("turn <= 2").groupBy("loan_id").agg(
                  F.min(F.struct("place", "payer")).alias("one"), F.max(F.struct("place", "payer")).alias("other")))
    influenced = (
        (F.col("received") < F.col("place")) | ((F.col("frozen") < F.col("place")) & F.expr("payer <> payee"))
        | (F.col("one.place") < F.col("place")) & F.expr("one.payer <> payer")
        | (F.col("other.place") < F.col("place")) & F.expr("other.payer <> payer"))
    return (payments.join(received, "payer", "left").join(frozen, "payee", "left").join(repaid, "loan_id", "left")
            .select(payments.columns + [F.coalesce(influenced, F.lit(False)).alias("influenced")]))
