"""Groups of accounts whose payments depend on each other's money.

Settlement may decide the payments of any set of accounts in one go, so a group need not be complete to be of
use: it only saves rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize, remove_scratch


def payer_funds(payments: DataFrame) -> DataFrame:
    """One row per payer: ``messages``, and what its opening funds leave in the worst case (``spare_c``).

    The worst case pays all that the account tries to pay and credits nothing but negative amounts, which take
    money away. An account with ``spare_c`` of 0 or more never lacks funds, whatever others do. ``sure`` also
    rules out that it is frozen: it makes transfers only.
    """
    def total(amount):
        return F.sum(amount.cast("decimal(38,0)"))

    taken = (payments.where("amount_c < 0 and payee <> payer").groupBy(F.col("payee").alias("payer"))
             .agg(total(F.col("amount_c")).alias("taken_c")))
    paid = payments.groupBy("payer").agg(
        F.count("*").alias("messages"), F.max(F.col("bal_c") - F.col("limit_c")).alias("funds_c"),
        total(F.greatest("amount_c", F.lit(0))).alias("paid_c"), F.expr("bool_and(flow = 0)").alias("transfers_only"))
    return paid.join(taken, "payer", "left").withColumn(
        "spare_c", F.col("funds_c") + F.coalesce("taken_c", F.lit(0)) - F.col("paid_c")).select(
        "payer", "messages", "spare_c", F.coalesce(F.expr("transfers_only and spare_c >= 0"), F.lit(False)).alias("sure"))


def dependent_groups(payments: DataFrame, payers: DataFrame, most_messages: int) -> tuple[DataFrame, str]:
    """Join accounts that may lack funds and pay each other into groups; ``account, group`` and the table's path.

    ``payers`` come from ``payer_funds``. A group is named by one of its accounts. Groups with more than
    ``most_messages`` messages are left out, as one task decides a group. Every step hooks each group to its least
    neighbour, so the number of steps grows with the logarithm of the longest chain.
    """
    spark = payments.sparkSession
    short = payers.where("spare_c < 0").select("payer")
    links = (payments.where("payer <> payee").select("payer", "payee").distinct().join(short, "payer", "left_semi")
             .join(short.select(F.col("payer").alias("payee")), "payee", "left_semi"))
    links, links_path = materialize(links.select(F.col("payer").alias("u"), F.col("payee").alias("v")), "group-links")
    groups, path = materialize(short.select(F.col("payer").alias("account"), F.col("payer").alias("group")), "groups")
    while not links.isEmpty():
        both = links.union(links.select("v", "u"))
        hooks = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
        onwards = hooks.select(F.col("u").alias("to"), F.col("to").alias("next"))
        hooks, hooks_path = materialize(hooks.join(onwards, "to").select("u", F.col("next").alias("to")), "group-hooks")

        def moved(table: DataFrame, name: str) -> DataFrame:
            to = hooks.select(F.col("u").alias(name), "to")
            return table.join(to, name, "left").withColumn(name, F.coalesce("to", name)).drop("to")

        following = (materialize(moved(moved(links, "u"), "v").where("u <> v").select("u", "v").distinct(), "group-links"),
                     materialize(moved(groups, "group"), "groups"))
        for done in (hooks_path, links_path, path):
            remove_scratch(spark, done)
        (links, links_path), (groups, path) = following
    sizes = groups.join(payers.select(F.col("payer").alias("account"), "messages"), "account").groupBy("group").agg(
        F.sum("messages").alias("messages"), F.count("*").alias("accounts"))
    kept = sizes.where((F.col("messages") <= most_messages) & (F.col("accounts") > 1)).select("group")
    result = materialize(groups.join(kept, "group", "left_semi").select("account", "group"), "account-groups")
    for done in (links_path, path):
        remove_scratch(spark, done)
    return result
