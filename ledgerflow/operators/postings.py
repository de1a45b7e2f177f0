"""Postings, freezes and closing state derived from decided messages.

Accepted messages become signed legs per account (and per loan); legs are
summed with a partial (map-side) aggregation before the shuffle on the
account id, so a hot merchant or payer only costs one pre-aggregated row per
task. Closing state is a left join of the net changes onto the opening table;
``MERGE INTO`` is not needed because the whole new table is derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import rules
from ledgerflow.operators import scan

DELTA = "decimal(28,2)"


def transfer_legs(decided: DataFrame) -> DataFrame:
    """``msg_id, account_id, amount`` per leg of each accepted transfer."""
    acc = decided.where(F.col("status") == 1)
    debit = acc.select("msg_id", F.col("origin_account").alias("account_id"),
                       (-F.col("transfer_value")).alias("amount"), "time_stamp")
    credit = acc.select("msg_id", F.col("destination_account").alias("account_id"),
                        F.col("transfer_value").alias("amount"), "time_stamp")
    return debit.unionByName(credit).withColumn("flow", F.lit("transfer"))


def card_legs(decided: DataFrame, cards: DataFrame) -> DataFrame:
    acc = decided.where(F.col("status") == 1).join(
        cards.select("card_num", F.col("account_id").alias("card_account")), "card_num")
    debit = acc.select("msg_id", F.col("card_account").alias("account_id"),
                       (-F.col("transfer_value")).alias("amount"), "time_stamp")
    credit = acc.select("msg_id", F.col("merchant_account_id").alias("account_id"),
                        F.col("transfer_value").alias("amount"), "time_stamp")
    return debit.unionByName(credit).withColumn("flow", F.lit("card"))


def loan_account_legs(decided: DataFrame) -> DataFrame:
    acc = decided.where(F.col("status") == 1)
    return acc.select("msg_id", "account_id", (-F.col("amount")).alias("amount"),
                      F.col("date_time").alias("time_stamp"), F.lit("loan").alias("flow"))


def _net(legs: DataFrame) -> DataFrame:
    return legs.groupBy("account_id").agg(F.sum("amount").cast(DELTA).alias("delta"))


def post_transfers(decided: DataFrame) -> DataFrame:
    return _net(transfer_legs(decided))


def post_card_payments(decided: DataFrame, cards: DataFrame) -> DataFrame:
    return _net(card_legs(decided, cards))


def post_loan_payments(decided: DataFrame) -> DataFrame:
    acc = decided.where(F.col("status") == 1)
    legs = (acc.select(F.lit("account").alias("kind"), F.col("account_id").alias("id"),
                       (-F.col("amount")).alias("amount"))
            .unionByName(acc.select(F.lit("loan").alias("kind"), F.col("loan_id").alias("id"),
                                    F.col("amount").alias("amount"))))
    return legs.groupBy("kind", "id").agg(F.sum("amount").cast(DELTA).alias("delta"))


def freeze_accounts(decided_cards: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    flagged = (decided_cards.where(F.col("status") == -8)
               .join(cards.select("card_num", "account_id"), "card_num")
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("flagged")))
    return (flagged.join(accounts.select(F.col("id").alias("account_id"), F.col("active").alias("active_before")),
                         "account_id", "left")
            .select("account_id", "flagged", "active_before", F.lit(False).alias("active_after")))


def account_deltas(post_t: DataFrame, post_c: DataFrame, post_l: DataFrame) -> DataFrame:
    loan_acct = post_l.where(F.col("kind") == "account").select(F.col("id").alias("account_id"), "delta")
    return (post_t.unionByName(post_c).unionByName(loan_acct)
            .groupBy("account_id").agg(F.sum("delta").cast(DELTA).alias("delta")))


def closing_balances(accounts: DataFrame, deltas: DataFrame, freezes: DataFrame) -> DataFrame:
    frozen = freezes.select("account_id", F.lit(True).alias("frozen"))
    df = (accounts.select("id", "balance", "active")
          .join(deltas.withColumnRenamed("account_id", "id"), "id", "left")
          .join(frozen.withColumnRenamed("account_id", "id"), "id", "left"))
    return df.select("id", F.col("balance").alias("opening_balance"),
                     (F.col("balance") + F.coalesce(F.col("delta"), F.lit(0))).cast(DELTA).alias("closing_balance"),
                     F.when(F.col("frozen"), F.lit(False)).otherwise(F.col("active")).alias("active"))


ACCOUNT_COLUMNS = ["id", "users_id", "account_type", "balance", "payment_due", "due_date", "credit_limit",
                   "debt_interest", "active", "approved", "confirmed"]
LOAN_COLUMNS = ["id", "users_id", "balance", "interest_rate", "due_date", "payment_due", "loan_type",
                "monthly_payment", "active", "approved", "confirmed"]


def merge_account_state(accounts: DataFrame, closing: DataFrame) -> DataFrame:
    """The accounts table with closing balances and flags; every other column unchanged.

    The cast back to decimal(18,2) runs under ANSI mode, so an out-of-range balance fails the job.
    """
    c = closing.select(F.col("id"), F.col("closing_balance").alias("__bal"), F.col("active").alias("__act"),
                       F.lit(True).alias("__hit"))
    df = accounts.join(c, "id", "left")
    return df.select(*[
        (F.when(F.col("__hit"), F.col("__bal").cast("decimal(18,2)")).otherwise(F.col("balance")).alias("balance")
         if name == "balance" else
         F.when(F.col("__hit"), F.col("__act")).otherwise(F.col("active")).alias("active")
         if name == "active" else F.col(name))
        for name in ACCOUNT_COLUMNS])


def merge_loan_state(loans: DataFrame, post_l: DataFrame) -> DataFrame:
    d = post_l.where(F.col("kind") == "loan").select("id", F.col("delta").alias("__delta"))
    df = loans.join(d, "id", "left")
    bal = F.when(F.col("__delta").isNotNull(), (F.col("balance") + F.col("__delta")).cast("decimal(18,2)")) \
        .otherwise(F.col("balance"))
    return df.select(*[bal.alias("balance") if c == "balance" else F.col(c) for c in LOAN_COLUMNS])


def account_statement(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every movement per account in (time_stamp, msg_id) order with a running balance."""
    moves = (legs.groupBy("account_id", "msg_id")
             .agg(F.first("flow").alias("flow"), F.first("time_stamp").alias("time_stamp"),
                  F.sum("amount").cast(DELTA).alias("amount")))
    run = scan.running_sum(moves, ["account_id"], "time_stamp", "msg_id", "amount", "__run")
    opening = accounts.select(F.col("id").alias("account_id"), F.col("balance").alias("__open"))
    return (run.join(opening, "account_id", "left")
            .select("account_id", "msg_id", "flow", "time_stamp", "amount",
                    (F.col("__open") + F.col("__run")).cast(DELTA).alias("running_balance")))


def available_funds(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", rules.available_funds(F.col("balance"), F.col("credit_limit")).alias("available"))
