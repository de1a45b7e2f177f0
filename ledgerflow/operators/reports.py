"""Reports and audits over decisions, ledgers and state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import rules

DELTA = "decimal(28,2)"


def decision_rows(transfers: DataFrame, cards: DataFrame, loans: DataFrame, stocks: DataFrame) -> DataFrame:
    """The four flows' recorded rows as ``flow, msg_id, status, event_time, amount``."""
    return (transfers.select(F.lit("transfer").alias("flow"), "msg_id", "status",
                             F.col("time_stamp").alias("event_time"), F.col("transfer_value").alias("amount"))
            .unionByName(cards.select(F.lit("card").alias("flow"), "msg_id", "status",
                                      F.col("time_stamp").alias("event_time"),
                                      F.col("transfer_value").alias("amount")))
            .unionByName(loans.select(F.lit("loan").alias("flow"), "msg_id", "status",
                                      F.col("date_time").alias("event_time"), F.col("amount")))
            .unionByName(stocks.select(F.lit("stock").alias("flow"), "msg_id", "status",
                                       F.col("timestamp").alias("event_time"),
                                       F.lit(None).cast("decimal(18,2)").alias("amount"))))


def decision_summary(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("flow", "status", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(DELTA).alias("amount")))


def status_labels(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("flow", "status").agg(F.count(F.lit(1)).alias("rows"))
            .select("flow", "status", rules.label_for(F.col("flow"), F.col("status")).alias("label"), "rows"))


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    return (dead.groupBy("flow", "reason")
            .agg(F.count_distinct("msg_id").alias("messages"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


def card_activity_profile(ledger: DataFrame) -> DataFrame:
    ok = F.col("status") == 1
    return (ledger.where(F.col("card_num").isNotNull()).groupBy("card_num")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count(F.when(ok, True)).alias("accepted"),
                 F.count(F.when(~ok, True)).alias("declined"),
                 F.sum(F.when(ok, F.col("transfer_value"))).cast(DELTA).alias("accepted_amount"),
                 F.count(F.when(~F.col("location").eqNullSafe(F.lit("US")), True)).alias("foreign"),
                 F.min("time_stamp").alias("first_seen"), F.max("time_stamp").alias("last_seen")))


def merchant_daily_settlement(decided_cards: DataFrame) -> DataFrame:
    """Accepted card money per merchant and day.

    ``count_distinct`` of cards per (merchant, day) is computed by Spark as a
    two-phase aggregate (distinct (merchant, day, card) first), so a hot
    merchant is pre-reduced per task before its final group.
    """
    acc = decided_cards.where(F.col("status") == 1)
    return (acc.groupBy("merchant_account_id", F.to_date("time_stamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("transfer_value").cast(DELTA).alias("amount"),
                 F.count_distinct("card_num").alias("cards")))


def top_merchants(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` merchants by accepted amount; ``n`` is the report size, not a sample."""
    per = (ledger.where((F.col("status") == 1) & F.col("merchant_account_id").isNotNull()
                        & F.col("transfer_value").isNotNull())
           .groupBy("merchant_account_id")
           .agg(F.sum("transfer_value").cast(DELTA).alias("amount"), F.count(F.lit(1)).alias("payments")))
    top = per.orderBy(F.col("amount").desc(), F.col("merchant_account_id").asc()).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("merchant_account_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant_account_id", "amount", "payments")


def stock_ticker_daily(ticks: DataFrame) -> DataFrame:
    """Per ticker and day: open, close, extremes and count of accepted ticks.

    Open and close come from ``min_by``/``max_by`` over a (timestamp, msg_id)
    struct, which aggregate partially, so a hot ticker is reduced per task.
    """
    acc = ticks.where((F.col("status") == 1) & F.col("timestamp").isNotNull())
    key = F.struct(F.unix_micros("timestamp").alias("t"), F.col("msg_id").alias("m"))
    return (acc.groupBy("ticker", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.min_by("price", key).alias("open"), F.max_by("price", key).alias("close"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("market_cap", key).alias("last_market_cap")))


def loan_payoff_report(loans: DataFrame, decided_loans: DataFrame) -> DataFrame:
    acc = (decided_loans.where(F.col("status") == 1).groupBy("loan_id")
           .agg(F.sum("amount").cast(DELTA).alias("paid"), F.count(F.lit(1)).alias("payments")))
    df = acc.join(loans.select(F.col("id").alias("loan_id"), F.col("balance").alias("opening_balance")), "loan_id")
    closing = (F.col("opening_balance") + F.col("paid")).cast(DELTA)
    return df.select(F.col("loan_id").alias("id"), "opening_balance", "paid", "payments",
                     closing.alias("closing_balance"), (closing == 0).alias("paid_off"))


def account_owner_lookup(accounts: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("u_id"), "first_name", "last_name", "email")
    df = accounts.select(F.col("id").alias("account_id"), "users_id").join(
        u, F.col("users_id") == F.col("u_id"), "left")
    found = F.col("u_id").isNotNull()
    return df.select("account_id", found.alias("owner_found"),
                     F.when(found, rules.owner_full_name(F.col("first_name"), F.col("last_name"))).alias("full_name"),
                     F.when(found, F.col("email")).alias("email"))


def notifiable(owner: DataFrame) -> DataFrame:
    """Adds ``notifiable``: the owner exists and has a non-empty email."""
    return owner.withColumn("notifiable", F.col("owner_found") & F.coalesce(
        F.col("email").isNotNull() & (F.col("email") != ""), F.lit(False)))


def fraud_alerts(flagged_cards: DataFrame, cards: DataFrame, owners: DataFrame) -> DataFrame:
    """One alert row per flagged payment: ``msg_id, account_id, notifiable, ...`` plus the rendered text."""
    df = (flagged_cards.join(cards.select("card_num", "account_id"), "card_num")
          .join(notifiable(owners), "account_id", "left"))
    date_text = rules.alert_date(F.col("time_stamp"))
    return df.select("msg_id", F.col("email").alias("recipient"), F.lit("Notification of Potential Fraud").alias("subject"),
                     "account_id", date_text.alias("alert_date"),
                     rules.alert_body(F.col("full_name"), F.col("account_id"), F.col("transfer_value"), date_text,
                                      F.col("memo")).alias("body"),
                     F.coalesce(F.col("notifiable"), F.lit(False)).alias("notifiable"))


def frozen_accounts_report(freezes: DataFrame, decided_cards: DataFrame, cards: DataFrame,
                           owners: DataFrame) -> DataFrame:
    flagged = decided_cards.where(F.col("status") == -8).join(cards.select("card_num", "account_id"), "card_num")
    key = F.struct(F.col("time_stamp").isNull().alias("n"), F.col("time_stamp").alias("t"), F.col("msg_id").alias("m"))
    first = (flagged.groupBy("account_id")
             .agg(F.min_by(F.struct("msg_id", "fraud_score", "transfer_value"), key).alias("f")))
    return (freezes.select("account_id", "flagged").join(first, "account_id", "left")
            .join(notifiable(owners).select("account_id", "notifiable"), "account_id", "left")
            .select("account_id", F.col("f.msg_id").alias("first_msg_id"), F.col("f.fraud_score").alias("fraud_score"),
                    F.col("f.transfer_value").alias("transfer_value"), "flagged",
                    F.coalesce(F.col("notifiable"), F.lit(False)).alias("notifiable")))


def dispute_outcomes(disputes: DataFrame, ledger: DataFrame) -> DataFrame:
    l = ledger.select(F.col("id").alias("card_txn_id"), F.col("status").alias("ledger_status"), "transfer_value")
    df = disputes.join(l, "card_txn_id", "left")
    per_payment = (df.groupBy("reason", "ledger_status", "card_txn_id")
                   .agg(F.count(F.lit(1)).alias("d"),
                        F.count(F.when(F.col("confirmed_fraud"), True)).alias("c"),
                        F.count(F.when(~F.col("confirmed_fraud"), True)).alias("r"),
                        F.count(F.when(F.col("confirmed_fraud").isNull(), True)).alias("p"),
                        F.first("transfer_value").alias("v")))
    return (per_payment.groupBy("reason", "ledger_status")
            .agg(F.sum("d").alias("disputes"), F.count(F.lit(1)).alias("payments"), F.sum("c").alias("confirmed"),
                 F.sum("r").alias("rejected"), F.sum("p").alias("pending"), F.sum("v").cast(DELTA).alias("amount")))


def compromised_merchants(ledger: DataFrame, disputes: DataFrame) -> DataFrame:
    """How many of each merchant's cards had paid there before their first confirmed fraud.

    Payments are first cut to one row per merchant and card, so a very busy merchant is counted exactly
    without gathering its payments.
    """
    confirmed = disputes.where("confirmed_fraud").select(F.col("card_txn_id").alias("id"))
    fraud = ledger.join(confirmed, "id", "left_semi").groupBy("card_num").agg(F.min("time_stamp").alias("fraud_time"))
    visits = (ledger.where(F.col("merchant_account_id").isNotNull()).groupBy("merchant_account_id", "card_num")
              .agg(F.min("time_stamp").alias("first_visit")))
    counts = visits.join(fraud, "card_num", "left").groupBy("merchant_account_id").agg(
        F.count("card_num").alias("cards"),
        F.count(F.when(F.col("first_visit") < F.col("fraud_time"), True)).alias("compromised"))
    return counts.withColumn("share", F.when(F.col("cards") > 0, F.col("compromised") / F.col("cards")))
