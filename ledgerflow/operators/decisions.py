"""Snapshot decisions: every message is decided against the opening state.

Each flow's checks run in its fixed order as one ``CASE WHEN`` chain after
left joins to the state tables; the first failing check sets the status.
A message that stops on a missing lookup or value gets no ledger row and is
dead-lettered with a reason instead. Dimension joins are plain equi-joins so
AQE can broadcast small state tables and sort-merge large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.config import DEFAULT_FRAUD, FraudSettings
from ledgerflow.functions import rules
from ledgerflow.operators import fraud

def _acct(accounts: DataFrame, prefix: str) -> DataFrame:
    return accounts.select(*[F.col(c).alias(f"{prefix}_{c}") for c in
                             ("id", "balance", "credit_limit", "active", "account_type")])


def transfer_checks(tr: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers with ``status_new`` (null for dead letters) and ``dl_reason``."""
    df = (tr.join(_acct(accounts, "o"), F.col("origin_accounts_id") == F.col("o_id"), "left")
            .join(_acct(accounts, "d"), F.col("destination_accounts_id") == F.col("d_id"), "left"))
    avail = rules.available_funds(F.col("o_balance"), F.col("o_credit_limit"))
    reason = (F.when(F.col("o_id").isNull() | F.col("d_id").isNull(), F.lit(config.REASON_UNKNOWN_PARTY))
               .when(~rules.is_active(F.col("o_active")) | ~rules.is_active(F.col("d_active")), F.lit(None))
               .when(F.col("transfer_value").isNull() | F.col("o_balance").isNull(),
                     F.lit(config.REASON_MISSING_VALUE)))
    status = (F.when(F.col("o_id").isNull() | F.col("d_id").isNull(), F.lit(None))
               .when(~rules.is_active(F.col("o_active")) | ~rules.is_active(F.col("d_active")), F.lit(-2))
               .when(F.col("transfer_value").isNull() | F.col("o_balance").isNull(), F.lit(None))
               .when(avail < F.col("transfer_value"), F.lit(-1))
               .otherwise(F.lit(1)))
    return df.withColumn("status_new", status.cast("int")).withColumn("dl_reason", reason)


def decide_transfers(tr_unprocessed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Recorded transfers with their status (snapshot)."""
    return (transfer_checks(tr_unprocessed, accounts).where(F.col("status_new").isNotNull())
            .select("msg_id", F.col("origin_accounts_id").alias("origin_account"),
                    F.col("destination_accounts_id").alias("destination_account"),
                    "memo", "transfer_value", "time_stamp", F.col("status_new").alias("status")))


def card_payers(cp: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Card payments joined to the card and the account that pays, with its available funds."""
    c = cards.select(F.col("card_num").alias("c_card_num"), F.col("account_id").alias("c_account_id"),
                     rules.card_pin(F.col("pin")).alias("c_pin"), F.col("cvc1").alias("c_cvc1"),
                     F.col("cvc2").alias("c_cvc2"), rules.parse_expiry(F.col("exp_date")).alias("c_exp"))
    return (cp.join(c, F.col("card_num") == F.col("c_card_num"), "left")
            .join(_acct(accounts, "a"), F.col("c_account_id") == F.col("a_id"), "left")
            .withColumn("available", rules.available_funds(F.col("a_balance"), F.col("a_credit_limit"))))


def card_context(cp: DataFrame, cards: DataFrame, accounts: DataFrame, ledger: DataFrame,
                 settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Card payments joined to card, payer and merchant, with expiry, credentials and fraud score."""
    df = card_payers(cp, cards, accounts).join(
        _acct(accounts, "m"), F.col("merchant_account_id") == F.col("m_id"), "left")
    spend = fraud.trailing_spend(cp.select("msg_id", "card_num", "time_stamp"), ledger, settings)
    df = df.join(spend.select("msg_id", "recent", "baseline"), "msg_id", "left")
    df = df.withColumn("expired", rules.is_expired(F.col("time_stamp"), F.col("c_exp")))
    df = df.withColumn("cred_ok", rules.credentials_pass(F.col("pin"), F.col("cvc1"), F.col("cvc2"),
                                                         F.col("c_pin"), F.col("c_cvc1"), F.col("c_cvc2")))
    return fraud.score_columns(df, settings)


def card_checks(ctx: DataFrame, settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    unknown_card = F.col("c_card_num").isNull()
    missing_party = F.col("a_id").isNull() | F.col("m_id").isNull()
    inactive = ~rules.is_active(F.col("a_active")) | ~rules.is_active(F.col("m_active"))
    null_money = F.col("transfer_value").isNull() | F.col("a_balance").isNull()
    short = F.col("available") < F.col("transfer_value")
    no_expiry = F.col("c_exp").isNull() | F.col("time_stamp").isNull()
    status = (F.when(unknown_card, F.lit(-7))
               .when(missing_party, F.lit(None))
               .when(inactive, F.lit(-2))
               .when(null_money, F.lit(None))
               .when(short, F.lit(-1))
               .when(no_expiry, F.lit(None))
               .when(F.col("expired"), F.lit(-3))
               .when(~F.col("cred_ok"), F.lit(-4))
               .when(F.col("fraud"), F.lit(-8))
               .otherwise(F.lit(1)))
    reason = (F.when(unknown_card, F.lit(None))
               .when(missing_party, F.lit(config.REASON_UNKNOWN_PARTY))
               .when(inactive, F.lit(None))
               .when(null_money, F.lit(config.REASON_MISSING_VALUE))
               .when(short, F.lit(None))
               .when(no_expiry, F.lit(config.REASON_MISSING_VALUE)))
    reached_score = F.col("status_new").isin(-8, 1)
    return (ctx.withColumn("status_new", status.cast("int"))
               .withColumn("dl_reason", reason)
               .withColumn("fraud_score", F.when(reached_score, F.col("score"))))


def decide_card_payments(cp_unprocessed: DataFrame, cards: DataFrame, accounts: DataFrame, ledger: DataFrame,
                         settings: FraudSettings = DEFAULT_FRAUD) -> DataFrame:
    """Recorded card payments with their status and fraud score (snapshot)."""
    ctx = card_checks(card_context(cp_unprocessed, cards, accounts, ledger, settings), settings)
    return (ctx.where(F.col("status_new").isNotNull())
            .select("msg_id", "card_num", "merchant_account_id", "memo", "transfer_value", "location",
                    "time_stamp", F.col("status_new").alias("status"), "fraud_score"))


def loan_checks(lp: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    l = loans.select(F.col("id").alias("l_id"), F.col("balance").alias("l_balance"),
                     F.col("active").alias("l_active"))
    df = (lp.join(_acct(accounts, "a"), F.col("account_id") == F.col("a_id"), "left")
            .join(l, F.col("loan_id") == F.col("l_id"), "left"))
    no_account = F.col("a_id").isNull()
    bad_type = ~F.coalesce(F.col("a_account_type").isin(*config.LOAN_PAYER_TYPES), F.lit(False))
    null_money = F.col("amount").isNull() | F.col("a_balance").isNull()
    short = F.col("a_balance") < F.col("amount")
    inactive = ~rules.is_active(F.col("a_active"))
    no_loan = F.col("l_id").isNull()
    loan_inactive = ~rules.is_active(F.col("l_active"))
    null_loan = F.col("l_balance").isNull()
    too_large = F.col("amount") > -F.col("l_balance")
    status = (F.when(no_account, F.lit(None)).when(bad_type, F.lit(-5)).when(null_money, F.lit(None))
               .when(short, F.lit(-1)).when(inactive, F.lit(-2)).when(no_loan, F.lit(None))
               .when(loan_inactive, F.lit(-2)).when(null_loan, F.lit(None)).when(too_large, F.lit(-6))
               .otherwise(F.lit(1)))
    reason = (F.when(no_account, F.lit(config.REASON_UNKNOWN_PARTY)).when(bad_type, F.lit(None))
               .when(null_money, F.lit(config.REASON_MISSING_VALUE)).when(short | inactive, F.lit(None))
               .when(no_loan, F.lit(config.REASON_UNKNOWN_PARTY)).when(loan_inactive, F.lit(None))
               .when(null_loan, F.lit(config.REASON_MISSING_VALUE)))
    return df.withColumn("status_new", status.cast("int")).withColumn("dl_reason", reason)


def decide_loan_payments(lp_unprocessed: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Recorded loan repayments with their status (snapshot)."""
    return (loan_checks(lp_unprocessed, accounts, loans).where(F.col("status_new").isNotNull())
            .select("msg_id", "loan_id", "account_id", "amount", F.col("time_stamp").alias("date_time"),
                    F.col("status_new").alias("status")))


MEASURES = ["price", "market_cap", "volume", "high", "low"]


def stock_checks(st_unprocessed: DataFrame) -> DataFrame:
    """Stock ticks with ``status_new`` (1, -2, or null when dropped) after the market-cap fill."""
    df = st_unprocessed.withColumn(
        "market_cap", F.when(F.col("market_cap").isNull() | F.isnan(F.col("market_cap")), F.lit(0.0))
                       .otherwise(F.col("market_cap")))
    chain = None
    for name in MEASURES:
        c = F.col(name)
        chain = (F.when(c.isNull(), F.lit("null")) if chain is None else chain.when(c.isNull(), F.lit("null")))
        chain = chain.when(c < 0, F.lit("negative"))
    df = df.withColumn("first_bad", chain)
    blank = F.col("ticker").isNull() | F.col("ticker").rlike(r"(?U)^\s*$")
    status = (F.when(F.col("first_bad") == "negative", F.lit(-2))
               .when(F.col("first_bad") == "null", F.lit(None))
               .when(blank, F.lit(None))
               .otherwise(F.lit(1)))
    return df.withColumn("status_new", status.cast("int"))


def clean_stock_ticks(st_unprocessed_or_all: DataFrame) -> DataFrame:
    """Recorded ticks; accepted ones have high and low widened to include the price.

    Input is parsed ticks; the market-cap fill happens before the status test.
    """
    df = stock_checks(st_unprocessed_or_all).where(F.col("status") == 0)
    price, high, low = F.col("price"), F.col("high"), F.col("low")
    any_nan_h = F.isnan(price) | F.isnan(high)
    any_nan_l = F.isnan(price) | F.isnan(low)
    ok = F.col("status_new") == 1
    new_high = F.when(ok & ~any_nan_h, F.greatest(high, price)).otherwise(high)
    new_low = F.when(ok & ~any_nan_l, F.least(low, price)).otherwise(low)
    return (df.where(F.col("status_new").isNotNull())
            .select("msg_id", "ticker", "name", "price", "market_cap", "volume", new_high.alias("high"),
                    new_low.alias("low"), "timestamp", F.col("status_new").alias("status")))


def card_credential_check(cp_unprocessed: DataFrame, cards: DataFrame) -> DataFrame:
    c = cards.select("card_num", rules.card_pin(F.col("pin")).alias("c_pin"), F.col("cvc1").alias("c_cvc1"),
                     F.col("cvc2").alias("c_cvc2"))
    df = cp_unprocessed.join(c, "card_num")
    return df.select("msg_id", rules.credential_mode(F.col("cvc1"), F.col("cvc2")).alias("mode"),
                     rules.credentials_pass(F.col("pin"), F.col("cvc1"), F.col("cvc2"), F.col("c_pin"),
                                            F.col("c_cvc1"), F.col("c_cvc2")).alias("passed"))


def card_expiry_check(cp_unprocessed: DataFrame, cards: DataFrame) -> DataFrame:
    c = cards.select("card_num", rules.parse_expiry(F.col("exp_date")).alias("exp_date"))
    df = cp_unprocessed.join(c, "card_num")
    return df.select("msg_id", "exp_date", rules.is_expired(F.col("time_stamp"), F.col("exp_date")).alias("expired"))
