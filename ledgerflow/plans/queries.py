"""Batch queries over a folder of tables; each takes ``(spark, folder)``.

Snapshot queries decide every message against the opening state; the
settlement queries (in ``plans.settlement``) decide them in event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import backtest, decisions, fraud, ingest, postings, reports, sketches, state
from ledgerflow.plans.context import Batch


# ---- ingest -------------------------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Type and sorted key set of every message whose text is a JSON object."""
    return ingest.decode_messages(Batch(spark, folder).t.messages)


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Routing outcome per message: its flow, or ``dead_letter`` with a reason."""
    return ingest.ingest_outcomes(Batch(spark, folder).routed)


def route_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts per routing outcome."""
    return ingest.route_by_type(Batch(spark, folder).routed)


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sequence number with the number of delivered copies."""
    return ingest.dedupe_redeliveries(Batch(spark, folder).t.messages)


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads resent under new sequence numbers."""
    return ingest.retry_duplicates(Batch(spark, folder).t.messages)


def parse_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).transfers


def parse_card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).card_payments


def parse_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).loan_payments


def parse_stock_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).stock_ticks


def unprocessed_only(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow, messages still to process and messages skipped as already processed."""
    return ingest.unprocessed_only(Batch(spark, folder).routed)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event time lies more than one batch interval before arrival."""
    return ingest.late_messages(Batch(spark, folder).routed)


def stock_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of every stock message, once per sequence number."""
    return ingest.stock_archive(Batch(spark, folder).routed)


# ---- snapshot decisions ------------------------------------------------------------------

def decide_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).decided_transfers


def decide_card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).decided_cards


def decide_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).decided_loans


def clean_stock_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).clean_ticks


def card_credential_check(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return decisions.card_credential_check(ingest.unprocessed(b.card_payments), b.t.cards)


def card_expiry_check(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return decisions.card_expiry_check(ingest.unprocessed(b.card_payments), b.t.cards)


def available_funds(spark: SparkSession, folder: str) -> DataFrame:
    return postings.available_funds(Batch(spark, folder).t.accounts)


def status_labels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_labels(Batch(spark, folder).decode_once().decision_rows)


def decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decision_summary(Batch(spark, folder).decode_once().decision_rows)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).decode_once().dead_letters.select("msg_id", "flow", "reason", "raw")


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dead_letter_summary(Batch(spark, folder).decode_once().dead_letters)


# ---- card history and fraud --------------------------------------------------------------

def _ledger_as_of(b: Batch):
    return b.t.card_transactions.agg(F.max("time_stamp")).first()[0]


def card_recent_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per card, ledger spend in the three days before the ledger's latest time."""
    b = Batch(spark, folder)
    return fraud.history_sums_at(b.t.card_transactions, _ledger_as_of(b), b.settings).select("card_num", "recent")


def card_baseline_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per card, ledger spend between 33 and 3 days before the ledger's latest time."""
    b = Batch(spark, folder)
    return fraud.history_sums_at(b.t.card_transactions, _ledger_as_of(b), b.settings).select("card_num", "baseline")


def card_trailing_spend(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return fraud.trailing_spend(ingest.unprocessed(b.card_payments), b.t.card_transactions, b.settings)


def card_history_in_range(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return fraud.history_in_range(ingest.unprocessed(b.card_payments), b.t.card_transactions, b.settings)


def _scored(b: Batch) -> DataFrame:
    """Unprocessed card payments whose card and card account exist, with every signal."""
    return b.card_checks.where(F.col("c_card_num").isNotNull() & F.col("a_id").isNotNull())


def _paying(b: Batch) -> DataFrame:
    """Unprocessed card payments whose card and card account exist, with the available funds."""
    payers = decisions.card_payers(ingest.unprocessed(b.card_payments), b.t.cards, b.t.accounts)
    return payers.where(F.col("c_card_num").isNotNull() & F.col("a_id").isNotNull())


def fraud_cvc_signal(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return ingest.unprocessed(b.card_payments).select(
        "msg_id", fraud.cvc_signal(F.col("cvc1"), F.col("cvc2"), b.settings).alias("signal"))


def fraud_location_signal(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return ingest.unprocessed(b.card_payments).select(
        "msg_id", fraud.location_signal(F.col("location"), b.settings).alias("signal"))


def fraud_amount_signal(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return _paying(b).select(
        "msg_id", fraud.amount_signal(F.col("transfer_value"), F.col("available"), b.settings).alias("signal"))


def fraud_velocity_signal(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    spend = fraud.trailing_spend(ingest.unprocessed(b.card_payments), b.t.card_transactions, b.settings)
    return spend.select("msg_id", fraud.velocity_signal(F.col("recent"), F.col("baseline"), b.settings).alias("signal"))


def fraud_velocity_gate(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return fraud.base_columns(_paying(b), b.settings).select("msg_id", "base", "sampled", "gated")


def fraud_score(spark: SparkSession, folder: str) -> DataFrame:
    df = _scored(Batch(spark, folder)).where(F.col("transfer_value").isNotNull() & F.col("a_balance").isNotNull())
    return df.select("msg_id", "cvc", "amount", F.col("location_sig").alias("location"), "velocity", "score",
                     "fraud")


# ---- postings and state ------------------------------------------------------------------

def post_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).post_transfers


def post_card_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).post_cards


def post_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).post_loans


def freeze_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).freezes


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).decode_once().closing


def merge_account_state(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder).decode_once()
    return postings.merge_account_state(b.t.accounts, b.closing)


def merge_loan_state(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return postings.merge_loan_state(b.t.loans, b.post_loans)


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder).decode_once()
    legs = (postings.transfer_legs(b.decided_transfers)
            .unionByName(postings.card_legs(b.decided_cards, b.t.cards))
            .unionByName(postings.loan_account_legs(b.decided_loans)))
    return postings.account_statement(legs, b.t.accounts)


# ---- reports -----------------------------------------------------------------------------

def account_owner_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return Batch(spark, folder).owners


def fraud_alert_outbox(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    alerts = reports.fraud_alerts(b.decided_cards.where(F.col("status") == -8), b.t.cards, b.owners)
    return alerts.where(F.col("notifiable")).drop("notifiable")


def frozen_accounts_report(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return reports.frozen_accounts_report(b.freezes, b.decided_cards, b.t.cards, b.owners)


def loan_payoff_report(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return reports.loan_payoff_report(b.t.loans, b.decided_loans)


def card_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.card_activity_profile(Batch(spark, folder).t.card_transactions)


def merchant_daily_settlement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_daily_settlement(Batch(spark, folder).decided_cards)


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_merchants(Batch(spark, folder).t.card_transactions)


def stock_ticker_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_ticker_daily(Batch(spark, folder).clean_ticks)


def compromised_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where card data may have been stolen, by the cards that later saw fraud."""
    t = Batch(spark, folder).t
    return reports.compromised_merchants(t.card_transactions, t.card_disputes)


def dispute_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return reports.dispute_outcomes(b.t.card_disputes, b.t.card_transactions)


# ---- sketches, back-testing, state validation -------------------------------------------

def distinct_cards_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.distinct_cards_per_merchant(Batch(spark, folder).t.card_transactions)


def fraud_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.daily_score_quantiles(Batch(spark, folder).decided_cards)


def _signals(b: Batch) -> DataFrame:
    return backtest.backtest_signals(b.t.card_transactions, b.t.card_disputes, b.t.cards, b.t.accounts, b.settings)


def fraud_backtest(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return backtest.fraud_backtest(_signals(b), b.settings)


def tune_fraud_threshold(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return backtest.tune_threshold(backtest.fraud_backtest(_signals(b), b.settings), b.settings)


def fit_fraud_weights(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    return backtest.fit_weights(_signals(b), b.settings)


def load_state_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined state rows: repeated keys, dangling references and unreadable expiry dates."""
    t = Batch(spark, folder).t
    return state.quarantine(t.accounts, t.cards, t.loans, t.users)
