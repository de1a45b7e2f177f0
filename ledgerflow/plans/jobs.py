"""Batch jobs that write their outputs: ingest, state loading and the per-flow money jobs.

Each job writes every output under one ``batch_id`` of a ``BatchStore`` and
commits it last, so a rerun of the same batch replaces its files.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.functions import json_values as J
from ledgerflow.functions.redaction import SECRET_KEYS, blank_secrets
from ledgerflow.operators import ingest, reports, state
from ledgerflow.plans import pipeline, queries
from ledgerflow.plans.context import Batch
from ledgerflow.plans.settlement import Settlement
from ledgerflow.session import materialize, remove_scratch, scratch_path
from ledgerflow.sources.store import BatchStore
from ledgerflow.sources.tables import CARD_LEDGER, TABLE_KEYS, Tables


def ingest_job(spark: SparkSession, folder: str, out_root: str, batch_id: int = 0) -> BatchStore:
    """Route the message table and write one typed table per flow plus the dead letters."""
    b = Batch(spark, folder)
    routed = b.routed.persist()
    store = BatchStore(spark, out_root)
    try:
        store.write("transfers", batch_id, ingest.parse_transfers(routed))
        store.write("card_payments", batch_id, ingest.parse_card_payments(routed))
        store.write("loan_payments", batch_id, ingest.parse_loan_payments(routed))
        store.write("stock_ticks", batch_id, ingest.parse_stock_ticks(routed))
        store.write("dead_letters", batch_id, routed.where(F.col("flow") == config.DEAD_LETTER)
                    .select("msg_id", "reason", "arrived_at", "raw"))
        store.write("routes", batch_id, ingest.ingest_outcomes(routed))
        store.commit(batch_id)
    finally:
        routed.unpersist()
    return store


def load_state_job(spark: SparkSession, folder: str, out_root: str, batch_id: int = 0) -> BatchStore:
    """Validate the state tables; write the clean tables and the quarantine."""
    t = Batch(spark, folder).t
    tables = {"accounts": t.accounts, "cards": t.cards, "loans": t.loans, "users": t.users}
    quarantined = state.quarantine(t.accounts, t.cards, t.loans, t.users).persist()
    store = BatchStore(spark, out_root)
    try:
        store.write("quarantine", batch_id, quarantined)
        for name, df in tables.items():
            store.write(name, batch_id, state.clean(df, name, TABLE_KEYS[name], quarantined))
        store.commit(batch_id)
    finally:
        quarantined.unpersist()
    return store


FLOW_OUTPUTS = {
    "transfer": ["ledger_transfers", "accounts", "dead_letters", "outcomes"],
    "card": ["ledger_cards", "accounts", "alerts", "dead_letters", "card_history", "outcomes"],
    "loan": ["ledger_loans", "accounts", "loans", "dead_letters", "outcomes"],
    "stock": ["ledger_stocks", "stock_archive", "dead_letters", "outcomes"],
}


def money_job(spark: SparkSession, folder: str, out_root: str, flows=("transfer",), batch_id: int = 0) -> DataFrame:
    """Decide the given flows of the message table in event order and write their outputs.

    A batch starts from the balances, freezes and card history that earlier batches in the store
    left, and leaves out the messages that they decided or skipped. The first batch starts from the
    folder's tables. A batch done again gives the same result and takes the place of its first run.
    Returns the count of skipped (already processed) messages per flow.
    """
    t = Batch(spark, folder).t
    store = BatchStore(spark, out_root)
    messages = t.messages
    done = store.read("outcomes", upto=batch_id - 1)
    if done is not None:
        messages = messages.join(done.select("msg_id"), "msg_id", "left_anti").select(messages.columns)
    settle_batch(store, t, messages, batch_id, flows)
    outcomes = store.read("outcomes", upto=batch_id)
    return (outcomes.where(F.col("outcome") == "skipped").groupBy("flow")
            .agg(F.count(F.lit(1)).alias("skipped")))


def settle_batch(store: BatchStore, tables: Tables, messages: DataFrame, batch_id: int, flows) -> None:
    """Decide ``messages`` against the state that earlier batches left, or else ``tables``, and publish the outputs.

    ``state_changes`` holds every account and loan whose balance or active flag the batch changed.
    """
    before = {kind: store.read_latest(kind, before=batch_id) or getattr(tables, kind) for kind in ("accounts", "loans")}
    history = tables.card_transactions
    earlier = store.read("card_history", schema=CARD_LEDGER, upto=batch_id - 1)
    if earlier is not None:
        history = history.unionByName(earlier)
    out = pipeline.process_batch(store.spark, messages, before["accounts"], before["loans"], tables.cards, tables.users,
                                 history, flows=flows)
    names = {n for f in flows for n in FLOW_OUTPUTS[f]}
    outputs = {name: out[name] for name in sorted(names)}
    changes = [_changes(before[kind], out[kind], kind) for kind in before if kind in names]
    if changes:
        outputs["state_changes"] = reduce(DataFrame.unionByName, changes)
    try:
        store.write_all(batch_id, outputs)
        store.commit(batch_id)
    finally:
        pipeline.release(out)


def _changes(before: DataFrame, after: DataFrame, kind: str) -> DataFrame:
    """Rows of ``after`` with a balance or active flag other than ``before``."""
    old = before.select("id", F.struct("balance", "active").alias("old"))
    return after.join(old, "id").where(~F.struct("balance", "active").eqNullSafe(F.col("old"))).select(
        F.lit(kind.removesuffix("s")).alias("kind"), "id", "balance", "active")


def settle_days(spark: SparkSession, folder: str, out_root: str, days: list[date] | None = None) -> BatchStore:
    """Settle the money messages that arrived on each day as a batch of its own, in the order of days.

    Each day starts from the state that the day before left in the store. ``days`` names the days to settle,
    all days of the message table by default. A day settled again takes the place of its first run; settle
    the days after it again as well if its messages have changed.
    """
    t = Batch(spark, folder).t
    store = BatchStore(spark, out_root)
    day = F.to_date("arrived_at")
    if days is None:
        days = [r.day for r in t.messages.select(day.alias("day")).distinct().where("day is not null").collect()]
    # Decoded once for all days; sorted, so that a day's rows are found without reading the others.
    decoded = ingest.with_values(ingest.ingest(t.messages.where(day.isin(list(days)))))
    decoded, path = materialize(decoded.withColumn("day", day).sortWithinPartitions("day"), "days")
    try:
        for each in sorted(days):
            arrived = decoded.where(F.col("day") == F.lit(each)).drop("day")
            settle_batch(store, t, arrived, day_batch(each), tuple(pipeline.MONEY_FLOWS))
    finally:
        remove_scratch(spark, path)
    return store


def day_batch(day: date) -> int:
    """The batch number of a day, such as 20260301."""
    return int(day.strftime("%Y%m%d"))


# ---- one batch into a store of its own; each returns the job's main table as written --------

def _new_root(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, f"{label}-{uuid.uuid4().hex}")


def _publish(spark: SparkSession, label: str, tables: dict[str, DataFrame]) -> BatchStore:
    store = BatchStore(spark, _new_root(spark, label))
    for name, table in tables.items():
        store.write(name, 0, table)
    store.commit(0)
    return store


def _settled(spark: SparkSession, folder: str, *flows: str) -> BatchStore:
    root = _new_root(spark, "-".join(flows))
    money_job(spark, folder, root, flows=flows)
    return BatchStore(spark, root)


def settle_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transfer ledger, closing accounts, dead letters and outcomes; return the ledger."""
    return _settled(spark, folder, "transfer").read("ledger_transfers")


def authorize_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the card ledger, closing accounts, alerts, dead letters and outcomes; return the ledger."""
    return _settled(spark, folder, "card").read("ledger_cards")


def settle_loan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loan ledger, closing accounts and loans, dead letters and outcomes; return the ledger."""
    return _settled(spark, folder, "loan").read("ledger_loans")


def record_stock_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock ledger, the archive of all stock messages and dead letters; return the ledger."""
    return _settled(spark, folder, "stock").read("ledger_stocks")


def settle_all_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Settle the three money flows together and write all their outputs; return the closing state."""
    store = _settled(spark, folder, "transfer", "card", "loan")
    return (store.read("accounts").select(F.lit("account").alias("kind"), "id", "balance", "active")
            .unionByName(store.read("loans").select(F.lit("loan").alias("kind"), "id", "balance", "active")))


def daily_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Settle day by day; return each day's changed accounts and loans as they stood when the day was settled."""
    store = settle_days(spark, folder, _new_root(spark, "daily"))
    day = F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")
    return store.read("state_changes", with_batch=True).select(day.alias("day"), "kind", "id", "balance", "active")


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed table per flow and the dead letters; return where each message went."""
    return ingest_job(spark, folder, _new_root(spark, "ingest")).read("routes")


def clean_state_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean state tables and the quarantine; return the quarantine."""
    return load_state_job(spark, folder, _new_root(spark, "state")).read("quarantine")


def archive_stock_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw text of all stock messages to the archive; return what was archived."""
    return _publish(spark, "archive", {"stock_archive": ingest.stock_archive(Batch(spark, folder).routed)}).read(
        "stock_archive")


def queue_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Append fraud notices to the outbox and those without a recipient to the dead letters; return the outbox."""
    b = Batch(spark, folder)
    flagged = b.decided_cards.where(F.col("status") == config.POTENTIAL_FRAUD)
    alerts = reports.fraud_alerts(flagged, b.t.cards, b.owners).persist()
    try:
        store = _publish(spark, "alerts", {
            "alerts": alerts.where("notifiable").drop("notifiable"),
            "dead_letters": alerts.where("not notifiable").select(
                "msg_id", F.lit(config.REASON_NO_RECIPIENT).alias("reason"))})
    finally:
        alerts.unpersist()
    return store.read("alerts")


def update_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accounts table with closing balances and freezes merged in; return it."""
    return _publish(spark, "accounts", {"accounts": queries.merge_account_state(spark, folder)}).read("accounts")


def update_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Write the loans table with closing balances merged in; return it."""
    return _publish(spark, "loans", {"loans": queries.merge_loan_state(spark, folder)}).read("loans")


def scrub_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages and the card ledger without PINs and card codes; return the messages.

    Text that is not a JSON object may hide a code, so none of it is kept.
    """
    t = Batch(spark, folder).t
    messages = ingest.unique_messages(t.messages)
    is_object = J.decode(F.col("raw")).isNotNull()
    store = _publish(spark, "scrubbed", {
        "messages": messages.withColumn("raw", blank_secrets(F.when(is_object, F.col("raw")))),
        "card_transactions": t.card_transactions.withColumns(
            {c: F.lit(None).cast(t.card_transactions.schema[c].dataType) for c in SECRET_KEYS})})
    return store.read("messages").select("msg_id", "raw")


def refund_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Refund payments that were accepted again because the producer sent them again.

    Writes the refunds and the closing accounts and loans with the refunds posted; returns the refunds.
    """
    s = Settlement(Batch(spark, folder))
    refunds = materialize(s.double_charges(), "refunds")[0]
    to_loan = F.col("flow") == "loan"
    back = refunds.select(F.lit("account").alias("kind"), F.col("payer_account").alias("id"), "amount").unionByName(
        refunds.select(F.when(to_loan, F.lit("loan")).otherwise(F.lit("account")).alias("kind"),
                       F.col("payee_id").alias("id"), (-F.col("amount")).alias("amount")))
    back = back.groupBy("kind", "id").agg(F.sum("amount").alias("refunded"))

    def posted(state: DataFrame, kind: str) -> DataFrame:
        balance = F.col("balance") + F.coalesce("refunded", F.lit(0))
        return (state.join(back.where(F.col("kind") == kind).drop("kind"), "id", "left")
                .withColumn("balance", balance.cast("decimal(18,2)")).drop("refunded", "opening"))

    return _publish(spark, "refunds", {
        "refunds": refunds, "accounts": posted(s.closing_accounts, "account"),
        "loans": posted(s.closing_loans, "loan")}).read("refunds")
