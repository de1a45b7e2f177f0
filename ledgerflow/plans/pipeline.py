"""One batch of messages processed end to end against the state left by earlier batches.

``process_batch`` routes and parses the batch, settles the money flows in
order (event order for batch jobs, arrival order for streams), cleans stock
ticks and returns every output table of the batch plus the new state. The
batch jobs and the stream consumer both call it, so they share every rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.config import DEFAULT_FRAUD, FraudSettings
from ledgerflow.operators import ingest, postings, reports, settlement
from ledgerflow.plans.context import Batch
from ledgerflow.plans.settlement import Settlement
from ledgerflow.session import remove_scratch
from ledgerflow.sources.tables import Tables

MONEY_FLOWS = {"transfer": "transaction", "card": "card_transaction", "loan": "loan_payment"}
ALL_FLOWS = ("transfer", "card", "loan", "stock")

OUTPUTS = ["outcomes", "ledger_transfers", "ledger_cards", "ledger_loans", "ledger_stocks", "accounts", "loans",
           "alerts", "dead_letters", "stock_archive", "card_history", "seen"]


def process_batch(spark: SparkSession, messages: DataFrame, accounts: DataFrame, loans: DataFrame,
                  cards: DataFrame, users: DataFrame, history: DataFrame, flows=ALL_FLOWS,
                  order_time: str = "time_stamp", settings: FraudSettings = DEFAULT_FRAUD,
                  recent_history: bool = False) -> dict[str, DataFrame]:
    """All outputs of one batch. ``messages`` is the envelope (already free of earlier batches' ids).

    Messages may also come with their values, as ``ingest.with_values`` returns them.

    New state comes only from flows that change it: accounts from the money flows, loans from loan payments.
    ``recent_history`` reads only the card history that can fall in a look-back of this batch.
    """
    tables = {"messages": messages, "accounts": accounts, "loans": loans, "cards": cards, "users": users,
              "card_transactions": history}
    b = Batch(spark, None, settings, tables=tables)
    if "flow" in messages.columns:
        b.routed = messages
    routed = b.decode_once().routed
    if recent_history:
        b.t = Tables(spark, None, {**tables, "card_transactions": _relevant_history(history, routed, settings)})
    money = tuple(f for f in flows if f in MONEY_FLOWS)
    wanted_types = [MONEY_FLOWS.get(f, f) for f in flows]
    status = F.coalesce(*[f"{flow}.status" for flow in ingest.VALUES])
    routed_flows = routed.where(F.col("flow") != config.DEAD_LETTER)
    skipped = (routed_flows.where(F.col("flow").isin(*wanted_types) & (status.isNull() | (status != 0)))
               .select("msg_id", "flow", F.lit("skipped").alias("outcome"), F.lit(None).cast("int").alias("status")))
    unrouted = routed.where(F.col("flow") == config.DEAD_LETTER)
    outcomes = unrouted.select("msg_id", "flow", F.lit("dead_letter").alias("outcome"),
                               F.lit(None).cast("int").alias("status")).unionByName(skipped)
    dead = unrouted.select("msg_id", F.lit(None).cast("string").alias("flow"), "reason", "arrived_at", "raw")
    stopped: list[DataFrame] = []  # messages that were routed and are dead letters all the same
    out: dict[str, DataFrame] = {}
    type_of = F.when(F.col("flow") == settlement.FLOW_TRANSFER, F.lit("transaction")) \
        .when(F.col("flow") == settlement.FLOW_CARD, F.lit("card_transaction")).otherwise(F.lit("loan_payment"))
    if money:
        s = Settlement(b, flows=money, mode="serial", order_time=order_time)
        out[SETTLEMENT] = s
        d = s.decisions
        outcomes = outcomes.unionByName(d.select(
            "msg_id", type_of.alias("flow"),
            F.when(F.col("status").isNotNull(), F.lit("recorded")).otherwise(F.lit("dead_letter")).alias("outcome"),
            "status"))
        stopped.append(s.dead_letters())
        if "transfer" in money:
            out["ledger_transfers"] = s.transfer_ledger()
        if "card" in money:
            ledger = s.card_ledger()
            out["ledger_cards"] = ledger
            alerts = reports.fraud_alerts(ledger.where(F.col("status") == config.POTENTIAL_FRAUD), cards,
                                          reports.account_owner_lookup(accounts, users))
            out["alerts"] = alerts.where(F.col("notifiable")).drop("notifiable")
            stopped.append(alerts.where(~F.col("notifiable")).select(
                "msg_id", F.lit("card_transaction").alias("flow"), F.lit(config.REASON_NO_RECIPIENT).alias("reason")))
            out["card_history"] = ledger.select(
                F.col("msg_id").alias("id"), "card_num", "merchant_account_id", "memo", "transfer_value",
                F.lit(None).cast("string").alias("pin"), F.lit(None).cast("int").alias("cvc1"),
                F.lit(None).cast("int").alias("cvc2"), "location", "time_stamp", "status")
        if "loan" in money:
            out["ledger_loans"] = s.loan_ledger()
            out["loans"] = s.closing_loans.select(postings.LOAN_COLUMNS)
        out["accounts"] = s.closing_accounts.select(postings.ACCOUNT_COLUMNS)
    if "stock" in flows:
        ticks = b.clean_ticks
        out["ledger_stocks"] = ticks
        stock_unprocessed = b.stock_checks
        outcomes = outcomes.unionByName(stock_unprocessed.select(
            "msg_id", F.lit("stock").alias("flow"),
            F.when(F.col("status_new").isNotNull(), F.lit("recorded")).otherwise(F.lit("dead_letter")).alias("outcome"),
            F.col("status_new").alias("status")))
        stopped.append(stock_unprocessed.where(F.col("status_new").isNull()).select(
            "msg_id", F.lit("stock").alias("flow"), F.lit(config.REASON_BAD_TICK).alias("reason")))
        out["stock_archive"] = ingest.stock_archive(routed)
    if stopped:
        envelopes = ingest.alongside(routed.select("msg_id", "arrived_at", "raw"))
        dead = dead.unionByName(reduce(DataFrame.unionByName, stopped).join(envelopes, "msg_id"))
    out["outcomes"] = outcomes
    out["dead_letters"] = dead.withColumn(
        "key", F.sha2(F.concat_ws(":", F.col("msg_id").cast("string"), F.coalesce(F.col("reason"), F.lit(""))), 256))
    out["seen"] = routed.select("msg_id")
    out[DECODED] = b
    return out


def _relevant_history(history: DataFrame, routed: DataFrame, settings: FraudSettings) -> DataFrame:
    """Card history no older than the look-back before the batch's earliest card payment.

    The bound is a pushed-down filter on the ledger scans.
    """
    earliest = routed.agg(F.min("card_transaction.time_stamp")).first()[0]
    if earliest is None:
        return history
    cut = F.lit(earliest) - F.make_dt_interval(F.lit(settings.baseline_days))
    return history.where(F.col("time_stamp") >= cut)


DECODED, SETTLEMENT = "_decoded", "_settlement"


def release(out: dict) -> None:
    """Drop the tables that ``process_batch`` wrote on the way; its outputs are gone then."""
    if SETTLEMENT in out:
        out[SETTLEMENT].remove_scratch()
    if out[DECODED].decoded_path:
        remove_scratch(out[DECODED].spark, out[DECODED].decoded_path)
