"""Settlement queries: money messages decided in order against running state.

``serial`` decides every message as one single-threaded run in event order
would; ``ordered`` lets each payer see only its own earlier decisions. The
jobs in ``plans.jobs`` write the ledgers and closing state of such runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import config
from ledgerflow.operators import ingest, payment_chains, settlement
from ledgerflow.plans.context import Batch
from ledgerflow.session import materialize, remove_scratch


def _type_name():
    return (F.when(F.col("flow") == settlement.FLOW_TRANSFER, F.lit("transaction"))
             .when(F.col("flow") == settlement.FLOW_CARD, F.lit("card_transaction"))
             .otherwise(F.lit("loan_payment")))


def _flow_name():
    return (F.when(F.col("flow") == settlement.FLOW_TRANSFER, F.lit("transfer"))
             .when(F.col("flow") == settlement.FLOW_CARD, F.lit("card"))
             .otherwise(F.lit("loan")))


class Settlement:
    """One settlement run over a folder's messages: context, decisions, ledgers and closing state."""

    def __init__(self, batch: Batch, flows=("transfer", "card", "loan"), mode: str = "serial",
                 order_time: str = "time_stamp"):
        self.b = batch.decode_once()
        self.flows = set(flows)
        self.mode = mode
        self.order_time = order_time
        self._scratch: list[str] = []

    def _written(self, table: DataFrame, label: str) -> DataFrame:
        table, path = materialize(table, label)
        self._scratch.append(path)
        return table

    def remove_scratch(self) -> None:
        """Delete the tables behind this run, once everything that is needed of it has been written."""
        while self._scratch:
            remove_scratch(self.b.spark, self._scratch.pop())

    def _inputs(self):
        b = self.b
        tr = ingest.unprocessed(b.transfers) if "transfer" in self.flows else None
        cp = ingest.unprocessed(b.card_payments) if "card" in self.flows else None
        lp = ingest.unprocessed(b.loan_payments) if "loan" in self.flows else None
        if self.mode == "ordered":
            # Only messages the snapshot decisions record take part.
            tr = tr.join(b.decided_transfers.select("msg_id"), "msg_id", "left_semi") if tr is not None else None
            cp = cp.join(b.decided_cards.select("msg_id"), "msg_id", "left_semi") if cp is not None else None
            lp = lp.join(b.decided_loans.select("msg_id"), "msg_id", "left_semi") if lp is not None else None
        if self.order_time != "time_stamp":
            arrivals = ingest.alongside(b.routed.select("msg_id", self.order_time))
            tr, cp, lp = [x.join(arrivals, "msg_id") if x is not None else None for x in (tr, cp, lp)]
        return tr, cp, lp

    @cached_property
    def context(self) -> DataFrame:
        """The fold's view of every unprocessed money message, written once and reused."""
        tr, cp, lp = self._inputs()
        b = self.b
        ctx = settlement.money_context(tr, cp, lp, b.t.accounts, b.t.cards, b.t.loans, b.t.card_transactions,
                                       order_time=self.order_time, settings=b.settings,
                                       null_time_is_dead=(self.mode != "ordered"))
        return self._written(ctx, "settle-context")

    @cached_property
    def _decided(self) -> tuple[DataFrame, int]:
        run = settlement.settle_in_rounds(self.context, self.mode)
        decisions = self._written(run.decisions, "settled")
        for path in run.paths:
            remove_scratch(self.b.spark, path)
        return decisions, run.rounds

    @property
    def decisions(self) -> DataFrame:
        """``msg_id, flow, status, reason, fraud_score`` for every unprocessed money message."""
        return self._decided[0]

    @property
    def rounds(self) -> int:
        """How many rounds the decisions took."""
        return self._decided[1]

    @cached_property
    def recorded_payments(self) -> DataFrame:
        """Every recorded message with its parties, status and place in the order of decisions."""
        parties = self.context.select("msg_id", "order_key", "payer", F.expr("nullif(payee, -1)").alias("payee"),
                                      F.expr("nullif(loan_id, -1)").alias("loan_id"), "amount_c")
        return self.decisions.where("status is not null").select("msg_id", "flow", "status").join(parties, "msg_id")

    @cached_property
    def recorded(self) -> DataFrame:
        return self.decisions.where(F.col("status").isNotNull()).select(
            "msg_id", _flow_name().alias("flow"), "status")

    @cached_property
    def legs(self) -> DataFrame:
        """Signed cents per (kind, id, msg_id) of accepted messages."""
        acc = self.decisions.where(F.col("status") == 1).select("msg_id").join(
            self.context.select("msg_id", "flow", "payer", "payee", "loan_id", "amount_c"), "msg_id")
        debit = acc.select(F.lit("account").alias("kind"), F.col("payer").alias("id"), "msg_id",
                           (-F.col("amount_c")).alias("cents"))
        credit = acc.where(F.col("flow") != settlement.FLOW_LOAN).select(
            F.lit("account").alias("kind"), F.col("payee").alias("id"), "msg_id", F.col("amount_c").alias("cents"))
        loan = acc.where(F.col("flow") == settlement.FLOW_LOAN).select(
            F.lit("loan").alias("kind"), F.col("loan_id").alias("id"), "msg_id", F.col("amount_c").alias("cents"))
        return debit.unionByName(credit).unionByName(loan)

    @cached_property
    def frozen(self) -> DataFrame:
        return (self.decisions.where(F.col("status") == config.POTENTIAL_FRAUD).select("msg_id")
                .join(self.context.select("msg_id", "payer"), "msg_id")
                .select(F.col("payer").alias("id")).distinct())

    @cached_property
    def closing_accounts(self) -> DataFrame:
        """The accounts table after the run; ``opening`` holds the balance before it."""
        deltas = (self.legs.where(F.col("kind") == "account").groupBy("id")
                  .agg(F.sum("cents").alias("cents")))
        df = (self.b.t.accounts.join(deltas, "id", "left")
              .join(self.frozen.withColumn("__frozen", F.lit(True)), "id", "left"))
        bal = (F.col("balance") + (F.coalesce(F.col("cents"), F.lit(0)) / F.lit(100)).cast("decimal(28,2)"))
        return df.withColumns({
            "opening": F.col("balance"), "balance": bal.cast("decimal(18,2)"),
            "active": F.when(F.col("__frozen"), F.lit(False)).otherwise(F.col("active"))}).drop("cents", "__frozen")

    @cached_property
    def closing_loans(self) -> DataFrame:
        """The loans table after the run; ``opening`` holds the balance before it."""
        deltas = (self.legs.where(F.col("kind") == "loan").groupBy("id").agg(F.sum("cents").alias("cents")))
        df = self.b.t.loans.join(deltas, "id", "left")
        bal = (F.col("balance") + (F.coalesce(F.col("cents"), F.lit(0)) / F.lit(100)).cast("decimal(28,2)"))
        return df.withColumns({"opening": F.col("balance"), "balance": bal.cast("decimal(18,2)")}).drop("cents")

    @cached_property
    def closing_state(self) -> DataFrame:
        return (self.closing_accounts.select(F.lit("account").alias("kind"), "id", "balance", "active")
                .unionByName(self.closing_loans.select(F.lit("loan").alias("kind"), "id", "balance", "active")))

    def transfer_ledger(self) -> DataFrame:
        d = self.decisions.where(F.col("status").isNotNull() & (F.col("flow") == settlement.FLOW_TRANSFER))
        return d.select("msg_id", "status").join(ingest.alongside(ingest.unprocessed(self.b.transfers).drop("status")),
                                                 "msg_id").select(
            "msg_id", F.col("origin_accounts_id").alias("origin_account"),
            F.col("destination_accounts_id").alias("destination_account"), "memo", "transfer_value", "time_stamp",
            F.col("status").cast("int").alias("status"))

    def card_ledger(self) -> DataFrame:
        d = self.decisions.where(F.col("status").isNotNull() & (F.col("flow") == settlement.FLOW_CARD))
        return d.select("msg_id", "status", "fraud_score").join(
            ingest.alongside(ingest.unprocessed(self.b.card_payments).drop("status")), "msg_id").select(
            "msg_id", "card_num", "merchant_account_id", "memo", "transfer_value", "location", "time_stamp",
            F.col("status").cast("int").alias("status"), "fraud_score")

    def loan_ledger(self) -> DataFrame:
        d = self.decisions.where(F.col("status").isNotNull() & (F.col("flow") == settlement.FLOW_LOAN))
        return d.select("msg_id", "status").join(ingest.alongside(ingest.unprocessed(self.b.loan_payments).drop("status")),
                                                 "msg_id").select(
            "msg_id", "loan_id", "account_id", "amount", F.col("time_stamp").alias("date_time"),
            F.col("status").cast("int").alias("status"))

    def dead_letters(self) -> DataFrame:
        """Dead-lettered money messages with their routed type as ``flow``."""
        return self.decisions.where(F.col("status").isNull()).select("msg_id", _type_name().alias("flow"), "reason")

    def double_charges(self) -> DataFrame:
        """Accepted payments whose message text equals that of an accepted one with a smaller ``msg_id``."""
        accepted = self.decisions.where(F.col("status") == 1).select("msg_id").join(
            ingest.alongside(self.b.routed.select("msg_id", F.sha2("raw", 256).alias("digest"))), "msg_id")
        first = accepted.groupBy("digest").agg(F.min("msg_id").alias("original_msg_id"), F.count("*").alias("n"))
        repeats = accepted.join(first.where("n > 1"), "digest").where("msg_id <> original_msg_id")
        payee = F.when(F.col("flow") == settlement.FLOW_LOAN, F.col("loan_id")).otherwise(F.col("payee"))
        return repeats.join(self.context, "msg_id").select(
            "msg_id", "original_msg_id", _flow_name().alias("flow"), F.col("payer").alias("payer_account"),
            payee.alias("payee_id"), (F.col("amount_c") / F.lit(100)).cast("decimal(18,2)").alias("amount"))


# ---- queries ----------------------------------------------------------------------------

def settle_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer in event order, seeing only the payer's own earlier decisions."""
    return Settlement(Batch(spark, folder), mode="ordered").recorded


def settle_serial(spark: SparkSession, folder: str) -> DataFrame:
    """Every money message's status as one single-threaded run in event order would decide it."""
    return Settlement(Batch(spark, folder)).recorded


def freeze_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Messages rejected as inactive only because an earlier fraud decision froze a party."""
    s = Settlement(Batch(spark, folder))
    ctx = s.context.select("msg_id", "flow", "order_key", "payer", "payee")
    d = s.decisions.join(ctx.drop("flow"), "msg_id")
    first = (d.where(F.col("status") == config.POTENTIAL_FRAUD)
             .groupBy("payer").agg(F.min(F.struct("order_key", "msg_id")).alias("fz")))
    opening_active = s.b.t.accounts.where(F.col("active")).select(F.col("id").alias("acct"))
    frozen = first.join(opening_active, F.col("payer") == F.col("acct")).select(
        "acct", F.col("fz.order_key").alias("fz_key"), F.col("fz.msg_id").alias("fz_msg"))
    rej = d.where(F.col("status") == config.INACTIVE)
    here = F.struct(F.col("order_key"), F.col("msg_id"))
    p = frozen.select(F.col("acct").alias("p_acct"), F.col("fz_key").alias("p_key"), F.col("fz_msg").alias("p_msg"))
    q = frozen.select(F.col("acct").alias("q_acct"), F.col("fz_key").alias("q_key"), F.col("fz_msg").alias("q_msg"))
    j = (rej.join(p, F.col("payer") == F.col("p_acct"), "left")
            .join(q, (F.col("payee") == F.col("q_acct")) & (F.col("payee") != F.col("payer")), "left"))
    payer_hit = F.col("p_acct").isNotNull() & (F.struct(F.col("p_key"), F.col("p_msg")) < here)
    payee_hit = F.col("q_acct").isNotNull() & (F.struct(F.col("q_key"), F.col("q_msg")) < here)
    j = j.withColumn("ph", F.coalesce(payer_hit, F.lit(False))).withColumn("qh", F.coalesce(payee_hit, F.lit(False)))
    return (j.where(F.col("ph") | F.col("qh"))
            .select("msg_id", _flow_name().alias("flow"),
                    F.when(F.col("ph"), F.col("payer")).otherwise(F.col("payee")).alias("frozen_account"),
                    F.when(F.col("ph"), F.col("p_msg")).otherwise(F.col("q_msg")).alias("freezing_msg_id")))


def fraud_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that received money from accounts frozen for fraud, directly or through others.

    For every such account: the fewest transfers that lie between, and when the money first arrived.
    """
    s = Settlement(Batch(spark, folder))
    moves = s.recorded_payments.where(
        (F.col("flow") == settlement.FLOW_TRANSFER) & (F.col("status") == config.ACCEPTED) & (F.col("amount_c") > 0))
    trail = payment_chains.trace_receipts(moves, s.frozen.select(F.col("id").alias("account")))
    return trail.select(F.col("account").alias("account_id"), "hops",
                        F.timestamp_micros("first.order_key").alias("first_received"))


def settlement_rounds_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rounds settlement took and how long its longest chain of dependent accounts is.

    Settlement has to pass the effects of a payment on to other accounts; the chain says how often in a row.
    """
    s = Settlement(Batch(spark, folder))
    known = s.recorded_payments.where(F.col("status") != config.NO_SUCH_CARD)
    return s.decisions.agg(F.count("status").alias("messages")).select(
        "messages", F.lit(payment_chains.longest_chain(known)).cast("long").alias("longest_chain"),
        F.lit(s.rounds).cast("long").alias("rounds"))


def snapshot_vs_serial(spark: SparkSession, folder: str) -> DataFrame:
    b = Batch(spark, folder)
    snap = (b.decided_transfers.select("msg_id", F.lit("transfer").alias("flow"), "status")
            .unionByName(b.decided_cards.select("msg_id", F.lit("card").alias("flow"), "status"))
            .unionByName(b.decided_loans.select("msg_id", F.lit("loan").alias("flow"), "status")))
    ser = Settlement(b).recorded
    j = snap.alias("a").join(ser.alias("b"), "msg_id", "full_outer")
    return (j.where(~F.col("a.status").eqNullSafe(F.col("b.status")))
            .select("msg_id", F.coalesce(F.col("a.flow"), F.col("b.flow")).alias("flow"),
                    F.col("a.status").alias("snapshot_status"), F.col("b.status").alias("serial_status")))


def money_conservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing totals of accounts and loans after settlement.

    The difference is 0 unless accepted payments credited accounts whose balance is null: such a
    credit cannot land (the balance stays null), so the difference then shows exactly that money.
    """
    s = Settlement(Batch(spark, folder))
    both = (s.closing_accounts.select(F.lit("account").alias("kind"), "opening", "balance")
            .unionByName(s.closing_loans.select(F.lit("loan").alias("kind"), "opening", "balance")))
    zero = F.lit(0).cast("decimal(38,2)")

    def total(kind: str, col: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))).cast("decimal(38,2)"), zero)

    agg = both.agg(total("account", "opening").alias("accounts_opening"),
                   total("account", "balance").alias("accounts_closing"),
                   total("loan", "opening").alias("loans_opening"),
                   total("loan", "balance").alias("loans_closing"))
    diff = ((F.col("accounts_closing") + F.col("loans_closing"))
            - (F.col("accounts_opening") + F.col("loans_opening"))).cast("decimal(38,2)")
    return agg.withColumn("difference", diff)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per account touched by an accepted ledger row: opening + ledger legs = closing.

    An account whose balance is null stays null, and null on both sides counts as a match.
    """
    s = Settlement(Batch(spark, folder))
    tl = s.transfer_ledger().where(F.col("status") == 1)
    cl = s.card_ledger().where(F.col("status") == 1).join(
        s.b.t.cards.select("card_num", F.col("account_id").alias("card_account")), "card_num")
    ll = s.loan_ledger().where(F.col("status") == 1)
    legs = (tl.select(F.col("origin_account").alias("id"), (-F.col("transfer_value")).alias("v"))
            .unionByName(tl.select(F.col("destination_account").alias("id"), F.col("transfer_value").alias("v")))
            .unionByName(cl.select(F.col("card_account").alias("id"), (-F.col("transfer_value")).alias("v")))
            .unionByName(cl.select(F.col("merchant_account_id").alias("id"), F.col("transfer_value").alias("v")))
            .unionByName(ll.select(F.col("account_id").alias("id"), (-F.col("amount")).alias("v"))))
    net = legs.groupBy("id").agg(F.sum("v").cast("decimal(28,2)").alias("ledger_net"))
    df = net.join(s.closing_accounts.select("id", "opening", F.col("balance").alias("closing")), "id")
    return df.select("id", "opening", "ledger_net", "closing",
                     (F.col("opening") + F.col("ledger_net")).eqNullSafe(F.col("closing")).alias("matches"))
