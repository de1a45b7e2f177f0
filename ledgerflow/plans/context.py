"""Shared lazy building blocks for the query plans of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_FRAUD, FraudSettings
from ledgerflow.operators import decisions, ingest, postings, reports
from ledgerflow.session import materialize, prepare
from ledgerflow.sources.tables import Tables


class Batch:
    """Inputs and snapshot results for one folder of tables, built lazily.

    Nothing is computed until an action runs; shared sub-plans are the same
    DataFrame objects, so Spark can reuse their exchanges within one query.
    """

    def __init__(self, spark: SparkSession, folder: str | None, settings: FraudSettings = DEFAULT_FRAUD,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = prepare(spark)
        self.folder = folder
        self.settings = settings
        self.t = Tables(spark, folder, tables)
        self.decoded_path: str | None = None

    # ingest
    @cached_property
    def routed(self) -> DataFrame:
        return ingest.ingest(self.t.messages)

    def decode_once(self) -> Batch:
        """Write the messages with their values to ``decoded_path``, for results that read several flows of them.

        Does nothing when their values have been read already.
        """
        if "m" in self.routed.columns:
            self.decoded_path = materialize(ingest.with_values(self.routed), "messages")[1]
            # Read by this session: a stream's own session plans its joins before it knows how large tables are.
            self.routed = self.spark.read.parquet(self.decoded_path)
        return self

    @cached_property
    def transfers(self) -> DataFrame:
        return ingest.parse_transfers(self.routed)

    @cached_property
    def card_payments(self) -> DataFrame:
        return ingest.parse_card_payments(self.routed)

    @cached_property
    def loan_payments(self) -> DataFrame:
        return ingest.parse_loan_payments(self.routed)

    @cached_property
    def stock_ticks(self) -> DataFrame:
        return ingest.parse_stock_ticks(self.routed)

    # snapshot checks (all unprocessed rows, with status_new and dl_reason)
    @cached_property
    def transfer_checks(self) -> DataFrame:
        return decisions.transfer_checks(ingest.unprocessed(self.transfers), self.t.accounts)

    @cached_property
    def card_checks(self) -> DataFrame:
        ctx = decisions.card_context(ingest.unprocessed(self.card_payments), self.t.cards, self.t.accounts,
                                     self.t.card_transactions, self.settings)
        return decisions.card_checks(ctx, self.settings)

    @cached_property
    def loan_checks(self) -> DataFrame:
        return decisions.loan_checks(ingest.unprocessed(self.loan_payments), self.t.accounts, self.t.loans)

    @cached_property
    def stock_checks(self) -> DataFrame:
        return decisions.stock_checks(ingest.unprocessed(self.stock_ticks))

    # snapshot decisions
    @cached_property
    def decided_transfers(self) -> DataFrame:
        return decisions.decide_transfers(ingest.unprocessed(self.transfers), self.t.accounts)

    @cached_property
    def decided_cards(self) -> DataFrame:
        c = self.card_checks
        return (c.where(F.col("status_new").isNotNull())
                .select("msg_id", "card_num", "merchant_account_id", "memo", "transfer_value", "location",
                        "time_stamp", F.col("status_new").alias("status"), "fraud_score"))

    @cached_property
    def decided_loans(self) -> DataFrame:
        return decisions.decide_loan_payments(ingest.unprocessed(self.loan_payments), self.t.accounts, self.t.loans)

    @cached_property
    def clean_ticks(self) -> DataFrame:
        return decisions.clean_stock_ticks(self.stock_ticks)

    # postings
    @cached_property
    def post_transfers(self) -> DataFrame:
        return postings.post_transfers(self.decided_transfers)

    @cached_property
    def post_cards(self) -> DataFrame:
        return postings.post_card_payments(self.decided_cards, self.t.cards)

    @cached_property
    def post_loans(self) -> DataFrame:
        return postings.post_loan_payments(self.decided_loans)

    @cached_property
    def freezes(self) -> DataFrame:
        return postings.freeze_accounts(self.decided_cards, self.t.cards, self.t.accounts)

    @cached_property
    def closing(self) -> DataFrame:
        deltas = postings.account_deltas(self.post_transfers, self.post_cards, self.post_loans)
        return postings.closing_balances(self.t.accounts, deltas, self.freezes)

    @cached_property
    def owners(self) -> DataFrame:
        return reports.account_owner_lookup(self.t.accounts, self.t.users)

    @cached_property
    def decision_rows(self) -> DataFrame:
        return reports.decision_rows(self.decided_transfers, self.decided_cards, self.decided_loans,
                                     self.clean_ticks)

    @cached_property
    def dead_letters(self) -> DataFrame:
        """Messages neither recorded nor skipped: unrouted, or stopped by a missing lookup or value.

        ``flow`` is the routed message type, null for messages that were not routed.
        """
        env = ingest.alongside(self.routed.select("msg_id", "arrived_at", "raw"))
        unrouted = self.routed.where(F.col("flow") == "dead_letter").select(
            "msg_id", F.lit(None).cast("string").alias("flow"), "reason")
        tr = self.transfer_checks.where(F.col("status_new").isNull()).select(
            "msg_id", F.lit("transaction").alias("flow"), F.col("dl_reason").alias("reason"))
        cd = self.card_checks.where(F.col("status_new").isNull()).select(
            "msg_id", F.lit("card_transaction").alias("flow"), F.col("dl_reason").alias("reason"))
        ln = self.loan_checks.where(F.col("status_new").isNull()).select(
            "msg_id", F.lit("loan_payment").alias("flow"), F.col("dl_reason").alias("reason"))
        st = self.stock_checks.where(F.col("status_new").isNull()).select(
            "msg_id", F.lit("stock").alias("flow"), F.lit("bad_tick").alias("reason"))
        return unrouted.unionByName(tr).unionByName(cd).unionByName(ln).unionByName(st).join(env, "msg_id")
