"""Deciding money messages in order, each seeing the effects of earlier decisions.

A payment's outcome depends on the balance left by earlier accepted payments,
on freezes set by earlier fraud decisions and on earlier card spending, so a
running ``SUM`` cannot express it. The work is split by paying account:

* every money message is keyed by its payer (transfer origin, the card's
  account, the loan payment's account) and carries the static results of its
  lookups and checks, computed with joins and windows;
* one round hash-partitions the messages by payer, sorts each partition by
  (payer, order time, msg_id) and folds each payer's messages in order in a
  ``mapInPandas`` task, streaming Arrow batches (a payer's history is never
  collected into one in-memory group);
* effects that cross accounts -- credits received, a payee frozen by its own
  fraud decision, other payers' repayments of the same loan -- are taken from
  the previous round's decisions as per-message columns computed by Spark;
* payers that only make transfers and can pay all of them from their opening
  funds need no fold: a plain expression decides their messages, so that a
  payroll account with a large share of all messages is spread over all tasks.

Rounds repeat until no decision changes (``serial``): a decision depends only
on earlier ones, so each round fixes at least the earliest wrong decision and
the fixpoint equals a single-threaded run. A payment that bounces can make the
payee's next one bounce, and so on, one account a round. After a few rounds,
accounts that live on each other's money are therefore folded together, and
such a chain settles at once. One round with no cross-account effects is
``ordered`` mode. Each round's decisions are checkpointed to cut lineage.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import config
from ledgerflow.config import DEFAULT_FRAUD, MICROS_PER_DAY, FraudSettings
from ledgerflow.functions import rules
from ledgerflow.operators import fraud
from ledgerflow.operators.account_groups import dependent_groups, payer_funds
from ledgerflow.session import materialize, remove_scratch

_log = logging.getLogger(__name__)

FLOW_TRANSFER, FLOW_CARD, FLOW_LOAN = 0, 1, 2
FLOW_CODES = {"transfer": FLOW_TRANSFER, "card": FLOW_CARD, "loan": FLOW_LOAN}
FLOW_NAMES = {v: k for k, v in FLOW_CODES.items()}

NO_TIME = np.iinfo(np.int64).max  # null order time sorts last

# Columns of one message as the fold sees it.
ROW_MESSAGE, ROW_CREDIT = 0, 1

FOLD_INPUT = T.StructType([
    T.StructField("group", T.LongType()), T.StructField("payee_group", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("msg_id", T.LongType()), T.StructField("flow", T.IntegerType()),
    T.StructField("order_key", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("payer", T.LongType()), T.StructField("payee", T.LongType()),
    T.StructField("loan_id", T.LongType()),
    T.StructField("amount_c", T.LongType()), T.StructField("bal_c", T.LongType()),
    T.StructField("limit_c", T.LongType()),
    T.StructField("payer_active", T.BooleanType()), T.StructField("payee_active", T.BooleanType()),
    T.StructField("type_ok", T.BooleanType()), T.StructField("loan_found", T.BooleanType()),
    T.StructField("loan_active", T.BooleanType()), T.StructField("loan_bal_c", T.LongType()),
    T.StructField("exp_missing", T.BooleanType()), T.StructField("expired", T.BooleanType()),
    T.StructField("cred_ok", T.BooleanType()), T.StructField("cvc_sig", T.DoubleType()),
    T.StructField("loc_sig", T.DoubleType()), T.StructField("sampled", T.BooleanType()),
    T.StructField("card_num", T.LongType()), T.StructField("hist_recent_c", T.LongType()),
    T.StructField("hist_base_c", T.LongType()),
    T.StructField("payee_frozen", T.BooleanType()), T.StructField("loan_ext_c", T.LongType()),
    T.StructField("amount_null", T.BooleanType()), T.StructField("bal_null", T.BooleanType()),
    T.StructField("loan_bal_null", T.BooleanType()), T.StructField("ts_null", T.BooleanType()),
])

# Nullable integer inputs: passed to Python as 0 plus a null flag, so no value goes through float.
_NULLABLE = {"amount_c": "amount_null", "bal_c": "bal_null", "loan_bal_c": "loan_bal_null", "ts": "ts_null"}

FOLD_OUTPUT = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("fraud_score", T.DoubleType()),
    # Passed through so the next round finds cross-account effects without joining back.
    T.StructField("flow", T.IntegerType()), T.StructField("order_key", T.LongType()),
    T.StructField("payer", T.LongType()), T.StructField("payee", T.LongType()),
    T.StructField("loan_id", T.LongType()), T.StructField("amount_c", T.LongType()),
])
PASS_THROUGH = ["flow", "order_key", "payer", "payee", "loan_id", "amount_c"]


@dataclass(frozen=True)
class FoldOptions:
    """What a message sees of earlier decisions in the same run."""

    run_velocity: bool = True      # earlier recorded card payments join the velocity history
    settings: FraudSettings = DEFAULT_FRAUD
    lone_rounds: int = 6           # serial rounds that fold every payer alone, before dependent ones are grouped
    group_messages: int = 200_000  # the most messages of a group of payers that one task folds together
    rewrite_share: float = 0.25    # decisions made again are merged with the others at this share of all payers


def _cents(c):
    return (c * 100).cast("long")


# ---------------------------------------------------------------------------------------------
# Static per-message context
# ---------------------------------------------------------------------------------------------

def _accounts(accounts: DataFrame, p: str) -> DataFrame:
    return accounts.select(F.col("id").alias(f"{p}_id"), F.col("balance").alias(f"{p}_balance"),
                           F.col("credit_limit").alias(f"{p}_limit"), F.col("active").alias(f"{p}_active"),
                           F.col("account_type").alias(f"{p}_type"))


def _common(df: DataFrame, order_time: str) -> DataFrame:
    """Select the fold columns from a flow's context frame."""
    limit = F.when(F.col("a_limit").isNotNull() & (F.col("a_limit") != 0), F.col("a_limit")).otherwise(F.lit(0))
    return df.select(
        "msg_id", F.col("flow").cast("int"),
        F.coalesce(F.unix_micros(F.col(order_time)), F.lit(int(NO_TIME))).alias("order_key"),
        F.unix_micros(F.col("time_stamp")).alias("ts"),
        F.col("payer").cast("long"), F.coalesce(F.col("payee"), F.lit(-1)).cast("long").alias("payee"),
        F.coalesce(F.col("loan_id"), F.lit(-1)).cast("long").alias("loan_id"),
        _cents(F.col("amount")).alias("amount_c"), _cents(F.col("a_balance")).alias("bal_c"),
        _cents(limit).alias("limit_c"),
        rules.is_active(F.col("a_active")).alias("payer_active"),
        rules.is_active(F.col("b_active")).alias("payee_active"),
        F.coalesce(F.col("a_type").isin(*config.LOAN_PAYER_TYPES), F.lit(False)).alias("type_ok"),
        F.col("l_id").isNotNull().alias("loan_found"), rules.is_active(F.col("l_active")).alias("loan_active"),
        _cents(F.col("l_balance")).alias("loan_bal_c"),
        F.coalesce(F.col("exp_missing"), F.lit(False)).alias("exp_missing"),
        F.coalesce(F.col("expired"), F.lit(False)).alias("expired"),
        F.coalesce(F.col("cred_ok"), F.lit(True)).alias("cred_ok"),
        F.coalesce(F.col("cvc_sig"), F.lit(0.0)).alias("cvc_sig"),
        F.coalesce(F.col("loc_sig"), F.lit(0.0)).alias("loc_sig"),
        F.coalesce(F.col("sampled"), F.lit(False)).alias("sampled"),
        F.coalesce(F.col("card_num"), F.lit(-1)).cast("long").alias("card_num"),
        F.coalesce(_cents(F.col("hist_recent")), F.lit(0)).alias("hist_recent_c"),
        F.coalesce(_cents(F.col("hist_base")), F.lit(0)).alias("hist_base_c"),
        # Static outcomes decided before the fold (null when the fold decides).
        F.col("pre_status").cast("int"), F.col("pre_reason"),
    )


def money_context(transfers: DataFrame | None, card_payments: DataFrame | None, loan_payments: DataFrame | None,
                  accounts: DataFrame, cards: DataFrame, loans: DataFrame, history: DataFrame,
                  order_time: str = "time_stamp", settings: FraudSettings = DEFAULT_FRAUD,
                  null_time_is_dead: bool = True) -> DataFrame:
    """Unprocessed money messages of the given flows with everything the fold needs.

    ``pre_status``/``pre_reason`` hold outcomes fixed before any balance is seen: unknown
    parties and unusable event times (dead letters) and unknown cards (-7).
    ``order_time`` is the column that orders decisions (event time, or arrival time for streams).
    """
    parts = []
    null_ts_dead = F.lit(null_time_is_dead) & F.col("time_stamp").isNull()
    if transfers is not None:
        t = (transfers.join(_accounts(accounts, "a"), F.col("origin_accounts_id") == F.col("a_id"), "left")
             .join(_accounts(accounts, "b"), F.col("destination_accounts_id") == F.col("b_id"), "left"))
        pre_reason = (F.when(null_ts_dead, F.lit(config.REASON_MISSING_VALUE))
                       .when(F.col("a_id").isNull() | F.col("b_id").isNull(), F.lit(config.REASON_UNKNOWN_PARTY)))
        t = t.select("*", F.lit("transfer").alias("flow_name"), F.lit(FLOW_TRANSFER).alias("flow"),
                     F.col("origin_accounts_id").alias("payer"), F.col("destination_accounts_id").alias("payee"),
                     F.lit(None).cast("long").alias("loan_id"), F.col("transfer_value").alias("amount"),
                     F.lit(None).cast("long").alias("l_id"), F.lit(None).cast("boolean").alias("l_active"),
                     F.lit(None).cast("decimal(18,2)").alias("l_balance"),
                     F.lit(None).cast("boolean").alias("exp_missing"), F.lit(None).cast("boolean").alias("expired"),
                     F.lit(None).cast("boolean").alias("cred_ok"), F.lit(None).cast("double").alias("cvc_sig"),
                     F.lit(None).cast("double").alias("loc_sig"), F.lit(None).cast("boolean").alias("sampled"),
                     F.lit(None).cast("long").alias("card_num_x"),
                     F.lit(None).cast("decimal(28,2)").alias("hist_recent"),
                     F.lit(None).cast("decimal(28,2)").alias("hist_base"),
                     F.lit(None).cast("int").alias("pre_status"), pre_reason.alias("pre_reason"))
        parts.append(t.drop("card_num").withColumnRenamed("card_num_x", "card_num"))
    if card_payments is not None:
        c = cards.select(F.col("card_num").alias("c_card_num"), F.col("account_id").alias("c_account_id"),
                         rules.card_pin(F.col("pin")).alias("c_pin"), F.col("cvc1").alias("c_cvc1"),
                         F.col("cvc2").alias("c_cvc2"), rules.parse_expiry(F.col("exp_date")).alias("c_exp"))
        spend = fraud.trailing_spend(card_payments.select("msg_id", "card_num", "time_stamp"), history, settings)
        k = (card_payments.join(c, F.col("card_num") == F.col("c_card_num"), "left")
             .join(_accounts(accounts, "a"), F.col("c_account_id") == F.col("a_id"), "left")
             .join(_accounts(accounts, "b"), F.col("merchant_account_id") == F.col("b_id"), "left")
             .join(spend.select("msg_id", F.col("recent").alias("hist_recent"), F.col("baseline").alias("hist_base")),
                   "msg_id", "left"))
        pre_status = F.when(~null_ts_dead & F.col("c_card_num").isNull(), F.lit(config.NO_SUCH_CARD))
        pre_reason = (F.when(null_ts_dead, F.lit(config.REASON_MISSING_VALUE))
                       .when(F.col("c_card_num").isNull(), F.lit(None))
                       .when(F.col("a_id").isNull() | F.col("b_id").isNull(), F.lit(config.REASON_UNKNOWN_PARTY)))
        k = k.select("*", F.lit("card").alias("flow_name"), F.lit(FLOW_CARD).alias("flow"),
                     F.col("c_account_id").alias("payer"), F.col("merchant_account_id").alias("payee"),
                     F.lit(None).cast("long").alias("loan_id"), F.col("transfer_value").alias("amount"),
                     F.lit(None).cast("long").alias("l_id"), F.lit(None).cast("boolean").alias("l_active"),
                     F.lit(None).cast("decimal(18,2)").alias("l_balance"),
                     (F.col("c_exp").isNull() | F.col("time_stamp").isNull()).alias("exp_missing"),
                     rules.is_expired(F.col("time_stamp"), F.col("c_exp")).alias("expired"),
                     rules.credentials_pass(F.col("pin"), F.col("cvc1"), F.col("cvc2"), F.col("c_pin"),
                                            F.col("c_cvc1"), F.col("c_cvc2")).alias("cred_ok"),
                     fraud.cvc_signal(F.col("cvc1"), F.col("cvc2"), settings).alias("cvc_sig"),
                     fraud.location_signal(F.col("location"), settings).alias("loc_sig"),
                     fraud.sampled(F.col("msg_id"), settings).alias("sampled"),
                     pre_status.alias("pre_status"), pre_reason.alias("pre_reason"))
        parts.append(k)
    if loan_payments is not None:
        l_tab = loans.select(F.col("id").alias("l_id"), F.col("balance").alias("l_balance"),
                             F.col("active").alias("l_active"))
        lp = (loan_payments.join(_accounts(accounts, "a"), F.col("account_id") == F.col("a_id"), "left")
              .join(l_tab, F.col("loan_id") == F.col("l_id"), "left"))
        pre_reason = (F.when(null_ts_dead, F.lit(config.REASON_MISSING_VALUE))
                       .when(F.col("a_id").isNull(), F.lit(config.REASON_UNKNOWN_PARTY)))
        lp = lp.select("*", F.lit("loan").alias("flow_name"), F.lit(FLOW_LOAN).alias("flow"),
                       F.col("account_id").alias("payer"), F.lit(None).cast("long").alias("payee"),
                       F.lit(None).cast("boolean").alias("b_active"),
                       F.lit(None).cast("boolean").alias("exp_missing"), F.lit(None).cast("boolean").alias("expired"),
                       F.lit(None).cast("boolean").alias("cred_ok"), F.lit(None).cast("double").alias("cvc_sig"),
                       F.lit(None).cast("double").alias("loc_sig"), F.lit(None).cast("boolean").alias("sampled"),
                       F.lit(None).cast("long").alias("card_num"),
                       F.lit(None).cast("decimal(28,2)").alias("hist_recent"),
                       F.lit(None).cast("decimal(28,2)").alias("hist_base"),
                       F.lit(None).cast("int").alias("pre_status"), pre_reason.alias("pre_reason"))
        parts.append(lp.withColumnRenamed("amount", "amount"))
    out = None
    for p in parts:
        sel = _common(p, order_time)
        out = sel if out is None else out.unionByName(sel)
    return out


# ---------------------------------------------------------------------------------------------
# The per-payer fold
# ---------------------------------------------------------------------------------------------

class _Run(NamedTuple):
    """Payments in the order of event time: times, cents, and the sums of cents before each and after all."""

    ts: list[int]
    amt: list[int]
    cum: list[int]


class _CardHistory:
    """Recorded run payments of one card, for sums over ranges of event time.

    Payments that come in order extend the first run. A late one starts a run of its own, and runs are merged
    when the last has grown as long as the one before it, so there are never more than a logarithmic number.
    """

    __slots__ = ("runs",)

    def __init__(self):
        self.runs: list[_Run] = []

    def add(self, t: int, cents: int) -> None:
        runs = self.runs
        if runs and t >= runs[0].ts[-1]:
            first = runs[0]
            first.ts.append(t)
            first.amt.append(cents)
            first.cum.append(first.cum[-1] + cents)
            return
        run = _Run([t], [cents], [0, cents])
        while runs and len(runs[-1].ts) <= len(run.ts):
            last = runs.pop()
            ts, amt = zip(*sorted([*zip(last.ts, last.amt), *zip(run.ts, run.amt)]))
            run = _Run(list(ts), list(amt), list(accumulate(amt, initial=0)))
        runs.append(run)

    def range_sum(self, lo: int, hi: int, lo_open: bool) -> int:
        """Sum of amounts with ``lo < ts`` (or ``lo <= ts``) and ``ts <= hi``."""
        total = 0
        for run in self.runs:
            i = bisect_right(run.ts, lo) if lo_open else bisect_left(run.ts, lo)
            j = bisect_right(run.ts, hi)
            if j > i:
                total += run.cum[j] - run.cum[i]
        return total


def _velocity(recent_c: int, base_c: int, s: FraudSettings) -> float:
    recent = recent_c / 100.0
    base = base_c / 100.0
    if recent < s.recent_floor:
        return 0.0
    if base < s.baseline_floor:
        return s.thin_history_factor * s.w_velocity
    return (s.span_ratio * recent / base - 1.0) * s.w_velocity


def make_fold(options: FoldOptions):
    """The ``mapInPandas`` function deciding the messages of each group of payers in order.

    What it keeps of a group: changes of its accounts' balances and loans, its frozen accounts and card history.
    """
    s = options.settings
    d3 = s.recent_days * MICROS_PER_DAY
    d33 = s.baseline_days * MICROS_PER_DAY
    run_velocity = options.run_velocity

    def fold(batches):
        group = None
        delta: dict[int, int] = {}
        frozen: set[int] = set()
        loan_delta: dict[int, int] = {}
        cards: dict[int, _CardHistory] = {}
        for pdf in batches:
            n = len(pdf)
            cols = {c: pdf[c].to_numpy() for c in pdf.columns}
            kinds = cols["kind"]
            amount_null = cols["amount_null"]
            bal_null = cols["bal_null"]
            loan_bal_null = cols["loan_bal_null"]
            ts_null = cols["ts_null"]
            out_id = []
            out_status = []
            out_reason = []
            out_score = []
            out_rows = []
            for i in range(n):
                p = int(cols["payer"][i])
                if cols["group"][i] != group:
                    group, delta, frozen, loan_delta, cards = cols["group"][i], {}, set(), {}, {}
                kind = int(kinds[i])
                amount = 0 if amount_null[i] else int(cols["amount_c"][i])
                if kind == ROW_CREDIT:
                    delta[p] = delta.get(p, 0) + amount
                    continue
                flow = int(cols["flow"][i])
                bal = None if bal_null[i] else int(cols["bal_c"][i]) + delta.get(p, 0)
                payee = int(cols["payee"][i])
                active_p = bool(cols["payer_active"][i]) and p not in frozen
                status = None
                reason = None
                score = None
                if flow == FLOW_LOAN:
                    if not cols["type_ok"][i]:
                        status = config.INVALID_ACCOUNT_TYPE
                    elif amount_null[i] or bal is None:
                        reason = config.REASON_MISSING_VALUE
                    elif bal < amount:
                        status = config.INSUFFICIENT_FUNDS
                    elif not active_p:
                        status = config.INACTIVE
                    elif not cols["loan_found"][i]:
                        reason = config.REASON_UNKNOWN_PARTY
                    elif not cols["loan_active"][i]:
                        status = config.INACTIVE
                    elif loan_bal_null[i]:
                        reason = config.REASON_MISSING_VALUE
                    else:
                        lid = int(cols["loan_id"][i])
                        loan_bal = int(cols["loan_bal_c"][i]) + loan_delta.get(lid, 0) + int(cols["loan_ext_c"][i])
                        if amount > -loan_bal:
                            status = config.PAYMENT_TOO_LARGE
                        else:
                            status = config.ACCEPTED
                            delta[p] = delta.get(p, 0) - amount
                            loan_delta[lid] = loan_delta.get(lid, 0) + amount
                else:
                    active_b = (bool(cols["payee_active"][i]) and not bool(cols["payee_frozen"][i])
                                and payee not in frozen)
                    avail = None if bal is None else bal - int(cols["limit_c"][i])
                    if not (active_p and active_b):
                        status = config.INACTIVE
                    elif amount_null[i] or bal is None:
                        reason = config.REASON_MISSING_VALUE
                    elif avail < amount:
                        status = config.INSUFFICIENT_FUNDS
                    elif flow == FLOW_TRANSFER:
                        status = config.ACCEPTED
                    elif cols["exp_missing"][i]:
                        reason = config.REASON_MISSING_VALUE
                    elif cols["expired"][i]:
                        status = config.EXPIRED_CARD
                    elif not cols["cred_ok"][i]:
                        status = config.INVALID_CREDENTIALS
                    else:
                        amt_sig = 0.0 if avail == 0 else s.w_amount * (amount / 100.0) / (avail / 100.0)
                        base = float(cols["cvc_sig"][i]) + amt_sig + float(cols["loc_sig"][i])
                        score = base
                        if base > s.threshold_velocity or bool(cols["sampled"][i]):
                            t = int(cols["ts"][i])
                            recent_c = int(cols["hist_recent_c"][i])
                            base_c = int(cols["hist_base_c"][i])
                            hist = cards.get(int(cols["card_num"][i])) if run_velocity else None
                            if hist is not None:
                                recent_c += hist.range_sum(t - d3, np.iinfo(np.int64).max, True)
                                base_c += hist.range_sum(t - d33, t - d3, False)
                            score = base + _velocity(recent_c, base_c, s)
                        if score > s.threshold_fraud:
                            status = config.POTENTIAL_FRAUD
                            frozen.add(p)
                        else:
                            status = config.ACCEPTED
                    if status == config.ACCEPTED:
                        delta[p] = delta.get(p, 0) - amount
                        if cols["payee_group"][i] == group:
                            delta[payee] = delta.get(payee, 0) + amount
                    if flow == FLOW_CARD and run_velocity and status is not None and not ts_null[i] \
                            and not amount_null[i]:
                        cn = int(cols["card_num"][i])
                        h = cards.get(cn)
                        if h is None:
                            h = cards[cn] = _CardHistory()
                        h.add(int(cols["ts"][i]), amount)
                out_id.append(int(cols["msg_id"][i]))
                out_rows.append(i)
                out_status.append(status)
                out_reason.append(reason)
                out_score.append(score)
            idx = np.array(out_rows, dtype="int64")
            frame = pd.DataFrame({
                "msg_id": np.array(out_id, dtype="int64"),
                "status": pd.array(out_status, dtype="Int32"),
                "reason": pd.array(out_reason, dtype="string"),
                "fraud_score": pd.array(out_score, dtype="Float64"),
            })
            for c in PASS_THROUGH:
                frame[c] = cols[c][idx] if n else cols[c][:0]
            frame["amount_c"] = pd.array(np.where(amount_null[idx], None, frame["amount_c"]) if n else [],
                                         dtype="Int64")
            yield frame

    return fold


# ---------------------------------------------------------------------------------------------
# Cross-account effects of a round's decisions
# ---------------------------------------------------------------------------------------------

def _in_group(df: DataFrame, account: str, groups: DataFrame | None, name: str) -> DataFrame:
    """Adds the group that an account is folded in; an account without one is a group of its own."""
    if groups is None:
        return df.withColumn(name, F.col(account))
    found = groups.select(F.col("account").alias(account), F.col("group").alias("__group"))
    return df.join(found, account, "left").withColumn(name, F.coalesce("__group", account)).drop("__group")


def _grouped(df: DataFrame, groups: DataFrame | None) -> DataFrame:
    return _in_group(_in_group(df, "payer", groups, "group"), "payee", groups, "payee_group")


def _members(affected: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``payer, group`` of every account that is folded together with one in ``affected``, itself included."""
    if groups is None:
        return affected.select("payer", F.col("payer").alias("group"))
    due = _in_group(affected, "payer", groups, "group").select("group").distinct()
    alone = due.select(F.col("group").alias("payer"), "group")
    together = groups.join(due, "group", "left_semi").select(F.col("account").alias("payer"), "group")
    return alone.unionByName(together).distinct()


def _fold_rows(live: DataFrame, decided: DataFrame | None, payers: DataFrame, groups: DataFrame | None,
               due: DataFrame | None = None) -> DataFrame:
    """Messages plus the previous round's effects between groups as event rows.

    Credit events (kind 1) go to the receiving account's fold, if it has one. Repayments of
    the same loan by other groups and a payee frozen by an earlier fraud
    decision are per-message columns. Only rows of the groups in ``due`` are looked up.
    """
    msgs = live.withColumn("kind", F.lit(ROW_MESSAGE))
    if due is None:
        msgs = _in_group(msgs, "payer", groups, "group")
        receivers = _in_group(_folded(payers, "payer"), "payer", groups, "group")
    else:
        # The due accounts are found first: they are few in most rounds, and all messages need not be shuffled then.
        if "payer" not in due.columns:  # every group is one account
            due = due.withColumn("payer", F.col("group"))
        msgs = msgs.join(due, "payer")
        receivers = due.join(_folded(payers, "payer"), "payer")
    msgs = _in_group(msgs, "payee", groups, "payee_group")
    if decided is None:
        return msgs.withColumn("payee_frozen", F.lit(False)).withColumn("loan_ext_c", F.lit(0).cast("long"))
    accepted = decided.where((F.col("status") == config.ACCEPTED) & (F.col("flow") != FLOW_LOAN)).select(
        "msg_id", "order_key", "payer", "payee", "amount_c")
    receivers = receivers.select(F.col("payer").alias("payee"), F.col("group").alias("payee_group"))
    credits = (_in_group(accepted.join(receivers, "payee"), "payer", groups, "group")
               .where(F.col("payee_group") != F.col("group"))
               .select(F.lit(ROW_CREDIT).alias("kind"), "msg_id", "order_key", F.col("payee").alias("payer"),
                       F.col("payee_group").alias("group"), "amount_c"))
    # Repayments of the same loan by other groups before each loan message.
    loans = _in_group(decided.where(F.col("flow") == FLOW_LOAN), "payer", groups, "group").select(
        "msg_id", "loan_id", "group", "order_key",
        F.when(F.col("status") == config.ACCEPTED, F.col("amount_c")).otherwise(F.lit(0)).alias("v"))
    w_all = Window.partitionBy("loan_id").orderBy("order_key", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    w_own = Window.partitionBy("loan_id", "group").orderBy("order_key", "msg_id").rowsBetween(
        Window.unboundedPreceding, -1)
    loan_ext = loans.select("msg_id", (F.coalesce(F.sum("v").over(w_all), F.lit(0))
                                      - F.coalesce(F.sum("v").over(w_own), F.lit(0))).alias("loan_ext_c"))
    first_freeze = (decided.where((F.col("flow") == FLOW_CARD) & (F.col("status") == config.POTENTIAL_FRAUD))
                    .groupBy("payer").agg(F.min(F.struct("order_key", "msg_id")).alias("fz"))
                    .select(F.col("payer").alias("payee"), "fz"))
    here = F.struct(F.col("order_key"), F.col("msg_id"))
    repays = F.col("flow") == FLOW_LOAN
    msgs = msgs.where(~repays).withColumn("loan_ext_c", F.lit(0).cast("long")).unionByName(
        msgs.where(repays).join(loan_ext, "msg_id", "left"))
    msgs = (msgs.join(first_freeze, "payee", "left")
                .withColumn("payee_frozen", F.coalesce(F.col("fz") < here, F.lit(False))
                            & (F.col("payee_group") != F.col("group")))
                .drop("fz"))
    return msgs.unionByName(credits, allowMissingColumns=True)


def _folded(payers: DataFrame, name: str) -> DataFrame:
    """Payers whose decisions depend on the money that they receive."""
    return payers.where("not sure").select(F.col("payer").alias(name))


# ---------------------------------------------------------------------------------------------
# Rounds
# ---------------------------------------------------------------------------------------------

def _fold_round(live: DataFrame, decided: DataFrame | None, options: FoldOptions, payers: DataFrame,
                groups: DataFrame | None = None, due: DataFrame | None = None) -> DataFrame:
    """Decide the messages of the groups in ``due`` (all when None), given the other groups' last decisions."""
    ext = _fold_rows(live, decided, payers, groups, due)
    sure = F.coalesce("sure", F.lit(False))
    return _fold(ext.where(~sure), options).unionByName(_decide_sure(ext.where(sure)))


def _decide_sure(rows: DataFrame) -> DataFrame:
    """Transfers of payers that never lack funds and are never frozen."""
    active = F.col("payer_active") & F.col("payee_active") & ~F.col("payee_frozen")
    known = F.col("amount_c").isNotNull()
    status = F.when(~active, F.lit(config.INACTIVE)).when(known, F.lit(config.ACCEPTED))
    return rows.select("msg_id", status.alias("status"),
                       F.when(active & ~known, F.lit(config.REASON_MISSING_VALUE)).alias("reason"),
                       F.lit(None).cast("double").alias("fraud_score"), *PASS_THROUGH)


def _fold(ext: DataFrame, options: FoldOptions) -> DataFrame:
    cols = []
    for f in FOLD_INPUT.fields:
        if f.name in _NULLABLE:
            cols.append(F.coalesce(F.col(f.name), F.lit(0)).cast("long").alias(f.name))
        elif f.name in _NULLABLE.values():
            src = next(k for k, v in _NULLABLE.items() if v == f.name)
            cols.append(F.col(src).isNull().alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(F.coalesce(F.col(f.name), F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.coalesce(F.col(f.name), F.lit(0.0)).alias(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name), F.lit(-1 if f.name in ("payee", "loan_id", "card_num") else 0))
                        .cast(f.dataType).alias(f.name))
    rows = ext.select(*cols)
    return (rows.repartition("group")
                .sortWithinPartitions("group", "order_key", "msg_id", "kind")
                .mapInPandas(make_fold(options), FOLD_OUTPUT))


def _flips(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Messages in ``after`` that were accepted, or taken for fraud, in only one of the two; None accepts all."""
    def outcomes(decided: DataFrame, suffix: str) -> list:
        return [F.coalesce(decided["status"] == status, F.lit(False)).alias(name + suffix)
                for name, status in (("accepted", config.ACCEPTED), ("fraud", config.POTENTIAL_FRAUD))]

    flips = after.select("msg_id", "flow", "payer", "payee", "loan_id", *outcomes(after, ""))
    if before is None:
        flips = flips.withColumns({"accepted_before": F.lit(True), "fraud_before": F.lit(False)})
    else:
        flips = flips.join(before.select("msg_id", *outcomes(before, "_before")), "msg_id")
    return flips.where("accepted <> accepted_before or fraud <> fraud_before")


def _affected_payers(live: DataFrame, flips: DataFrame, payers: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Payers whose fold inputs change with the decisions in ``flips``, which other groups made.

    A flipped acceptance of a transfer or card payment changes the payee's credits; a flipped
    fraud decision can move the payer's freeze, which payers paying that account see; a flipped
    loan repayment changes what other payers of the loan see. ``groups`` are those that the new decisions
    were folded in: within a group, the fold has seen these effects already.
    """
    flips = _grouped(flips, groups)
    accepted = flips.where("accepted <> accepted_before")
    credited = (accepted.where((F.col("flow") != FLOW_LOAN) & (F.col("payee_group") != F.col("group")))
                .select(F.col("payee").alias("payer")).join(_folded(payers, "payer"), "payer", "left_semi"))
    frozen = flips.where("fraud <> fraud_before").select(
        F.col("payer").alias("payee"), F.col("group").alias("frozen_in")).distinct()
    paying_frozen = (_in_group(live.select("payer", "payee").join(frozen, "payee"), "payer", groups, "group")
                     .where("group <> frozen_in").select("payer"))
    loans = accepted.where(F.col("flow") == FLOW_LOAN).groupBy("loan_id").agg(
        F.min("group").alias("least"), F.max("group").alias("most"))
    loan_payers = (_in_group(live.where(F.col("flow") == FLOW_LOAN).select("payer", "loan_id").join(loans, "loan_id"),
                             "payer", groups, "group")
                   .where("group <> least or group <> most").select("payer"))
    return credited.unionByName(paying_frozen).unionByName(loan_payers).distinct()


class Settled(NamedTuple):
    """Decisions, the number of rounds that they took, and the scratch tables that hold them."""

    decisions: DataFrame
    rounds: int
    paths: list[str]


def _latest(first: DataFrame, later: DataFrame | None, again: list[str]) -> DataFrame:
    """The decisions in force: ``later`` replaces all that the payers in the tables ``again`` had in ``first``."""
    if later is None:
        return first
    replaced = first.sparkSession.read.parquet(*again).select("payer")
    return first.join(replaced, "payer", "left_anti").select(first.columns).unionByName(later)


def settle_in_rounds(ctx: DataFrame, mode: str = "serial", options: FoldOptions | None = None) -> Settled:
    """Decide money messages in order.

    ``ctx`` comes from ``money_context`` and has been written, as it is read several times. Returns
    ``msg_id, flow, status, reason, fraud_score`` for every message of ``ctx``: recorded ones have a
    status, dead letters a reason.
    ``mode``: ``serial`` (every earlier decision of any account) or ``ordered`` (only the
    payer's own earlier decisions; incoming effects stay at opening state).

    The first serial round assumes that every message is accepted, so chains of accepted payments
    settle at once however long they are. Later rounds fold only payers whose incoming effects
    changed, and from ``options.lone_rounds`` on they fold payers that depend on each other together.
    Each round settles at least the earliest decision that was still wrong, so the run ends
    by itself, when no payer is affected: the fixpoint of a single-threaded run.
    """
    spark = ctx.sparkSession
    serial = mode == "serial"
    options = options or FoldOptions(run_velocity=serial)
    static = ctx.where(F.col("pre_status").isNotNull() | F.col("pre_reason").isNotNull()).select(
        "msg_id", "flow", F.col("pre_status").alias("status"), F.col("pre_reason").alias("reason"),
        F.lit(None).cast("double").alias("fraud_score"))
    live = ctx.where(F.col("pre_status").isNull() & F.col("pre_reason").isNull()).drop("pre_status", "pre_reason")
    payers, payers_path = materialize(payer_funds(live), "settle-payers")
    live, live_path = materialize(live.join(payers.select("payer", "sure"), "payer", "left"), "settle-input")
    scratch = [payers_path, live_path]
    accepted = live.withColumn("status", F.lit(config.ACCEPTED)) if serial else None
    first, first_path = materialize(_fold_round(live, accepted, options, payers).withColumn("round", F.lit(1)),
                                    "settle-round1")
    rounds = 1
    n_payers, n_again = payers.count() if serial else 0, 0
    before, after = None, first
    groups = later = later_path = None
    again: list[str] = []
    replaced: list[str] = []
    while serial:
        flips, flips_path = materialize(_flips(before, after), "settle-flips")
        for done in replaced:
            remove_scratch(spark, done)
        affected, affected_path = materialize(_affected_payers(live, flips, payers, groups), "settle-affected")
        remove_scratch(spark, flips_path)
        scratch.append(affected_path)
        if affected.isEmpty():
            break
        if groups is None and rounds >= options.lone_rounds:
            groups, groups_path = dependent_groups(live, payers, options.group_messages)
            scratch.append(groups_path)
        rounds += 1
        due, due_path = _members(affected, groups), affected_path
        if groups is not None:
            # Written, so that Spark sees how few they are and broadcasts them instead of shuffling all messages.
            due, due_path = materialize(due, "settle-due")
            scratch.append(due_path)
        members = due.select("payer")
        decided = _latest(first, later, again)
        redone = _fold_round(live, decided, options, payers, groups, due).withColumn("round", F.lit(rounds))
        # Few payers are decided again in most rounds. Their decisions stand in a table of their own, so that a
        # round need not write all others again.
        again = again + [due_path]
        n_again += due.count()
        rewrite = n_again > options.rewrite_share * n_payers
        kept = decided if rewrite else later
        if kept is not None:
            redone = kept.join(members, "payer", "left_anti").select(redone.columns).unionByName(redone)
        before = decided.join(members, "payer", "left_semi")
        following, following_path = materialize(redone, f"settle-round{rounds}")
        after = following.where(F.col("round") == rounds)
        replaced = [later_path] if later_path else []
        if rewrite:
            replaced.append(first_path)
            first, first_path, later, later_path, again, n_again = following, following_path, None, None, [], 0
        else:
            later, later_path = following, following_path
        _log.info("settlement round %d done", rounds)
    for done in scratch:
        if done not in again:
            remove_scratch(spark, done)
    result = _latest(first, later, again).select("msg_id", "flow", "status", "reason", "fraud_score")
    return Settled(result.unionByName(static), rounds, [first_path, *([later_path] if later_path else []), *again])
