"""Settlement folds dependent accounts together and decides certain payers without a fold; results stay the same.

All accounts and payments here are made up.
"""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from builders import T0, account, tables, transfer
from ledgerflow.operators.account_groups import dependent_groups, payer_funds
from ledgerflow.operators.settlement import FoldOptions, _CardHistory, _fold_rows, settle_in_rounds
from ledgerflow.plans.context import Batch
from ledgerflow.plans.settlement import Settlement


def _outcomes(run):
    return {r.msg_id: (r.status, r.reason, r.fraud_score) for r in run.decisions.collect()}


def test_a_long_chain_of_bounced_payments_settles_in_a_few_rounds(spark):
    """Account 0 cannot pay, so nobody after it can pass the money on."""
    order = random.Random(5).sample(range(1, 72), 71)
    accounts = [account(i, 0) for i in order] + [account(100, 500)]
    messages = [transfer(i, order[i], order[i + 1], 10, t=T0 + dt.timedelta(seconds=i)) for i in range(70)]
    messages.append(transfer(70, 100, order[70], 5, t=T0))
    s = Settlement(Batch(spark, None, tables=tables(spark, messages, accounts)))
    assert {r.msg_id: r.status for r in s.decisions.collect()} == {**dict.fromkeys(range(70), -1), 70: 1}
    assert s.rounds <= FoldOptions().lone_rounds + 2


def test_a_later_round_looks_only_at_the_payers_that_are_due(spark):
    messages = [transfer(1, 1, 2, 10), transfer(2, 2, 3, 10), transfer(3, 3, 1, 10)]
    batch = Batch(spark, None, tables=tables(spark, messages, [account(i, 5) for i in (1, 2, 3)]))
    live = Settlement(batch).context.drop("pre_status", "pre_reason")
    decided = live.withColumn("status", F.lit(1))
    due = spark.createDataFrame([(2,)], "group long")
    rows = _fold_rows(live, decided, payer_funds(live), None, due).collect()
    assert sorted((r.kind, r.msg_id, r.payer) for r in rows) == [(0, 2, 2), (1, 1, 2)]


def test_later_rounds_write_only_the_decisions_that_they_make_again(spark):
    """Account 1 cannot pay 2, so 2 cannot pay 3; the other forty accounts can pay."""
    accounts = [account(i, 0) for i in (1, 2, 3)] + [account(i, 50) for i in range(10, 50)]
    messages = [transfer(1, 1, 2, 10), transfer(2, 2, 3, 10)] + [transfer(i, i, 3, 10) for i in range(10, 50)]
    run = settle_in_rounds(Settlement(Batch(spark, None, tables=tables(spark, messages, accounts))).context)
    first, later = [{r.msg_id for r in spark.read.parquet(path).collect()} for path in run.paths[:2]]
    assert (first, later) == ({1, 2, *range(10, 50)}, {2})
    assert {r.msg_id: r.status for r in run.decisions.collect()} == {1: -1, 2: -1, **dict.fromkeys(range(10, 50), 1)}


def test_grouping_changes_no_decision(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        context = Settlement(Batch(spark, os.path.join(data_dir, folder))).context
        alone = settle_in_rounds(context, options=FoldOptions(lone_rounds=1000))
        for options in (FoldOptions(lone_rounds=1), FoldOptions(lone_rounds=2, group_messages=40)):
            assert _outcomes(settle_in_rounds(context, options=options)) == _outcomes(alone)


PAYMENTS = "msg_id long, flow int, payer long, payee long, amount_c long, bal_c long, limit_c long"


def test_groups_join_accounts_that_may_lack_funds(spark):
    pairs = [(5, 3), (3, 9), (9, 1), (20, 21), (21, 20), (30, 5), (5, 30), (40, 41)]
    rows = [(i, 0, a, b, 10, 1000 if a == 30 else 0, 0) for i, (a, b) in enumerate(pairs)] + [(99, 0, 1, 2, 10, 0, 0)]
    payments = spark.createDataFrame(rows, PAYMENTS)
    for most, expected in ((100, [{1, 3, 5, 9}, {20, 21}]), (4, [{20, 21}]), (1, [])):
        groups = {}
        for r in dependent_groups(payments, payer_funds(payments), most)[0].collect():
            groups.setdefault(r.group, set()).add(r.account)
        assert sorted(groups.values(), key=min) == expected


def test_only_payers_whose_opening_funds_last_are_sure(spark):
    rows = [(1, 0, 1, 2, 60, 100, 0), (2, 0, 1, 2, 40, 100, 0),      # pays all it has
            (3, 0, 3, 2, 60, 100, 0), (4, 0, 3, 2, 41, 100, 0),      # one cent short
            (5, 0, 4, 6, 100, 100, 0), (6, 0, 5, 4, -1, 9, 0),       # loses one cent by a negative credit
            (7, 1, 7, 2, 1, 100, 0), (8, 0, 8, 2, None, None, 0),    # may be frozen; unknown balance
            (9, 0, 9, 2, 150, 100, -50), (10, 0, 9, 9, None, 100, -50)]
    found = payer_funds(spark.createDataFrame(rows, PAYMENTS)).where("sure").collect()
    assert {r.payer for r in found} == {1, 5, 9}


def test_card_history_sums_equal_a_plain_sum():
    rng = random.Random(3)
    for late in (0.0, 0.2, 1.0):
        history, payments = _CardHistory(), []
        for i in range(400):
            t = rng.randrange(400) if rng.random() < late else i
            payments.append((t, rng.randrange(-5, 100)))
            history.add(*payments[-1])
            lo, hi = sorted(rng.choices(range(-1, 401), k=2))
            assert history.range_sum(lo, hi, True) == sum(c for u, c in payments if lo < u <= hi)
            assert history.range_sum(lo, hi, False) == sum(c for u, c in payments if lo <= u <= hi)
        assert len(history.runs) <= 10
