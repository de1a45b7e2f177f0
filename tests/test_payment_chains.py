"""Money trails and influence chains equal a plain walk over all payments. All payments here are made up."""

import os
import random

import model
from ledgerflow.operators.payment_chains import longest_chain, trace_receipts
from ledgerflow.plans import settlement
from ledgerflow.plans.context import Batch

SCHEMA = "msg_id long, order_key long, payer long, payee long, loan_id long, status int"


def made_up_payments(seed, n, accounts):
    rng = random.Random(seed)
    rows = []
    for msg_id in range(n):
        loan = rng.choice([None, None, None, 1, 2])
        payee = None if loan else rng.randrange(accounts)
        rows.append((msg_id, rng.randrange(n // 2), rng.randrange(accounts), payee, loan, rng.choice([1, 1, 1, -1, -8])))
    return rows


def walk_trails(payments, sources):
    """Every payment in order extends all trails that ended at its payer before."""
    first, hops = dict.fromkeys(sources), dict.fromkeys(sources, 0)
    for msg_id, key, payer, payee, *_ in sorted(payments, key=lambda p: (p[1], p[0])):
        if payer in hops and payee is not None and payee != payer:
            first.setdefault(payee, (key, msg_id))
            hops[payee] = min(hops.get(payee, hops[payer] + 1), hops[payer] + 1)
    return {a: (hops[a], first[a]) for a in hops if a not in sources}


def walk_chains(payments):
    """Compares every payment with all earlier ones."""
    done = []
    for msg_id, key, payer, payee, loan, status in sorted(payments, key=lambda p: (p[1], p[0])):
        length = 0
        for before, length_before in done:
            _, _, payer0, payee0, loan0, status0 = before
            if (status0 == 1 and (payer in (payer0, payee0) or loan is not None and loan == loan0)
                    or status0 == -8 and payer0 in (payer, payee)):
                length = max(length, length_before + (payer != payer0))
        done.append(((msg_id, key, payer, payee, loan, status), length))
    return max((length for _, length in done), default=0)


def test_trails_equal_a_walk_in_order(spark):
    for seed, n, accounts in ((1, 60, 12), (2, 90, 40), (3, 40, 5)):
        payments = made_up_payments(seed, n, accounts)
        found = trace_receipts(spark.createDataFrame(payments, SCHEMA), spark.createDataFrame([(0,), (1,)], "account long"))
        assert {r.account: (r.hops, tuple(r.first)) for r in found.collect()} == walk_trails(payments, [0, 1])


def test_an_early_roundabout_trail_gives_the_time_and_a_late_direct_one_the_hops(spark):
    payments = [(1, 1, 0, 5, None, 1), (2, 2, 5, 6, None, 1), (3, 3, 6, 7, None, 1), (4, 9, 0, 7, None, 1),
                (5, 0, 7, 8, None, 1)]
    found = trace_receipts(spark.createDataFrame(payments, SCHEMA), spark.createDataFrame([(0,)], "account long"))
    assert {r.account: (r.hops, r.first.order_key) for r in found.collect()} == {5: (1, 1), 6: (2, 2), 7: (1, 3)}


def test_long_trails_are_followed_to_their_end(spark):
    payments = [(i, i, i, i + 1, None, 1) for i in range(25)]
    frame = spark.createDataFrame(payments, SCHEMA)
    found = trace_receipts(frame, spark.createDataFrame([(0,)], "account long"))
    assert {r.account: r.hops for r in found.collect()} == {i: i for i in range(1, 26)}
    assert longest_chain(frame) == 24


def test_chains_equal_a_comparison_with_all_earlier_payments(spark):
    for seed, n, accounts in ((1, 40, 12), (2, 50, 30), (3, 30, 4)):
        payments = made_up_payments(seed, n, accounts)
        assert longest_chain(spark.createDataFrame(payments, SCHEMA)) == walk_chains(payments)


def test_no_payments_make_no_chain_and_no_trail(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert longest_chain(empty) == 0
    assert trace_receipts(empty, spark.createDataFrame([(0,)], "account long")).isEmpty()


def test_reports_on_settled_messages_equal_walks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    s = settlement.Settlement(Batch(spark, folder))
    payments = [(r.msg_id, r.order_key, r.payer, r.payee, r.loan_id, r.status, r.flow, r.amount_c)
                for r in s.recorded_payments.collect()]
    outcomes, _ = model.serial(model.World(folder))
    assert {p[0] for p in payments} == {msg_id for msg_id, outcome in outcomes.items() if isinstance(outcome, int)}
    report = settlement.settlement_rounds_report(spark, folder).first()
    assert report.messages == len(payments) and report.rounds >= 1
    assert report.longest_chain == walk_chains([p[:6] for p in payments if p[5] != -7])
    sources = {p[2] for p in payments if p[5] == -8}
    moves = [p[:6] for p in payments if p[5] == 1 and p[6] == 0 and p[7] > 0]
    trail = settlement.fraud_money_trail(spark, folder).collect()
    assert {(r.account_id, r.hops) for r in trail} == {
        (a, hops) for a, (hops, _) in walk_trails(moves, sources).items()}
