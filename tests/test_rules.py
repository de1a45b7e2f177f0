"""Decision rules on small hand-built inputs: each flow's check order, sequences and routing."""

import datetime as dt

import pytest
from builders import (T0, UTC, account, card_payment, loan_payment, message, money, tables, transfer)
from pyspark.sql import functions as F

from ledgerflow.plans.context import Batch
from ledgerflow.plans.settlement import Settlement


def batch(spark, **kw):
    return Batch(spark, None, tables=tables(spark, **kw))


def statuses(df):
    return {r.msg_id: r.status for r in df.collect()}


# ---- transfers ---------------------------------------------------------------------------

def test_transfer_cases(spark):
    accts = [account(1, 100), account(2, 0), account(3, 5, active=False),
             account(4, -3295.42, account_type="Plus Credit", credit_limit=-4204)]
    msgs = [
        transfer(10, 1, 3, 80.12),                                   # payee inactive
        transfer(11, 1, 2, 20.00),
        transfer(12, 4, 2, 100),                                      # on credit
        transfer(13, 4, 2, 908.58),                                   # exactly the available funds
        transfer(14, 4, 2, 908.59),
        transfer(15, 3, 2, 1000),                                     # inactive payer, short of funds
        transfer(16, 1, 2, 20.00, status=1),                          # already processed
        message(17, {"type": "transaction", "origin_accounts_id": 1}),  # keys missing
        transfer(18, 1, 99, 5),                                       # unknown payee
        transfer(19, 1, 2, None),                                     # null amount
    ]
    b = batch(spark, messages=msgs, accounts=accts)
    assert statuses(b.decided_transfers) == {10: -2, 11: 1, 12: 1, 13: 1, 14: -1, 15: -2}
    dead = {r.msg_id: r.reason for r in b.dead_letters.collect()}
    assert dead == {17: "missing_keys", 18: "unknown_party", 19: "missing_value"}


def test_transfer_closing_balances(spark):
    accts = [account(1, 100), account(2, 0), account(4, -3295.42, account_type="Plus Credit", credit_limit=-4204)]
    msgs = [transfer(11, 1, 2, 20.00, t=T0), transfer(12, 4, 2, 100, t=T0 + dt.timedelta(seconds=1))]
    s = Settlement(batch(spark, messages=msgs, accounts=accts))
    got = {r.id: r.balance for r in s.closing_accounts.collect()}
    assert got == {1: money(80), 2: money(120), 4: money(-3395.42)}


# ---- cards -------------------------------------------------------------------------------

CARD = dict(card_num=4000000000000001, account_id=1, pin="1234", cvc1=123, cvc2=456, exp_date="2030-01-01")


def card(**kw):
    c = dict(CARD)
    c.update(kw)
    return c


def test_card_cases(spark):
    accts = [account(1, 500), account(2, 0, account_type="Business Checking"), account(3, 500, active=False),
             account(5, -2600, account_type="Plus Credit", credit_limit=-4204), account(6, 500)]
    cards = [card(),
             card(card_num=4000000000000003, account_id=3),
             card(card_num=4000000000000004, account_id=6, exp_date="2020-10-30"),
             card(card_num=4000000000000005, account_id=5, pin=None),
             card(card_num=4000000000000006, account_id=6, pin="\\N")]
    n = 4000000000000001
    msgs = [
        card_payment(20, 4000000000000003, 2, 21.10, cvc1=999),          # payer inactive, wrong code too
        card_payment(21, n, 2, 521.10, cvc1=123, pin=1234),
        card_payment(22, 4000000000000004, 2, 21.10, cvc2=456),           # expired card
        card_payment(23, n, 2, 21.10, cvc2=457),
        card_payment(24, n, 2, 420.00, cvc2=456),                         # score 0.84
        card_payment(25, 4000000000000005, 2, 400.00, cvc1=123),          # no PIN on the card, on credit
        card_payment(26, n, 2, 499.00, cvc2=456, location="RU"),          # score 1.598
        card_payment(27, 4999999999999999, 2, 10),                        # unknown card
        card_payment(28, n, 77, 10, cvc2=456),                            # unknown merchant
        card_payment(29, n, 2, 10, cvc1=123, pin=1235),                   # wrong PIN
        card_payment(30, n, 2, 10, cvc1=123, pin=None),                   # missing PIN
        card_payment(31, n, 2, 10, cvc1="\\N", cvc2=456),                 # sentinel code, online
        card_payment(32, n, 2, 10, cvc1="", cvc2=456),
        card_payment(33, 4000000000000006, 2, 500.00, cvc1=123),          # whole balance, score exactly 1
    ]
    b = batch(spark, messages=msgs, accounts=accts, cards=cards)
    got = {r.msg_id: (r.status, r.fraud_score) for r in b.decided_cards.collect()}
    assert {k: v[0] for k, v in got.items()} == {20: -2, 21: -1, 22: -3, 23: -4, 24: 1, 25: 1, 26: -8, 27: -7,
                                                 29: -4, 30: -4, 31: 1, 32: 1, 33: 1}
    assert got[24][1] == pytest.approx(0.84)
    assert got[26][1] == pytest.approx(1.598)
    assert got[33][1] == 1.0
    assert {r.msg_id for r in b.dead_letters.collect()} == {28}


def test_card_expiry_at_midnight(spark):
    accts = [account(1, 500), account(2, 0)]
    cards = [card(exp_date="2021-10-06 00:00:00")]
    midnight = dt.datetime(2021, 10, 6, tzinfo=UTC)
    msgs = [card_payment(40, CARD["card_num"], 2, 1, t=midnight, cvc2=456),
            card_payment(41, CARD["card_num"], 2, 1, t=midnight + dt.timedelta(microseconds=1), cvc2=456)]
    b = batch(spark, messages=msgs, accounts=accts, cards=cards)
    assert statuses(b.decided_cards) == {40: 1, 41: -3}


def _velocity_case(spark, offsets_and_amounts, amount_now=1.0):
    accts = [account(1, 10_000), account(2, 0)]
    ledger = [dict(id=900 + i, card_num=CARD["card_num"], merchant_account_id=2, transfer_value=money(v),
                   location="US", time_stamp=T0 - off, status=1) for i, (off, v) in enumerate(offsets_and_amounts)]
    # msg_id 50 is in the one-in-ten sample, so velocity is always counted.
    msgs = [card_payment(50, CARD["card_num"], 2, amount_now, cvc2=456)]
    b = batch(spark, messages=msgs, accounts=accts, cards=[card()], ledger=ledger)
    return b.card_checks.where(F.col("msg_id") == 50).select("recent", "baseline", "velocity").first()


def test_velocity_history_signal(spark):
    d = dt.timedelta(days=1)
    row = _velocity_case(spark, [(1 * d, 500), (5 * d, 1000), (10 * d, 500)])
    assert row.velocity == pytest.approx(7 / 3)


def test_velocity_bounds(spark):
    d = dt.timedelta(days=1)
    row = _velocity_case(spark, [(3 * d, 10), (33 * d, 20), (33 * d + dt.timedelta(microseconds=1), 40),
                                 (3 * d - dt.timedelta(microseconds=1), 1)])
    assert row.recent == money(1)
    assert row.baseline == money(30)


@pytest.mark.parametrize("recent,baseline,expected", [(9.99, None, 0.0), (10, 99.99, 0.5), (10, 1000, -0.9)])
def test_velocity_floors(spark, recent, baseline, expected):
    d = dt.timedelta(days=1)
    hist = [(d, recent)] + ([(10 * d, baseline)] if baseline is not None else [])
    assert _velocity_case(spark, hist).velocity == pytest.approx(expected)


# ---- loans -------------------------------------------------------------------------------

def test_loan_cases(spark):
    accts = [account(1, 9900, account_type="Savings"), account(2, 900, account_type="Savings"),
             account(3, 100, account_type="Plus Credit", credit_limit=-1000), account(4, 50, active=False)]
    loans = [dict(id=7, users_id=1, balance=money(-900), active=True),
             dict(id=8, users_id=1, balance=money(-900), active=True)]
    msgs = [loan_payment(60, 7, 99, 10),            # unknown account
            loan_payment(61, 7, 1, 10, status=1),
            loan_payment(62, 7, 1, 1900),
            loan_payment(63, 8, 2, 900),            # exact payoff
            loan_payment(64, 55, 3, 10),            # unknown loan from a credit account
            loan_payment(65, 55, 1, 10),            # unknown loan from a funded savings account
            loan_payment(66, 7, 4, 100)]            # inactive and short of funds: funds come first
    b = batch(spark, messages=msgs, accounts=accts, loans=loans)
    assert statuses(b.decided_loans) == {62: -6, 63: 1, 64: -5, 66: -1}
    s = Settlement(b)
    closing = {(r.kind, r.id): r.balance for r in s.closing_state.collect()}
    assert closing[("account", 2)] == money(0) and closing[("loan", 8)] == money(0)


# ---- stocks ------------------------------------------------------------------------------

def tick(msg_id, price, ticker="ABC", market_cap=1000, volume=1000, high=1000, low=1000, status=0, raw=None):
    p = {"type": "stock", "ticker": ticker, "name": "Made Up Co", "price": price, "market_cap": market_cap,
         "volume": volume, "high": high, "low": low, "timestamp": "2021-10-06 11:28:47", "volatility": 0.1,
         "percent_change": 0.5, "status": status}
    return message(msg_id, p, raw=raw)


def test_stock_cases(spark):
    nan_cap = ('{"type": "stock", "ticker": "ABC", "name": "n", "price": 10, "market_cap": NaN, "volume": 1, '
               '"high": 11, "low": 9, "timestamp": "2021-10-06 11:28:47", "volatility": 0.1, '
               '"percent_change": 0.5, "status": 0}')
    msgs = [tick(70, -900), tick(71, 900), tick(72, 1100), tick(73, 900, status=1), tick(74, 10, market_cap=None),
            message(75, None, raw=nan_cap), tick(76, -5, volume=None), tick(77, None, volume=-1),
            tick(78, 10, ticker=" \t")]
    b = batch(spark, messages=msgs)
    got = {r.msg_id: (r.status, r.high, r.low, r.market_cap) for r in b.clean_ticks.collect()}
    assert got == {70: (-2, 1000.0, 1000.0, 1000.0), 71: (1, 1000.0, 900.0, 1000.0),
                   72: (1, 1100.0, 1000.0, 1000.0), 74: (1, 1000.0, 10.0, 0.0), 75: (1, 11.0, 9.0, 0.0),
                   76: (-2, 1000.0, 1000.0, 1000.0)}
    assert {r.msg_id: r.reason for r in b.dead_letters.collect()} == {77: "bad_tick", 78: "bad_tick"}


# ---- sequences ---------------------------------------------------------------------------

def _seq(spark, msgs, accts, cards=()):
    b = batch(spark, messages=msgs, accounts=accts, cards=list(cards))
    return (statuses(b.decided_transfers),
            {r.msg_id: r.status for r in Settlement(b, mode="ordered").recorded.collect()},
            {r.msg_id: r.status for r in Settlement(b).recorded.collect()})


def test_running_balance_sequence(spark):
    s = dt.timedelta(seconds=1)
    msgs = [transfer(80, 1, 2, 80, t=T0), transfer(81, 1, 2, 50, t=T0 + s), transfer(82, 1, 2, 20, t=T0 + 2 * s)]
    snap, ordered, serial = _seq(spark, msgs, [account(1, 100), account(2, 0)])
    assert snap == {80: 1, 81: 1, 82: 1}
    assert ordered == serial == {80: 1, 81: -1, 82: 1}


def test_credit_chain_needs_serial(spark):
    s = dt.timedelta(seconds=1)
    msgs = [transfer(90, 1, 2, 50, t=T0), transfer(91, 2, 3, 50, t=T0 + s)]
    _, ordered, serial = _seq(spark, msgs, [account(1, 100), account(2, 0), account(3, 0)])
    assert serial == {90: 1, 91: 1}
    assert ordered == {90: 1, 91: -1}


def test_fraud_freezes_later_transfers(spark):
    s = dt.timedelta(seconds=1)
    msgs = [card_payment(95, CARD["card_num"], 2, 499.00, cvc2=456, location="RU", t=T0),
            transfer(96, 1, 2, 1, t=T0 + s),
            transfer(97, 3, 1, 1, t=T0 + 2 * s)]
    _, _, serial = _seq(spark, msgs, [account(1, 500), account(2, 0), account(3, 10)], cards=[card()])
    assert serial == {95: -8, 96: -2, 97: -2}


# ---- routing -----------------------------------------------------------------------------

def test_routing_reasons(spark):
    msgs = [message(1, None, raw='{"type": "transaction", "origin'), message(2, None, raw="[1]"),
            message(3, None, raw=""), message(4, {"memo": "x"}), message(5, {"type": "Transaction"}),
            message(6, {"type": None}),
            transfer(7, 1, 2, 5, memo=None), message(8, {"type": "transaction", "origin_accounts_id": 1,
                                                         "destination_accounts_id": 2, "transfer_value": 1,
                                                         "time_stamp": "2021-10-06 11:28:47", "status": 0}),
            transfer(9, 1, 2, 5), transfer(9, 1, 2, 5)]          # a redelivered copy
    b = batch(spark, messages=msgs, accounts=[account(1, 100), account(2, 0)])
    got = {r.msg_id: (r.flow, r.reason) for r in b.routed.collect()}
    assert got == {1: ("dead_letter", "malformed"), 2: ("dead_letter", "malformed"), 3: ("dead_letter", "malformed"),
                   4: ("dead_letter", "no_type"), 5: ("dead_letter", "unknown_type"),
                   6: ("dead_letter", "unknown_type"), 7: ("transaction", None), 8: ("dead_letter", "missing_keys"),
                   9: ("transaction", None)}
    assert statuses(b.decided_transfers) == {7: 1, 9: 1}
