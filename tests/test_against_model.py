"""Spark queries against the row-at-a-time model, on the small and the odd tables."""

import os

import pytest

import model
from ledgerflow.plans import jobs
from ledgerflow.plans import queries as q
from ledgerflow.plans import settlement as st

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return spark, folder, model.World(folder)


def _status_map(decisions):
    return {m: v for m, v in decisions.items() if not isinstance(v, tuple)}


def test_routing(case):
    spark, folder, w = case
    got = {r.msg_id: (r.flow, r.reason) for r in q.ingest_messages(spark, folder).collect()}
    assert got == w.routed


def test_parse_transfers(case):
    spark, folder, w = case
    got = {r.msg_id: (r.origin_accounts_id, r.destination_accounts_id, r.memo, r.transfer_value, r.time_stamp,
                      r.status) for r in q.parse_transfers(spark, folder).collect()}
    want = {m: (p["origin"], p["dest"], p["memo"], p["amount"], p["ts"], p["status"])
            for m, (f, p) in w.parsed.items() if f == "transaction"}
    assert {k: _naive(v) for k, v in got.items()} == {k: _naive(v) for k, v in want.items()}


def test_parse_card_payments(case):
    spark, folder, w = case
    got = {r.msg_id: (r.card_num, r.merchant_account_id, r.memo, r.transfer_value, r.pin, r.cvc1, r.cvc2,
                      r.location, r.time_stamp, r.status) for r in q.parse_card_payments(spark, folder).collect()}
    want = {m: (p["card_num"], p["merchant"], p["memo"], p["amount"], p["pin"], p["cvc1"], p["cvc2"],
                p["location"], p["ts"], p["status"]) for m, (f, p) in w.parsed.items() if f == "card_transaction"}
    assert {k: _naive(v) for k, v in got.items()} == {k: _naive(v) for k, v in want.items()}


def _naive(t):
    return tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x.tzinfo else x for x in t)


def test_snapshot_transfers(case):
    spark, folder, w = case
    got = {r.msg_id: r.status for r in q.decide_transfers(spark, folder).collect()}
    assert got == _status_map(model.snapshot(w, "transaction"))


def test_snapshot_loans(case):
    spark, folder, w = case
    got = {r.msg_id: r.status for r in q.decide_loan_payments(spark, folder).collect()}
    assert got == _status_map(model.snapshot(w, "loan_payment"))


def test_snapshot_cards(case):
    spark, folder, w = case
    got = {r.msg_id: r.status for r in q.decide_card_payments(spark, folder).collect()}
    assert got == _status_map(model.snapshot(w, "card_transaction"))


def test_serial_statuses(case):
    spark, folder, w = case
    want, _ = model.serial(w)
    got = {r.msg_id: r.status for r in st.settle_serial(spark, folder).collect()}
    assert got == _status_map(want)


def test_serial_closing_state(case):
    spark, folder, w = case
    _, state = model.serial(w)
    got = {(r.kind, r.id): (r.balance, r.active) for r in jobs.settle_all_flows(spark, folder).collect()}
    want = {("account", k): (v, state.active[k] if w.accounts[k]["active"] is not None or not state.active[k]
                             else None) for k, v in state.bal.items()}
    want = {}
    for k, a in w.accounts.items():
        frozen = bool(a["active"]) and not state.active[k]
        want[("account", k)] = (state.bal[k], False if frozen else a["active"])
    for k, l in w.loans.items():
        want[("loan", k)] = (state.loan_bal[k], l["active"])
    assert got == want


def test_ordered_statuses(case):
    spark, folder, w = case
    got = {r.msg_id: r.status for r in st.settle_ordered(spark, folder).collect()}
    assert got == model.ordered(w)


@pytest.mark.parametrize("job,flow", [(jobs.settle_transfers, "transaction"),
                                      (jobs.authorize_cards, "card_transaction"),
                                      (jobs.settle_loan_payments, "loan_payment")])
def test_single_flow_jobs(case, job, flow):
    spark, folder, w = case
    want, _ = model.serial(w, flows=(flow,))
    got = {r.msg_id: r.status for r in job(spark, folder).collect()}
    assert got == _status_map(want)


def test_history_pairs(case):
    spark, folder, w = case
    got = {(r.msg_id, r.history_id): r.in_recent for r in q.card_history_in_range(spark, folder).collect()}
    assert got == model.history_pairs(w)


def test_account_statement_running_balances(case):
    spark, folder, w = case
    rows = q.account_statement(spark, folder).collect()
    by_account = {}
    for r in rows:
        by_account.setdefault(r.account_id, []).append(r)
    for acct, items in by_account.items():
        items.sort(key=lambda r: (r.time_stamp is None, r.time_stamp, r.msg_id))
        bal = w.accounts[acct]["balance"]
        for r in items:
            bal = None if bal is None else bal + r.amount
            assert r.running_balance == bal
    assert len({(r.account_id, r.msg_id) for r in rows}) == len(rows)
