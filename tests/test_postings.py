"""Postings and state merges on decided messages made up for the tests, and publication after a failure."""

import tempfile

import pytest
from builders import T0, account, frame, money, tables, transfer

from ledgerflow.operators import postings
from ledgerflow.plans import jobs
from ledgerflow.sources.store import BatchStore


def test_every_leg_reaches_its_account(spark):
    def decided(rows, columns):
        return spark.createDataFrame([(*r[:-2], money(r[-2]), T0, r[-1]) for r in rows], columns)

    accounts = frame(spark, "accounts", [account(1, 100), account(2, 50), account(9, 0), account(4, 5)])
    cards = frame(spark, "cards", [dict(card_num=5, account_id=2)])
    loans = frame(spark, "loans", [dict(id=7, users_id=1, balance=money(-100), active=True),
                                   dict(id=8, users_id=1, balance=money(-10), active=False)])
    moved = decided([(1, 1, 2, 30, 1), (2, 1, 2, 99, -1)], "msg_id long, origin_account long, "
                    "destination_account long, transfer_value decimal(18,2), time_stamp timestamp, status int")
    paid = decided([(3, 5, 9, 12, 1), (4, 5, 9, 40, -8)], "msg_id long, card_num long, merchant_account_id long, "
                   "transfer_value decimal(18,2), time_stamp timestamp, status int")
    repaid = decided([(5, 7, 1, 20, 1), (6, 7, 1, 33, -6)], "msg_id long, loan_id long, account_id long, "
                     "amount decimal(18,2), date_time timestamp, status int")

    post_t, post_c = postings.post_transfers(moved), postings.post_card_payments(paid, cards)
    post_l, freezes = postings.post_loan_payments(repaid), postings.freeze_accounts(paid, cards, accounts)
    assert {tuple(r) for r in post_t.collect()} == {(1, money(-30)), (2, money(30))}
    assert {tuple(r) for r in post_c.collect()} == {(2, money(-12)), (9, money(12))}
    assert {tuple(r) for r in post_l.collect()} == {("account", 1, money(-20)), ("loan", 7, money(20))}
    assert [tuple(r) for r in freezes.collect()] == [(2, 1, True, False)]

    closing = postings.closing_balances(accounts, postings.account_deltas(post_t, post_c, post_l), freezes)
    merged = {r.id: r for r in postings.merge_account_state(accounts, closing).collect()}
    assert {k: (r.balance, r.active) for k, r in merged.items()} == {
        1: (50, True), 2: (68, False), 9: (12, True), 4: (5, True)}
    for before in accounts.collect():
        after = merged[before.id].asDict()
        assert after == {**before.asDict(), "balance": after["balance"], "active": after["active"]}
    assert {r.id: r.balance for r in postings.merge_loan_state(loans, post_l).collect()} == {7: -80, 8: -10}


def test_ledger_and_balances_appear_together(spark, monkeypatch):
    """The job fails after the ledger is written: nothing of the batch is visible until it is done again."""
    folder, root = tempfile.mkdtemp(prefix="ledgerflow-tables-"), tempfile.mkdtemp(prefix="ledgerflow-atomic-")
    for name, table in tables(spark, [transfer(1, 1, 2, 80)], [account(1, 100), account(2, 0)]).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    write = BatchStore.write

    def failing(store, table, batch_id, df):
        write(store, table, batch_id, df)
        if table == "ledger_transfers":
            raise OSError("made-up failure")

    # Names are written in alphabetical order, so accounts, dead letters and the ledger are there by then.
    monkeypatch.setattr(BatchStore, "write", failing)
    with pytest.raises(OSError):
        jobs.money_job(spark, folder, root)
    store = BatchStore(spark, root)
    assert store.read("ledger_transfers") is None and store.read("accounts") is None
    monkeypatch.undo()
    jobs.money_job(spark, folder, root)
    assert [r.status for r in store.read("ledger_transfers").collect()] == [1]
    assert {r.id: r.balance for r in store.read("accounts").collect()} == {1: 20, 2: 80}
