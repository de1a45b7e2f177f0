"""Jobs that write outputs: typed ingest tables, clean state with quarantine, a flow job."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from builders import T0, account, loan_payment, money, tables, transfer
from ledgerflow.functions import rules
from ledgerflow.operators import reports
from ledgerflow.plans import jobs, queries
from ledgerflow.sources.store import BatchStore


def test_ingest_job_writes_each_message_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    store = jobs.ingest_job(spark, folder, tempfile.mkdtemp(prefix="ledgerflow-ingest-"))
    total = sum(store.read(n).count() for n in ("transfers", "card_payments", "loan_payments", "stock_ticks",
                                               "dead_letters"))
    assert total == spark.read.parquet(f"{folder}/messages.parquet").select("msg_id").distinct().count()


def test_load_state_job_quarantines_and_keeps_the_rest(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    store = jobs.load_state_job(spark, folder, tempfile.mkdtemp(prefix="ledgerflow-state-"))
    q = store.read("quarantine")
    assert q.count() == queries.load_state_tables(spark, folder).count()
    bad_cards = q.where(F.col("table_name") == "cards").select(F.col("row_key").alias("card_num")).distinct()
    clean = store.read("cards")
    raw = spark.read.parquet(f"{folder}/cards.parquet")
    assert clean.join(bad_cards, "card_num").count() == 0
    assert clean.count() == raw.join(bad_cards, "card_num", "left_anti").count()


def _folder(spark, tables):
    folder = tempfile.mkdtemp(prefix="ledgerflow-tables-")
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_batch_starts_from_the_state_the_last_one_left(spark):
    """Made-up accounts: the second batch can only be paid from what the first one moved."""
    accounts = [account(1, 100), account(2, 0), account(3, 0)]
    first = [transfer(1, 1, 2, 80), transfer(2, 1, 3, 10, status=1)]
    root = tempfile.mkdtemp(prefix="ledgerflow-batches-")
    jobs.money_job(spark, _folder(spark, tables(spark, first, accounts)), root, batch_id=0)
    both = _folder(spark, tables(spark, first + [transfer(3, 2, 3, 70), transfer(4, 1, 3, 30)], accounts))
    store = BatchStore(spark, root)
    for _ in range(2):  # a batch done again changes nothing
        skipped = jobs.money_job(spark, both, root, batch_id=1)
        assert {r.msg_id: r.status for r in store.read("ledger_transfers").collect()} == {1: 1, 3: 1, 4: -1}
        assert {r.id: r.balance for r in store.read_latest("accounts").collect()} == {1: 20, 2: 10, 3: 70}
        assert [(r.flow, r.skipped) for r in skipped.collect()] == [("transaction", 1)]


def test_stock_job_archives_every_stock_message(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="ledgerflow-stock-")
    jobs.money_job(spark, folder, root, flows=("stock",))
    store = BatchStore(spark, root)
    assert sorted(store.read("ledger_stocks").collect(), key=str) == sorted(
        queries.clean_stock_ticks(spark, folder).collect(), key=str)
    archived = [r.msg_id for r in store.read("stock_archive").collect()]
    assert sorted(archived) == sorted(r.msg_id for r in queries.ingest_messages(spark, folder)
                                      .where("flow = 'stock'").collect())


def test_repeated_charges_are_refunded_once_each(spark):
    """Made-up payments: 1, 2 and 4 are one transfer sent three times, 3 and 5 one loan payment sent twice."""
    pay, loan = transfer(1, 1, 2, 10), loan_payment(3, 7, 1, 5)
    messages = [pay, {**pay, "msg_id": 2}, loan, {**pay, "msg_id": 4}, {**loan, "msg_id": 5}, transfer(6, 1, 2, 11)]
    loans = [dict(id=7, users_id=1, balance=money(-100), active=True)]
    folder = _folder(spark, tables(spark, messages, [account(1, 100), account(2, 0)], loans=loans))
    refunds = {tuple(r) for r in jobs.refund_double_charges(spark, folder).collect()}
    assert refunds == {(2, 1, "transfer", 1, 2, money(10)), (4, 1, "transfer", 1, 2, money(10)),
                       (5, 3, "loan", 1, 7, money(5))}


def test_compromised_merchants(spark):
    """Made-up ledger: card 1 saw fraud on day 3 after paying merchant 10; card 2 only had a rejected dispute."""
    day = [T0 + dt.timedelta(days=n) for n in range(5)]
    rows = [(1, 1, 10, day[1]), (2, 1, 11, day[3]), (3, 1, 12, day[4]), (4, 2, 10, day[1]), (5, 2, 10, day[2]),
            (6, None, 13, day[1]), (7, 1, None, day[0]), (8, 1, 14, None)]
    ledger = [dict(id=i, card_num=c, merchant_account_id=m, time_stamp=t) for i, c, m, t in rows]
    disputes = [dict(dispute_id=i, card_txn_id=t, confirmed_fraud=c) for i, t, c in
                [(1, 2, True), (2, 2, True), (3, 4, False), (4, 5, None), (5, 99, True)]]
    t = tables(spark, [], ledger=ledger, disputes=disputes)
    got = {tuple(r) for r in reports.compromised_merchants(t["card_transactions"], t["card_disputes"]).collect()}
    assert got == {(10, 2, 1, 0.5), (11, 1, 0, 0.0), (12, 1, 0, 0.0), (13, 0, 0, None), (14, 1, 0, 0.0)}


def test_alert_to_an_owner_without_a_name(spark):
    row = spark.range(1).select(rules.alert_body(
        F.lit(None).cast("string"), F.lit(5), F.lit(money("1.50")), F.lit("today"), F.lit(""))).first()
    assert row[0].startswith("Dear customer, a card payment from account 5 of 1.50 on today")
