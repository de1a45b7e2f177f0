"""Edge cases: long payment chains, malformed text, over-long PINs and batches published again."""

import datetime as dt

import pytest
from builders import T0, account, card_payment, message, tables, transfer
from pyspark.sql import functions as F

from ledgerflow.functions import json_values as J
from ledgerflow.functions import rules
from ledgerflow.plans.context import Batch
from ledgerflow.plans.settlement import Settlement
from ledgerflow.sources.store import BatchStore


def test_long_payment_chain_settles(spark):
    """Each account can only pay on what it has just received."""
    hops = 70
    accounts = [account(1, 100)] + [account(k, 0) for k in range(2, hops + 2)]
    chain = [transfer(k, k, k + 1, 100, t=T0 + dt.timedelta(seconds=k)) for k in range(1, hops + 1)]
    run = Settlement(Batch(spark, None, tables=tables(spark, messages=chain, accounts=accounts)))
    assert {r.id: r.balance for r in run.closing_accounts.collect()} == {k: 100 * (k == hops + 1) for k in range(1, hops + 2)}


@pytest.mark.parametrize("text,good", [
    ('{"type":"stock"}', True), (' {"type":"stock"} ', True), ('{"type":"stock"} trailing', False),
    ('{"type":"stock"}{"a":1}', False), ('{"type":"stock"}}', False), ('[1]', False), ('null', False), ('', False),
    ('{"type":"stock"', False), ('{}', True)])
def test_only_whole_objects_decode(spark, text, good):
    row = spark.createDataFrame([(text,)], "raw string").select(J.decode(F.col("raw")).isNotNull().alias("good")).first()
    assert row.good == good


@pytest.mark.parametrize("value,want", [
    ("12", 12), ('"12"', 12), ("12.0", None), ("1200.0", None), ('"12\\n"', None), ("1e3", None), ("null", None)])
def test_ids_are_integers_or_digits(spark, value, want):
    row = spark.createDataFrame([(f'{{"id":{value}}}',)], "raw string").select(J.as_id(J.decode(F.col("raw"))["id"]).alias("id"))
    assert row.first().id == want


def test_expiry_and_pin_text(spark):
    """The PINs are made up for the test."""
    rows = spark.createDataFrame([("2025-01-01", "0012"), ("2025-01-01\n", "99999999999"), ("2025-1-1", "000"), (None, "12\n")],
                                 "expiry string, pin string")
    got = rows.select(rules.parse_expiry(F.col("expiry")).cast("string"), rules.card_pin(F.col("pin"))).collect()
    assert [tuple(r) for r in got] == [("2025-01-01", 12), (None, rules.UNMATCHED_PIN), (None, None), (None, None)]


def test_over_long_pin_fails_closed(spark):
    card = dict(card_num=4000000000000001, account_id=1, pin="99999999999", cvc1=123, cvc2=456, exp_date="2030-01-01")
    t = tables(spark, messages=[card_payment(1, card["card_num"], 2, 5, pin=None, cvc1=123)],
               accounts=[account(1, 100), account(2, 0)], cards=[card])
    assert [r.status for r in Batch(spark, None, tables=t).decided_cards.collect()] == [-4]


def test_trailing_text_is_a_dead_letter(spark):
    t = tables(spark, messages=[message(1, None, raw='{"type":"stock"} and more')])
    assert [(r.msg_id, r.reason) for r in Batch(spark, None, tables=t).dead_letters.collect()] == [(1, "malformed")]


def test_failed_redo_leaves_the_published_batch(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for name in ("ledger", "balances"):
        store.write(name, 0, spark.range(3))
    store.commit(0)
    redo = BatchStore(spark, str(tmp_path))
    redo.write("ledger", 0, spark.range(5))  # and then the process stops
    reader = BatchStore(spark, str(tmp_path))
    assert (reader.read("ledger").count(), reader.read("balances").count()) == (3, 3)
    redo.write("balances", 0, spark.range(5))
    redo.commit(0)
    assert (reader.read("ledger").count(), reader.read_latest("balances").count()) == (5, 5)
