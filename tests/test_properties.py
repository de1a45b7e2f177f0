"""Property tests: random small batches settled serially agree with the single-threaded model,
conserve money and do not depend on partitioning."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from ledgerflow.plans import settlement as settle
from ledgerflow.plans.context import Batch
from ledgerflow.sources import tables as T

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ACCOUNTS = [1, 2, 3, 4]
LOANS = [7, 8]


def _write(folder, name, rows):
    schema = T.SCHEMAS[name]
    arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))


def _arrow_type(t):
    name = t.typeName()
    if name == "decimal":
        return pa.decimal128(t.precision, t.scale)
    return {"long": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC"),
            "boolean": pa.bool_(), "date": pa.date32(), "integer": pa.int32()}[name]


money = st.integers(min_value=-500, max_value=20000).map(lambda c: Decimal(c) / 100)

transfer = st.tuples(st.just("t"), st.sampled_from(ACCOUNTS), st.sampled_from(ACCOUNTS), money,
                     st.integers(min_value=0, max_value=5))
loan = st.tuples(st.just("l"), st.sampled_from(ACCOUNTS), st.sampled_from(LOANS), money,
                 st.integers(min_value=0, max_value=5))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(balances=st.lists(st.integers(min_value=0, max_value=30000), min_size=4, max_size=4),
       inactive=st.sets(st.sampled_from(ACCOUNTS), max_size=1),
       events=st.lists(st.one_of(transfer, loan), min_size=1, max_size=14))
def test_serial_matches_model(spark, balances, inactive, events):
    folder = tempfile.mkdtemp(prefix="ledgerflow-prop-")
    accounts = [dict(id=a, users_id=a, account_type="Savings" if a % 2 else "Checking",
                     balance=Decimal(b) / 100, active=a not in inactive) for a, b in zip(ACCOUNTS, balances)]
    loans = [dict(id=n, users_id=1, balance=Decimal(-100), active=True) for n in LOANS]
    messages = []
    for i, (kind, a, b, amount, tick) in enumerate(events):
        t = (BASE + dt.timedelta(seconds=tick)).strftime("%Y-%m-%d %H:%M:%S")
        if kind == "t":
            payload = {"type": "transaction", "origin_accounts_id": a, "destination_accounts_id": b,
                       "memo": "made up", "transfer_value": float(amount), "time_stamp": t, "status": 0}
        else:
            payload = {"type": "loan_payment", "loan_id": b, "account_id": a, "amount": float(amount),
                       "time_stamp": t, "status": 0}
        messages.append(dict(msg_id=100 + i, partition_key=str(a), arrived_at=BASE, raw=json.dumps(payload)))
    _write(folder, "messages", messages)
    _write(folder, "accounts", accounts)
    _write(folder, "loans", loans)
    for name in ("cards", "users", "card_transactions", "card_disputes"):
        _write(folder, name, [])

    w = model.World(folder)
    want, state = model.serial(w)
    want = {m: s for m, s in want.items() if not isinstance(s, tuple)}
    for partitions in ("1", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {r.msg_id: r.status for r in settle.settle_serial(spark, folder).collect()}
        assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    closing = {(r.kind, r.id): r.balance for r in settle.Settlement(Batch(spark, folder)).closing_state.collect()}
    total_before = sum(a["balance"] for a in accounts) + sum(l["balance"] for l in loans)
    assert sum(closing.values()) == total_before
    assert all(closing[("account", a)] == state.bal[a] for a in ACCOUNTS)
