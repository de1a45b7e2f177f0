"""Small in-memory tables for rule tests. All names, PINs and card codes here are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerflow.sources import tables as T

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 10, 6, 11, 28, 47, 209401, tzinfo=UTC)


def frame(spark, name, rows):
    schema = T.SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def account(id, balance, active=True, account_type="Checking", credit_limit=None, users_id=None):
    return dict(id=id, users_id=users_id if users_id is not None else id, account_type=account_type,
                balance=money(balance), credit_limit=money(credit_limit), active=active, approved=True,
                confirmed=True)


def message(msg_id, payload, arrived=None, raw=None):
    text = raw if raw is not None else json.dumps(payload)
    return dict(msg_id=msg_id, partition_key="k", arrived_at=arrived or T0, raw=text)


def ts_text(t):
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def transfer(msg_id, origin, dest, value, t=T0, status=0, memo="test", **extra):
    p = {"type": "transaction", "origin_accounts_id": origin, "destination_accounts_id": dest, "memo": memo,
         "transfer_value": value, "time_stamp": ts_text(t), "status": status}
    p.update(extra)
    return message(msg_id, p, arrived=t)


def card_payment(msg_id, card_num, merchant, value, t=T0, pin=None, cvc1=None, cvc2=None, location="US",
                 status=0, memo="test"):
    p = {"type": "card_transaction", "card_num": card_num, "merchant_account_id": merchant, "memo": memo,
         "transfer_value": value, "pin": pin, "cvc1": cvc1, "cvc2": cvc2, "location": location,
         "time_stamp": ts_text(t), "status": status}
    return message(msg_id, p, arrived=t)


def loan_payment(msg_id, loan_id, account_id, amount, t=T0, status=0):
    p = {"type": "loan_payment", "loan_id": loan_id, "account_id": account_id, "amount": amount,
         "time_stamp": ts_text(t), "status": status}
    return message(msg_id, p, arrived=t)


def tables(spark, messages, accounts=(), cards=(), loans=(), users=(), ledger=(), disputes=()):
    return {
        "messages": frame(spark, "messages", messages),
        "accounts": frame(spark, "accounts", list(accounts)),
        "cards": frame(spark, "cards", list(cards)),
        "loans": frame(spark, "loans", list(loans)),
        "users": frame(spark, "users", list(users)),
        "card_transactions": frame(spark, "card_transactions", list(ledger)),
        "card_disputes": frame(spark, "card_disputes", list(disputes)),
    }
