"""Declared schemas and readers for the message stream and the state tables.

Every table is read with an explicit schema so a change in the files fails
loudly instead of silently changing types. Parquet scans keep predicate
pushdown and column pruning: callers select only what they need and Catalyst
prunes the ``ReadSchema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(8, 5)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MESSAGES = _schema(("msg_id", T.LongType()), ("partition_key", T.StringType()),
                   ("arrived_at", T.TimestampType()), ("raw", T.StringType()))

ACCOUNTS = _schema(("id", T.LongType()), ("users_id", T.LongType()), ("account_type", T.StringType()),
                   ("balance", MONEY), ("payment_due", MONEY), ("due_date", T.DateType()),
                   ("credit_limit", MONEY), ("debt_interest", RATE), ("active", T.BooleanType()),
                   ("approved", T.BooleanType()), ("confirmed", T.BooleanType()))

USERS = _schema(("id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
                ("email", T.StringType()))

CARDS = _schema(("card_num", T.LongType()), ("account_id", T.LongType()), ("pin", T.StringType()),
                ("cvc1", T.IntegerType()), ("cvc2", T.IntegerType()), ("exp_date", T.StringType()))

LOANS = _schema(("id", T.LongType()), ("users_id", T.LongType()), ("balance", MONEY),
                ("interest_rate", RATE), ("due_date", T.TimestampType()), ("payment_due", MONEY),
                ("loan_type", T.StringType()), ("monthly_payment", MONEY), ("active", T.BooleanType()),
                ("approved", T.BooleanType()), ("confirmed", T.BooleanType()))

CARD_LEDGER = _schema(("id", T.LongType()), ("card_num", T.LongType()), ("merchant_account_id", T.LongType()),
                      ("memo", T.StringType()), ("transfer_value", MONEY), ("pin", T.StringType()),
                      ("cvc1", T.IntegerType()), ("cvc2", T.IntegerType()), ("location", T.StringType()),
                      ("time_stamp", T.TimestampType()), ("status", T.IntegerType()))

CARD_DISPUTES = _schema(("dispute_id", T.LongType()), ("card_txn_id", T.LongType()),
                        ("opened_at", T.TimestampType()), ("reason", T.StringType()),
                        ("confirmed_fraud", T.BooleanType()))

SCHEMAS = {
    "messages": MESSAGES,
    "accounts": ACCOUNTS,
    "users": USERS,
    "cards": CARDS,
    "loans": LOANS,
    "card_transactions": CARD_LEDGER,
    "card_disputes": CARD_DISPUTES,
}

# Key column of each state table, used for lookups and validation.
TABLE_KEYS = {"accounts": "id", "cards": "card_num", "loans": "id", "users": "id"}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, folder).accounts``."""

    def __init__(self, spark: SparkSession, folder: str | None, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
