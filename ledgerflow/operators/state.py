"""Validation of the state tables before they are used for lookups.

A repeated key would multiply payments in an equi-join and a dangling
reference would dead-letter them, so such rows are quarantined with a reason
and the rest are loaded unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import rules


def _repeated(df: DataFrame, table: str, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                         F.lit("repeated_key").alias("reason"))


def quarantine(accounts: DataFrame, cards: DataFrame, loans: DataFrame, users: DataFrame) -> DataFrame:
    """``table_name, row_key, reason`` for every row that would corrupt lookups."""
    user_ids = users.select(F.col("id").alias("uid")).distinct()
    account_ids = accounts.select(F.col("id").alias("aid")).distinct()
    missing_owner_a = (accounts.join(user_ids, F.col("users_id") == F.col("uid"), "left_anti")
                       .select(F.lit("accounts").alias("table_name"), F.col("id").alias("row_key"),
                               F.lit("missing_owner").alias("reason")))
    missing_owner_l = (loans.join(user_ids, F.col("users_id") == F.col("uid"), "left_anti")
                       .select(F.lit("loans").alias("table_name"), F.col("id").alias("row_key"),
                               F.lit("missing_owner").alias("reason")))
    missing_account = (cards.join(account_ids, F.col("account_id") == F.col("aid"), "left_anti")
                       .select(F.lit("cards").alias("table_name"), F.col("card_num").alias("row_key"),
                               F.lit("missing_account").alias("reason")))
    exp = F.col("exp_date")
    bad_expiry = (cards.where(exp.isNotNull() & (exp != "") & rules.parse_expiry(exp).isNull())
                  .select(F.lit("cards").alias("table_name"), F.col("card_num").alias("row_key"),
                          F.lit("bad_expiry").alias("reason")))
    parts = [_repeated(accounts, "accounts", "id"), _repeated(cards, "cards", "card_num"),
             _repeated(loans, "loans", "id"), _repeated(users, "users", "id"),
             missing_owner_a, missing_owner_l, missing_account, bad_expiry]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def clean(df: DataFrame, table: str, key: str, quarantined: DataFrame) -> DataFrame:
    """Rows of ``table`` that are not quarantined, unchanged."""
    q = quarantined.where(F.col("table_name") == table).select(F.col("row_key").alias("__k")).distinct()
    return df.join(q, F.col(key) == F.col("__k"), "left_anti")
