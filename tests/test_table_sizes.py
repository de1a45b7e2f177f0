"""Joins stay distributed however small the files of a table are, and shuffle message texts once."""

import re

from pyspark.sql import functions as F

from builders import tables, transfer
from ledgerflow.operators import ingest
from ledgerflow.session import materialize, prepare, remove_scratch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_table_whose_rows_outgrow_its_files_is_not_gathered_on_the_driver(spark):
    prepare(spark)
    decided, path = materialize(spark.range(400_000).withColumn("status", F.lit(1)), "sizes")
    few, few_path = materialize(spark.range(100), "sizes")
    many = spark.range(100_000_000)
    assert "BroadcastHashJoin" not in _plan(many.join(decided, "id"))
    assert "BroadcastHashJoin" in _plan(many.join(few, "id"))
    for done in (path, few_path):
        remove_scratch(spark, done)


def test_joins_per_message_do_not_shuffle_the_texts_again(spark):
    messages = ingest.unique_messages(tables(spark, [transfer(1, 1, 2, 10)])["messages"])
    decided = spark.range(9).withColumnRenamed("id", "msg_id")
    plan = _plan(decided.join(ingest.alongside(messages), "msg_id"))
    assert len(re.findall("Exchange hashpartitioning", plan)) == 2  # one of the texts, one of the decisions
