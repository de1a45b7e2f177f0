"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time Python,
filters and projections pushed into the Parquet scans."""

import os
import re

import builders as b
import pytest

from ledgerflow.plans import pipeline
from ledgerflow.plans import queries as q
from ledgerflow.plans import settlement as st
from ledgerflow.sources.tables import Tables

BATCH_QUERIES = [name for name in dir(q) if not name.startswith("_") and callable(getattr(q, name))
                 and getattr(getattr(q, name), "__module__", "") == q.__name__]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_cartesian_or_python_rows(spark, folder, name):
    plan = _plan(getattr(q, name)(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["closing_balances", "dead_letters", "decision_summary", "account_statement"])
def test_results_of_several_flows_do_not_decode_messages_for_each(spark, folder, name):
    assert "from_json" in _plan(q.parse_transfers(spark, folder))
    assert "from_json" not in _plan(getattr(q, name)(spark, folder))


def test_settlement_uses_only_the_fold(spark, folder):
    plan = _plan(st.settle_serial(spark, folder))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_scan_pruning(spark, folder):
    plan = _plan(q.card_activity_profile(spark, folder))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert schemas and all("memo" not in sc and "pin" not in sc for sc in schemas)


def test_filters_reach_the_scan(spark, folder):
    plan = _plan(q.top_merchants(spark, folder))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,1)" in plan


def test_messages_are_not_gathered_to_find_dead_letters(spark, tmp_path):
    rows = [b.transfer(i, 1, 2, 5) for i in range(50)] + [b.message(99, None, raw="no JSON")]
    for name, table in b.tables(spark, rows, accounts=[b.account(1, 100), b.account(2, 0)]).items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    t = Tables(spark, str(tmp_path))
    out = pipeline.process_batch(spark, t.messages, t.accounts, t.loans, t.cards, t.users, t.card_transactions,
                                 flows=("stock",))
    try:
        for dead in (q.dead_letters(spark, str(tmp_path)), out["dead_letters"]):
            assert not re.search(r"BroadcastHashJoin \[msg_id#\d+L?\], \[msg_id#\d+L?\], Inner", _plan(dead))
            assert [r.msg_id for r in dead.collect()] == [99]
    finally:
        pipeline.release(out)
