"""Days settled one after the other equal a model that decides each day's messages against what the days before left."""

import datetime as dt
import os
import tempfile

import model
from ledgerflow.plans import jobs
from ledgerflow.sources.store import content_digest


def changed_each_day(world, days):
    """(day, kind, id) -> (balance, active) for all that a day changed."""
    state, changes = model.State(world), {}

    def snapshot():
        accounts = {("account", k): (state.bal[k], False if a["active"] and not state.active[k] else a["active"])
                    for k, a in world.accounts.items()}
        return accounts | {("loan", k): (state.loan_bal[k], row["active"]) for k, row in world.loans.items()}

    for day in days:
        before = snapshot()
        arrived = sorted((p["ts"], msg_id, flow, p) for flow in model.MONEY for msg_id, p in world.unprocessed(flow).items()
                         if p["ts"] is not None and world.messages[msg_id]["arrived_at"].date() == day)
        for _, msg_id, flow, p in arrived:
            model.decide(world, state, flow, msg_id, dict(p, _mid=msg_id))
        changes |= {(day, *key): value for key, value in snapshot().items() if value != before[key]}
    return changes


def rows(store):
    found = store.read("state_changes", with_batch=True).collect()
    return {(dt.datetime.strptime(str(r.batch_id), "%Y%m%d").date(), r.kind, r.id): (r.balance, r.active) for r in found}


def test_each_day_starts_from_the_day_before_and_can_be_done_again(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    world = model.World(folder)
    days = sorted({m["arrived_at"].date() for m in world.messages.values()})[:3]
    root = tempfile.mkdtemp(prefix="ledgerflow-days-")
    jobs.settle_days(spark, folder, root, days[:2])
    store = jobs.settle_days(spark, folder, root, days[2:])
    want = changed_each_day(world, days)
    assert len(want) > 10
    assert rows(store) == want
    ledgers = ("ledger_transfers", "ledger_cards", "ledger_loans", "alerts", "dead_letters", "accounts", "loans")
    before = {name: content_digest(store.read(name)) for name in ledgers}
    jobs.settle_days(spark, folder, root, days[1:2])
    assert {name: content_digest(store.read(name)) for name in ledgers} == before
    assert rows(store) == want
