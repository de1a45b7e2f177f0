"""Reports, sketches and back-testing against brute-force Python on the odd tables."""

import collections
import datetime as dt
import json
import math
import os

import pytest

import model
from ledgerflow.plans import queries as q
from ledgerflow.plans import settlement as st


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    return spark, folder, model.World(folder)


def test_decode_messages(odd):
    spark, folder, w = odd
    want = {}
    for mid, r in w.messages.items():
        obj = model.decode(r["raw"])
        if obj is not None:
            t = obj.get("type")
            want[mid] = (t if isinstance(t, str) else None, sorted(set(obj)))
    got = {r.msg_id: (r.type_value, list(r.keys)) for r in q.decode_messages(spark, folder).collect()}
    assert got == want


def test_late_messages(odd):
    spark, folder, w = odd
    want = {}
    for mid, (flow, p) in w.parsed.items():
        if p["ts"] is None:
            continue
        late = (w.messages[mid]["arrived_at"] - p["ts"]).total_seconds()
        if late > 10:
            want[mid] = round(late, 6)
    got = {r.msg_id: round(r.lateness_seconds, 6) for r in q.late_messages(spark, folder).collect()}
    assert got == want


def test_unprocessed_counts(odd):
    spark, folder, w = odd
    want = collections.Counter()
    for mid, (flow, p) in w.parsed.items():
        want[(flow, p["status"] == 0)] += 1
    got = {r.flow: (r.unprocessed, r.skipped) for r in q.unprocessed_only(spark, folder).collect()}
    assert got == {f: (want[(f, True)], want[(f, False)]) for f in {k[0] for k in want}}


def _snapshot_all(w):
    out = {}
    for flow, name in (("transaction", "transfer"), ("card_transaction", "card"), ("loan_payment", "loan")):
        for mid, s in model.snapshot(w, flow).items():
            if not isinstance(s, tuple):
                out[mid] = (name, s)
    return out


def test_snapshot_vs_serial(odd):
    spark, folder, w = odd
    snap = _snapshot_all(w)
    ser, _ = model.serial(w)
    ser = {m: s for m, s in ser.items() if not isinstance(s, tuple)}
    want = {m: (snap.get(m, (None, None))[1], ser.get(m)) for m in set(snap) | set(ser)
            if snap.get(m, (None, None))[1] != ser.get(m)}
    got = {r.msg_id: (r.snapshot_status, r.serial_status) for r in st.snapshot_vs_serial(spark, folder).collect()}
    assert got == want


def test_freeze_propagation(odd):
    spark, folder, w = odd
    ser, _ = model.serial(w)
    order = {}
    for flow in model.MONEY:
        for mid, p in w.unprocessed(flow).items():
            if p["ts"] is not None:
                order[mid] = (p["ts"], mid, flow, p)
    first = {}
    for key in sorted(order.values(), key=lambda x: (x[0], x[1])):
        ts, mid, flow, p = key
        if flow == "card_transaction" and ser.get(mid) == -8:
            acct = model.payer_of(w, flow, p)
            if acct not in first and w.accounts[acct]["active"]:
                first[acct] = (ts, mid)
    want = {}
    for ts, mid, flow, p in order.values():
        if ser.get(mid) != -2:
            continue
        payer = model.payer_of(w, flow, p)
        payee = p.get("dest") if flow == "transaction" else p.get("merchant") if flow == "card_transaction" else None
        for acct in (payer, payee):
            if acct in first and first[acct] < (ts, mid) and (acct == payer or payee != payer):
                want[mid] = (acct, first[acct][1])
                break
    got = {r.msg_id: (r.frozen_account, r.freezing_msg_id) for r in st.freeze_propagation(spark, folder).collect()}
    assert got == want


def test_score_quantiles_within_rank_tolerance(odd):
    spark, folder, _ = odd
    scores = collections.defaultdict(list)
    for r in q.decide_card_payments(spark, folder).collect():
        if r.fraud_score is not None and r.time_stamp is not None:
            scores[r.time_stamp.date()].append(r.fraud_score)
    rows = q.fraud_score_quantiles(spark, folder).collect()
    assert {r.day for r in rows} == set(scores)
    for r in rows:
        s = sorted(scores[r.day])
        assert r.scored == len(s)
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qv * len(s))
            ranks = [i + 1 for i, v in enumerate(s) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(s)


def test_distinct_cards_per_merchant(odd):
    spark, folder, w = odd
    exact = collections.defaultdict(set)
    for r in w.ledger:
        if r["merchant_account_id"] is not None and r["card_num"] is not None:
            exact[r["merchant_account_id"]].add(r["card_num"])
    got = {r.merchant_account_id: r.cards for r in q.distinct_cards_per_merchant(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, cards in exact.items():
        n = len(cards)
        assert got[m] == n if n <= 100 else abs(got[m] - n) <= 0.05 * n


def _backtest_model(w):
    disputes = model.rows(w.folder, "card_disputes")
    labels = {}
    for d in disputes:
        if d["confirmed_fraud"] is not None:
            labels[d["card_txn_id"]] = labels.get(d["card_txn_id"], False) or d["confirmed_fraud"]
    out = {}
    by_id = {r["id"]: r for r in w.ledger}
    for tid, label in labels.items():
        r = by_id.get(tid)
        if r is None:
            continue
        card = w.cards.get(r["card_num"])
        acct = w.accounts.get(card["account_id"]) if card else None
        score = None
        if acct is not None and r["transfer_value"] is not None and acct["balance"] is not None:
            avail = model.available(acct["balance"], acct["credit_limit"])
            p = dict(cvc1=r["cvc1"], cvc2=r["cvc2"], amount=r["transfer_value"], location=r["location"])
            base = model.base_score(p, avail)
            score = base
            if base > 0.3 or tid % 10 == 0:
                recent = baseline = None
                if r["time_stamp"] is not None:
                    for h in w.ledger_by_card.get(r["card_num"], []):
                        if h["id"] == tid or h["transfer_value"] is None:
                            continue
                        if h["time_stamp"] > r["time_stamp"] - model.D3:
                            recent = (recent or 0) + h["transfer_value"]
                        elif h["time_stamp"] >= r["time_stamp"] - model.D33:
                            baseline = (baseline or 0) + h["transfer_value"]
                score = base + model.velocity(recent, baseline)
        out[tid] = (score, label)
    return out


def test_fraud_backtest(odd):
    spark, folder, w = odd
    want = _backtest_model(w)
    got = {r.id: (r.score, r.label) for r in q.fraud_backtest(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (s, lab) in want.items():
        assert got[k][1] == lab
        assert (got[k][0] is None and s is None) or got[k][0] == pytest.approx(s, abs=1e-9)


def test_tune_threshold_is_the_best_f1(odd):
    spark, folder, _ = odd
    rows = [(r.score, r.label) for r in q.fraud_backtest(spark, folder).collect() if r.score is not None]
    pos = sum(1 for _, lab in rows if lab)

    def f1(c):
        tp = sum(1 for s, lab in rows if s > c and lab)
        fp = sum(1 for s, lab in rows if s > c and not lab)
        p = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / pos if pos else 0.0
        return 2 * p * rc / (p + rc) if p + rc else 0.0

    best = max(sorted({s for s, _ in rows}), key=lambda c: (f1(c), -c))
    got = q.tune_fraud_threshold(spark, folder).first()
    assert got.threshold == best
    assert got.f1 == pytest.approx(f1(best))
    assert got.deployed_f1 == pytest.approx(f1(1.0))


def test_fitted_weights_rank_at_least_as_well(odd):
    spark, folder, _ = odd
    from ledgerflow.operators import backtest
    from ledgerflow.plans.context import Batch
    b = Batch(spark, folder)
    sig = backtest.backtest_signals(b.t.card_transactions, b.t.card_disputes, b.t.cards, b.t.accounts).collect()
    rows = [r for r in sig if r.score is not None]
    w = {r.name: r.weight for r in q.fit_fraud_weights(spark, folder).collect()}

    def auc(scores):
        P = [s for s, lab in scores if lab]
        N = [s for s, lab in scores if not lab]
        if not P or not N:
            return 0.5
        wins = sum((p > n) + 0.5 * (p == n) for p in P for n in N)
        return wins / (len(P) * len(N))

    fitted = [(w["w_cvc"] * r.cvc + w["w_amount"] * r.amount + w["w_location"] * r.location
               + w["w_velocity"] * r.velocity + w["intercept"], r.label) for r in rows]
    assert auc(fitted) >= auc([(r.score, r.label) for r in rows]) - 1e-12


def test_stock_ticker_daily(odd):
    spark, folder, _ = odd
    ticks = [r for r in q.clean_stock_ticks(spark, folder).collect() if r.status == 1 and r.timestamp is not None]
    groups = collections.defaultdict(list)
    for r in ticks:
        groups[(r.ticker, r.timestamp.date())].append(r)
    got = {(r.ticker, r.day): r for r in q.stock_ticker_daily(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        rs.sort(key=lambda r: (r.timestamp, r.msg_id))
        g = got[k]
        assert g.ticks == len(rs)
        assert (g.open, g.close) == (rs[0].price, rs[-1].price) or math.isnan(rs[0].price) or math.isnan(rs[-1].price)


def test_trailing_spend_brute_force(odd):
    spark, folder, w = odd
    want = {}
    for mid, p in w.unprocessed("card_transaction").items():
        if p["card_num"] is None or p["ts"] is None:
            continue
        want[mid] = model.ledger_spend(w, p["card_num"], p["ts"])
    got = {r.msg_id: (r.recent, r.baseline) for r in q.card_trailing_spend(spark, folder).collect()}
    assert got == want


def test_fraud_components(odd):
    spark, folder, w = odd
    rows = {r.msg_id: r for r in q.fraud_score(spark, folder).collect()}
    for mid, p in w.unprocessed("card_transaction").items():
        card = w.cards.get(p["card_num"])
        acct = w.accounts.get(card["account_id"]) if card else None
        if acct is None or p["amount"] is None or acct["balance"] is None:
            assert mid not in rows
            continue
        avail = model.available(acct["balance"], acct["credit_limit"])
        base = model.base_score(p, avail)
        r = rows[mid]
        assert r.cvc + r.amount + r.location == pytest.approx(base)
        gated = base > 0.3 or mid % 10 == 0
        expect_v = model.velocity(*model.ledger_spend(w, p["card_num"], p["ts"])) if gated and p["ts"] else 0.0
        assert r.velocity == pytest.approx(expect_v)
        assert r.fraud == (r.score > 1)


def test_settlement_audits(odd):
    spark, folder, w = odd
    _, state = model.serial(w)
    audit = st.money_conservation_audit(spark, folder).first()
    # Credits into accounts whose balance is null cannot land; nothing else may create or destroy money.
    assert audit.difference == -state.lost
    assert all(r.matches for r in st.ledger_reconciliation(spark, folder).collect())


def test_merchant_daily_settlement(odd):
    spark, folder, _ = odd
    acc = [r for r in q.decide_card_payments(spark, folder).collect() if r.status == 1]
    want = collections.defaultdict(lambda: [0, 0, set()])
    for r in acc:
        k = (r.merchant_account_id, r.time_stamp.date() if r.time_stamp else None)
        want[k][0] += 1
        want[k][1] += r.transfer_value
        want[k][2].add(r.card_num)
    got = {(r.merchant_account_id, r.day): (r.payments, r.amount, r.cards)
           for r in q.merchant_daily_settlement(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}


def test_labels_and_summary(odd):
    spark, folder, w = odd
    snap = _snapshot_all(w)
    counts = collections.Counter((f, s) for f, s in snap.values())
    for mid, p in w.unprocessed("stock").items():
        s = model.clean_tick(p)
        if not isinstance(s, tuple):
            counts[("stock", s)] += 1
    got = {(r.flow, r.status): r.rows for r in q.status_labels(spark, folder).collect()}
    assert got == dict(counts)
    assert all(r.label is not None for r in q.status_labels(spark, folder).collect())
    total = sum(r.rows for r in q.decision_summary(spark, folder).collect())
    assert total == sum(counts.values())


def test_alerts_and_frozen_report(odd):
    spark, folder, w = odd
    flagged = [r for r in q.decide_card_payments(spark, folder).collect() if r.status == -8]
    alerts = {r.msg_id: r for r in q.fraud_alert_outbox(spark, folder).collect()}
    for r in flagged:
        acct = w.cards[r.card_num]["account_id"]
        owner = w.users.get(w.accounts[acct]["users_id"])
        ok = owner is not None and owner["email"] not in (None, "")
        assert (r.msg_id in alerts) == ok
        if ok:
            a = alerts[r.msg_id]
            assert a.recipient == owner["email"] and a.account_id == acct
            assert str(r.transfer_value) in a.body and a.alert_date in a.body and str(acct) in a.body
    report = {r.account_id: r for r in q.frozen_accounts_report(spark, folder).collect()}
    per_acct = collections.defaultdict(list)
    for r in flagged:
        per_acct[w.cards[r.card_num]["account_id"]].append(r)
    assert set(report) == set(per_acct)
    for acct, rs in per_acct.items():
        first = min(rs, key=lambda r: (r.time_stamp is None, r.time_stamp or dt.datetime.min, r.msg_id))
        assert report[acct].first_msg_id == first.msg_id and report[acct].flagged == len(rs)


def test_look_back_sums_match_brute_force(odd):
    spark, folder, _ = odd
    from ledgerflow.operators import fraud
    from pyspark.sql import functions as F
    ledger = spark.read.parquet(f"{folder}/card_transactions.parquet").where(
        F.col("card_num").isNotNull() & F.col("time_stamp").isNotNull()).select(
        "id", "card_num", F.unix_micros("time_stamp").alias("t"), "transfer_value")
    day, cards = 86_400_000_000, collections.defaultdict(list)
    for r in ledger.collect():
        cards[r.card_num].append(r)

    def total(amounts):
        amounts = [a for a in amounts if a is not None]
        return sum(amounts) if amounts else None

    want = {r.id: (total([o.transfer_value for o in own if o.t > r.t - 3 * day and o.id != r.id]),
                   total([o.transfer_value for o in own if r.t - 33 * day <= o.t <= r.t - 3 * day]))
            for own in cards.values() for r in own}
    sums = fraud.look_back_sums(ledger, "card_num", "t", "transfer_value", "id", exclude_self=True)
    assert {r.id: (r.recent, r.baseline) for r in sums.collect()} == want
