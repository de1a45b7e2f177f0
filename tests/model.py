"""A slow, row-at-a-time model of the banking rules, used only as a test oracle.

It reads the same parquet files with pyarrow, decodes each message with
``json.loads`` and applies every rule one message at a time. ``serial`` is a
literal single-threaded run in (time_stamp, msg_id) order.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

REQUIRED = {
    "transaction": ["origin_accounts_id", "destination_accounts_id", "memo", "transfer_value", "time_stamp", "status"],
    "card_transaction": ["card_num", "merchant_account_id", "memo", "transfer_value", "pin", "cvc1", "cvc2",
                         "location", "time_stamp", "status"],
    "loan_payment": ["loan_id", "account_id", "amount", "time_stamp", "status"],
    "stock": ["ticker", "name", "price", "market_cap", "volume", "high", "low", "timestamp", "volatility",
              "percent_change", "status"],
}
TIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
NUM_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EXP_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
UTC = dt.timezone.utc
D3 = dt.timedelta(days=3)
D33 = dt.timedelta(days=33)
MISSING = object()


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return _is_int(v) or isinstance(v, (Decimal, float))


def p_id(v):
    if _is_int(v):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n < 2**63 else None
    return None


def p_code(v):
    if _is_int(v):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n < 2**31 else None
    return None


def p_money(v):
    if isinstance(v, float):
        return None
    if _is_int(v) or isinstance(v, Decimal):
        d = Decimal(v)
    elif isinstance(v, str) and NUM_RE.match(v.strip()):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
    else:
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def p_time(v):
    if not isinstance(v, str) or not TIME_RE.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("T", " ")).replace(tzinfo=UTC)
    except ValueError:
        return None


def p_status(v):
    if _is_int(v):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, Decimal) and v.is_finite() and v == v.to_integral_value():
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    if isinstance(v, float) and math.isfinite(v) and v == int(v):
        return int(v)
    return None


def p_text(v):
    return v if isinstance(v, str) else None


def p_measure(v):
    if _is_num(v):
        return float(v)
    return None


def decode(raw):
    try:
        obj = json.loads(raw, parse_float=Decimal)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def route(raw):
    obj = decode(raw)
    if obj is None:
        return obj, "dead_letter", "malformed"
    if "type" not in obj:
        return obj, "dead_letter", "no_type"
    t = obj["type"]
    if not isinstance(t, str) or t not in REQUIRED:
        return obj, "dead_letter", "unknown_type"
    if any(k not in obj for k in REQUIRED[t]):
        return obj, "dead_letter", "missing_keys"
    return obj, t, None


class World:
    """Tables of one folder and the routed, parsed messages."""

    def __init__(self, folder):
        self.folder = folder
        msgs = {}
        for r in rows(folder, "messages"):
            msgs.setdefault(r["msg_id"], r)
        self.messages = msgs
        self.accounts = {r["id"]: r for r in rows(folder, "accounts")}
        self.users = {r["id"]: r for r in rows(folder, "users")}
        self.cards = {r["card_num"]: r for r in rows(folder, "cards")}
        self.loans = {r["id"]: r for r in rows(folder, "loans")}
        self.ledger = rows(folder, "card_transactions")
        self.ledger_by_card = {}
        for r in self.ledger:
            if r["card_num"] is not None and r["time_stamp"] is not None:
                self.ledger_by_card.setdefault(r["card_num"], []).append(r)
        self.routed = {}
        self.parsed = {}
        for mid, r in msgs.items():
            obj, flow, reason = route(r["raw"])
            self.routed[mid] = (flow, reason)
            if flow != "dead_letter":
                self.parsed[mid] = (flow, self.parse(flow, obj))

    @staticmethod
    def parse(flow, o):
        if flow == "transaction":
            return dict(origin=p_id(o["origin_accounts_id"]), dest=p_id(o["destination_accounts_id"]),
                        memo=p_text(o["memo"]), amount=p_money(o["transfer_value"]), ts=p_time(o["time_stamp"]),
                        status=p_status(o["status"]))
        if flow == "card_transaction":
            return dict(card_num=p_id(o["card_num"]), merchant=p_id(o["merchant_account_id"]), memo=p_text(o["memo"]),
                        amount=p_money(o["transfer_value"]), pin=p_code(o["pin"]), cvc1=p_code(o["cvc1"]),
                        cvc2=p_code(o["cvc2"]), location=p_text(o["location"]), ts=p_time(o["time_stamp"]),
                        status=p_status(o["status"]))
        if flow == "loan_payment":
            return dict(loan_id=p_id(o["loan_id"]), account=p_id(o["account_id"]), amount=p_money(o["amount"]),
                        ts=p_time(o["time_stamp"]), status=p_status(o["status"]))
        return dict(ticker=p_text(o["ticker"]), name=p_text(o["name"]),
                    **{k: p_measure(o[k]) for k in ("price", "market_cap", "volume", "high", "low")},
                    ts=p_time(o["timestamp"]), status=p_status(o["status"]))

    def unprocessed(self, flow):
        return {mid: p for mid, (f, p) in self.parsed.items() if f == flow and p["status"] == 0}


# ---- rules ------------------------------------------------------------------------------

def available(acct_balance, limit):
    if acct_balance is None:
        return None
    if limit is not None and limit != 0:
        return acct_balance - limit
    return acct_balance


def supplied(c):
    return c is not None and c != 0


def card_pin(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    n = int(text)
    return n if n != 0 else None


def parse_exp(text):
    if text is None or not EXP_RE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def creds_ok(p, card):
    if supplied(p["cvc1"]):
        if card["cvc1"] is None or p["cvc1"] != card["cvc1"]:
            return False
        cp = card_pin(card["pin"])
        return cp is None or (p["pin"] is not None and p["pin"] == cp)
    if supplied(p["cvc2"]):
        return card["cvc2"] is not None and p["cvc2"] == card["cvc2"]
    return True


def velocity(recent, baseline):
    r = 0.0 if recent is None else float(recent)
    b = 0.0 if baseline is None else float(baseline)
    if recent is None or r < 10:
        return 0.0
    if baseline is None or b < 100:
        return 0.5
    return 10.0 * r / b - 1.0


def base_score(p, avail):
    cvc = 0.2 if not supplied(p["cvc1"]) and not supplied(p["cvc2"]) else 0.0
    amt = 0.0 if avail == 0 else 1.0 * float(p["amount"]) / float(avail)
    loc = 0.0 if p["location"] == "US" else 0.6
    return cvc + amt + loc


def ledger_spend(world, card_num, t):
    recent = base = None
    for h in world.ledger_by_card.get(card_num, []):
        v = h["transfer_value"]
        if v is None:
            continue
        if h["time_stamp"] > t - D3:
            recent = (recent or 0) + v
        elif h["time_stamp"] >= t - D33:
            base = (base or 0) + v
    return recent, base


# ---- one message against a state -------------------------------------------------------

class State:
    def __init__(self, world):
        self.bal = {k: a["balance"] for k, a in world.accounts.items()}
        self.active = {k: bool(a["active"]) for k, a in world.accounts.items()}
        self.loan_bal = {k: l["balance"] for k, l in world.loans.items()}
        self.run_hist = {}
        self.lost = 0   # accepted credits into accounts whose balance is null


def decide(world, st, flow, mid, p, run_velocity=True):
    """Status (int), or ('dead', reason). Applies effects to ``st``."""
    A = world.accounts
    if flow == "transaction":
        if p["origin"] not in A or p["dest"] not in A:
            return ("dead", "unknown_party")
        if not st.active[p["origin"]] or not st.active[p["dest"]]:
            return -2
        if p["amount"] is None or st.bal[p["origin"]] is None:
            return ("dead", "missing_value")
        if available(st.bal[p["origin"]], A[p["origin"]]["credit_limit"]) < p["amount"]:
            return -1
        st.bal[p["origin"]] -= p["amount"]
        if st.bal[p["dest"]] is not None:
            st.bal[p["dest"]] += p["amount"]
        else:
            st.lost += p["amount"]
        return 1
    if flow == "card_transaction":
        card = world.cards.get(p["card_num"])
        if card is None:
            return -7
        payer = card["account_id"]
        if payer not in A or p["merchant"] not in A:
            return ("dead", "unknown_party")
        status = None
        if not st.active[payer] or not st.active[p["merchant"]]:
            status = -2
        elif p["amount"] is None or st.bal[payer] is None:
            return ("dead", "missing_value")
        else:
            avail = available(st.bal[payer], A[payer]["credit_limit"])
            exp = parse_exp(card["exp_date"])
            if avail < p["amount"]:
                status = -1
            elif exp is None or p["ts"] is None:
                return ("dead", "missing_value")
            elif p["ts"] > dt.datetime.combine(exp, dt.time(), UTC):
                status = -3
            elif not creds_ok(p, card):
                status = -4
            else:
                base = base_score(p, avail)
                score = base
                if base > 0.3 or p["_mid"] % 10 == 0:
                    recent, bl = ledger_spend(world, p["card_num"], p["ts"])
                    if run_velocity:
                        for (t2, v2) in st.run_hist.get(p["card_num"], []):
                            if t2 > p["ts"] - D3:
                                recent = (recent or 0) + v2
                            elif t2 >= p["ts"] - D33:
                                bl = (bl or 0) + v2
                    score = base + velocity(recent, bl)
                p["_score"] = score
                if score > 1:
                    status = -8
                    st.active[payer] = False
                else:
                    status = 1
                    st.bal[payer] -= p["amount"]
                    if st.bal[p["merchant"]] is not None:
                        st.bal[p["merchant"]] += p["amount"]
                    else:
                        st.lost += p["amount"]
        if p["ts"] is not None and p["amount"] is not None:
            st.run_hist.setdefault(p["card_num"], []).append((p["ts"], p["amount"]))
        return status
    # loan
    if p["account"] not in A:
        return ("dead", "unknown_party")
    a = A[p["account"]]
    if a["account_type"] not in ("Savings", "Checking"):
        return -5
    if p["amount"] is None or st.bal[p["account"]] is None:
        return ("dead", "missing_value")
    if st.bal[p["account"]] < p["amount"]:
        return -1
    if not st.active[p["account"]]:
        return -2
    loan = world.loans.get(p["loan_id"])
    if loan is None:
        return ("dead", "unknown_party")
    if not loan["active"]:
        return -2
    if st.loan_bal[p["loan_id"]] is None:
        return ("dead", "missing_value")
    if p["amount"] > -st.loan_bal[p["loan_id"]]:
        return -6
    st.bal[p["account"]] -= p["amount"]
    st.loan_bal[p["loan_id"]] += p["amount"]
    return 1


MONEY = ("transaction", "card_transaction", "loan_payment")


def snapshot(world, flow):
    """msg_id -> status or ('dead', reason), each against opening state."""
    out = {}
    for mid, p in world.unprocessed(flow).items():
        p = dict(p, _mid=mid)
        out[mid] = decide(world, State(world), flow, mid, p, run_velocity=False)
    return out


def serial(world, flows=MONEY):
    """A single-threaded run of all unprocessed money messages in (time_stamp, msg_id) order."""
    items = []
    out = {}
    for flow in flows:
        for mid, p in world.unprocessed(flow).items():
            if p["ts"] is None:
                out[mid] = ("dead", "missing_value")
            else:
                items.append((p["ts"], mid, flow, dict(p, _mid=mid)))
    items.sort(key=lambda x: (x[0], x[1]))
    st = State(world)
    for _, mid, flow, p in items:
        out[mid] = decide(world, st, flow, mid, p)
    return out, st


def clean_tick(p):
    """Stock status: 1, -2, or ('dead', 'bad_tick')."""
    mc = p["market_cap"]
    vals = dict(p, market_cap=0.0 if mc is None or math.isnan(mc) else mc)
    for k in ("price", "market_cap", "volume", "high", "low"):
        v = vals[k]
        if v is None:
            return ("dead", "bad_tick")
        if v < 0:
            return -2
    if p["ticker"] is None or p["ticker"].strip() == "" or p["ticker"].isspace():
        return ("dead", "bad_tick")
    return 1


def arrival_outcomes(world, flows=MONEY + ("stock",)):
    """Outcome per message when decided one at a time in (arrived_at, msg_id) order."""
    out = {}
    items = []
    for mid, (flow, reason) in world.routed.items():
        if flow == "dead_letter":
            out[mid] = ("dead_letter", "dead_letter", None)
            continue
        if flow not in flows:
            continue
        p = world.parsed[mid][1]
        if p["status"] != 0:
            out[mid] = (flow, "skipped", None)
        elif flow == "stock":
            s = clean_tick(p)
            out[mid] = (flow, "dead_letter", None) if isinstance(s, tuple) else (flow, "recorded", s)
        elif p["ts"] is None:
            out[mid] = (flow, "dead_letter", None)
        else:
            items.append((world.messages[mid]["arrived_at"], mid, flow, dict(p, _mid=mid)))
    items.sort(key=lambda x: (x[0], x[1]))
    st = State(world)
    for _, mid, flow, p in items:
        s = decide(world, st, flow, mid, p)
        out[mid] = (flow, "dead_letter", None) if isinstance(s, tuple) else (flow, "recorded", s)
    return out, st


def payer_of(world, flow, p):
    if flow == "transaction":
        return p["origin"]
    if flow == "card_transaction":
        card = world.cards.get(p["card_num"])
        return None if card is None else card["account_id"]
    return p["account"]


def ordered(world):
    """Per payer in (time_stamp, msg_id) order, seeing only the payer's own earlier decisions."""
    late = dt.datetime.max.replace(tzinfo=UTC)
    groups = {}
    for flow in MONEY:
        snap = snapshot(world, flow)
        for mid, p in world.unprocessed(flow).items():
            if isinstance(snap[mid], tuple):
                continue
            groups.setdefault(payer_of(world, flow, p), []).append((p["ts"] or late, mid, flow, dict(p, _mid=mid)))
    out = {}
    for items in groups.values():
        st = State(world)
        for _, mid, flow, p in sorted(items, key=lambda x: (x[0], x[1])):
            s = decide(world, st, flow, mid, p, run_velocity=False)
            if not isinstance(s, tuple):
                out[mid] = s
    return out


def history_pairs(world):
    """(msg_id, ledger id) -> in_recent for every unprocessed card payment and ledger row of its card."""
    out = {}
    for mid, p in world.unprocessed("card_transaction").items():
        if p["card_num"] is None or p["ts"] is None:
            continue
        for h in world.ledger_by_card.get(p["card_num"], []):
            if h["time_stamp"] >= p["ts"] - D33:
                out[(mid, h["id"])] = h["time_stamp"] > p["ts"] - D3
    return out
