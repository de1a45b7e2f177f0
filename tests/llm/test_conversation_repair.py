"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import hashlib
import random
from functools import lru_cache
from itertools import groupby

import pytest

from ledgerflow.llm import conversation_repair as repair

SPACE = " \t\n\x0b\f\r"


def _conversations(size):
    """Damaged made-up conversations: short ones, a long one, and odd turn numbers, roles and texts."""
    dice = random.Random(size)
    rows = []
    for conv_id in range(size):
        for turn in range(dice.choice([1, 2, 3, 5, 8, 30 if conv_id % 50 == 0 else 6])):
            role = dice.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = dice.choice(["Yes.", "No!", "Why?  ", "cut off", "", " \n", None, f"Turn {turn}.", "same."])
            row = (conv_id, dice.choice([turn] * 9 + [None, turn * 3]), role, text, "extra")
            rows += [row] * dice.choice([1] * 9 + [3])
    return rows


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.rstrip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def _cheapest(turns, faults):
    """Least ``(cost, edits)`` from the end backwards, with plain strings."""
    @lru_cache(None)
    def rest(at, state, inserts):
        ways = [(0, "")] if at == len(turns) and state in "-a" else []
        following = {"-": "u", "s": "u", "a": "u", "u": "a"}[state]
        if inserts < 2:
            ways.append(_plus(3, "I", rest(at, following, inserts + 1)))
        if at < len(turns):
            ways.append(_plus(4, "D", rest(at + 1, state, 0)))
            if faults[at] not in ("blank", "duplicate"):
                extra, initial = 3 * (faults[at] == "truncated"), turns[at][0][:1]
                ways.append(_plus(extra + 3 * (initial != following), "K" if initial == following else "R", rest(at + 1, following, 0)))
                if state == "-" and initial == "s":
                    ways.append(_plus(extra, "K", rest(at + 1, "s", 0)))
        return min(ways, default=(10**9, ""))

    return rest(0, "-", 0)


def _plus(cost, edit, way):
    return cost + way[0], edit + way[1]


def _repaired(turns, audit):
    found, rows = [], iter(turns)
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit in "RI":
            role = "assistant" if found and found[-1][0][0] == "u" else "user"
        if edit != "D":
            found.append((role, text))
    return found


def _brute_force(rows):
    order = lambda row: (row[0], row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
    found = {}
    for conv_id, own in groupby(sorted(rows, key=order), lambda row: row[0]):
        own = list(own)
        numbers = {row[1] for row in own if row[1] is not None}
        turns = [(row[2] or "", row[3] or "") for row in own]
        faults = _faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit = _cheapest(tuple(turns), tuple(faults))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        found[conv_id] = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, _repaired(turns, audit))
    return found


@pytest.mark.parametrize("segment,size", [(4096, 400), (3, 150)])
def test_cheapest_edits(spark, monkeypatch, segment, size):
    monkeypatch.setattr(repair, "SEGMENT_TURNS", segment)
    rows = _conversations(size)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segment string").repartition(5)
    repairs, expected = repair.find_repairs(turns), _brute_force(rows)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r[0]: tuple(r[1:]) for r in repairs.select("conv_id", *columns).collect()} == {k: v[:-1] for k, v in expected.items()}
    whole = {key: [] for key in expected}
    for row in repair.repaired_turns(turns, repairs).orderBy("conv_id", "segment", "place").collect():
        whole[row.conv_id].append((row.role, row.text))
    assert whole == {k: v[-1] for k, v in expected.items()}
    digest = lambda own: hashlib.sha256("\n".join(map(":".join, own)).encode()).hexdigest()
    assert dict(repair.repaired_digests(turns, repairs).collect()) == {k: digest(v[-1]) for k, v in expected.items()}


@pytest.mark.parametrize("size", [(1 << 61) - 1, 7])
def test_edits_compare_like_their_texts(monkeypatch, size):
    """Also when nearly all hashes collide."""
    monkeypatch.setattr(repair, "_HASH_SIZE", size)
    dice, nodes = random.Random(4), [repair.START]
    for _ in range(600):
        nodes.append(dice.choice(nodes[-20:]).then(dice.choice("DK")))
    for _ in range(3000):
        a, b = dice.choice(nodes), dice.choice(nodes)
        assert repair.comes_before(a, b) == (a.text() < b.text())
        assert a.first(a.length // 2).text() == a.text()[:a.length // 2]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = repair.find_repairs(empty)
    assert repairs.count() == repair.repaired_turns(empty, repairs).count() == 0
