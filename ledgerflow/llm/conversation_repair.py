"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of order.

A sound conversation is an optional system turn followed by user and assistant turns in alternation,
ending with the assistant. The cheapest edits that make one are found by dynamic programming over the turns.
The edits so far are linked nodes: all ways to go on share their past. Of equally cheap ways the
one with the alphabetically least edits wins. Two pasts are compared at the first edit in which they
differ; links to ancestors 1, 2, 4, ... edits back and rolling hashes find it in a few steps.

Long conversations are cut into segments of turn numbers that are solved side by side, for every
state that the conversation may be in when a segment begins, and then joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches
from ledgerflow.llm.scratch import Scratch

SEGMENT_TURNS = 4096
SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
#: What the kept turns so far can be: none, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Insertions that end a conversation soundly.
MISSING_END = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
SOUND_PAIRS = {"su", "ua", "au"}
_HASH_BASE, _HASH_SIZE = 1_000_003, (1 << 61) - 1


class Edits(NamedTuple):
    """A sequence of edits as its last one and links to earlier ones.

    ``earlier[k]`` is the sequence without its last ``2**k`` edits, for every ``2**k`` that divides the length.
    """

    length: int
    hash: int
    last: str
    earlier: tuple

    def then(self, edit: str) -> Edits:
        length, step, earlier = self.length + 1, 1, [self]
        while length % (2 * step) == 0:
            earlier.append(earlier[-1].earlier[len(earlier) - 1])
            step *= 2
        return Edits(length, (self.hash * _HASH_BASE + ord(edit)) % _HASH_SIZE, edit, tuple(earlier))

    def first(self, length: int) -> Edits:
        """The sequence of the first ``length`` edits."""
        found = self
        while found.length > length:
            k = min(len(found.earlier), (found.length - length).bit_length()) - 1
            found = found.earlier[k]
        return found

    def text(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.last)
            node = node.earlier[0]
        return "".join(reversed(letters))


START = Edits(0, 0, "", ())


def comes_before(a: Edits, b: Edits) -> bool:
    """Whether the text of ``a`` is alphabetically less than that of ``b``."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x is y:
        return a.length < b.length
    while x.hash != y.hash:
        for p, q in zip(reversed(x.earlier), reversed(y.earlier)):
            if p.hash != q.hash:
                x, y = p, q
                break
        else:  # all up to here is the same, if equal hashes do not deceive
            if x.earlier[0] is y.earlier[0] or x.earlier[0].text() == y.earlier[0].text():
                return x.last < y.last
            break
    return a.text() < b.text()


class Way(NamedTuple):
    cost: int
    edits: Edits


def _offer(ways: list[Way | None], state: int, way: Way, cost: int, edit: str) -> None:
    """Let a way that goes on with ``edit`` compete for a state."""
    cost, best = way.cost + cost, ways[state]
    if best is None or cost < best.cost:
        ways[state] = Way(cost, way.edits.then(edit))
    elif cost == best.cost:
        edits = way.edits.then(edit)
        if comes_before(edits, best.edits):
            ways[state] = Way(cost, edits)


def with_insertions(ways: list[Way | None]) -> list[Way | None]:
    """Let empty user and assistant turns be inserted; more than two in a row never pay."""
    found = list(ways)
    for state in (EMPTY, SYSTEM, ASSISTANT):
        if ways[state]:
            _offer(found, USER, ways[state], COSTS[INSERT], INSERT)
    if found[USER]:
        _offer(found, ASSISTANT, found[USER], COSTS[INSERT], INSERT)
    return found


def after_turn(ways: list[Way | None], initial: str, unusable: bool, cut_off: bool) -> list[Way | None]:
    """The cheapest ways to be in every state after one more turn."""
    ways = with_insertions(ways)
    found: list[Way | None] = [None] * 4
    for state, way in enumerate(ways):
        if way:
            _offer(found, state, way, COSTS[DELETE], DELETE)
            if not unusable:
                extra = CUT_OFF_COST if cut_off else 0
                target, own = (ASSISTANT, "a") if state == USER else (USER, "u")
                edit = KEEP if initial == own else REROLE
                _offer(found, target, way, COSTS[edit] + extra, edit)
                if state == EMPTY and initial == "s":
                    _offer(found, SYSTEM, way, COSTS[KEEP] + extra, KEEP)
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, amount = [], 0
    for row in rows:
        held.append(row)
        amount += 1 + sum(len(value) for value in row if isinstance(value, str)) // 2000
        if amount >= size:
            yield _batch(held, schema)
            held, amount = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


_WAY = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_SOLVED = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("low", pa.int64()), ("high", pa.int64()),
                     ("turns", pa.int64()), *[(name, pa.int64()) for name in _COUNTS],
                     ("first", pa.string()), ("last", pa.string()), ("ways", pa.list_(_WAY))])
_SOLVED_DDL = ("conv_id long, segment long, low long, high long, turns long, blank long, duplicate long, truncated long, "
               "illegal long, first string, last string, ways array<struct<start: int, end: int, cost: long, edits: string>>")
_STEP = pa.struct([("segment", pa.int64()), ("start", pa.int32()), ("edits", pa.string())])
_JOINED = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *[(name, pa.int64()) for name in _COUNTS],
                     ("cost", pa.int64()), ("steps", pa.list_(_STEP))])
_JOINED_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "steps array<struct<segment: long, start: int, edits: string>>")


def _solve(conv_id: int, segment: int, rows: Iterable[tuple]) -> tuple:
    """All cheapest ways through one segment; its rows are ``(turn, initial, blank, cut off, repeated, copies)``."""
    starts = range(4) if segment else (EMPTY,)
    through = {start: [Way(0, START) if state == start else None for state in range(4)] for start in starts}
    counts = dict.fromkeys(_COUNTS, 0)
    low = high = first = last = None
    turns = 0
    for turn, initial, blank, cut_off, repeated, copies in rows:
        if turn is not None and turn != high:
            low, high, turns = turn if low is None else low, turn, turns + 1
        for copy in range(copies):  # repeated rows
            fault = "blank" if blank else "duplicate" if repeated or copy else "truncated" if cut_off else None
            if fault:
                counts[fault] += 1
            if last is not None and last + initial not in SOUND_PAIRS:
                counts["illegal"] += 1
            first, last = initial if first is None else first, initial
            for start in starts:
                through[start] = after_turn(through[start], initial, fault in ("blank", "duplicate"), fault == "truncated")
    ways = [(start, end, way.cost, way.edits.text()) for start in starts for end, way in enumerate(through[start]) if way]
    return (conv_id, segment, low, high, turns, *counts.values(), first, last,
            [dict(zip(("start", "end", "cost", "edits"), way)) for way in ways])


def _spelled(path: tuple | None) -> str:
    pieces = []
    while path:
        path, (_, _, edits) = path
        pieces.append(edits)
    return "".join(reversed(pieces))


def _join(conv_id: int, segments: Iterable[tuple]) -> tuple:
    """Join the segments of a conversation, in order, to its cheapest edits."""
    best: dict[int, tuple[int, tuple | None]] = {EMPTY: (0, None)}
    counts, turns, low, high, before = [0] * 4, 0, None, None, None
    for _, segment, own_low, own_high, own_turns, *own_counts, first, last, ways in segments:
        counts = [a + b for a, b in zip(counts, own_counts)]
        counts[-1] += before is not None and before + first not in SOUND_PAIRS
        low, high, before = own_low if low is None else low, high if own_high is None else own_high, last
        turns += own_turns
        found: dict[int, tuple[int, tuple | None]] = {}
        for way in ways:
            start, end = way["start"], way["end"]
            if start in best:
                cost, path = best[start][0] + way["cost"], (best[start][1], (segment, start, way["edits"]))
                rival = found.get(end)
                if rival is None or cost < rival[0] or cost == rival[0] and _spelled(path) < _spelled(rival[1]):
                    found[end] = cost, path
        best = found
    closing = [(cost + len(tail) * COSTS[INSERT], _spelled(path) + tail, tail, path)
               for state, (cost, path) in best.items() for tail in [MISSING_END[state]]]
    cost, _, tail, path = min(closing, key=itemgetter(0, 1))
    steps = []
    while path:
        path, (segment, start, edits) = path
        steps.append({"segment": segment, "start": start, "edits": edits + tail})
        tail = ""
    return conv_id, high - low + 1 - turns if turns else 0, *counts, cost, steps[::-1]


def _numbered(conversations: DataFrame) -> DataFrame:
    """Turns with their segment and what orders turns of one number."""
    segment = F.greatest(F.lit(0), F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(0)))
    text = F.coalesce("text", F.lit(""))
    return conversations.select(
        "conv_id", segment.cast("long").alias("segment"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 40).alias("opening"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))


ORDER = ["turn", "role", "opening", "digest"]


def find_repairs(conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that mend it.

    ``conversations`` holds ``conv_id, turn, role, text``, one row a turn. Each turn counts by its first fault:
    blank (nothing but white space), duplicate (role and text seen earlier) or truncated (not ended by one of
    ``.!?``). Edits are Keep (free), Rerole (3), Delete (4; required for blank and duplicate turns) and Insert of an
    empty turn (3); a truncated turn that stays costs 3 more. Returns for every conversation:

    * ``gaps``: turn numbers missing between the first and the last one
    * ``blank``, ``duplicate``, ``truncated``, ``illegal``: faulty turns, and neighbours whose roles cannot follow each other
    * ``cost`` and ``audit``: the cheapest edits by their initials, in order, the alphabetically least of equals
    * ``steps``: the same by segment of the conversation, for ``repaired_turns``

    Turns without a number come first; turns of one number are ordered by role and text, so repeated rows are
    neighbours and all but one are duplicates. A missing role or text counts as an empty one. An empty table gives no rows. Other
    columns are ignored.
    """
    kept = F.rtrim("text", F.lit(SPACE))
    turns = _numbered(conversations).groupBy(
        "conv_id", "segment", *ORDER, (kept == "").alias("blank"),
        (~F.substring(kept, -1, 1).isin(".", "!", "?")).alias("cut_off")).agg(F.count("*").alias("copies"))
    said_again = (turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    repeated = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    turns = turns.join(said_again, ["conv_id", "role", "digest"], "left").withColumns(
        {"initial": F.substring("role", 1, 1), "repeated": repeated})

    def solve(batches):
        return _batches((_solve(*key, (row[2:] for row in own)) for key, own in groupby(_rows(batches), itemgetter(0, 1))), _SOLVED)

    def join(batches):
        return _batches((_join(key, own) for key, own in groupby(_rows(batches), itemgetter(0))), _JOINED)

    solved = (turns.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", *ORDER)
              .select("conv_id", "segment", "turn", "initial", "blank", "cut_off", "repeated", "copies")
              .mapInArrow(solve, _SOLVED_DDL))
    joined = solved.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(join, _JOINED_DDL)
    audit = F.array_join(F.transform("steps", lambda step: step["edits"]), "")
    return Scratch(conversations.sparkSession).keep(joined.withColumn("audit", audit), "repairs")


def _apply(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The turns of a repaired segment as ``(role, text)``; the first row brings the edits, the others the turns."""
    rows = iter(rows)
    _, _, state, edits, *_ = next(rows)
    for edit in edits:
        role, text = "", ""
        if edit != INSERT:
            role, text = next(rows)[4:]
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
        yield role, text


def _edited(conversations: DataFrame, repairs: DataFrame, *together: str) -> DataFrame:
    """Each segment's edits followed by its turns; rows that share ``together`` are in one partition, in order."""
    bound_batches(conversations.sparkSession)
    turns = _numbered(conversations).withColumn("kind", F.lit(1))
    steps = repairs.select("conv_id", F.inline("steps")).withColumn("kind", F.lit(0))
    return (turns.unionByName(steps, allowMissingColumns=True).repartition(*together)
            .sortWithinPartitions("conv_id", "segment", "kind", *ORDER)
            .select("conv_id", "segment", "start", "edits", "role", "text"))


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id, segment, place, role, text``, in the order of segment and place.

    ``repairs`` is what ``find_repairs`` found for the same rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("place", pa.int64()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches):
        return _batches(((*key, place, *turn) for key, own in groupby(_rows(batches), itemgetter(0, 1))
                         for place, turn in enumerate(_apply(own))), schema)

    return _edited(conversations, repairs, "conv_id", "segment").mapInArrow(
        run, "conv_id long, segment long, place long, role string, text string")


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The SHA-256 of every repaired conversation, written as ``role:text`` lines, as ``conv_id, repaired_sha256``.

    One task reads a conversation from start to end, because a digest depends on the order; it holds one turn at a time.
    """
    def digest(segments) -> str:
        found, between = hashlib.sha256(), b""
        for _, own in segments:
            for role, text in _apply(own):
                found.update(between + f"{role}:{text}".encode())
                between = b"\n"
        return found.hexdigest()

    def run(batches):
        schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
        return _batches(((key, digest(groupby(own, itemgetter(1)))) for key, own in groupby(_rows(batches), itemgetter(0))), schema)

    return _edited(conversations, repairs, "conv_id").mapInArrow(run, "conv_id long, repaired_sha256 string")
