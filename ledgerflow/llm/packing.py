"""Token-id output: documents tokenized and packed into rows of fixed length.

Texts become token ids of a public byte-level vocabulary, each document ending in an end token. A
document longer than a row is split into parts without loss. Parts are packed best fit decreasing:
the largest first, each into the fullest row that still has room, which a segment tree over the
room left finds in a few steps.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

ROW_TOKENS = 2048
# Documents are packed together in groups of about this many tokens, which bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split pattern fails on runs of white space of about a million characters; runs this long are encoded apart.
LONG_SPACE = 1 << 16

SCHEMA = ("pack_id string, n_tokens int, ids binary, segment_ends array<int>, positions binary, "
          "doc_ids array<long>, parts array<int>")


class RoomTree:
    """Open rows by the room that they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += change
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row (with its room) that ``size`` fits best, or None."""
        at = size + self.leaves
        while not self.counts[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def pack_sizes(sizes: list[int], row_tokens: int) -> list[list[int]]:
    """Pack parts of the given sizes, none over ``row_tokens``; returns the parts of each row."""
    rows: list[list[int]] = []
    tree = RoomTree(row_tokens)
    for part in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        row, room = tree.take(sizes[part]) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append(part)
        if room > sizes[part]:
            tree.add(room - sizes[part], row)
    return rows


class Encoder:
    """The tokenizer of a rank file; ``end``, the id after its last one, is free and marks the end of a document."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.end = self.words.max_token_value + 1
        if self.end > np.iinfo("<u2").max:
            raise ValueError("ids are written in 16 bits; the vocabulary is larger")

    def encode(self, text: str, long_space: int = LONG_SPACE) -> np.ndarray:
        """The ids of a text. A long run of white space is one piece, but for a last character that leads a word."""
        if len(text) < long_space:
            return self.words.encode_to_numpy(text, disallowed_special=())
        found, at = [], 0
        for run in re.finditer(rf"[^\S\x1c-\x1f]{{{long_space},}}", text):
            end = run.end() - (run.end() < len(text))
            found += (self.words.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self.spaces.encode_to_numpy(text[run.start():end], disallowed_special=()))
            at = end
        return np.concatenate([*found, self.words.encode_to_numpy(text[at:], disallowed_special=())])


def _pack(parts: list[tuple[int, int, np.ndarray]], row_tokens: int, end: int, name: str) -> pa.RecordBatch:
    found = []
    for number, row in enumerate(pack_sizes([len(ids) for _, _, ids in parts], row_tokens)):
        own = [parts[k] for k in row]
        sizes = [len(ids) for _, _, ids in own]
        ids = np.full(row_tokens, end, dtype="<u2")
        ids[:sum(sizes)] = np.concatenate([x for _, _, x in own])
        positions = np.zeros(row_tokens, dtype="<u2")
        positions[:sum(sizes)] = np.concatenate([np.arange(size) for size in sizes])
        found.append((f"{name}-{number}", sum(sizes), ids.tobytes(), np.cumsum([0, *sizes]).tolist(), positions.tobytes(),
                      [doc_id for doc_id, _, _ in own], [part for _, part, _ in own]))
    kinds = (pa.string(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()))
    names = ["pack_id", "n_tokens", "ids", "segment_ends", "positions", "doc_ids", "parts"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names=names)


def pack_documents(docs: DataFrame, ranks: str | bytes | None = None, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Tokenize every document and pack all tokens into rows of ``row_tokens``.

    ``ranks`` is the path of a tokenizer's rank file, by default the 50k byte-level one in the
    folder that TOKENIZER_DIR names; every executor must be able to read it. Returns one row per packed row:

    * ``ids``: a row of the id matrix, little-endian 16-bit, filled up with the end token
    * ``n_tokens``: tokens before the filling
    * ``segment_ends``: cumulative lengths of the segments, from 0
    * ``positions``: 16-bit positions that start again at 0 with every segment
    * ``doc_ids``, ``parts``: each segment's document and which part of it (from 0) the segment is

    A null or empty text is one segment that holds the end token only. Joining a document's parts in
    order gives back exactly its ids. No rows move between tasks.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches):
        from pyspark import TaskContext

        encoder = Encoder(path)
        end, task, group = encoder.end, TaskContext.get().partitionId(), 0
        parts: list[tuple[int, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode(text.as_py() or ""), end).astype("<u2")
                parts += [(doc_id, k, ids[at:at + row_tokens]) for k, at in enumerate(range(0, len(ids), row_tokens))]
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield _pack(parts, row_tokens, end, f"{task}-{group}")
                    parts, held, group = [], 0, group + 1
        if parts:
            yield _pack(parts, row_tokens, end, f"{task}-{group}")

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
