"""Removal of lines that repeat across documents, looked up in a sharded minimal perfect hash.

Lines that several documents hold are numbered without gaps by a minimal perfect hash over their
128-bit hashes. The numbers index three compact arrays: a fingerprint, the count of documents and
the document that keeps the line. Lines hash into shards, each with its own arrays, and documents
send their line hashes to the shards to be looked up. Line texts never travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.scratch import Scratch
from ledgerflow.llm.words import mix

_BLANK = b" \t\n\r\x0b\x0c"
# Distinct repeated lines and lookups that one shard may hold on average.
SHARD_KEYS = 500_000
SHARD_LOOKUPS = 100_000
# A shard's lookups are dealt into this many tasks, so that one very common line is not one task.
DEALS = 8


def _spot(values: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each 64-bit value picks at a level."""
    return (mix(values ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """The 16-byte key of each line of a text, or None for a line too short to count.

    A line counts without ASCII white space at both ends and with A-Z in lower case.
    """
    keys = []
    for line in (text or "").split("\n"):
        data = line.encode().strip(_BLANK).lower()
        long_enough = len(data) >= least_chars and (data.isascii() or len(data.decode()) >= least_chars)
        keys.append(xxhash.xxh3_128_digest(data) if long_enough else None)
    return keys


def build_hash(places: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Minimal perfect hash of distinct 64-bit values: the sizes of its levels and all their bits.

    At each level every value left picks a bit; a bit picked once is set, the others go on.
    """
    sizes, levels, left = [], [], places.view(np.uint64)
    while left.size:
        size = 2 * left.size + 1
        at = _spot(left, len(sizes), size)
        once = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(once)
        left = left[~once[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def look_up(sizes: list[int], bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of each value, from 0 without gaps; a value that was not built in gets any or -1."""
    ranks = np.cumsum(bits) - 1
    found = np.full(len(places), -1, dtype=np.int64)
    rows, first = np.arange(len(places)), 0
    for level, size in enumerate(sizes):
        at = _spot(places[rows].view(np.uint64), level, size) + first
        hit = bits[at]
        found[rows[hit]] = ranks[at[hit]]
        rows, first = rows[~hit], first + size
    return found


def _hash_lines(least_chars: int):
    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = set(line_keys(text.as_py(), least_chars)) - {None}
                ids += [doc_id] * len(own)
                keys += own
            words = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            for first in range(0, len(ids), 50_000):
                cut = slice(first, first + 50_000)
                yield pa.RecordBatch.from_arrays([pa.array(ids[cut], pa.int64()), pa.array(words[cut, 0].copy()),
                                                  pa.array(words[cut, 1].copy())], names=["doc_id", "place", "mark"])
    return run


def _index(table: pa.Table) -> pa.Table:
    """Build one shard: the perfect hash and the arrays that it indexes."""
    places = table["place"].to_numpy()
    sizes, bits = build_hash(places)
    order = np.argsort(look_up(sizes, bits, places))
    arrays = [table[name].to_numpy()[order].astype(kind).tobytes()
              for name, kind in (("mark", "<i8"), ("n", "<u4"), ("keeper", "<i8"))]
    return pa.table({"shard": table["shard"][:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                     "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                     **{name: pa.array([data], pa.binary()) for name, data in zip(("marks", "counts", "keepers"), arrays)}})


def _probe(least_docs: int):
    def run(lines: pa.Table, index: pa.Table) -> pa.Table:
        if not lines.num_rows or not index.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "mark": pa.array([], pa.int64())})
        shard = index.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["sizes"])).astype(bool)
        ids, marks = lines["doc_id"].to_numpy(), lines["mark"].to_numpy()
        at = look_up(shard["sizes"], bits, lines["place"].to_numpy())
        known = (at >= 0) & (np.frombuffer(shard["marks"], "<i8")[at] == marks)
        common = np.frombuffer(shard["counts"], "<u4")[at] >= least_docs
        lost = known & common & (np.frombuffer(shard["keepers"], "<i8")[at] != ids)
        return pa.table({"doc_id": ids[lost], "mark": marks[lost]})
    return run


def _rewrite(least_chars: int):
    def run(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, marks in zip(batch["text"], batch["marks"]):
                text = text.as_py() or ""
                parts = text.split("\n")
                lines.append(len(parts))
                if marks.is_valid:
                    lost = set(marks.as_py())
                    keys = line_keys(text, least_chars)
                    parts = [part for part, key in zip(parts, keys)
                             if key is None or int.from_bytes(key[8:], "little", signed=True) not in lost]
                dropped.append(lines[-1] - len(parts))
                texts.append("\n".join(parts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()),
                                              pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])
    return run


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """Drop lines of at least ``least_chars`` characters that ``least_docs`` documents or more hold.

    The largest ``doc_id`` that holds such a line keeps it, every time it occurs there. Lines compare
    without white space at their ends and without regard to A-Z case. Returns ``doc_id``,
    ``n_lines`` (before), ``n_dropped`` and ``text`` (the other lines, unchanged, joined by a line
    feed). A null or empty text is one empty line. Other columns of ``docs`` are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = scratch.keep(docs.mapInArrow(_hash_lines(least_chars), "doc_id long, place long, mark long"), "lines")
    repeated = lines.groupBy("place", "mark").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where("n > 1")
    repeated = scratch.keep(repeated, "repeated-lines")
    shards = 1 + max(repeated.count() // SHARD_KEYS, lines.count() // SHARD_LOOKUPS)
    shard = F.pmod("place", F.lit(shards)).alias("shard")
    index = scratch.keep(repeated.select("*", shard).groupBy("shard").applyInArrow(
        _index, "shard long, sizes array<long>, bits binary, marks binary, counts binary, keepers binary"), "line-index")
    dealt = lines.select("*", shard, F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).alias("deal"))
    copies = index.withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DEALS - 1).cast("long"))))
    lost = dealt.groupBy("shard", "deal").cogroup(copies.groupBy("shard", "deal")).applyInArrow(
        _probe(least_docs), "doc_id long, mark long")
    lost = lost.groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    return docs.join(lost, "doc_id", "left").mapInArrow(
        _rewrite(least_chars), "doc_id long, n_lines long, n_dropped long, text string")

