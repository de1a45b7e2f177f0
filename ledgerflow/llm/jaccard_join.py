"""Similarity join of documents on word shingles: exact Jaccard links, reported as components.

Candidates come from prefix filters under several global token orders. If two sets are similar
enough, only a few tokens of each are missing from the other, so under *any* order of all tokens
their first few tokens (the prefix) must share one. The join applies this filter three times:

1. Under the order of token hashes, prefixes of all documents are counted. A document whose prefix
   tokens occur nowhere else cannot have a partner and leaves.
2. For the rest, tokens are ordered from rare to frequent, ties broken by one hash, and documents
   are grouped by shared prefix tokens. Common passages stand last and group nobody.
3. The same with ties broken by another hash, inside the groups of step 2: a group only stays
   together if both filters connect it.

Groups are then verified exactly, in pairs of blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches
from ledgerflow.llm.graph import connected_components
from ledgerflow.llm.scratch import Scratch
from ledgerflow.llm.words import mix, pieces, shingle_hashes, word_hashes

# Documents compared at once: a block pair holds at most about twice as many.
BLOCK = 256
# Documents whose shingles a task holds at once.
ROWS = 500


def _sets(texts: pa.Array, width: int):
    """Yield the sorted distinct shingle hashes of every text."""
    for _, part in pieces(texts):
        words, first = word_hashes(part)
        hashes, ends = shingle_hashes(words, first, width)
        for row in range(len(part)):
            yield np.unique(hashes[ends[row]:ends[row + 1]].view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *arrays]))


def _signatures(width: int, percent: int):
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                sizes, marks, marks2, heads = [], [], [], []
                for own in _sets(part["text"], width):
                    bits = own.view(np.uint64)
                    sizes.append(len(own))
                    marks.append(int(mix(bits).sum(dtype=np.uint64)) - (1 << 63))
                    marks2.append(int(mix(bits ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) - (1 << 63))
                    heads.append(own[:_head(len(own), percent)].copy())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()),
                     pa.array(marks2, pa.int64()), _lists(heads)],
                    names=["doc_id", "n_shingles", "mark", "mark2", "head"])
    return run


def _needed(size: int) -> int:
    """Prefix tokens that must be shared in the first filter: more than one prunes harder."""
    return size // 20 + 1


def _head(size: int, percent: int) -> int:
    return min(size, size * (100 - percent) // 100 + _needed(size))


def _full_sets(width: int):
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(list(_sets(part["text"], width)))],
                                                 names=["doc_id", "tokens"])
    return run


def _verify(percent: int):
    """Compare the two blocks of a pair; return links that connect what the true links connect."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        blocks = table["block"].to_numpy()
        tokens = table["tokens"].combine_chunks()
        ends = tokens.offsets.to_numpy()
        flat = tokens.values.to_numpy()
        sizes = np.diff(ends)
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(flat[ends[0]:ends[-1]], kind="stable")
        values, owner = flat[ends[0]:ends[-1]][order], owner[order]
        parent = np.arange(len(ids))
        same = blocks.min() == blocks.max()
        pairs = []
        for row in range(len(ids)):
            if not same and blocks[row] != blocks.min():
                continue
            own = flat[ends[row]:ends[row + 1]]
            left, right = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
            spans = right - left
            places = np.arange(spans.sum()) + np.repeat(left - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans)
            common = np.bincount(owner[places], minlength=len(ids))
            linked = np.flatnonzero(100 * common >= percent * (sizes[row] + sizes - common))
            labels = np.unique(parent[np.append(linked, row)])
            if len(labels) > 1:
                for other in labels[1:]:
                    pairs.append((ids[labels[0]], ids[other]))
                parent[np.isin(parent, labels[1:])] = labels[0]
        pairs = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pa.table({"u": pairs[:, 0], "v": pairs[:, 1]})
    return run


def _grouped(heads: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """Group documents that share a prefix token; documents that share none are left out."""
    hubs = heads.groupBy(*keys, "token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    hubs = hubs.where("hub < last").drop("last")
    edges = heads.join(hubs, [*keys, "token"]).select(F.col("doc_id").alias("u"), F.col("hub").alias("v"))
    return connected_components(edges, scratch).withColumnsRenamed({"node": "doc_id", "component": "part"})


def similar_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_shingles`` (size of its set of distinct ``width``-word shingles) and
    ``component_id`` (the least ``doc_id`` reachable by links, itself included). Null, empty and
    white-space texts have no shingles and link with nothing; a text of fewer than ``width`` words
    is one shingle. Rows repeated with the same ``doc_id`` stay repeated.
    """
    bound_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = scratch.keep(docs.mapInArrow(
        _signatures(width, percent),
        "doc_id long, n_shingles long, mark long, mark2 long, head array<long>"), "signatures")

    # 1. Hash order: leave out documents with too many prefix tokens of their own. Documents with the
    # same set count as one, so a token is their own if the least and largest set mark are equal.
    tokens = marks.select("mark", F.explode("head").alias("token")).groupBy("token").agg(
        F.min("mark").alias("mark"), F.max("mark").alias("other"))
    alone = tokens.where("mark = other").groupBy("mark").agg(F.count("*").alias("alone"))
    classes = marks.where("n_shingles > 0").groupBy("mark", "mark2", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    classes = scratch.keep(classes, "classes")
    needed = F.expr("n_shingles div 20 + 1")
    head = F.least("n_shingles", F.expr(f"n_shingles * {100 - percent} div 100") + needed)
    kept = classes.join(alone, "mark", "left").where(
        head - F.coalesce("alone", F.lit(0)) >= F.least(needed, head)).select(F.col("first_id").alias("doc_id"))
    kept = scratch.keep(kept, "kept")  # written, its size is known: if it is small, texts need not be shuffled
    sets = scratch.keep(docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _full_sets(width), "doc_id long, tokens array<long>"), "sets")

    # 2. and 3. Rare tokens first, ties broken by two different hashes.
    tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = tokens.join(counts, "token").groupBy("doc_id").agg(
        F.collect_list(F.struct("n", F.xxhash64("token").alias("tie"), "token")).alias("shared"))
    size = F.size("tokens")
    length = F.expr(f"size(tokens) * {100 - percent} div 100 + 1") - (size - F.size("shared"))
    again = F.transform("shared", lambda x: F.struct(x["n"], F.xxhash64(x["tie"]).alias("tie"), x["token"].alias("token")))
    heads = scratch.keep(sets.join(shared, "doc_id").where(length > 0).select(
        "doc_id", F.slice(F.sort_array("shared"), F.lit(1), length)["token"].alias("one"),
        F.slice(F.sort_array(again), F.lit(1), length)["token"].alias("two")), "prefixes")
    parts = _grouped(heads.select("doc_id", F.explode("one").alias("token")), [], scratch)
    second = heads.join(parts, "doc_id").select("doc_id", "part", F.explode("two").alias("token"))
    parts = _grouped(second, ["part"], scratch)

    # Exact verification in pairs of blocks.
    blocks = parts.groupBy("part").agg(F.expr(f"(count(*) + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    placed = parts.join(blocks, "part").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("doc_id", "part", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    links = pairs.join(sets, "doc_id").groupBy("part", "low", "high").applyInArrow(_verify(percent), "u long, v long")
    found = connected_components(links, scratch)

    members = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "mark", "mark2", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return marks.drop("head").join(members, ["mark", "mark2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
