"""Benchmark decontamination: rare n-gram seeds find suspects, Smith-Waterman alignment judges them.

A copy of a test item, even an edited one, still shares some runs of words with it. Runs that are
rare in ordinary text (judged by how often their words occur in all documents) are the seeds. Where
a document holds a seed, the words around it are aligned with the item. The alignment allows
replaced, inserted and missing words, and its score tells copies from chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches
from ledgerflow.llm.words import pieces, shingle_hashes, word_hashes

SEED_WORDS = 3
# A run is a seed if chance makes it less often than once in so many words; an item's rarest runs always are.
RARE_WORDS = 1e9
LEAST_SEEDS = 8
# An item is copied if its alignment reaches this share of the score of an exact copy.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Test items are compared with all documents in blocks of so many, which bounds what tasks hold.
BLOCK_ITEMS = 20_000


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best local score of an item within some words, and where it ends."""
    steps = np.arange(len(words) + 1) * -GAP
    row, best, end = np.zeros(len(words) + 1, dtype=np.int64), 0, 0
    for word in item:
        step = np.zeros_like(row)
        step[1:] = row[:-1] + np.where(words == word, MATCH, MISMATCH)
        step = np.maximum(np.maximum(step, row + GAP), 0)
        row = np.maximum.accumulate(step + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts), punctuation=False)


def _word_counts(vocabulary: np.ndarray):
    def run(batches):
        counts, total = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            for _, part in pieces(batch["text"]):
                words, _ = _plain_words(part)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
                total += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(vocabulary)), -1)),
                                          pa.array(np.append(counts, total))], names=["word", "n"])
    return run


def _seeds(words: np.ndarray, first: np.ndarray, rates: np.ndarray):
    """Choose the seeds of all items: sorted hashes, each with its item and place in the item."""
    hashes, ends = shingle_hashes(words, first, SEED_WORDS)
    found = []
    for item in range(len(first) - 1):
        size = first[item + 1] - first[item] - SEED_WORDS + 1
        if size < 1:
            continue
        own = rates[first[item]:first[item + 1]]
        chance = np.prod([own[k:k + size] for k in range(SEED_WORDS)], axis=0)
        rarest = np.argsort(chance, kind="stable")
        chosen = rarest[:max(LEAST_SEEDS, int((chance < 1 / RARE_WORDS).sum()))]
        found += [(hashes[ends[item] + at], item, at) for at in chosen]
    found.sort()
    return tuple(np.array([seed[k] for seed in found], dtype=kind) for k, kind in enumerate((np.uint64, np.int64, np.int64)))


def _compare(ids: list, words: np.ndarray, first: np.ndarray, seeds: tuple, least_score: float):
    keys, owners, places = seeds
    filter_ = np.zeros(1 << 20, dtype=bool)
    filter_[keys & np.uint64((1 << 20) - 1)] = True

    def copies(own: np.ndarray, at: np.ndarray, hashes: np.ndarray):
        """Items copied in one document: item, score, first and last word of the aligned part."""
        low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, side="right")
        starts: dict[int, list[int]] = {}
        for where, left, right in zip(at, low, high):
            for seed in range(left, right):
                starts.setdefault(int(owners[seed]), []).append(int(where - places[seed]))
        for item, found in starts.items():
            target = words[first[item]:first[item + 1]]
            slack, best, until = len(target) // 2 + 2, (0, 0, 0), -1
            for start in sorted(found):
                if start <= until:
                    continue
                until = start + slack // 2
                begin = max(0, start - slack)
                score, end = align(target, own[begin:start + len(target) + slack + slack // 2])
                best = max(best, (score / (MATCH * len(target)), begin + end, start))
            if best[0] >= least_score:
                yield ids[item], best[0], max(0, best[2]), best[1]

    def run(batches):
        for batch in batches:
            rows = []
            for offset, part in pieces(batch["text"]):
                own, begins = _plain_words(part)
                hashes, ends = shingle_hashes(own, begins, SEED_WORDS)
                hits = np.flatnonzero(filter_[hashes & np.uint64((1 << 20) - 1)])
                at = np.minimum(np.searchsorted(keys, hashes[hits]), len(keys) - 1)
                hits = hits[keys[at] == hashes[hits]]
                docs = np.searchsorted(ends, hits, side="right") - 1
                for doc in np.unique(docs):
                    mine = hits[docs == doc] if len(docs) < 64 else hits[slice(*np.searchsorted(docs, [doc, doc + 1]))]
                    doc_id = batch["doc_id"][offset + int(doc)].as_py()
                    rows += [(doc_id, *copy) for copy in copies(own[begins[doc]:begins[doc + 1]], mine - ends[doc], hashes[mine])]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                names=["doc_id", "item_id", "score", "first_word", "last_word"])
    return run


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Find documents that hold a test item, copied exactly or edited.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words compare
    without case and ASCII punctuation. Returns one row per document and item found:
    ``doc_id``, ``item_id``, ``score`` (1.0 is an exact copy), and ``first_word`` and ``last_word``,
    about where the copy lies. Null texts match nothing, nor do items of fewer than three words. Every
    document is compared with every item; items pass in blocks of ``BLOCK_ITEMS``.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = 1 + items.count() // BLOCK_ITEMS
    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        words, first = _plain_words(pa.array([row.text for row in own], pa.large_string()))
        if not len(words):
            continue
        vocabulary = np.unique(words)
        counts = docs.select("text").mapInArrow(_word_counts(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        counts = {row.word: row.n for row in counts.collect()}
        rates = np.array([max(counts.get(k, 0), 1) for k in range(len(vocabulary))]) / max(counts.get(-1, 1), 1)
        seeds = _seeds(words, first, rates[np.searchsorted(vocabulary, words)])
        if len(seeds[0]):
            result = result.union(docs.mapInArrow(_compare([row.item_id for row in own], words, first, seeds, least_score), schema))
    return result
