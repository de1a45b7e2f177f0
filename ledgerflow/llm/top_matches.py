"""Exact nearest vectors by inner product, from sorted lists and score bounds.

Each component of the vectors is a list sorted by value. For a query, the lists are read from the end that
adds most to its score, all to the same depth. What has been read and how far each list was read bound
every score from below and above. Reading stops once hardly any vector outside the best ones can still
qualify; only those get their exact scores. No vector is looked up before that.

Reading a list down to a value tells exactly which components are at or above it, so the bounds of a block
of vectors for a block of queries are matrix products of clipped components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import bound_batches

#: Shares of the lists that are read before bounds are compared; after the last one all scores are known.
DEPTHS = (0.25, 0.5, 0.75, 0.9, 1.0)
#: Reading stops when no more than this share of the vectors can still qualify.
FEW = 0.05
BLOCK_ROWS, QUERY_ROWS = 4096, 256
# Vectors are dealt to parts of about this many rows, which bounds a task's memory. Every part sees all queries.
PART_ROWS = 1 << 18

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Block:
    """Some vectors with their components as sorted lists; ids ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        lists = np.sort(vectors, axis=0)
        self.least, self.most = lists[0], lists[-1]
        reads = [max(1, round(share * len(ids))) for share in DEPTHS]
        self.from_top = [lists[len(ids) - n] for n in reads]
        self.from_bottom = [lists[n - 1] for n in reads]

    def upper(self, up: np.ndarray, down: np.ndarray, level: int) -> np.ndarray:
        """The most that each vector can score: unread components are no better than the last one read."""
        return (up @ np.maximum(self.vectors, self.from_top[level]).T
                + down @ np.minimum(self.vectors, self.from_bottom[level]).T)

    def lower(self, up: np.ndarray, down: np.ndarray, level: int) -> np.ndarray:
        """The least that each vector can score: unread components may be the worst of their list."""
        return (up @ np.where(self.vectors >= self.from_top[level], self.vectors, self.least).T
                + down @ np.where(self.vectors <= self.from_bottom[level], self.vectors, self.most).T)


class Best:
    """The ``k`` best vectors of some queries so far, over blocks with ascending ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.up, self.down = np.maximum(queries, 0), np.minimum(queries, 0)
        self.owner, self.found, self.scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.bar = np.full(len(ids), -np.inf)

    def read(self, block: Block, level: int) -> int:
        """Add a block, reading its lists from depth ``level`` on; returns the depth to try for the next one."""
        own = np.searchsorted(block.ids, self.ids)
        own[own == len(block.ids)] = 0
        is_own = np.flatnonzero(block.ids[own] == self.ids)
        first = np.isinf(self.bar).any()
        if first:
            level = len(DEPTHS) - 1
        while True:
            upper, bar = self.upper_without(block, level, is_own, own), self.bar
            if first and len(block.ids) > self.k:
                lower = block.lower(self.up, self.down, level)
                lower[is_own, own[is_own]] = -np.inf
                place = len(block.ids) - self.k
                bar = np.maximum(bar, np.partition(lower, place, axis=1)[:, place] - 1)
            may = upper > bar[:, None]
            share = np.count_nonzero(may) / may.size
            if share <= FEW or level == len(DEPTHS) - 1:
                break
            level += 1
        query, row = np.nonzero(may)
        for at in range(0, len(query), 1 << 16):
            q, r = query[at:at + (1 << 16)], row[at:at + (1 << 16)]
            scores = np.einsum("ij,ij->i", self.queries[q], block.vectors[r]).astype(np.int64)
            self._keep(q, block.ids[r], scores)
        return max(0, level - 1) if share < FEW / 20 else level

    def upper_without(self, block: Block, level: int, is_own: np.ndarray, own: np.ndarray) -> np.ndarray:
        upper = block.upper(self.up, self.down, level)
        upper[is_own, own[is_own]] = -np.inf
        return upper

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        owner, found, scores = (np.concatenate(pair) for pair in (
            (self.owner, query), (self.found, ids), (self.scores, scores)))
        order = np.lexsort((found, -scores, owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = order[rank < self.k]
        self.owner, self.found, self.scores = owner[rank < self.k], found[kept], scores[kept]
        full = rank == self.k - 1
        self.bar[owner[full]] = scores[order[full]]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[self.owner], self.found, self.scores)], schema=FOUND)


def _vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled whole components, one row a vector; short vectors end in zeros."""
    counts = column.value_lengths().to_numpy()
    found = np.zeros((len(column), width))
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    found[np.arange(width) < counts[:, None]] = values
    return found


class _Part:
    """Collects the vectors of one part, then answers queries."""

    def __init__(self, k: int):
        self.k, self.ids, self.vectors, self.blocks = k, [], [], []
        self.level = len(DEPTHS) // 2

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids.append(ids)
        self.vectors.append(vectors)
        if sum(map(len, self.ids)) >= BLOCK_ROWS:
            self.close()

    def close(self) -> None:
        if self.ids:
            self.blocks.append(Block(np.concatenate(self.ids), np.concatenate(self.vectors)))
            self.ids, self.vectors = [], []

    def answer(self, ids: np.ndarray, queries: np.ndarray):
        self.close()
        for at in range(0, len(ids), QUERY_ROWS):
            best = Best(ids[at:at + QUERY_ROWS], queries[at:at + QUERY_ROWS], self.k)
            for block in self.blocks:
                self.level = best.read(block, self.level)
            yield best.rows()


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding``; components x count as ``floor(scale * x)``, so scores are
    whole numbers, exact up to 2**53. A query's own row, that of the same ``vec_id``, is no match for it. Returns ``query_id,
    rank, vec_id, score`` with ranks from 1, fewer than ``k`` if there are no more vectors, and nothing for
    an empty table. Vectors that are null, or hold null or non-finite components, take no part, neither as
    query nor as match; the missing components of shorter vectors are 0. Repeated vectors are matches of
    their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    usable = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
    vectors, queries = (table.where(usable).select("vec_id", "embedding") for table in (vectors, queries))
    n, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("embedding"))).first()[0] or 0)
    parts = max(spark.sparkContext.defaultParallelism, -(-n // PART_ROWS))

    def run(batches):
        current, part = None, None
        for batch in batches:
            sides = 2 * batch["part"].to_numpy() + batch["is_query"].to_numpy()
            bounds = np.flatnonzero(np.diff(sides, prepend=-1, append=-1))
            for low, high in zip(bounds, bounds[1:]):
                if sides[low] // 2 != current:
                    current, part = sides[low] // 2, _Part(k)
                for at in range(low, high, BLOCK_ROWS):
                    piece = batch.slice(at, min(BLOCK_ROWS, high - at))
                    ids, found = piece["vec_id"].to_numpy(), _vectors(piece["embedding"], width, scale)
                    if sides[low] % 2:
                        yield from part.answer(ids, found)
                    else:
                        part.add(ids, found)

    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                           F.lit(0).alias("is_query"), "vec_id", "embedding")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                           F.lit(1).alias("is_query"), "vec_id", "embedding")
    found = (dealt.unionByName(asked).repartitionById(parts, "part").sortWithinPartitions("part", "is_query", "vec_id")
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
