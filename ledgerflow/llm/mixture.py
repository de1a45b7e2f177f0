"""Mixing sources to target weights by exact word budgets.

Each source gets a target number of words. Whole copies of a source count first; what remains of
its target is filled by a subset of its documents. That subset is found on the counts of documents
by exact length, never on the documents: every length gives its share, and a bounded knapsack picks
the lengths that fill the rest. Documents are then drawn by a seeded hash within each length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.scratch import Scratch

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
# Documents of one length are drawn in this many independent parts, so that no length is one task.
DRAWS = 1024


def share_targets(sizes: list[int], weights: list[int], total: float, most: float = MOST_COPIES) -> list[float]:
    """Split ``total`` by weight; a source stops at ``most`` times its size and the excess is reshared."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / weight >= most * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = left * weights[k] / weight
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        left -= sum(targets[k] for k in full)
        open_.difference_update(full)
    return targets


def fill_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """Choose how many documents of each length to take so that their words come as near ``budget`` as found.

    Every length first gives its proportional share, rounded down. What remains is at most one
    document of each length; it is narrowed to about the longest document and then filled by a
    bounded knapsack over bit sets, which stops as soon as a choice fits exactly.
    """
    total = sum(size * count for size, count in zip(lengths, counts))
    if budget <= 0 or not total:
        return [0] * len(lengths)
    if budget >= total:
        return list(counts)
    taken = [count * budget // total for count in counts]
    left = budget - sum(size * n for size, n in zip(lengths, taken))
    longest = max(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        if taken[k] < counts[k] and 0 < lengths[k] <= left - longest:
            taken[k] += 1
            left -= lengths[k]
    reach, steps, within = 1, [], (1 << (left + 1)) - 1
    for k in sorted(range(len(lengths)), key=lambda k: lengths[k]):
        size, spare, copies = lengths[k], counts[k] - taken[k], 1
        while size and spare > 0 and size * copies <= left and not reach >> left & 1:
            copies = min(copies, spare)
            steps.append((k, copies, reach))
            reach |= reach << size * copies & within
            spare, copies = spare - copies, copies * 2
    at = reach.bit_length() - 1
    for k, copies, before in reversed(steps):
        if not before >> at & 1:
            taken[k] += copies
            at -= copies * lengths[k]
    return taken


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    """Fill one source's budget; ``rows`` has a row for each distinct length."""
    rows = rows.sort_values("size")
    picked = fill_budget(rows["size"].tolist(), rows["n"].tolist(), int(rows["budget"].iloc[0]))
    return pd.DataFrame({"key": rows["key"], "size": rows["size"], "picked": picked})


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 7) -> DataFrame:
    """Decide how many words of every document the mix takes.

    A document's size is its number of words (0 for a null text). Sources, ordered by code point with
    null last, weigh ``weights`` in turn and share ``share`` times the words of all documents, none
    more than twice its own words. Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the
    source), ``taken`` (0, 1 or 2 times the size), ``copies`` and ``source``. Reruns give the same mix.
    The driver sees one row a source, never documents.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    key = F.when(F.col("source").isNull(), "n").otherwise(F.concat(F.lit("s"), F.col("source")))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = scratch.keep(docs.select("doc_id", "source", key.alias("key"), size.alias("size"), draw.alias("draw"),
                                    F.pmod(draw, F.lit(DRAWS)).alias("part")), "sizes")
    totals = rows.groupBy("key").agg(F.sum("size").alias("source_size")).collect()
    totals = sorted(totals, key=lambda row: (row.key == "n", row.key))
    sizes = [row.source_size for row in totals]
    targets = share_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share * sum(sizes))
    plan = [(row.key, row.source_size, target, int(target // max(row.source_size, 1)))
            for row, target in zip(totals, targets)]
    plan = spark.createDataFrame(plan, "key string, source_size long, target double, whole long")

    cells = rows.groupBy("key", "size", "part").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("key", "size").agg(F.sum("n").alias("n"))
    budget = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    picked = lengths.join(plan, "key").select("key", "size", "n", budget.alias("budget")).groupBy("key").applyInPandas(
        _choose, "key string, size long, picked long")
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(picked, ["key", "size"])
    quota = quota.select("key", "size", "part", F.greatest(F.col("picked") - F.col("before"), F.lit(0)).alias("quota"))
    order = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc_id"))
    copies = F.col("whole") + F.when(F.col("order") <= F.col("quota"), 1).otherwise(0)
    return rows.withColumn("order", order).join(quota, ["key", "size", "part"]).join(plan, "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"), "source")
