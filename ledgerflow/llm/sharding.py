"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots by their id. A small versioned map assigns slots to
shards by the bytes that they hold. Rebalancing edits the map: it moves a few slots, and every
record of the other slots stays where it is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.scratch import Scratch

SLOTS = 4096


def slot_of(key: Column) -> Column:
    """The fixed virtual slot of a record."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def assign_slots(sizes: dict[int, int], shards: int) -> list[int]:
    """Give every slot a shard, largest slots first, each to the lightest shard."""
    loads = [(0, shard) for shard in range(shards)]
    plan = [0] * SLOTS
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        plan[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return plan


def rebalance(plan: list[int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> list[int]:
    """Edit a slot map after growth or for more shards, moving slots from the heaviest to the lightest.

    Stops when every shard is within ``tolerance`` of the mean or no move narrows the gap.
    """
    plan = list(plan)
    loads, own = [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(plan):
        loads[shard] += sizes.get(slot, 0)
        own[shard].append(slot)
    mean = sum(loads) / shards
    while True:
        high, low = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[high] - loads[low]
        fit = [slot for slot in own[high] if 0 < sizes.get(slot, 0) < gap]
        if not fit or max(loads[high] - mean, mean - loads[low]) <= tolerance * mean:
            return plan
        slot = min(fit, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        own[high].remove(slot)
        own[low].append(slot)
        plan[slot] = low
        loads[high] -= sizes[slot]
        loads[low] += sizes[slot]


def map_table(spark: SparkSession, plan: list[int], version: int) -> DataFrame:
    """The slot map as a table of ``version``, ``slot`` and ``shard``, one row a slot."""
    shards = F.split(F.lit(",".join(map(str, plan))), ",").cast("array<int>")
    return spark.range(1).select(F.lit(version).alias("version"), F.posexplode(shards).alias("slot", "shard"))


def size_of(text: Column) -> Column:
    """The bytes that a record takes: those of its UTF-8 text (none if null) plus 8."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def slot_map(rows: DataFrame, shards: int, earlier: DataFrame | None = None) -> DataFrame:
    """The slot map for ``rows`` of ``virtual_slot`` and ``size``, with ``bytes`` and ``rows`` of each slot.

    With an ``earlier`` map (``version``, ``slot``, ``shard``) the new one is its next version and moves few slots.
    """
    scratch = Scratch(rows.sparkSession)
    held = scratch.keep(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")),
                        "slot-sizes")  # one row a slot: at most SLOTS
    sizes = {row.virtual_slot: row.bytes for row in held.select("virtual_slot", "bytes").collect()}
    if earlier is None:
        version, plan = 1, assign_slots(sizes, shards)
    else:
        old = sorted(earlier.select("slot", "shard", "version").collect())
        version, plan = old[0].version + 1, rebalance([row.shard for row in old], sizes, shards)
    plan = scratch.keep(map_table(rows.sparkSession, plan, version), "slot-map")
    return plan.join(held, plan.slot == held.virtual_slot, "left").select("version", "slot", "shard", "bytes", "rows")


def place_in_shards(docs: DataFrame, shards: int = 24, earlier: DataFrame | None = None) -> DataFrame:
    """The documents with ``shard``, ``virtual_slot`` and ``map_version``, which replace columns of these names.

    Shards hold nearly the same number of bytes. Copies of a ``doc_id`` share a shard. No text is shuffled.
    """
    slot = slot_of(F.col("doc_id"))
    placed = slot_map(docs.select(slot.alias("virtual_slot"), size_of(F.col("text")).alias("size")), shards, earlier)
    placed = placed.select(F.col("slot").alias("virtual_slot"), "shard", F.col("version").alias("map_version"))
    return (docs.drop("shard", "map_version").withColumn("virtual_slot", slot)
            .join(F.broadcast(placed), "virtual_slot")
            .select([c for c in docs.columns if c not in placed.columns] + ["shard", "virtual_slot", "map_version"]))


def shard_by_bytes(docs: DataFrame, shards: int = 24, earlier: DataFrame | None = None) -> DataFrame:
    """Place every document so that shards hold nearly the same number of bytes.

    Returns ``doc_id``, ``size`` (see ``size_of``), ``text_crc32`` (null for a null text), ``law`` (always
    ``bytes``), ``shard``, ``slot`` (the record's place in its shard, counted from 0 without gaps), ``grown_shard``
    (null: only a sharding by key alone could promise it), ``virtual_slot`` and ``map_version``. After growth,
    give the ``earlier`` map to keep most documents where they are.
    """
    rows = docs.select("doc_id", size_of(F.col("text")).alias("size"),
                       F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                       slot_of(F.col("doc_id")).alias("virtual_slot"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slot_map(rows, shards, earlier).where("rows > 0").select(
        F.col("version").alias("map_version"), F.col("slot").alias("virtual_slot"), "shard",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("within", within).join(F.broadcast(placed), "virtual_slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("within") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
