"""Shards of near-equal size through fixed virtual slots.

Every record is hashed into one of a few thousand slots, for good. Only slots are
assigned to shards, in a small table with one row per slot and version. Adding
or evening out shards writes a new version of that table that moves as few
slots as it can; no record is hashed again.

A record's size is the UTF-8 length of its text plus 8; null text has length 0.
Slots depend on id and text, so copies of one text, or one repeated id, spread
over all slots; only rows equal in both share one.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordino.llm.common import read_documents, save
from ordino.session import scratch_path

SLOTS = 4096


def virtual_slot(*keys: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def assign_slots(slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """First map: slots in descending size, each to the smallest shard so far."""
    load = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for slot in sorted(slot_bytes, key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(load)
        shard_of[slot] = shard
        heapq.heappush(load, (size + slot_bytes[slot], shard))
    return shard_of


def rebalance_slots(shard_of: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for ``shards`` shards: slots of removed shards and the surplus of
    overfull ones go to the emptiest; all other slots stay where they are."""
    edited = dict(shard_of)
    load = dict.fromkeys(range(shards), 0)
    members: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    moving = []
    for slot in sorted(slot_bytes, key=lambda s: (slot_bytes[s], s)):
        shard = edited.get(slot, -1)
        if shard in load:
            load[shard] += slot_bytes[slot]
            members[shard].append(slot)
        else:
            moving.append(slot)
    fair = sum(slot_bytes.values()) / shards
    for shard, slots in members.items():
        for slot in reversed(slots):
            if load[shard] - slot_bytes[slot] >= fair:
                load[shard] -= slot_bytes[slot]
                moving.append(slot)
    heap = [(size, shard) for shard, size in load.items()]
    heapq.heapify(heap)
    for slot in sorted(moving, key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(heap)
        edited[slot] = shard
        heapq.heappush(heap, (size + slot_bytes[slot], shard))
    return edited


class SlotMap:
    """Versioned slot-to-shard table: (version, slot, shard), a folder per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, version: int, shard_of: dict[int, int]) -> None:
        rows = self.spark.createDataFrame(sorted(shard_of.items()), "slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version={version}")

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")

    def rebalance(self, version: int, slot_bytes: dict[int, int], shards: int) -> int:
        """Write the version after ``version`` for current sizes and shard count."""
        old = {r.slot: r.shard for r in self.read(version).collect()}
        self.write(version + 1, rebalance_slots(old, slot_bytes, shards))
        return version + 1


def shard_documents(spark: SparkSession, folder: str, shards: int = 24, map_path: str | None = None) -> DataFrame:
    """All documents in shards of near-equal bytes, each with its place in its shard.

    Places are numbered slot by slot, so no task sorts a whole shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    docs = read_documents(spark, folder, "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), crc.alias("text_crc32"))
    docs = save(docs.withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32", "size")), "shard-records")
    slots = docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    slot_map = SlotMap(spark, map_path or scratch_path(spark, "slot-map"))
    slot_map.write(1, assign_slots({r.virtual_slot: r.bytes for r in slots}, shards))
    counts = spark.createDataFrame([(r.virtual_slot, r.rows) for r in slots], "slot int, rows long")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = slot_map.read(1).join(counts, "slot").select(
        F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_place"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        docs.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(places), "virtual_slot")
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("first_place") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
    )
