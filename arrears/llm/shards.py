"""Sharding by fixed virtual slots and a stored map from slots to shards.

A record's slot follows from its id alone and never changes. Bytes are added up
per slot, and a map gives every slot to a shard so that shards hold nearly equal
bytes. Maps are stored in versions. A new version starts from the last one and
moves only the slots that balance asks for, so that growing or shrinking the
number of shards, or new data, moves few records. The number of slots is fixed and
small, whatever the data, so maps are edited on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.session import join_path, path_exists

SLOTS = 1 << 14
MAP_SCHEMA = "slot int, shard int, bytes long, records long"


def slot_of(record_id: Column, slots: int = SLOTS) -> Column:
    """Virtual slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and number of records of every slot, from the columns ``virtual_slot`` and ``size``."""
    sizes, counts = [0] * slots, [0] * slots
    for slot, size, count in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        sizes[slot], counts[slot] = size, count
    return sizes, counts


def balance(sizes: Sequence[int], shards: int, last: Sequence[int] | None = None) -> list[int]:
    """Shard of every slot, with nearly equal bytes per shard.

    Slots stay where the ``last`` map has them unless their shard is gone or above
    the mean; what moves goes only to shards that were below it.
    """
    held: list[list[int]] = [[] for _ in range(shards)]
    loads, moving = [0] * shards, []
    for slot, shard in enumerate(last or [shards] * len(sizes)):
        if shard < shards:
            held[shard].append(slot)
            loads[shard] += sizes[slot]
        else:
            moving.append(slot)
    mean = sum(sizes) / shards
    below = [shard for shard in range(shards) if loads[shard] <= mean]
    for shard in set(range(shards)) - set(below):
        for slot in sorted(held[shard], key=lambda s: (-sizes[s], s)):
            if sizes[slot] and loads[shard] - sizes[slot] >= mean:
                loads[shard] -= sizes[slot]
                moving.append(slot)
    placed = list(last or [0] * len(sizes))
    lightest = [(loads[shard], len(held[shard]), shard) for shard in below]
    heapq.heapify(lightest)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        load, count, shard = lightest[0]
        placed[slot] = shard
        heapq.heapreplace(lightest, (load + sizes[slot], count + 1, shard))
    return placed


def map_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the stored maps, oldest first."""
    if not path_exists(spark, path):
        return []
    return sorted(row.version for row in spark.read.parquet(path).select("version").distinct().collect())


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """(slot, shard, bytes, records) of one version."""
    return spark.read.schema(MAP_SCHEMA).parquet(join_path(path, f"version={version}"))


def store_map(records: DataFrame, path: str, shards: int, slots: int = SLOTS) -> int:
    """Balance the records' slots over ``shards`` shards, starting from the last stored map, and store the next version."""
    spark = records.sparkSession
    versions = map_versions(spark, path)
    last = None
    if versions:
        last = [row.shard for row in read_map(spark, path, versions[-1]).orderBy("slot").collect()]
        if len(last) != slots:
            raise ValueError(f"the stored map has {len(last)} slots, not {slots}; a slot count is fixed")
    version = versions[-1] + 1 if versions else 1
    sizes, counts = slot_loads(records, slots)
    rows = list(zip(range(slots), balance(sizes, shards, last), sizes, counts))
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(join_path(path, f"version={version}"))
    return version


def measure_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot): what a stored record takes, with 8 bytes for its id. A null text is empty."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot"))


def shard_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``place`` there, counted from 0 without gaps.

    Records of a shard lie in the order of their slot, then id. Only records of one
    slot are ordered together; the map tells how many lie in the slots before. The
    records must be those that the map was stored for. Repeated rows each have a place.
    """
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = slot_map.select(F.col("slot").alias("virtual_slot"), "shard",
                             F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumn("nth", F.row_number().over(inside) - 1).join(F.broadcast(firsts), "virtual_slot") \
        .withColumn("place", F.col("first_place") + F.col("nth")).drop("first_place", "nth")
