"""Byte-balanced sharding over a fixed set of virtual slots.

A record's key always hashes to the same virtual slot. Only the small slot-to-shard map changes, so adding
a shard or rebalancing moves a few whole slots and leaves all other records in place. Records are processed
with DataFrame functions only; just the per-slot totals are collected to the driver.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from scholarspark.llm.columns import named, pack_columns, unpack_columns
from scholarspark.llm.hot_groups import salt_duplicates
from scholarspark.runtime.files import Files, join

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16


def record_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus the fixed per-record overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map: ``owners[slot]`` is the shard that owns the slot."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self | None:
        fs = Files(spark)
        versions = [name for name in fs.names(folder) if name.endswith(".json")]
        return (
            cls(**json.loads(fs.read_text(join(folder, versions[-1]))))
            if versions
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version, failing if it already exists. Earlier versions are retained."""
        Files(spark).create_text(
            join(folder, f"{self.version:08d}.json"), json.dumps(asdict(self))
        )

    def rebalanced(self, slot_bytes: Sequence[int], num_shards: int) -> Self:
        """Return the next version, with shard sizes differing by at most the largest slot, or ``self`` if unchanged.

        Slots from removed shards are assigned to the least loaded shard, largest first. Slots then move from
        the most loaded shard to the least loaded one for as long as that reduces the gap between them.
        """
        slots_by_shard = [set() for _ in range(num_shards)]
        for slot, shard in enumerate(self.owners):
            if 0 <= shard < num_shards:
                slots_by_shard[shard].add(slot)
        loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]
        owners = list(self.owners)

        def assign_slot(slot: int, shard: int) -> None:
            owners[slot] = shard
            slots_by_shard[shard].add(slot)
            loads[shard] += slot_bytes[slot]

        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        unassigned_slots = [
            slot for slot, shard in enumerate(owners) if not 0 <= shard < num_shards
        ]
        for slot in sorted(unassigned_slots, key=slot_bytes.__getitem__, reverse=True):
            if slot_bytes[slot]:
                assign_slot(slot, shard := load_heap[0][1])
                heapq.heapreplace(load_heap, (loads[shard], shard))
            else:
                assign_slot(slot, slot % num_shards)

        while True:
            source, target = loads.index(max(loads)), loads.index(min(loads))
            gap = loads[source] - loads[target]
            moves = [
                (abs(gap - 2 * slot_bytes[slot]), slot)
                for slot in slots_by_shard[source]
                if 0 < slot_bytes[slot] < gap
            ]
            if not moves:
                break
            _, slot = min(moves)
            slots_by_shard[source].remove(slot)
            loads[source] -= slot_bytes[slot]
            assign_slot(slot, target)
        return (
            self
            if (num_shards, owners) == (self.shards, self.owners)
            else type(self)(self.version + 1, num_shards, owners)
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_folder: str,
    size: Column | None = None,
    key: Sequence[str] = ("doc_id", "text"),
    virtual_slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, a contiguous ``position`` within the shard and ``map_version``.

    The latest map in ``map_folder`` is rebalanced for these records and ``num_shards``, and saved as a new
    version if it changed. The first call fixes the number of ``virtual_slots``, which should be at least
    100 times the shard count. ``size`` defaults to ``record_bytes``. Null keys hash like any other value.
    Duplicate texts with different ids are distributed across all shards, as are heavily duplicated rows.
    """
    spark = docs.sparkSession
    previous_map = SlotMap.latest(spark, map_folder) or SlotMap(
        0, 0, [-1] * virtual_slots
    )
    slots = len(previous_map.owners)
    if not 1 <= num_shards <= slots:
        raise ValueError(
            f"the number of shards must lie between 1 and the {slots} virtual slots"
        )

    size = record_bytes() if size is None else greatest(size.cast("long"), lit(0))
    df = salt_duplicates(
        pack_columns(docs, size=size, hash=xxhash64(*map(named, key))),
        col("row")[key[0]],
        "hash",
    )
    df = df.withColumn("virtual_slot", pmod("hash", lit(slots)).cast("int"))
    slot_bytes, slot_rows = [0] * slots, [0] * slots
    for slot, total, count in (
        df.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_rows[slot] = total, count

    current_map = previous_map.rebalanced(slot_bytes, num_shards)
    if current_map is not previous_map:
        current_map.save(spark, map_folder)

    shard_rows, slot_offsets = [0] * num_shards, []
    for shard, count in zip(current_map.owners, slot_rows, strict=True):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += count
    slot_window = Window.partitionBy("virtual_slot").orderBy("hash")
    output_cols = {
        "shard": _lookup_by_slot(current_map.owners).cast("int"),
        "position": _lookup_by_slot(slot_offsets) + row_number().over(slot_window) - 1,
        "map_version": lit(current_map.version),
    }
    return unpack_columns(
        df.withColumns(output_cols), "size", "virtual_slot", *output_cols
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Large shards span several files, numbered in position order."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _lookup_by_slot(values: Sequence[int]) -> Column:
    """Look up ``values`` by ``virtual_slot``, embedding them in the plan as a single literal to avoid a join."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), "virtual_slot")
