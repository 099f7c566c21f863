"""Placement of documents on shards through a lookup table.

Every shard has a preference order of the table's slots, a permutation that
follows from its name. The shards take turns, each claiming the next free slot it
likes best, until the table is full: all get the same number of slots to within one,
and when a shard is added or removed most slots keep their shard.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsight.llm.frames import unused_name


def lookup_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """For each slot, the index of its shard. `slots` must be prime and at least the number of shards."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must be different names, at least one and no more than slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime number")
    place = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: list[str], key: tuple[str, ...] = ("doc_id",), slots: int = 65_537) -> DataFrame:
    """The table with `shard`, the name of the shard that each row belongs to.

    The shard depends on the values of the `key` columns and the shard names only. Rows with equal
    keys, nulls included, stay together; a key of several columns spreads them. The table of
    `slots` rows is sent to every task, so no document is shuffled. An input column
    `shard` is replaced.
    """
    table = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots))]
    slot_name, shard_name = unused_name(docs, "slot"), unused_name(docs, "shard_name")
    placed = docs.sparkSession.createDataFrame(table, f"{slot_name} int, {shard_name} string")
    slot = F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() != "shard"]
    return docs.withColumn(slot_name, slot).join(F.broadcast(placed), slot_name).select(*others, F.col(shard_name).alias("shard"))
