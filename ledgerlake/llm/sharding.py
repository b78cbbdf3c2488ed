"""Placement of rows on shards by a filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. Shards
take turns claiming their next free slot until the table is full, so each gets the
same number of slots within one. A row's key hashes to a slot. When a shard is added
or removed, nearly all other slots keep their shard."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import without

#: A prime, and many times the number of shards, so that shares stay even.
TABLE_SIZE = 65_537


def slot_table(shards: list[str], table_size: int = TABLE_SIZE) -> np.ndarray:
    """The position in ``shards`` of the owner of each slot. ``table_size`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= table_size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    owner = np.full(table_size, -1, np.int32)
    marks = [hashlib.sha256(name.encode()).digest() for name in shards]
    start = [int.from_bytes(m[:8], "big") % table_size for m in marks]
    stride = [int.from_bytes(m[8:16], "big") % max(table_size - 1, 1) + 1 for m in marks]
    free = table_size
    while True:
        for shard in range(len(shards)):
            while owner[start[shard]] >= 0:
                start[shard] = (start[shard] + stride[shard]) % table_size
            owner[start[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard``, the name of the shard that a row's ``keys`` belong to.

    Equal keys share a shard, nulls included; name a unique key if single values may
    hold a large part of the rows. The broadcast table has ``table_size`` rows. An
    input column named ``shard`` is replaced."""
    owner = slot_table(shards, table_size)
    table = df.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], "_slot int, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(table_size)).cast("int")
    return without(df, ["shard", "_slot"] if "shard" not in keys else ["_slot"]).withColumn("_slot", slot).join(F.broadcast(table), "_slot").drop("_slot")
