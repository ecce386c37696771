"""Consistent sharding through a permutation-filled lookup table.

Every shard derives a permutation of the slots of a prime-sized table from its
name.  The shards take turns, each claiming the first slot of its permutation that
is still free, until the table is full.  Loads differ by at most one slot, and when a
shard joins or leaves, few slots change hands.  A row is placed by one hash and one
lookup in the broadcast table, whose size is a parameter and never depends on the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1_000_003


def fill_slots(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """Index of the owning shard for every slot of the table."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be a non-empty list of distinct names")
    if not len(shards) <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"table_size must lie between the number of shards and {MAX_TABLE_SIZE}")
    if any(table_size % d == 0 for d in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError(f"table_size must be prime, not {table_size}")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % table_size)
        step.append(int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1)
    owner = [-1] * table_size
    for turn in range(table_size):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % table_size
        owner[at[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str],
               table_size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows ``slot``, ``shard`` (the shard's name)."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, table_size)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def place_on_shards(df: DataFrame, shards: Sequence[str], key_cols: Sequence[str] = ("doc_id",),
                    table_size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``slot`` and ``shard`` columns, replacing columns of those names.

    Equal keys always share a shard; to spread a key that holds a large share of the
    rows, name further columns in ``key_cols``.  Null keys count as one key.  The input is
    neither shuffled nor sorted.
    """
    slot = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in key_cols]), F.lit(table_size)).cast("int")
    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("slot", "shard")]
    table = slot_table(df.sparkSession, shards, table_size)
    return df.select(*rest, slot.alias("slot")).join(F.broadcast(table), "slot").select(
        *rest, "slot", "shard")
