"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size is prime. The shards
take turns, each claiming the first free slot in its order, until the table is full; so each shard owns
as many slots as any other, give or take one, and adding or removing a shard moves few other slots. A key
is hashed to a slot, and the table, whose size is fixed, is broadcast: placement needs no shuffle and
depends neither on the input's order nor on how it is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime well above a hundred times the shards, which keeps shards within 1 % of each other.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot. ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most one for each slot")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime, so that every shard's order visits every slot")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place_rows(df: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; rows with equal ``key`` share a shard, null keys too.

    The columns replace any of the same names.
    """
    spark = df.sparkSession
    slots = spark.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot int, _owner int")
    names = F.array(*[F.lit(s) for s in shards])
    table = slots.select("slot", names[F.col("_owner")].alias("shard"))
    hashed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int"))
    return hashed.join(F.broadcast(table), "slot").select(*[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as Parquet with one folder for each shard; large shards get several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
