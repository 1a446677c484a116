"""Stable placement of rows on shards through a filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table.
The shards take turns, each claiming its most preferred free slot, until the
table is full.  All shards then own equally many slots, give or take one, and
when a shard joins or leaves, most slots keep their owner.  A row's key is
hashed to a slot, so placing it is one look into the table.

The table is small and its size is a parameter, never a function of the data,
so it is broadcast.  Rows are placed where they are read: no shuffle, and no
key or source can overload a task.

Defined cases: a null key is a key like any other; equal keys share a shard;
an empty table gives an empty placement; fewer than one shard, repeated names
or a table size that is not a prime above the number of shards are errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import fresh

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of every slot, as an index into ``shards``."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be one or more different names")
    if size <= len(shards) or any(size % i == 0 for i in range(2, int(size ** 0.5) + 1)):
        raise ValueError("size must be a prime above the number of shards")
    step, at = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while free:
        for i in range(len(shards)):
            if not free:
                break
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
    return owner


def table_rows(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows ``slot``, ``shard``."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")) \
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), size: int = TABLE_SIZE,
          shard_col: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_col``, which
    replaces a column of that name."""
    docs = docs.drop(*[c for c in docs.columns if c.lower() == shard_col.lower() and c not in keys])
    slot, owner = fresh("slot", docs.columns), fresh("owner", docs.columns)
    table = table_rows(docs.sparkSession, shards, size).toDF(slot, owner)
    return docs.withColumn(slot, F.pmod(F.xxhash64(*[docs[k] for k in keys]), F.lit(size)).cast("int")) \
        .join(F.broadcast(table), slot).drop(slot).withColumnRenamed(owner, shard_col)
