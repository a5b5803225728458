"""Stable sharding through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own (a
permutation given by two hashes of its name).  The shards take turns, each
claiming the first free slot of its order, until the table is full.  A key's
slot is its hash modulo the table size.  Shards end up with almost equal shares,
and adding or removing one moves few keys besides its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(128))


def lookup_table(shards, size: int = TABLE_SIZE) -> np.ndarray:
    """The owner (index into ``shards``) of each slot; ``size`` must be a prime not below the number of shards."""
    names = list(shards)
    if not names or len(set(names)) != len(names):
        raise ValueError("shards must be distinct names, at least one")
    if size < len(names) or size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime not below the number of shards")
    at = [xxhash.xxh64_intdigest(n, seed=1) % size for n in names]
    step = [xxhash.xxh64_intdigest(n, seed=2) % (size - 1) + 1 for n in names]
    # Turns follow the names' order, so the order of the argument does not matter.
    turns = sorted(range(len(names)), key=names.__getitem__)
    owner, free = [-1] * size, size
    while free:
        for s in turns:
            while owner[at[s]] >= 0:
                at[s] = (at[s] + step[s]) % size
            owner[at[s]] = s
            free -= 1
            if not free:
                break
    return np.array(owner)


def assign_shards(df: DataFrame, key: str, shards, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the value of ``key`` alone.

    Equal keys share a shard; null keys share one too.  The broadcast table has
    exactly ``size`` rows, so no row of ``df`` is shuffled.  Columns of ``df``
    named slot or shard are replaced.
    """
    names = list(shards)
    owner = lookup_table(names, size)
    table = df.sparkSession.createDataFrame(
        pd.DataFrame({"slot": np.arange(size), "shard": [names[s] for s in owner]}), "slot long, shard string"
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size))
    return df.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in df.columns if c not in ("slot", "shard")], "slot", "shard"
    )


def document_shards(spark: SparkSession, base_dir: str, shards=SHARDS) -> DataFrame:
    """The training shard of every document."""
    return assign_shards(read(spark, base_dir, "documents").select("doc_id"), "doc_id", shards)
