"""Consistent-hash sharding with a permutation-based lookup table.

Implements Eisenbud et al., "Maglev" (2016). Slots are distributed almost evenly across shards, and
adding or removing a shard moves few rows between the remaining shards.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.inputs import read_table

N_SHARDS = 256
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2_000_003

Shards = int | Mapping[int, int]


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = N_SHARDS,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Assign each document to a shard based only on its id."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), n_shards, table_size=table_size
    )


def assign_shards(
    df: DataFrame,
    shards: Shards = N_SHARDS,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and the ``shard`` that owns the slot.

    ``shards`` is a shard count or a mapping of shard id to weight. No shuffle is needed. The full
    key is hashed as a string, so equal keys and duplicate rows get the same shard regardless of
    column type. Null is treated like any other key. Empty input returns an empty result. Other
    columns are preserved unless an output column has the same name.
    """
    shard_ids_csv = ",".join(map(str, build_lookup_table(shards, table_size)))
    slots = F.posexplode(F.split(F.lit(shard_ids_csv), ",").cast("array<int>")).alias(
        "slot", "shard"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(slots)
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int")
    hashed_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"], "left"
    )
    return sharded_df.drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to the new directory ``path``, partitioned by ``shard``.

    The rebalance hint splits oversized shards across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_lookup_table(shards: Shards, table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard id for each slot, assigning free slots by weighted round-robin.

    ``table_size`` must be prime, ideally at least 100 times the total weight. It bounds the
    broadcast size and must stay fixed to keep shard assignments stable.
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"table_size must be a prime of at most {MAX_TABLE_SIZE}")
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > table_size:
        raise ValueError(
            "there must be shards, with positive weights that the table can hold"
        )

    permutations = {
        shard: _iter_slot_permutation(shard, table_size) for shard in weights
    }
    fill_order = [shard for shard in sorted(weights) for _ in range(weights[shard])]
    slot_to_shard = [None] * table_size
    for shard in islice(cycle(fill_order), table_size):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def _iter_slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return the shard's probe sequence, which covers every slot because the size is prime."""
    digest = int(hashlib.sha256(str(shard).encode()).hexdigest(), 16)
    quotient, offset = divmod(digest, table_size)
    return (pos % table_size for pos in count(offset, quotient % (table_size - 1) + 1))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
