"""Assign documents to shards with a permutation-based lookup table (Maglev hashing; Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized table, and shards claim their next free slot
in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns few other
documents. The table size is independent of the data. Assignment uses only built-in DataFrame functions.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from adfunnel.llm.frames import temp_column_name

# Size limit for the broadcast lookup table: enough for 10,000 shards with at most 1% imbalance.
MAX_TABLE_SIZE = 1 << 20


def build_lookup_table(shards: Iterable[int], table_size: int) -> list[int]:
    """Build the Maglev lookup table that maps each slot to a shard."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"table_size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= table_size:
        raise ValueError("there must be at least one shard, and a slot for each")
    table = [None] * table_size
    round_robin = cycle(
        [(shard, _slot_permutation(shard, table_size)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, table_size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Permute the slots using a start and stride hashed from the shard id. With a prime size, any stride visits all."""
    digest = hashlib.sha256(f"shard-{shard}".encode()).digest()
    start = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((start + step * stride) % table_size for step in range(table_size))


def assign_shards(
    docs: DataFrame, shards: Iterable[int] = range(64), table_size: int = 65_537
) -> DataFrame:
    """Add or overwrite the `shard` column without a shuffle.

    The shard key is `doc_id`, so rows with the same id get the same shard regardless of their text.
    Rows with a null id fall back to `text` as the key. Empty input returns an empty DataFrame.
    """
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    shard_by_slot = from_json(
        lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup = docs.sparkSession.range(0, 1, numPartitions=1).select(
        posexplode(shard_by_slot).alias(slot_col, shard_col)
    )
    shard_key = coalesce(col("doc_id").cast("string"), "text")
    sharded_docs = docs.join(
        broadcast(lookup), pmod(xxhash64(shard_key), lit(table_size)) == col(slot_col)
    )
    return sharded_docs.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def repartition_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Rebalance partitions by `shard` for writing. Spark splits any shard that is too large for one task."""
    return sharded_docs.hint("rebalance", "shard")


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new `path`. Return `documents` and `text_bytes` totals per shard."""
    repartition_by_shard(sharded_docs).write.partitionBy("shard").parquet(path)
    written_docs = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        path
    )
    total_bytes = zeroifnull(F.sum(octet_length("text")))
    return written_docs.groupBy("shard").agg(
        count("*").alias("documents"), total_bytes.alias("text_bytes")
    )
