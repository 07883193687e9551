"""Placement of documents on shards by a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns claiming their next free slot until the table is full,
so that all own nearly equally many slots and a removed shard's documents move
while few others do. A document hashes to a slot; the table is broadcast, and
each placement is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import fixed_rows, read_table, row_hash

SLOTS = 65_537
"""A prime number; at least a hundred slots for each shard keep shares within about 1 %."""

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("the number of slots must be prime and not below that of shards")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        start, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:16], "big")
        order.append([start % slots, step % (slots - 1) + 1])
    owner, free = [-1] * slots, slots
    while True:
        for shard, place in enumerate(order):
            slot, step = place
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot], place[0] = shard, slot
            free -= 1
            if not free:
                return owner


def placed(documents: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS, key: str = "doc_id") -> DataFrame:
    """The documents with their ``slot`` and ``shard``; columns of these names are replaced.

    Equal keys share a shard. Rows without key are spread by their content.
    """
    owners = fixed_rows(documents.sparkSession, [(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))],
                        "slot int, shard string")
    documents = documents.drop("slot", "shard")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(row_hash(documents))
    return (documents.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
            .join(F.broadcast(owners), "slot").select(*documents.columns, "slot", "shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document of the corpus on a shard."""
    return placed(read_table(spark, folder, "documents"))
