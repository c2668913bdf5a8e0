"""Consistent placement of documents on shards through a lookup table.

Every shard ranks the slots of a prime-sized table by its own permutation.
The shards take turns; at its turn a shard claims the first slot of its
ranking that is still free, until no slot is free.  All shards so own nearly
the same number of slots, and when one shard leaves, few keys of the others
move.  The table has a fixed size whatever the number of documents, so it is
broadcast and a document finds its shard by one hash and one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import read_table

#: Slots in the lookup table: a prime, about a hundred times the usual number of shards.
TABLE_SLOTS = 10_007
_BYTES = 2


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _claims(names: Column, slots: int, shards: int) -> Column:
    """Binary string with the one-based number of each slot's owner in two bytes.

    One fold step is one look of the shard whose turn it is at the next slot
    of its ranking.  A shard looks at each slot at most once, so the number of
    shards times the number of slots bounds the steps; once the table is full
    the rest of them pass the state on.
    """
    start = F.transform(names, lambda n: F.pmod(F.xxhash64(n, F.lit("start")), F.lit(slots)))
    skip = F.transform(names, lambda n: F.pmod(F.xxhash64(n, F.lit("skip")), F.lit(slots - 1)) + 1)
    zero = F.struct(
        F.unhex(F.repeat(F.lit("00"), slots * _BYTES)).alias("owners"),
        F.lit(0).alias("turn"), F.lit(0).alias("claimed"), start.alias("next"))

    def look(state: Column, _step: Column) -> Column:
        turn = state["turn"]
        slot = F.get(state["next"], turn)
        at = (slot * _BYTES + 1).cast("int")
        free = F.substring(state["owners"], at, F.lit(_BYTES)) == F.unhex(F.lit("00" * _BYTES))
        owner = F.unhex(F.lpad(F.hex(turn + 1), 2 * _BYTES, "0"))
        moved = F.transform(state["next"], lambda x, i: F.when(i == turn, F.pmod(x + F.get(skip, turn), F.lit(slots))).otherwise(x))
        looked = F.struct(
            F.when(free, F.overlay(state["owners"], owner, at)).otherwise(state["owners"]).alias("owners"),
            F.when(free, (turn + 1) % shards).otherwise(turn).alias("turn"),
            (state["claimed"] + free.cast("int")).alias("claimed"), moved.alias("next"))
        return F.when(state["claimed"] == slots, state).otherwise(looked)

    return F.aggregate(F.sequence(F.lit(1), F.lit(slots * shards)), zero, look)["owners"]


def lookup_table(spark: SparkSession, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """One row per slot with its owner: ``slot`` from 0, ``shard``.

    The order of ``shards`` does not matter.  Raises ``ValueError`` when there
    is no shard, a name repeats, ``slots`` is not prime, or there are more
    shards than slots.
    """
    names = sorted(shards)
    if not names or len(set(names)) < len(names):
        raise ValueError("shards must be distinct names, at least one")
    if not _is_prime(slots) or slots < max(3, len(names)) or len(names) >= 1 << 8 * _BYTES:
        raise ValueError("slots must be a prime of 3 or more, and no less than the number of shards")
    row = spark.range(1).select(F.array(*map(F.lit, names)).alias("names"))
    row = row.select("names", _claims(F.col("names"), slots, len(names)).alias("owners"))
    at = F.substring("owners", (F.col("slot") * _BYTES + 1).cast("int"), F.lit(_BYTES))
    return (row.select("names", "owners", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
            .select(F.col("slot").cast("long").alias("slot"),
                    F.element_at("names", F.conv(F.hex(at), 16, 10).cast("int")).alias("shard")))


def place(docs: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """``key``, its ``slot`` and its ``shard`` for every row of ``docs``.

    Rows with equal keys share a shard; a null key is placed like any other
    value; repeated rows stay.  Other columns of ``docs`` are not read, so
    their names cannot clash.
    """
    table = lookup_table(docs.sparkSession, shards, slots)
    keyed = docs.select(F.col(key), F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document when the corpus is spread over 64 of them."""
    return place(read_table(spark, sf_dir, "documents"), "doc_id", [f"shard-{i:03d}" for i in range(64)])
