"""Deal rows into shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no
table to keep.  When a shard is appended, only the rows that move into it
change place, one in ``shards + 1`` on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import numbered, stored, text_or_empty


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards - 1``; a null key has a shard like any other.

    The key jumps from shard to shard as their number grows: from shard ``b``
    to ``floor((b + 1) / u)`` with ``u`` drawn from the key and ``b``.  Its
    shard is the last one reached below ``shards``.  Jumps always go up, so
    ``shards`` steps are enough for every key.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + F.lit(1)
        landed = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(
            state["next"] < shards, F.struct(state["next"].alias("at"), landed.alias("next"))
        ).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["at"]).cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, stored size, text checksum, shard and place in the shard.

    ``size`` counts the text's UTF-8 bytes and 16 for the record around it.
    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard once there is one more.  A null text counts as empty; rows
    that repeat a key share its shard and get slots of their own.
    """
    body = text_or_empty(text)
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    return numbered(stored(rows, "shards"), ["shard"], ["key", "text_crc32", "size"], "slot")


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path`` with a folder ``shard=N`` per shard."""
    docs.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)
