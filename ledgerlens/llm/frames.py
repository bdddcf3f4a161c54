"""Shared steps: cut lineage with stored tables, number rows within groups, split text into words."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import stored as stored


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: gapless numbers from 0 within each group, in no particular order.

    A group is dealt into hash buckets that are numbered separately and then
    shifted by the sizes of the buckets before them, so a group that holds
    most rows is still numbered by many tasks.  ``order`` must tell rows
    apart; equal rows may swap numbers.  ``df`` is read twice.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(*groups, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    rank = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_rank", rank).join(shifts, [*groups, "_bucket"])
        .withColumn(name, (F.col("_rank") + F.col("_shift")).cast("long"))
        .select(*df.columns, name)
    )


def sent(spark: SparkSession, value: object) -> Broadcast[bytes]:
    """``value`` for all tasks; unlike in a plain broadcast, classes of this package travel with it."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(value: Broadcast[bytes]) -> object:
    """Inside a task, what ``sent`` was given."""
    return pickle.loads(value.value)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def chunks(texts: list[bytes | None], most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most`` bytes each; a longer text is a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each item starts in a flat array of all items, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(np.fromiter(lengths, np.int64))))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
