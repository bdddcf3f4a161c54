"""Exactly-once sinks for Structured Streaming without a transactional table format.

Append-only outputs use Spark's file sink, whose commit log makes each
micro-batch visible exactly once.  Upserted outputs (running aggregates in
update mode, latest values) use a changelog table: each micro-batch writes
its updated rows into the partition ``batch_id=<id>`` with dynamic partition
overwrite, so a replayed batch replaces its own partition instead of adding
rows, and a reader takes the newest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.operators.windows import latest_per_key
from ledgerlens.sources.store import partition_values, path_exists

BATCH_COLUMN = "batch_id"


def read_sink(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """What a stream has written to ``path``.  With the rows' ``schema``, that may be nothing at all."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


class ChangelogTable:
    """Rows versioned by batch id; the current table is the newest row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None):
        """``schema`` is that of the rows; with it, a table that has no batch yet reads as empty."""
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, replacing any earlier attempt of that batch."""
        (
            df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path)
        )

    def foreach_batch(self):
        """A ``foreachBatch`` function that writes each micro-batch as one changelog batch."""
        def write(df: DataFrame, batch_id: int) -> None:
            self.write_batch(df, batch_id)
        return write

    def next_batch_id(self) -> int:
        return max(map(int, partition_values(self.spark, self.path, BATCH_COLUMN)), default=-1) + 1

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """The current rows: per key, the row of the newest batch."""
        schema = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())]) if self.schema else None
        df = read_sink(self.spark, self.path, schema)
        cols = list(columns) if columns else [c for c in df.columns if c != BATCH_COLUMN]
        return latest_per_key(df, self.keys, BATCH_COLUMN, [*cols, BATCH_COLUMN]).select(*cols)

    def compact(self, new_path: str) -> "ChangelogTable":
        """Write the current rows as batch 0 of a new changelog at ``new_path`` and return it.

        Readers of the compacted table no longer resolve old batches.  The
        table being read is left untouched; switching writers to the new
        path (and retiring the old one) is the caller's decision.
        """
        compacted = ChangelogTable(self.spark, new_path, self.keys)
        compacted.write_batch(self.read(), 0)
        return compacted
