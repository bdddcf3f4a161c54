"""Streaming jobs over the ledger and the request feed.

Every job takes a streaming DataFrame of raw rows, a sink path and a
checkpoint path, runs until the available input is consumed
(``availableNow``), and can be stopped and restarted at any point: the
checkpoint holds source offsets and operator state, and the sinks are
exactly-once (see :mod:`ledgerlens.streaming.sinks`).

Repeated deliveries are dropped with ``dropDuplicates`` on the transaction id.
Without a watermark that state keeps every id seen; with a known bound on
how late a repeat can arrive, ``dropDuplicatesWithinWatermark`` bounds it.
State lives in the state store partitions (one per shuffle partition), so it
is spread over the cluster.  Unless the session names a state store, it is kept
in RocksDB on each executor's disk with a bounded share of memory: in the heap,
the ids of a large ledger leave tasks no room and slow them down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerlens.functions.codes import CREDIT, DEBIT, SALARY, WITHDRAWAL
from ledgerlens.functions.dates import month_key, parse_yymmdd
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.typed import TRANS_COLUMNS, typed_trans
from ledgerlens.streaming.sinks import ChangelogTable, read_sink

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = {
    _STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # counting a store's rows would look each one up before it is written
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of landing table ``name`` in ``folder``, one Parquet file or a folder of them.

    The path is a pattern, which a stream accepts for a single file too.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _consume(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, sink: str | None = None) -> None:
    """Run ``writer`` until the available input is consumed, with its state on disk.

    A query takes the session's settings when it starts; they are put back then.
    A checkpoint that holds state already keeps the store it began with.
    """
    before = {} if spark.conf.get(_STORE, None) else {name: spark.conf.get(name, None) for name in _ON_DISK}
    try:
        for name in before:
            spark.conf.set(name, _ON_DISK[name])
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _append(rows: DataFrame, checkpoint: str, sink: str, partition_by: Sequence[str] = ()) -> StructType:
    """Append ``rows`` to the files at ``sink``; returns their schema, for reading them back."""
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
    _consume(rows.sparkSession, writer, checkpoint, sink)
    return rows.schema


def _upsert(rows: DataFrame, checkpoint: str, table: ChangelogTable) -> None:
    """Write the rows that each micro-batch updates to ``table``."""
    table.schema = rows.schema
    writer = rows.writeStream.outputMode("update").foreachBatch(table.foreach_batch())
    _consume(rows.sparkSession, writer, checkpoint)


def ingest_trans_stream(raw: DataFrame, sink: str, checkpoint: str) -> StructType:
    """Append each new transaction once to the typed ledger (partitioned by value month)."""
    typed = typed_trans(raw.dropDuplicates(["trans_id"])).withColumn("month", month_key("trans_date"))
    return _append(typed, checkpoint, sink, ["month"])


def read_ingested_ledger(spark: SparkSession, sink: str, schema: StructType | None = None) -> DataFrame:
    return read_sink(spark, sink, schema).select(*TRANS_COLUMNS)


def daily_summary_stream(raw: DataFrame, table: ChangelogTable, checkpoint: str,
                         credit: str = CREDIT, debit: str = DEBIT, salary: str = SALARY) -> None:
    """Maintain per (account_id, trans_date) totals and closing balance; late rows update their day."""
    t = typed_trans(raw.dropDuplicates(["trans_id"])).filter(F.col("trans_date").isNotNull())
    typ = F.col("type")
    agg = t.groupBy("account_id", "trans_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(typ == credit, F.col("amount"))).alias("credit_amount"),
        F.sum(F.when(typ == debit, F.col("amount"))).alias("debit_amount"),
        F.sum(F.when(~typ.isin(credit, debit) | typ.isNull(), F.col("amount"))).alias("other_amount"),
        F.sum(F.when(F.col("k_symbol") == salary, F.col("amount"))).alias("salary_amount"),
        F.max_by("balance", "trans_id").alias("closing_balance"),
    )
    zero = F.lit(0.0)
    out = agg.select(
        "account_id", "trans_date", "n_rows",
        *[F.coalesce(c, zero).alias(c) for c in ("credit_amount", "debit_amount", "other_amount", "salary_amount")],
        "closing_balance",
    )
    _upsert(out, checkpoint, table)


def current_balance_stream(raw: DataFrame, table: ChangelogTable, checkpoint: str) -> None:
    """Per account, the balance of the latest posting by (date, id); order of arrival does not matter.

    A maximum is insensitive to repeats and to arrival order, so no
    de-duplication state is needed.
    """
    t = typed_trans(raw).filter(F.col("trans_date").isNotNull())
    order = F.struct("trans_date", "trans_id")
    agg = t.groupBy("account_id").agg(F.max_by(F.struct("trans_date", "trans_id", "balance"), order).alias("x"))
    out = agg.select("account_id", "x.trans_date", "x.trans_id", "x.balance")
    _upsert(out, checkpoint, table)


def large_txn_alert_stream(raw: DataFrame, sink: str, checkpoint: str, threshold: float = 50000.0,
                           outgoing: Sequence[str] = (DEBIT, WITHDRAWAL)) -> StructType:
    """One alert per outgoing transaction of at least ``threshold``; repeats raise none.

    The filter runs before de-duplication, so the state holds alerted ids only.
    """
    flagged = raw.filter(F.col("type").isin(*outgoing) & (F.col("amount") >= F.lit(threshold)))
    alerts = flagged.dropDuplicates(["trans_id"]).select("trans_id", "account_id", "date", "type", "amount")
    return _append(alerts, checkpoint, sink)


def client_daily_flow_stream(raw: DataFrame, links: DataFrame, table: ChangelogTable, checkpoint: str,
                             credit: str = CREDIT, debit: str = DEBIT) -> None:
    """Per client and day, credit and debit totals over linked accounts (stream-static join).

    ``links`` holds distinct (client_id, account_id) pairs; pass a stored
    table so each micro-batch scans it instead of recomputing it.
    """
    t = raw.dropDuplicates(["trans_id"]).withColumn("trans_date", parse_yymmdd("date")) \
        .filter(F.col("trans_date").isNotNull())
    j = t.join(links, "account_id", "inner")
    typ = F.col("type")
    agg = j.groupBy("client_id", "trans_date").agg(
        F.sum(F.when(typ == credit, F.col("amount"))).alias("credit"),
        F.sum(F.when(typ == debit, F.col("amount"))).alias("debit"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    out = agg.select("client_id", "trans_date", F.coalesce("credit", F.lit(0.0)).alias("credit"),
                     F.coalesce("debit", F.lit(0.0)).alias("debit"), "n_rows")
    _upsert(out, checkpoint, table)


def request_scoring_stream(requests: DataFrame, features: DataFrame, sink: str, checkpoint: str,
                           key: str = "account_id", fields: Sequence[str] = ()) -> StructType:
    """Enrich each arriving request with stored latest features (stream-static left join).

    ``features`` should be a stored table (one row per key) so every
    micro-batch reads it rather than recomputing it.
    """
    right = features.select(key, *fields)
    out = requests.join(right, key, "left")
    return _append(out, checkpoint, sink)
