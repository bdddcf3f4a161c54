"""Streaming jobs over a landing folder: each takes ``(spark, base)``, streams the
folder's files until the available input is consumed, and returns the sink's
current contents.  Sinks and checkpoints live under the session's shared
checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.bridge import holder_bridge
from ledgerlens.plans import defaults
from ledgerlens.plans.features import ACCOUNT_FEATURES, account_features
from ledgerlens.sources.store import replace_table, work_path
from ledgerlens.sources.typed import typed_tables
from ledgerlens.streaming import ledger_streams as ls
from ledgerlens.streaming.sinks import ChangelogTable, read_sink

DAILY_COLUMNS = ("account_id", "trans_date", "n_rows", "credit_amount", "debit_amount", "other_amount",
                 "salary_amount", "closing_balance")


def stream_trans_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed ledger ingested from the ledger stream, one row per transaction."""
    root = work_path(spark, "stream_ledger")
    schema = ls.ingest_trans_stream(ls.stream_table(spark, base, "trans"), f"{root}/ledger", f"{root}/checkpoint")
    return ls.read_ingested_ledger(spark, f"{root}/ledger", schema)


def stream_account_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-account daily totals and closing balance maintained from the ledger stream."""
    root = work_path(spark, "stream_daily")
    table = ChangelogTable(spark, f"{root}/daily", ["account_id", "trans_date"])
    ls.daily_summary_stream(ls.stream_table(spark, base, "trans"), table, f"{root}/checkpoint")
    return table.read(DAILY_COLUMNS)


def stream_current_balance(spark: SparkSession, base: str) -> DataFrame:
    """Latest posting's balance per account, upserted from the ledger stream."""
    root = work_path(spark, "stream_balance")
    table = ChangelogTable(spark, f"{root}/balance", ["account_id"])
    ls.current_balance_stream(ls.stream_table(spark, base, "trans"), table, f"{root}/checkpoint")
    return table.read(["account_id", "trans_date", "trans_id", "balance"])


def stream_large_txn_alerts(spark: SparkSession, base: str, threshold: float = 50000.0) -> DataFrame:
    """One alert per large outgoing transaction arriving on the ledger stream."""
    root = work_path(spark, "stream_alerts")
    trans = ls.stream_table(spark, base, "trans")
    schema = ls.large_txn_alert_stream(trans, f"{root}/alerts", f"{root}/checkpoint", threshold)
    return read_sink(spark, f"{root}/alerts", schema)


def stream_client_daily_flows(spark: SparkSession, base: str) -> DataFrame:
    """Per-client daily credit and debit totals over linked accounts from the ledger stream."""
    root = work_path(spark, "stream_client_flows")
    replace_table(holder_bridge(typed_tables(spark, base).disp).select("client_id", "account_id"), f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    table = ChangelogTable(spark, f"{root}/flows", ["client_id", "trans_date"])
    ls.client_daily_flow_stream(ls.stream_table(spark, base, "trans"), links, table, f"{root}/checkpoint")
    return table.read(["client_id", "trans_date", "credit", "debit", "n_rows"])


def stream_request_scoring_join(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Requests arriving as a stream, enriched with the stored account features."""
    root = work_path(spark, "stream_scoring")
    replace_table(account_features(typed_tables(spark, base), [as_of]), f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    requests = ls.stream_table(spark, base, "feature_request").select("request_id", "account_id", "event_timestamp")
    schema = ls.request_scoring_stream(requests, features, f"{root}/scored", f"{root}/checkpoint", fields=ACCOUNT_FEATURES)
    return read_sink(spark, f"{root}/scored", schema).select(
        "request_id", "account_id", F.col("event_timestamp"), *ACCOUNT_FEATURES)
