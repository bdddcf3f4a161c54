"""Landing jobs: bulk ingestion, the nightly catalog refresh, the delimited-text round trip and the
month-partitioned typed ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens.functions.dates import month_key
from ledgerlens.plans import defaults
from ledgerlens.plans.history import snapshots
from ledgerlens.sources.catalog import NamedTables, save_named
from ledgerlens.sources.delimited import holds_line_breaks, read_delimited, write_delimited
from ledgerlens.sources.ingest import ingest
from ledgerlens.sources.raw import BANK_TABLES, RAW_SCHEMAS
from ledgerlens.sources.store import replace_partitions, work_path
from ledgerlens.sources.typed import typed_tables


def bulk_ingest(spark: SparkSession, base: str, database: str = "bank") -> DataFrame:
    """Load the eight landing tables into typed tables of a catalog database and report rows written per table."""
    return ingest(spark, base, work_path(spark, "catalog"), database=database)


def catalog_refresh(spark: SparkSession, base: str, database: str = "bank", as_of=defaults.AS_OF) -> DataFrame:
    """The nightly job: load the landing tables, build the feature tables from them, save all by name.

    Returns rows and date span of each saved table; tables without a date
    column have null dates.  A rerun replaces what the names stand for.
    """
    target = work_path(spark, "catalog")
    ingest(spark, base, target, database=database)
    features = snapshots(NamedTables(spark, database), as_of)
    for name, frame in features.items():
        save_named(frame, f"{target}/{name}", database, name)
    dates = {"account": "opened_date", "loan": "start_date", "trans": "trans_date", "card": "issued"}
    dates |= dict.fromkeys(features, "feature_date")
    spans = []
    for name in (*BANK_TABLES, *features):
        day = F.col(dates[name]).cast("date") if name in dates else F.lit(None).cast("date")
        spans.append(spark.table(f"{database}.{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.min(day).alias("first_date"), F.max(day).alias("last_date")))
    return reduce(DataFrame.unionByName, spans)


def delimited_roundtrip_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write the ledger as delimited text and read it back with the declared schema."""
    path = work_path(spark, "trans_text")
    ledger = typed_tables(spark, base).raw.trans
    write_delimited(ledger, path)
    return read_delimited(spark, path, RAW_SCHEMAS["trans"], multiline=holds_line_breaks(ledger))


def by_month(ledger: DataFrame) -> DataFrame:
    """The typed ledger with its value ``month`` ('yyyy-MM'; NULL for unparsed dates), dealt out by it.

    Large months are spread over several tasks, so that no task sorts more than its share for writing.
    """
    return ledger.withColumn("month", month_key("trans_date")).hint("rebalance", "month")


def write_ledger_by_month(ledger: DataFrame, path: str) -> None:
    """Write the typed ledger partitioned by value month.

    Only the months present in ``ledger`` are replaced.
    """
    replace_partitions(by_month(ledger), path, ["month"])


def ledger_monthly_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed ledger by month and report the rows stored per partition."""
    tt = typed_tables(spark, base)
    path = work_path(spark, "ledger_by_month")
    write_ledger_by_month(tt.trans, path)
    schema = StructType(tt.trans.schema.fields + [StructField("month", StringType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.groupBy("month").agg(F.count(F.lit(1)).cast(LongType()).alias("rows"))
