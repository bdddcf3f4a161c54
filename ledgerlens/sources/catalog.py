"""Tables that a catalog database knows by name.

Each save writes a new folder and then lets the name stand for it.  Readers
see the table before or after, and a failed write leaves the name as it was.
Folders of earlier saves stay until their owner removes them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.store import replace_table
from ledgerlens.sources.typed import TYPERS


def save_named(df: DataFrame, path: str, database: str, name: str) -> DataFrame:
    """Write ``df`` to ``path``, let ``database.name`` stand for it, and return that table.

    The database is created if it is absent.  A name that stands for a table
    with other columns raises ``ValueError`` before anything is written.
    """
    spark, table = df.sparkSession, f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    known = spark.catalog.tableExists(table)
    if known and spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"{table} has other columns")
    replace_table(df, path)
    if known:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=df.schema)
    return spark.table(table)


class NamedTables:
    """The typed tables saved in a catalog database, for builders that take ``TypedTables``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TYPERS:
            raise AttributeError(name)
        return self[name]

    def trans_between(self, lo: _dt.date, hi: _dt.date) -> DataFrame:
        """Ledger rows with ``lo <= trans_date <= hi``."""
        return self["trans"].filter(F.col("trans_date").between(F.lit(lo), F.lit(hi)))
