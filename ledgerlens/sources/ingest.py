"""Bulk ingestion of the landing tables into typed catalog tables.

For every listed table: read it with its declared schema, apply its typing
step (dates, stamps, ``?`` tokens), replace the typed table whole, and count
the rows of the written table.  Every source is checked before the first
write, so a missing input never leaves a half-ingested catalog.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.catalog import save_named
from ledgerlens.sources.delimited import read_delimited
from ledgerlens.sources.raw import BANK_TABLES, RAW_SCHEMAS, read_raw, table_path
from ledgerlens.sources.store import count_rows, path_exists, replace_table
from ledgerlens.sources.typed import TYPERS, typed_tables


def _source(spark: SparkSession, base: str, name: str, fmt: str) -> str:
    if fmt == "parquet":
        return table_path(base, name)
    return f"{base.rstrip('/')}/{name}"


def ingest(spark: SparkSession, base: str, target: str, tables: Sequence[str] = BANK_TABLES,
           fmt: str = "parquet", database: str | None = None) -> DataFrame:
    """Load ``tables`` from ``base`` (Parquet or delimited text) into typed tables under ``target``.

    With ``database`` they are also saved under their names in that catalog
    database; ``target`` is then a new folder for each run.  A source that
    lacks a declared column raises ``ValueError`` before the first write.

    Returns one row per table: ``table_name`` and ``rows_written`` counted
    on the written table.  Rerunning replaces each table with the same rows.
    """
    missing = [n for n in tables if not path_exists(spark, _source(spark, base, n, fmt))]
    if missing:
        raise FileNotFoundError(f"missing sources: {missing}")
    if fmt == "parquet":
        for name in tables:
            read_raw(spark, base, name, infer=True)
    counts = []
    for name in tables:
        if fmt == "parquet":
            raw = read_raw(spark, base, name)
        else:
            raw = read_delimited(spark, _source(spark, base, name, fmt), RAW_SCHEMAS[name])
        typed, out = TYPERS[name](raw), f"{target.rstrip('/')}/{name}"
        if database:
            save_named(typed, out, database, name)
        else:
            replace_table(typed, out)
        counts.append((name, count_rows(spark, out)))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Run Spark SQL over temporary views of ``views`` with optional named parameters."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)


LEDGER_VOLUME_SQL = """
SELECT date_format(trans_date, 'yyyy-MM') AS month, type, count(*) AS n_rows, sum(amount) AS amount
FROM ledger
WHERE trans_date BETWEEN :first AND :last
GROUP BY 1, 2
"""


def adhoc_sql(spark: SparkSession, base: str, text: str = LEDGER_VOLUME_SQL,
              args: dict | None = None) -> DataFrame:
    """Run any Spark SQL over the typed landing tables registered as views.

    Views: ``district``, ``client``, ``account``, ``disp``, ``card``,
    ``loan``, ``standing_order``, ``feature_request`` and the typed ledger
    as ``ledger``.  The default text reports monthly ledger volume per
    transaction type for a parameterised date range.
    """
    tt = typed_tables(spark, base)
    views = {n: tt[n] for n in ("district", "client", "account", "disp", "card", "loan", "standing_order",
                                 "feature_request")}
    views["ledger"] = tt.trans
    if args is None and text is LEDGER_VOLUME_SQL:
        args = {"first": _dt.date(2023, 1, 1), "last": _dt.date(2025, 12, 31)}
    return run_sql(spark, text, views, args)
