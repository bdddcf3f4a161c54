"""Raw landing tables: declared schemas and readers.

Each landing table is one Parquet dataset named ``<table>.parquet`` under a
base folder.  Reads project onto the declared schema (column order and types)
so that a drifted source fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

RAW_SCHEMAS: dict[str, StructType] = {
    "district": _schema(
        ("A1", I), ("A2", S), ("A3", S), ("A4", L), ("A5", I), ("A6", I), ("A7", I), ("A8", I),
        ("A9", I), ("A10", D), ("A11", I), ("A12", S), ("A13", D), ("A14", I), ("A15", S), ("A16", L),
    ),
    "client": _schema(("client_id", L), ("birth_number", S), ("district_id", I)),
    "account": _schema(("account_id", L), ("district_id", I), ("frequency", S), ("date", I)),
    "disp": _schema(("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)),
    "card": _schema(("card_id", L), ("disp_id", L), ("type", S), ("issued", S)),
    "loan": _schema(
        ("loan_id", L), ("account_id", L), ("date", I), ("amount", L), ("duration", I),
        ("payments", D), ("status", S),
    ),
    "standing_order": _schema(
        ("order_id", L), ("account_id", L), ("bank_to", S), ("account_to", S), ("amount", D),
        ("k_symbol", S),
    ),
    "trans": _schema(
        ("trans_id", L), ("account_id", L), ("date", I), ("type", S), ("operation", S),
        ("amount", D), ("balance", D), ("k_symbol", S), ("bank", S), ("account", S),
    ),
    "mandate": _schema(("mandate_id", L), ("client_id", L), ("account_id", L)),
    "feature_request": _schema(
        ("request_id", L), ("client_id", L), ("account_id", L), ("loan_id", L),
        ("event_timestamp", TimestampNTZType()), ("label", I),
    ),
}

BANK_TABLES = ("district", "client", "account", "disp", "card", "loan", "standing_order", "trans")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types.

    A declared column missing from ``df`` raises ``ValueError``.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, base: str, name: str, infer: bool = False) -> DataFrame:
    """Read one landing table from ``base`` with its declared schema.

    The declared schema is handed to the reader, so no file footer is read
    to plan the query.  ``infer=True`` reads the file's own schema instead
    and fails when a declared column is missing.
    """
    path = table_path(base, name)
    if infer:
        return conform_to(spark.read.parquet(path), RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


class RawTables:
    """Lazily read landing tables of one base folder; each is read at most once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]
