"""Semicolon-separated text: the landing format of the banking extracts.

Files have a header, ``;`` separators, double-quoted fields (quotes inside a
field are doubled), CRLF line ends and ``?`` for a missing value.  Reads
always take a declared schema; nothing is inferred, so a file is read once.
Whitespace is never trimmed: codes such as ``' '`` or ``'DEBIT '`` survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "?",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str, quote_all: bool = True) -> None:
    """Write ``df`` as delimited text files under ``path`` (replacing them)."""
    (
        df.write.mode("overwrite")
        .options(**DELIMITED_OPTIONS)
        .option("lineSep", "\r\n")
        .option("quoteAll", str(quote_all).lower())
        .csv(path)
    )


def holds_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` has a line break, so that its delimited form needs ``multiline`` reads."""
    texts = [F.coalesce(F.col(c).rlike("[\\r\\n]"), F.lit(False)) for c, kind in df.dtypes if kind == "string"]
    return bool(texts) and not df.filter(reduce(lambda a, b: a | b, texts)).isEmpty()


STAMP_FORMAT = "yyMMdd HH:mm:ss"


def read_delimited(spark: SparkSession, path: str, schema: StructType | None, multiline: bool = False,
                   mode: str = "PERMISSIVE") -> DataFrame:
    """Read delimited text under ``path`` with an explicit ``schema``.

    A large file is cut at line ends and read by many tasks.  ``multiline`` lets
    a quoted field span lines; each file is then read by one task, so ask for
    it only where ``holds_line_breaks`` says so.  Unreadable
    values become NULL in permissive mode.  ``schema=None`` infers types
    (an extra pass over the files) with ``yyMMdd HH:mm:ss`` stamps; prefer
    a declared schema for production loads.
    """
    reader = spark.read.options(**DELIMITED_OPTIONS).option("multiLine", str(multiline).lower()) \
        .option("mode", mode)
    if schema is None:
        reader = reader.option("inferSchema", "true").option("timestampFormat", STAMP_FORMAT)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
