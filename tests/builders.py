"""Build small landing folders from hand-written rows for tests."""

from __future__ import annotations

import os
import tempfile

from ledgerlens.sources.raw import BANK_TABLES, RAW_SCHEMAS


def landing(spark, **tables) -> str:
    """Write each named table (a list of dicts, missing columns NULL) as ``<name>.parquet``.

    Tables not given are written empty, so every job finds all its inputs.
    """
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name in (*BANK_TABLES, "feature_request"):
        schema = RAW_SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
