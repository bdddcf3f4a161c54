"""Maintaining stored ledger tables: merging late batches by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.streaming.sinks import ChangelogTable


def upsert_ledger(table: ChangelogTable, batch: DataFrame, key: str = "trans_id") -> int:
    """Merge ``batch`` into ``table`` by ``key``: matching rows are replaced, others inserted.

    The batch is written as the table's next changelog batch (merge on
    read), so a merge costs a write of the batch only, not a rewrite of the
    ledger; readers take the newest row per key.  Merging the same batch
    again leaves every key's newest row unchanged.  Returns the batch id.
    """
    batch_id = table.next_batch_id()
    table.write_batch(batch.dropDuplicates([key]), batch_id)
    return batch_id
