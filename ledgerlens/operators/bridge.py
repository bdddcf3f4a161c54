"""Many-to-many attribution through the client/account bridge.

Account-level facts are reduced per account first and only then fanned out to
the linked clients, so the fan-out multiplies one row per account, never the
raw ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.codes import BankCodes


def holder_bridge(disp: DataFrame, codes: BankCodes = BankCodes()) -> DataFrame:
    """Distinct (client_id, account_id) links with role flags and link counts.

    Roles compare exactly, so ``'owner'`` is neither owner nor disponent.
    """
    return disp.groupBy("client_id", "account_id").agg(
        F.coalesce(F.max(F.col("type") == codes.owner), F.lit(False)).alias("is_owner"),
        F.coalesce(F.max(F.col("type") == codes.disponent), F.lit(False)).alias("is_disponent"),
        F.count(F.lit(1)).alias("n_links"),
    )
