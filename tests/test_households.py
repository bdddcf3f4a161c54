"""Households tied together by long chains of mandates."""

import datetime as dt

from builders import landing
from ledgerlens.plans.households import households, joint_overdrafts
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.typed import typed_tables


def test_joint_overdraft_at_both_ends_of_a_long_chain(spark):
    ids = [(37 * k) % 101 + 1 for k in range(100)]  # neighbours have distant ids
    postings = [(0, 251201, -5.0), (0, 251211, 7.0), (99, 251205, -2.0), (50, 251201, 3.0)]
    base = landing(
        spark, disp=[{"disp_id": k, "client_id": c, "account_id": k, "type": "OWNER"} for k, c in enumerate(ids)],
        trans=[{"trans_id": k, "account_id": a, "date": d, "type": "DEBIT", "amount": 1.0, "balance": b}
               for k, (a, d, b) in enumerate(postings)])
    links = [(k, c, k + 1) for k, c in enumerate(ids[:-1])]
    spark.createDataFrame(links, RAW_SCHEMAS["mandate"]).write.mode("overwrite").parquet(f"{base}/mandate.parquet")

    _, accounts = households(spark, typed_tables(spark, base))
    assert accounts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64
    assert [tuple(r) for r in joint_overdrafts(spark, base).collect()] == [
        (min(ids), dt.date(2025, 12, 5), dt.date(2025, 12, 10), 2, -7.0)]
