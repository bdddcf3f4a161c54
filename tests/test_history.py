"""Backfills, publishing, latest-value tables and the incremental snapshot."""

import datetime as dt

import pytest
from ledgerlens.plans.features import account_features
from ledgerlens.plans.history import advance_account_snapshot, incremental_account_features
from ledgerlens.sources.store import VersionedTable, work_path
from ledgerlens.sources.typed import typed_tables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return typed_tables(spark, sf0001)


def test_incremental_advance_equals_full_rebuild(spark, tables):
    prev = account_features(tables, [dt.date(2025, 11, 29)])
    nxt = advance_account_snapshot(tables, prev, dt.date(2025, 11, 30))
    assert sorted(nxt.collect()) == sorted(account_features(tables, [dt.date(2025, 11, 30)]).collect())


def test_incremental_snapshot_over_a_gap_keeps_all_accounts(spark, sf0001, tables):
    root = work_path(spark, "gap")
    VersionedTable(spark, root).write_next(account_features(tables, [dt.date(2025, 11, 27)]))
    got = incremental_account_features(spark, sf0001, root, dt.date(2025, 11, 30))
    assert sorted(got.collect()) == sorted(account_features(tables, [dt.date(2025, 11, 30)]).collect())


def test_histories_are_found_again_until_landing_tables_change(spark, tmp_path, sf0001):
    import shutil

    from ledgerlens.plans.history import histories_root

    base = shutil.copytree(sf0001, tmp_path / "landing", copy_function=shutil.copyfile)
    first = histories_root(spark, str(base))
    assert histories_root(spark, str(base)) == first != histories_root(spark, sf0001)
    spark.read.parquet(f"{sf0001}/loan.parquet").limit(3).toPandas().to_parquet(base / "loan.parquet")
    assert histories_root(spark, str(base)) != first
