"""Delimited text, ingestion and feature-view reads."""

import datetime as dt
import os

import pytest

from builders import landing
from ledgerlens.plans.landing import catalog_refresh
from ledgerlens.sources.catalog import save_named
from ledgerlens.sources.delimited import holds_line_breaks, read_delimited, write_delimited
from ledgerlens.sources.ingest import ingest
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.store import path_exists, replace_table, stored, work_path
from ledgerlens.sources.typed import typed_tables


def test_delimited_round_trip_keeps_odd_values(spark):
    # Made-up ledger rows with separators, quotes, blanks and nulls inside text fields.
    rows = [(1, 1, 240101, "CREDIT", None, 10.5, -3.25, " ", "AB", 'ref; "quoted" text'),
            (2, 1, 50312, "DEBIT ", "X", None, 0.0, None, None, "x" * 600),
            (3, 2, 241315, "credit", "", 1.0, 1.0, "SALARY", "", "line\nbreak")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["trans"])
    path = work_path(spark, "text")
    write_delimited(df, path)
    text = b"".join(open(f, "rb").read() for f in __import__("glob").glob(f"{path.replace('file:', '')}/*.csv"))
    assert b"\r\n" in text and b"?" in text
    assert holds_line_breaks(df) and not holds_line_breaks(df.filter("trans_id < 3"))
    back = read_delimited(spark, path, RAW_SCHEMAS["trans"], multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_large_delimited_file_is_read_by_many_tasks(spark):
    df = spark.range(200_000).selectExpr("id AS a", "concat('text ', id) AS b").coalesce(1)
    path = work_path(spark, "text")
    write_delimited(df, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = read_delimited(spark, path, df.schema)
        assert back.rdd.getNumPartitions() > 3 and back.exceptAll(df).count() == 0 and back.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_delimited_inference_reads_question_marks_as_null(spark):
    # Made-up district-like rows where '?' marks a missing number.
    df = spark.createDataFrame([(1, "?", 2.5), (2, "7", None)], "a1 int, a15 string, a12 double")
    path = work_path(spark, "text")
    write_delimited(df, path, quote_all=False)
    back = read_delimited(spark, path, None)
    assert dict(back.dtypes)["a15"] == "int"
    assert sorted(tuple(r) for r in back.collect()) == [(1, None, 2.5), (2, 7, None)]


def test_ingest_checks_every_source_before_writing(spark):
    folder = landing(spark)
    import os
    os.rename(f"{folder}/trans.parquet", f"{folder}/trans_moved.parquet")
    target = work_path(spark, "catalog")
    with pytest.raises(FileNotFoundError):
        ingest(spark, folder, target)
    assert not path_exists(spark, target)


def test_ingest_counts_written_rows(spark, sf0001):
    target = work_path(spark, "catalog")
    counts = dict(ingest(spark, sf0001, target).collect())
    raw = typed_tables(spark, sf0001).raw
    assert counts == {n: raw[n].count() for n in counts}
    again = dict(ingest(spark, sf0001, target).collect())
    assert again == counts


def test_named_tables_are_queried_by_name_and_replaced_by_a_rerun(spark, sf0001):
    first = {r.table_name: r for r in catalog_refresh(spark, sf0001, "nightly_bank").collect()}
    assert spark.sql("SELECT count(*) FROM nightly_bank.trans").first()[0] == first["trans"].n_rows
    again = {r.table_name: r for r in catalog_refresh(spark, sf0001, "nightly_bank").collect()}
    assert again == first and len(first) == 11


def test_saving_under_a_name_with_other_columns_fails(spark):
    save_named(spark.range(3), work_path(spark, "named"), "other_columns", "ids")
    with pytest.raises(ValueError):
        save_named(spark.range(3).selectExpr("id AS other"), work_path(spark, "named"), "other_columns", "ids")
    replaced = save_named(spark.range(5), work_path(spark, "named"), "other_columns", "ids")
    assert replaced.count() == 5


def test_stored_steps_take_less_room_than_plain_tables(spark):
    df = spark.range(20_000).selectExpr(
        "id", "concat_ws(' ', transform(sequence(1, 40), k -> cast(pmod(hash(id, k), 997) AS string))) AS text").coalesce(1)
    kept, path = stored(df, "texts"), work_path(spark, "texts")
    replace_table(df, path)

    def size(table):
        return sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())

    assert size(kept) < 0.8 * size(spark.read.parquet(path))
    assert kept.exceptAll(df).count() == 0 and kept.count() == 20_000
