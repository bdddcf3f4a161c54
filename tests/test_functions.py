"""Scalar expressions: raw dates and stamps, birth numbers, ages and loan ratios."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_ends, normalize_date, parse_yymmdd, parse_yymmdd_hms
from ledgerlens.functions.loans import paid_installment_ratio
from ledgerlens.functions.people import age_years, birth_date, birth_sex


def test_parse_yymmdd_cases(spark):
    df = spark.createDataFrame([(240315,), (50312,), (241315,), (240230,), (240229,), (None,), (-1,), (1000000,), (0,)], "d int")
    got = dict(df.select("d", parse_yymmdd("d").alias("p")).collect())
    assert got[240315] == dt.date(2024, 3, 15)
    assert got[50312] == dt.date(2005, 3, 12)
    assert got[241315] is None and got[240230] is None and got[0] is None
    assert got[240229] == dt.date(2024, 2, 29)
    assert got[None] is None and got[-1] is None and got[1000000] is None


def test_parse_yymmdd_century_pivot(spark):
    df = spark.createDataFrame([(930101,), (50312,)], "d int")
    by_name = [r[0] for r in df.select(parse_yymmdd("d", century_pivot=54)).collect()]
    by_col = [r[0] for r in df.select(parse_yymmdd(F.col("d"), century_pivot=54)).collect()]
    assert by_name == by_col == [dt.date(1993, 1, 1), dt.date(2005, 3, 12)]


def test_parse_yymmdd_matches_pattern_parser_on_every_value(spark):
    t = spark.range(-3, 1000003).select(F.col("id").cast("int").alias("d"))
    ref = F.when(F.col("d").between(0, 999999),
                 F.try_to_date(F.concat(F.lit("20"), F.lpad(F.col("d").cast("string"), 6, "0")), "yyyyMMdd"))
    assert t.filter(~parse_yymmdd("d").eqNullSafe(ref)).count() == 0
    assert t.filter(~parse_yymmdd(F.col("d")).eqNullSafe(ref)).count() == 0


def test_normalize_date_is_idempotent(spark):
    df = spark.createDataFrame([(1, 240315)], "id int, date int")
    once = normalize_date(df, "date")
    twice = normalize_date(once, "date")
    assert once.collect() == twice.collect()
    assert normalize_date(df, "absent").collect() == df.collect()


def test_parse_stamps(spark):
    df = spark.createDataFrame([("250101 00:00:00",), ("250727",), (None,), ("251340 00:00:00",)], "s string")
    got = [r[0] for r in df.select(parse_yymmdd_hms("s")).collect()]
    assert got == [dt.datetime(2025, 1, 1), None, None, None]


def test_birth_numbers(spark):
    df = spark.createDataFrame([("540101",), ("530101",), ("706213",), (" 085829 ",), ("95570",), (None,)], "b string")
    rows = df.select(birth_date("b", month_offset=None).alias("plain"), birth_date("b").alias("d"),
                     birth_sex("b").alias("s")).collect()
    assert rows[0]["plain"] == dt.date(1954, 1, 1)
    assert rows[1]["plain"] == dt.date(2053, 1, 1)
    assert rows[2]["plain"] is None and rows[2]["d"] == dt.date(1970, 12, 13) and rows[2]["s"] == "F"
    assert rows[3]["d"] == dt.date(2008, 8, 29) and rows[3]["s"] == "F"
    assert rows[4]["d"] is None and rows[5]["d"] is None and rows[5]["s"] is None


def test_age_uses_365_25_day_years(spark):
    df = spark.createDataFrame([(dt.date(2023, 2, 10), dt.date(2024, 2, 10))], "b date, a date")
    assert df.select(age_years("b", "a")).first()[0] == 0


@pytest.mark.parametrize("age,duration,expected", [
    (180, 12, 0.5), (720, 12, 1.0), (-36, 12, -0.1), (None, 12, None), (100, 0, 0.0), (100, None, None),
])
def test_paid_installment_ratio(spark, age, duration, expected):
    df = spark.createDataFrame([(age, duration)], "age int, duration int")
    got = df.select(paid_installment_ratio("age", "duration")).first()[0]
    assert (got is None and expected is None) or got == pytest.approx(expected)


def test_month_ends():
    ds = month_ends("2023-01-31", "2025-11-30")
    assert len(ds) == 35 and ds[0] == dt.date(2023, 1, 31) and ds[1] == dt.date(2023, 2, 28) and ds[-1] == dt.date(2025, 11, 30)
