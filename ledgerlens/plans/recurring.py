"""Recurring payments: series of like postings, their usual interval and when the next is due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ranks import medians
from ledgerlens.sources.typed import typed_tables

SERIES = ("account_id", "type", "purpose", "partner")


def _middle(ordered: Column) -> Column:
    """Median of a sorted array: the mean of its middle two values, which are one if their number is odd."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2)) + F.get(ordered, F.floor(n / 2))) / 2


def payment_series(trans: DataFrame, least_days: int = 4, tolerance: int = 3) -> DataFrame:
    """One row per series of like postings with at least ``least_days`` payment days.

    Postings are alike in account, type, purpose (``k_symbol``) and partner
    account; those with neither purpose nor partner, or without a date, form no
    series.  ``interval_days`` is the median gap between payment days and
    ``regular_share`` the share of gaps at most ``tolerance`` days off it.
    ``typical_amount`` is the median amount, NULL if no posting has one.

    A series has no more payment days than the calendar, so its days are
    gathered in one row; its amounts, which may be many, are ranked in parallel.
    """
    blank = F.col("k_symbol").isNull() | (F.trim("k_symbol") == "")
    postings = trans.filter(F.col("trans_date").isNotNull()).select(
        "trans_id", "trans_date", "amount",
        F.struct("account_id", "type", F.when(blank, "").otherwise(F.col("k_symbol")).alias("purpose"),
                 F.coalesce("account", F.lit("")).alias("partner")).alias("series"),
    ).filter((F.col("series.purpose") != "") | (F.col("series.partner") != ""))

    series = postings.groupBy("series").agg(F.array_sort(F.collect_set("trans_date")).alias("days")) \
        .filter(F.size("days") >= least_days) \
        .withColumn("gaps", F.zip_with(F.slice("days", 2, F.size("days") - 1), F.slice("days", 1, F.size("days") - 1),
                                       lambda later, earlier: F.datediff(later, earlier))) \
        .withColumn("interval_days", _middle(F.array_sort("gaps"))).checkpoint()
    # repeated deliveries are equal in every column, so a hash aggregate removes them without sorting the ledger
    amounts = postings.filter(F.col("amount").isNotNull()).join(series.select("series"), "series", "left_semi") \
        .select("trans_id", "series", "amount").distinct()
    typical = medians(amounts, "series", "amount").withColumnRenamed("median", "typical_amount")

    regular = F.filter("gaps", lambda gap: F.abs(gap - F.col("interval_days")) <= tolerance)
    last = F.element_at("days", -1)
    return series.join(typical, "series", "left").select(
        *[F.col("series")[c].alias(c) for c in SERIES],
        F.size("days").cast("long").alias("n_days"), "interval_days",
        (F.size(regular) / F.size("gaps")).alias("regular_share"),
        last.alias("last_day"), F.date_add(last, F.floor("interval_days").cast("int")).alias("next_expected"),
        "typical_amount")


def recurring_payments(spark: SparkSession, base: str) -> DataFrame:
    """Each account's regular income and commitments, with the day when the next payment is due."""
    return payment_series(typed_tables(spark, base).trans)
