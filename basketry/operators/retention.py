"""How many customers of each first-purchase month buy again later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Exports write an empty date as a day in 1900.
FIRST_REAL_DATE = dt.datetime(1901, 1, 1, tzinfo=dt.timezone.utc)


def _month_text(month: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: customers who bought then, and their share.

    Returns ``cohort_month, months_since, cohort_size, customers, retention``,
    with a row for each month in which someone of the cohort bought. Lines
    without a real date are left out.

    Lines are first reduced to one row per customer and month; what follows
    works on these, and a window holds the months of one customer or cohort.
    """
    month = (F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1).alias("month")
    active = clean.where(F.col("invoice_ts") >= F.lit(FIRST_REAL_DATE)).select("customer_id", month).distinct()
    since_first = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = since_first.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_size", size).select(
        _month_text(F.col("first")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )
