"""Sales reports over clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import utc_month


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock codes on the most lines (not units), ties by code in code-point order.

    Counting is a partial aggregation and the cut a top-k, so no full sort
    of the products happens.
    """
    return (
        clean.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.asc("stock_code"))
        .limit(k)
    )


def monthly_sales(clean: DataFrame, ts_col: str = "invoice_ts", amount_col: str = "total_amount") -> DataFrame:
    """Revenue per UTC month (``yyyy-MM``); undated lines are left out and empty months have no row."""
    return (
        clean.where(F.col(ts_col).isNotNull())
        .groupBy(utc_month(ts_col).alias("month"))
        .agg(F.sum(amount_col).alias("total_sales"))
    )
