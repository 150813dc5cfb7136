"""Approximate customer and product reports for very large bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx
from basketry.plans.analysis import materialized_metrics
from basketry.plans.ingest import clean_lines


def customer_frequency_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices per customer."""
    return approx.customer_frequency_estimates(clean_lines(spark, data_dir))


def top_products_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products estimated to be on the most lines, in one bounded-memory pass."""
    return approx.top_products_estimate(clean_lines(spark, data_dir))


def distinct_customer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month and overall."""
    return approx.distinct_customers_estimate(clean_lines(spark, data_dir))


def approximate_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quartile scores from sketched quartile edges."""
    return approx.approximate_quartile_scores(materialized_metrics(spark, data_dir))
