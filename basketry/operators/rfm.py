"""Recency, frequency and monetary (RFM) scoring of customers.

``rfm_metrics`` reduces clean transactions to one row per customer. The
scores rank customers over the whole base with the distributed ranks of
:mod:`basketry.operators.ranking` and cut the ranks into quartiles with
:func:`basketry.functions.quartiles.quartile`:

* ``r_score`` = 5 - quartile(rank of recency): the most recent buyers score 4;
* ``f_score`` = quartile(position by frequency, then customer id), so equal
  frequencies can land in different quartiles;
* ``m_score`` = quartile(rank of monetary), equal spend scoring equally.

A customer without any timestamp has a null recency, r score, segment and
total score, but is still ranked for frequency and monetary value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import whole_days_between
from basketry.functions.quartiles import quartile
from basketry.operators.ranking import ordered_positions
from basketry.plans.workspace import checkpoint_root
from basketry.schema import AMOUNT

RFM_SCORE_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
    "rfm_score",
)


def customer_activity(clean: DataFrame) -> DataFrame:
    """Per customer: latest ``invoice_ts``, distinct invoices and total spend.

    The distinct count is planned by Spark in two phases, first grouping by
    (customer, invoice), so one very large customer is spread over many
    tasks; the max and sum are combined map-side.
    """
    return clean.groupBy("customer_id").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Add ``recency``: whole days from each customer's last purchase to the latest of all.

    The anchor is a scalar subquery over the per-customer table: Spark runs
    it once and uses its value as a constant.
    """
    anchor = activity.agg(F.max("last_purchase")).scalar()
    return activity.withColumn("recency", whole_days_between("last_purchase", anchor))


def rfm_metrics(clean: DataFrame) -> DataFrame:
    """One row per customer: ``customer_id, recency, frequency, monetary``.

    The per-customer table is checkpointed, so that the latest purchase of all
    comes from it and not from a second pass over the transactions.
    """
    checkpoint_root(clean.sparkSession)
    return with_recency(customer_activity(clean).checkpoint()).select("customer_id", "recency", "frequency", "monetary")


def frequency_rank(metrics: DataFrame) -> DataFrame:
    """Add ``frequency_rank``: 1..n by frequency ascending, then customer id ascending."""
    return ordered_positions(metrics, ["frequency", "customer_id"], "_fpos").withColumn(
        "frequency_rank", F.col("_fpos") + 1
    ).drop("_fpos")


# Metrics ranked together, in the order of their blocks in the stacked table.
_RANKED = ("frequency", "recency", "monetary")


def metric_ranks(metrics: DataFrame) -> DataFrame:
    """``customer_id, frequency_rank, recency_rank, monetary_rank`` from one distributed sort.

    The three metrics are stacked into one narrow table of (metric, value,
    customer) rows and sorted once. Every metric has one row per customer, so
    metric ``i`` occupies positions ``i n`` to ``(i + 1) n - 1``. The
    frequency rank is the row's position in its block (ties broken by
    customer id); the recency and monetary ranks are the first position of
    the value in its block, so equal values share a rank. Null values sort
    last and get no rank.

    The first positions are checkpointed: Spark splits a join on a value that
    very many customers share only when the other side is a stored table.
    """
    n = metrics.agg(F.count(F.lit(1))).scalar()
    stacked = reduce(
        DataFrame.unionByName,
        [
            metrics.select(
                F.lit(i).alias("_metric"), F.col(col).cast(AMOUNT).alias("_value"), "customer_id"
            )
            for i, col in enumerate(_RANKED)
        ],
    )
    positioned = ordered_positions(
        stacked, [F.asc("_metric"), F.asc_nulls_last("_value"), F.asc("customer_id")], "_pos"
    ).withColumn("_pos", F.col("_pos") - F.col("_metric") * n)
    tied = positioned.where(F.col("_value").isNotNull() & (F.col("_metric") > 0))
    firsts = tied.groupBy("_metric", "_value").agg((F.min("_pos") + 1).alias("_rank")).checkpoint()
    ranked = (
        positioned.where(F.col("_metric") == 0)
        .select("_metric", "customer_id", (F.col("_pos") + 1).alias("_rank"))
        .unionByName(tied.join(firsts, ["_metric", "_value"]).select("_metric", "customer_id", "_rank"))
    )
    return ranked.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("_metric") == i, F.col("_rank"))).alias(f"{col}_rank") for i, col in enumerate(_RANKED)]
    )


def _counts(metrics: DataFrame) -> Column:
    """Customers, customers with a recency and with a monetary value, as one scalar struct."""
    return metrics.select(
        F.struct(
            F.count(F.lit(1)).alias("n_f"),
            F.count("recency").alias("n_r"),
            F.count("monetary").alias("n_m"),
        )
    ).scalar()


def quartile_scores(metrics: DataFrame) -> DataFrame:
    """Add ``frequency_rank``, ``r_score``, ``f_score`` and ``m_score`` to RFM metrics.

    ``metrics`` is read several times; pass a materialized (checkpointed or
    stored) table.
    """
    counts = _counts(metrics)
    ranked = metrics.join(metric_ranks(metrics), "customer_id")
    return ranked.select(
        *metrics.columns,
        "frequency_rank",
        (5 - quartile("recency_rank", counts["n_r"])).cast("int").alias("r_score"),
        quartile("frequency_rank", counts["n_f"]).alias("f_score"),
        quartile("monetary_rank", counts["n_m"]).alias("m_score"),
    )


def with_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_segment`` (digits r, f, m such as ``421``) and ``rfm_score`` (their sum)."""
    known = F.col("r_score").isNotNull()
    return scores.withColumn(
        "rfm_segment",
        F.when(known, F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))),
    ).withColumn(
        "rfm_score",
        F.when(known, (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")),
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Full RFM table from materialized metrics: metrics, three scores, segment and total."""
    return with_segments(quartile_scores(metrics)).select(*RFM_SCORE_COLUMNS)


def score_histogram(scores: DataFrame, bins: int = 12) -> DataFrame:
    """Customers per equal-width bin of ``rfm_score`` between its lowest and highest value.

    Bin ``b`` covers ``[lo + b w, lo + (b + 1) w)`` with ``w = (hi - lo) / bins``;
    the top value falls in the last bin. When every score is equal the range
    is ``lo - 0.5`` to ``lo + 0.5`` and everyone sits in the middle bin. All
    bins are listed, empty ones with 0 customers; no scores give no rows.
    """
    spark = scores.sparkSession
    valued = scores.where(F.col("rfm_score").isNotNull())
    lo_v, hi_v = F.min("rfm_score"), F.max("rfm_score")
    bounds = valued.select(
        F.struct(
            F.when(hi_v > lo_v, lo_v.cast("double")).otherwise(lo_v - 0.5).alias("lo"),
            F.when(hi_v > lo_v, hi_v.cast("double")).otherwise(lo_v + 0.5).alias("hi"),
        )
    ).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    binned = valued.select(
        F.least(F.lit(bins - 1), F.floor((F.col("rfm_score") - lo) * bins / (hi - lo))).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"))
    # No scores: the bounds are null and there are no bins.
    return grid.where(F.col("lo").isNotNull()).join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_end"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Per ``rfm_segment`` (null included): customers, total spend, mean recency and frequency."""
    return scores.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("monetary"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
    )


def vip_customers(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest ``rfm_score`` (nulls last), ties by customer id."""
    return scores.orderBy(F.desc_nulls_last("rfm_score"), F.asc("customer_id")).limit(k).select("customer_id", "rfm_score")
