"""Bounded-memory estimates for bases too large to count or rank exactly.

* Distinct counts use Apache DataSketches sketches, which Spark combines
  map-side: theta sketches per customer, exact until a sketch is full
  (thousands of invoices), and smaller HLL sketches per month.
* Top products use the frequent-items sketch behind ``approx_top_k``: one
  pass, memory bounded by the number of items tracked, with a per-item error
  of at most a small fraction of the row count.
* Approximate RFM quartiles replace the global ranking with quantile
  sketches (``percentile_approx``): each quartile edge is an order statistic
  found within ``1 / accuracy`` of its exact rank, and scores are comparisons
  with the three edges, so equal values always share a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import utc_month
from basketry.plans.workspace import checkpoint_root

# log2 of the theta sketch size: exact up to 2^14 invoices, then about 0.8% relative error.
FREQUENCY_SKETCH_LG_K = 14
# 2^16 buckets give about 0.4% relative error.
CUSTOMER_SKETCH_LG_K = 16
# Items tracked by the frequent-items sketch of approx_top_k.
TOP_K_TRACKED = 10_000
# Relative rank accuracy of percentile_approx is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000


def customer_frequency_estimates(clean: DataFrame, lg_k: int = FREQUENCY_SKETCH_LG_K) -> DataFrame:
    """``customer_id, frequency_estimate``: estimated distinct invoices per customer."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("invoice_no", lg_k))
    return clean.groupBy("customer_id").agg(estimate.cast("bigint").alias("frequency_estimate"))


def top_products_estimate(clean: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """``stock_code, lines_estimate`` for the ``k`` codes estimated to be on the most lines."""
    top = clean.select(F.expr(f"approx_top_k(stock_code, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("stock_code"), F.col("t.count").cast("bigint").alias("lines_estimate")
    )


def distinct_customers_estimate(clean: DataFrame, lg_k: int = CUSTOMER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per UTC month, plus a row with a null month for all rows.

    One sketch per month (undated rows get their own) is built with partial
    aggregation; the total is the union of those sketches, so the data is
    read once.
    """
    per_month = clean.groupBy(
        F.when(F.col("invoice_ts").isNotNull(), utc_month("invoice_ts")).alias("month")
    ).agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    checkpoint_root(per_month.sparkSession)
    # One row per month: materialized once, then read for the months and the total.
    per_month = per_month.checkpoint(eager=True)
    months = per_month.where(F.col("month").isNotNull()).select(
        "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("customers_estimate")
    )
    total = per_month.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("customers_estimate")).select(
        F.lit(None).cast("string").alias("month"), "customers_estimate"
    )
    return months.unionByName(total)


def _edge_targets(n: int) -> list[int]:
    """0-based sorted positions of the three quartile edges among ``n`` values."""
    return [(k * (n - 1)) // 4 for k in (1, 2, 3)]


def _fraction(position: int, n: int) -> float:
    return (position + 0.5) / n


def _above_edges(col: str, edges) -> Column:
    """1 + the number of ``edges`` that ``col`` exceeds (null value gives null)."""
    above = [F.when(F.col(col) > F.lit(x), 1).otherwise(0) for x in edges]
    return F.when(F.col(col).isNotNull(), (1 + above[0] + above[1] + above[2]).cast("int"))


def approximate_quartile_scores(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``customer_id, r_score, f_score, m_score`` from sketched quartile edges.

    A value scores 1 + the number of edges it exceeds, where edge ``k``
    approximates the value at sorted position ``floor(k (n - 1) / 4)``. The
    frequency order breaks ties by customer id, so its edge is a
    (frequency, customer_id) pair: the frequency comes from one sketch, and
    where the edge falls inside a run of equal frequencies the customer id
    comes from a second sketch over that run. Every step is a one-row
    aggregate over the customer table.
    """
    counts = metrics.agg(
        F.count(F.lit(1)).alias("n_f"), F.count("recency").alias("n_r"), F.count("monetary").alias("n_m")
    ).first()
    n_f, n_r, n_m = int(counts["n_f"]), int(counts["n_r"]), int(counts["n_m"])
    if n_f == 0:
        return metrics.select(
            "customer_id", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")]
        )

    def edges_of(col: str, n: int) -> Column:
        return F.percentile_approx(col, [_fraction(p, max(n, 1)) for p in _edge_targets(max(n, 1))], accuracy)

    found = metrics.agg(
        edges_of("recency", n_r).alias("r_edges"),
        edges_of("frequency", n_f).alias("f_edges"),
        edges_of("monetary", n_m).alias("m_edges"),
    ).first()
    f_edges = list(found["f_edges"])
    targets = _edge_targets(n_f)
    ties = metrics.agg(
        *[F.count_if(F.col("frequency") < F.lit(e)).alias(f"lo{i}") for i, e in enumerate(f_edges)],
        *[F.count_if(F.col("frequency") == F.lit(e)).alias(f"eq{i}") for i, e in enumerate(f_edges)],
    ).first()
    runs = [(int(ties[f"lo{i}"]), int(ties[f"eq{i}"])) for i in range(3)]
    id_sketches = [
        F.percentile_approx(
            F.when(F.col("frequency") == F.lit(f_edges[i]), F.col("customer_id")), _fraction(targets[i] - lo, eq), accuracy
        ).alias(f"id{i}")
        for i, (lo, eq) in enumerate(runs)
        if 0 <= targets[i] - lo < eq
    ]
    ids = metrics.agg(*id_sketches).first() if id_sketches else None

    def beyond_frequency_edge(i: int) -> Column:
        e = F.lit(f_edges[i])
        lo, eq = runs[i]
        within = targets[i] - lo
        if within >= eq:
            # The edge lies after the whole run of equal frequencies.
            return F.col("frequency") > e
        if within < 0:
            # The edge lies before the run.
            return F.col("frequency") >= e
        return (F.col("frequency") > e) | ((F.col("frequency") == e) & (F.col("customer_id") > F.lit(ids[f"id{i}"])))

    f_above = [F.when(beyond_frequency_edge(i), 1).otherwise(0) for i in range(3)]
    r_quartile = _above_edges("recency", found["r_edges"]) if n_r else F.lit(None).cast("int")
    m_quartile = _above_edges("monetary", found["m_edges"]) if n_m else F.lit(None).cast("int")
    return metrics.select(
        "customer_id",
        (5 - r_quartile).cast("int").alias("r_score"),
        (1 + f_above[0] + f_above[1] + f_above[2]).cast("int").alias("f_score"),
        m_quartile.alias("m_score"),
    )
