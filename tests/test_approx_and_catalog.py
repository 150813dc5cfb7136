"""Approximate reports and the serving operators on small built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from basketry.functions.quartiles import quartile
from basketry.operators import approx, rfm

CLEAN_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_ts timestamp, "
    "unit_price decimal(18,4), customer_id bigint, country string, total_amount decimal(38,4)"
)


def _clean(spark, n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cid = 10101 if i % 3 == 0 else rng.randint(1, 200)
        ts = None if i % 97 == 0 else dt.datetime(2011, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))
        code = rng.choice(["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L"]) + str(rng.randint(0, 3))
        q = rng.randint(1, 5)
        rows.append((f"I{rng.randint(0, 600)}", code, "d", q, ts, Decimal("1.5000"), cid, "UK", Decimal(q) * Decimal("1.5")))
    return spark.createDataFrame(rows, CLEAN_SCHEMA), rows


def test_sketch_estimates_are_exact_on_small_groups(spark):
    clean, rows = _clean(spark)
    est = {r.customer_id: r.frequency_estimate for r in approx.customer_frequency_estimates(clean).collect()}
    exact = {}
    for r in rows:
        exact.setdefault(r[6], set()).add(r[0])
    assert est == {c: len(v) for c, v in exact.items()}

    months = {r.month: r.customers_estimate for r in approx.distinct_customers_estimate(clean).collect()}
    by_month = {}
    for r in rows:
        if r[4] is not None:
            by_month.setdefault(r[4].strftime("%Y-%m"), set()).add(r[6])
    assert months == {**{m: len(v) for m, v in by_month.items()}, None: len({r[6] for r in rows})}

    top = {r.stock_code: r.lines_estimate for r in approx.top_products_estimate(clean).collect()}
    counts = {}
    for r in rows:
        counts[r[1]] = counts.get(r[1], 0) + 1
    assert top == dict(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10])


def test_sketched_quartiles_match_exact_on_small_bases(spark):
    clean, _ = _clean(spark)
    metrics = rfm.rfm_metrics(clean).checkpoint()
    exact = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in rfm.quartile_scores(metrics).collect()}
    sketched = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in approx.approximate_quartile_scores(metrics).collect()}
    assert sketched == exact


def test_quartile_of_literal_counts(spark):
    df = spark.createDataFrame([(r,) for r in range(1, 9)], "r long")
    got = [row.q for row in df.select(quartile("r", 8).alias("q")).orderBy("r").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4, 4]


def test_invoice_counts_up_to_a_hundred_are_exact_for_many_customers(spark):
    lines = spark.range(2_000_000).selectExpr("id % 20000 AS customer_id", "concat('I', id) AS invoice_no")
    counts = approx.customer_frequency_estimates(lines).groupBy("frequency_estimate").count().collect()
    assert [tuple(r) for r in counts] == [(100, 20_000)]


def _skewed_joins(df) -> int:
    """Skewed joins in the plan that Spark ended with."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")
