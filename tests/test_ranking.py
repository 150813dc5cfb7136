"""Distributed ranks and quartiles against brute force and pandas."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.operators.ranking import ordered_positions, running_total, value_rank


def quartile_py(r: int, n: int) -> int:
    return 1 + sum(1 for k in (1, 2, 3) if 4 * (r - 1) > k * (n - 1))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_quartile_rule_matches_qcut(values):
    s = pd.Series(values)
    try:
        expected = pd.qcut(s, 4, labels=[1, 2, 3, 4]).astype(int).tolist()
    except ValueError:
        return  # qcut refuses repeated edges; the rule then puts ties in the lowest bin
    ranks = s.rank(method="min").astype(int).tolist()
    assert [quartile_py(r, len(values)) for r in ranks] == expected


@pytest.mark.parametrize(
    "values, expected",
    [([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 4]), ([1, 1, 1, 1, 2], [1, 1, 1, 1, 4]), ([7], [1])],
)
def test_quartile_edge_cases(spark, values, expected):
    from basketry.functions.quartiles import quartile

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ranked = value_rank(df, "v", "id", "r")
    n = len(values)
    got = {r.id: r.q for r in ranked.select("id", quartile("r", n).alias("q")).collect()}
    assert [got[i] for i in range(n)] == expected


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_positions_and_ranks_match_brute_force(spark, ranges):
    rng = random.Random(ranges)
    # A third of the rows share one value, to exercise a hot key.
    rows = [(i, 7 if i % 3 == 0 else rng.choice([None, 1, 2, 3, 50, 99])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long")
    positions = {r.id: r.position for r in ordered_positions(df, ["v", "id"], "position", ranges).collect()}
    order = sorted(rows, key=lambda t: (t[1] is not None, t[1] if t[1] is not None else 0, t[0]))
    assert positions == {row[0]: i for i, row in enumerate(order)}

    ranks = {r.id: r.rank for r in value_rank(df, "v", "id", "rank", ranges).collect()}
    values = [v for _, v in rows if v is not None]
    for i, v in rows:
        assert ranks[i] == (None if v is None else 1 + sum(1 for w in values if w < v))


def test_descending_text_order(spark):
    df = spark.createDataFrame([(9, 1), (10, 1), (2, 1), (7, 2)], "cid long, triples long")
    keyed = df.selectExpr("cid", "triples", "CAST(cid AS STRING) AS t")
    from pyspark.sql import functions as F

    out = ordered_positions(keyed, [F.desc("triples"), F.asc("t")], "idx", 2).orderBy("idx").collect()
    assert [r.cid for r in out] == [7, 10, 2, 9]


def test_running_total_across_blocks(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 9)) for i in range(0, 300) if i % 7]
    df = spark.createDataFrame(rows, "batch_id long, rows long")
    got = {r.batch_id: r.total for r in running_total(df, "batch_id", "rows", "total", block=16).collect()}
    acc, expected = 0, {}
    for i, v in rows:
        acc += v
        expected[i] = acc
    assert got == expected


@pytest.mark.parametrize("ranges", [1, 5])
def test_stacked_metric_ranks_match_brute_force(spark, ranges):
    from decimal import Decimal

    from basketry.operators import rfm

    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        rng = random.Random(ranges)
        # A third of the customers share one frequency and one spend, and some have no recency.
        rows = []
        for cid in range(300):
            hot = cid % 3 == 0
            rows.append(
                (
                    cid * 7 - 100,
                    None if cid % 11 == 0 else rng.randint(0, 30),
                    1 if hot else rng.randint(1, 40),
                    Decimal("5.0000") if hot else Decimal(rng.randint(1, 5000)) / 100,
                )
            )
        metrics = spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary decimal(38,4)")
        got = {r.customer_id: r for r in rfm.metric_ranks(metrics).collect()}
        by_freq = sorted(rows, key=lambda t: (t[2], t[0]))
        for cid, rec, freq, mon in rows:
            r = got[cid]
            assert r.frequency_rank == by_freq.index((cid, rec, freq, mon)) + 1
            assert r.recency_rank == (None if rec is None else 1 + sum(1 for t in rows if t[1] is not None and t[1] < rec))
            assert r.monetary_rank == 1 + sum(1 for t in rows if t[3] < mon)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
