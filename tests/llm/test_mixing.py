"""Mixing: shares meet their targets, repetitions follow the Poisson law, odd rows are defined."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from basketry.llm.mixing import mix_sources


def corpus(spark, n=20_000):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("s"), F.col("id") % 5)).otherwise(None)
    text = F.repeat(F.lit("ab "), (F.col("id") % 7 + 1).cast("int"))
    return spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"), F.lit(0).alias("draw"))


def test_shares_meet_weights(spark):
    weights = {"hot": 1.0, "s1": 2.0, None: 1.0}
    mixed = mix_sources(corpus(spark), weights)
    assert mixed.columns == ["doc_id", "text", "source", "draw", "repetition"]
    chars = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    total = sum(chars.values())
    assert chars.keys() == weights.keys()
    for source, weight in weights.items():
        assert abs(chars[source] / total - weight / 4) < 0.02


def test_repetitions_are_poisson(spark):
    one = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit("s").alias("source"))
    counts = Counter(r["n"] for r in mix_sources(one).groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    for k in range(1, 5):
        assert abs(counts[k] / 30_000 - math.exp(-1) / math.factorial(k)) < 0.01


def test_same_mix_on_any_layout(spark):
    docs = corpus(spark, 500)
    key = lambda df: sorted((r.doc_id, r.repetition) for r in df.collect())
    assert key(mix_sources(docs.repartition(7))) == key(mix_sources(docs.coalesce(1)))


def test_order_is_shuffled(spark):
    ids = [r.doc_id for r in mix_sources(corpus(spark, 2000).coalesce(1)).collect()]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.4 < rising < 0.6


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, repetition string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, "a", "x"), (None, "", None, "x")], schema)).count() == 0
    rare = spark.createDataFrame([(i, "ab" * 5000, "long", "x") for i in range(50)] + [(99, "ab", "short", "x")], schema)
    n = mix_sources(rare).where("source = 'short'").count()
    assert 120_000 < n < 130_000  # one short document makes up half of the mix
