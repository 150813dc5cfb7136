"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.workspace import checkpoint_root, table_path


def _poisson_quantile(rate: Column, uniform: Column) -> Column:
    """The least k whose cumulative Poisson probability exceeds ``uniform``.

    Counts beyond the last step have a probability below 1e-15.
    """
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("k"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        reached = state["below"] <= uniform
        return F.struct(
            log_p.alias("log_p"),
            (state["below"] + F.exp(log_p)).alias("below"),
            (state["k"] + reached.cast("int")).alias("k"),
        )

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["k"])).otherwise(0)


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """How often a document of each ``source`` is repeated on average, so that characters meet the target weights.

    Without ``weights`` all sources weigh the same. A source without a weight, or without any character, has rate 0.
    The mix is as long as the input.
    """
    lengths = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    # A source without characters can't meet its weight; the others share it.
    weighed = lengths.withColumn("weight", F.when(F.col("chars") > 0, weight).otherwise(F.lit(0.0))).checkpoint()
    totals = weighed.agg(F.struct(F.sum("chars").alias("chars"), F.sum("weight").alias("weight"))).scalar()
    rate = totals["chars"] * F.try_divide("weight", totals["weight"]) / F.col("chars")
    return weighed.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources meet ``weights``, in an order shuffled over all partitions.

    A document is repeated k times, where k is the Poisson quantile, at its source's mean rate, of a uniform number
    hashed from ``seed``, doc_id and text. The same input gives the same mix on any cluster. Returns the columns of
    ``docs`` and ``repetition`` (1, 2, ...), which replaces a column of that name.

    A null source is a source of its own. Rows that repeat doc_id and text get the same number of repetitions each.
    """
    checkpoint_root(docs.sparkSession)
    rates = source_rates(docs, weights).withColumnRenamed("source", "of").checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    count = _poisson_quantile(F.col("rate"), uniform)
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of"))).select("doc", "draw", count.alias("count"))
    copies = drawn.where("count > 0").select("doc", "draw", F.explode(F.sequence(F.lit(1), "count")).alias("repetition"))
    place = F.xxhash64("draw", "repetition")
    dealt = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return dealt.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "repetition"), "repetition")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with every source at the same share of characters."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
