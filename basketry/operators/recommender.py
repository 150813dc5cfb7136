"""Alternating-least-squares recommendations with Spark MLlib.

The model is MLlib's ``ALS``: explicit ratings, non-negative factors of rank
20, 10 iterations, regularisation 0.01 and a fixed seed. Customers or
products unseen in training get no prediction (cold-start rows are dropped).
For top-n lists, blocks of customers' factors are multiplied with blocks of
products' factors. Each product of blocks keeps ``n`` items per customer, so no
(user, item) pair table is ever materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.plans.workspace import checkpoint_root

USERS_PER_BLOCK, ITEMS_PER_BLOCK = 1 << 12, 1 << 16
# Users scored in one go, and items of which the best is found first.
_USERS_AT_ONCE, _GROUP = 64, 64


@dataclass(frozen=True)
class AlsParams:
    """ALS settings; ``blocks`` defaults to the session's parallelism."""

    rank: int = 20
    max_iter: int = 10
    reg_param: float = 0.01
    alpha: float = 0.01
    nonnegative: bool = True
    implicit_prefs: bool = False
    seed: int = 42
    blocks: int | None = None
    checkpoint_interval: int = 5


def fit_als(train: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit ALS on ``user_idx, item_idx, rating`` rows."""
    blocks = params.blocks or train.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        alpha=params.alpha,
        nonnegative=params.nonnegative,
        implicitPrefs=params.implicit_prefs,
        seed=params.seed,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=params.checkpoint_interval,
    )
    return als.fit(train.select("user_idx", "item_idx", F.col("rating").cast("float").alias("rating")))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (float) to pairs whose customer and product the model knows; drop the rest."""
    return model.transform(pairs)


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row with the root-mean-square error (null when there are no rows)."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def mean_predictor_error(split_ratings: DataFrame) -> DataFrame:
    """Hold-out error of always predicting the mean training rating.

    One row: ``mean_rating, test_pairs, predicted_pairs, rmse_all,
    rmse_predicted``, where predicted pairs are test pairs whose customer and
    product both occur in training. The known customers and products are
    checkpointed, so that Spark can split the pairs of a best-selling product.
    """
    checkpoint_root(split_ratings.sparkSession)
    train = split_ratings.where(F.col("split") == "train")
    test = split_ratings.where(F.col("split") == "test")
    mean = train.agg(F.avg(F.col("rating").cast("double"))).scalar()
    users = train.select("customer_id").distinct().withColumn("_u", F.lit(True)).checkpoint()
    items = train.select("stock_code").distinct().withColumn("_i", F.lit(True)).checkpoint()
    flagged = test.join(users, "customer_id", "left").join(items, "stock_code", "left")
    known = F.col("_u").isNotNull() & F.col("_i").isNotNull()
    sq = F.pow(F.col("rating").cast("double") - mean, 2)
    stats = flagged.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.count_if(known).alias("predicted_pairs"),
        F.sqrt(F.avg(sq)).alias("rmse_all"),
        F.sqrt(F.avg(F.when(known, sq))).alias("rmse_predicted"),
    )
    return stats.select(mean.alias("mean_rating"), "test_pairs", "predicted_pairs", "rmse_all", "rmse_predicted")


def best_items(users: np.ndarray, items: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``n`` items (all, if fewer) with the highest scores for each user, in no fixed order.

    Both arrays have one row of factors each. The best items lie in the ``n`` groups with the highest maxima, so
    only these groups are looked at item by item.
    """
    n, groups = min(n, len(items)), -(-len(items) // _GROUP)
    factors = np.zeros((users.shape[1], groups * _GROUP), np.float32)
    factors[:, : len(items)] = items.T
    places, found = np.empty((len(users), n), np.int64), np.empty((len(users), n), np.float32)
    for begin in range(0, len(users), _USERS_AT_ONCE):
        own = slice(begin, begin + _USERS_AT_ONCE)
        scores = users[own] @ factors
        scores[:, len(items) :] = -np.inf
        if n < groups:
            highest = scores.reshape(len(scores), _GROUP, groups).max(axis=1)
            near = np.argpartition(highest, -n, axis=1)[:, -n:, None] + np.arange(_GROUP) * groups
            near = near.reshape(len(scores), -1)
            scores = np.take_along_axis(scores, near, 1)
        else:
            near = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
        best = np.argpartition(scores, -n, axis=1)[:, -n:]
        places[own], found[own] = np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1)
    return places, found


def _factor_blocks(factors: DataFrame, size: int, side: str) -> DataFrame:
    """One row, with the ids and the factors of all its members, for about ``size`` rows of ``id, features``."""
    blocks = max(1, -(-factors.count() // size))
    members = factors.groupBy(F.pmod("id", F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "features")).alias("rows"))
    # A number of partitions of its own: by their size alone, many blocks would share a task.
    return members.repartition(blocks, "block").select(F.col("rows.id").alias(side), F.col("rows.features").alias(f"{side}_factors"))


def _best_of_blocks(n: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            users, items = (pair.column(side).flatten().to_numpy() for side in ("users", "items"))
            factors = (pair.column(f"{side}_factors").flatten().flatten().to_numpy() for side in ("users", "items"))
            places, scores = best_items(*(f.reshape(len(ids), -1) for f, ids in zip(factors, (users, items))), n)
            best = pa.StructArray.from_arrays([pa.array(-scores.ravel()), pa.array(items[places.ravel()])], ["below", "item_idx"])
            offsets = np.arange(len(users) + 1, dtype=np.int32) * places.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(users), pa.ListArray.from_arrays(pa.array(offsets), best)], ["user_idx", "best"])

    return score


def recommend_top_n(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """Per known user of ``users`` (``user_idx``): the ``n`` best items, bought or not.

    Returns ``user_idx, recommendations array<struct<item_idx, rating>>``, highest rating first.
    """
    wanted = model.userFactors.join(users.select(F.col("user_idx").alias("id")).distinct(), "id", "left_semi")
    pairs = _factor_blocks(wanted, USERS_PER_BLOCK, "users").crossJoin(_factor_blocks(model.itemFactors, ITEMS_PER_BLOCK, "items"))
    scored = pairs.mapInArrow(_best_of_blocks(n), "user_idx int, best array<struct<below: float, item_idx: int>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, n)
    rating = lambda entry: F.struct(entry["item_idx"].alias("item_idx"), (-entry["below"]).alias("rating"))
    return scored.groupBy("user_idx").agg(F.transform(best, rating).alias("recommendations"))


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """One row per list entry: ``user_idx, item_idx, predicted_rating (double), rank`` (from 1)."""
    return nested.select(
        "user_idx", F.posexplode("recommendations").alias("_pos", "_rec")
    ).select(
        "user_idx",
        F.col("_rec.item_idx").alias("item_idx"),
        F.col("_rec.rating").cast("double").alias("predicted_rating"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def decode_recommendations(flat: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Map indices back to ``customer_id`` and ``stock_code``; entries without a match are dropped.

    Customer 0 and empty codes are ordinary ids and are kept.
    """
    return (
        flat.join(customers.select("user_idx", "customer_id"), "user_idx")
        .join(products.select("item_idx", "stock_code"), "item_idx")
        .select("customer_id", "stock_code", "predicted_rating", "rank")
    )


def factor_table(model: ALSModel, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The model's factors under original ids: ``side, customer_id, stock_code, features``."""
    users = model.userFactors.join(customers.select("user_idx", "customer_id"), F.col("id") == F.col("user_idx")).select(
        F.lit("customer").alias("side"), "customer_id", F.lit(None).cast("string").alias("stock_code"), "features"
    )
    items = model.itemFactors.join(products.select("item_idx", "stock_code"), F.col("id") == F.col("item_idx")).select(
        F.lit("product").alias("side"), F.lit(None).cast("bigint").alias("customer_id"), "stock_code", "features"
    )
    return users.unionByName(items)


def ranking_quality(split_ratings: DataFrame, recs: DataFrame, n: int = 10) -> DataFrame:
    """How many held-out purchases the recommended products contain, against the ``n`` most popular products.

    ``split_ratings`` has one row per customer and product, with ``split``;
    ``recs`` has ``customer_id, stock_code, rank``. Customers with both a
    training and a test pair are judged. One row: ``customers``, then for
    the model's list and for the popular one ``hits``, the mean ``recall``
    and the mean ``ndcg`` (a hit at rank r gains 1 / log2(r + 1)).
    """
    bought = split_ratings.where(F.col("split") == "train").groupBy("stock_code").agg(F.count(F.lit(1)).alias("pairs"))
    best = bought.orderBy(F.desc("pairs"), "stock_code").limit(n)
    popular = best.select(
        "stock_code", F.row_number().over(Window.orderBy(F.desc("pairs"), "stock_code")).alias("popular_rank")
    )
    listed = recs.where(F.col("rank") <= n).select("customer_id", "stock_code", F.col("rank").alias("model_rank"))
    # The popular list has n rows.
    pairs = split_ratings.join(listed, ["customer_id", "stock_code"], "left").join(F.broadcast(popular), "stock_code", "left")
    tested = F.col("split") == "test"
    gain = lambda rank: F.coalesce(F.sum(F.when(tested, 1 / F.log2(F.col(rank) + 1))), F.lit(0.0))
    per_customer = pairs.groupBy("customer_id").agg(
        F.count_if(~tested).alias("trained"),
        F.count_if(tested).alias("tested"),
        *[F.count_if(tested & F.col(f"{name}_rank").isNotNull()).alias(f"{name}_hits") for name in ("model", "popular")],
        *[gain(f"{name}_rank").alias(f"{name}_gain") for name in ("model", "popular")],
    )
    reachable = F.sequence(F.lit(1), F.least("tested", F.lit(n)).cast("int"))
    ideal = F.aggregate(reachable, F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1))
    judged = per_customer.where((F.col("trained") > 0) & (F.col("tested") > 0)).withColumn("ideal", ideal)
    measures = [
        measure
        for name in ("model", "popular")
        for measure in (
            F.coalesce(F.sum(f"{name}_hits"), F.lit(0)).alias(f"{name}_hits"),
            F.avg(F.col(f"{name}_hits") / F.col("tested")).alias(f"{name}_recall"),
            F.avg(F.col(f"{name}_gain") / F.col("ideal")).alias(f"{name}_ndcg"),
        )
    ]
    return judged.agg(F.count(F.lit(1)).alias("customers"), *measures)
