"""Recommendation jobs: ratings, dictionaries, training, evaluation and storage.

The fitted model is saved under the configured checkpoint folder, keyed by the
ratings it was fitted on and the ALS settings, so the evaluation, prediction
and recommendation jobs of one data set share a single fit, and changed data
lead to a new one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import interactions as ix
from basketry.operators import recommender as rec
from basketry.plans.ingest import clean_lines
from basketry.plans.workspace import checkpoint_root, finished_writes, lasting_root, read_snapshot, run_folder, write_snapshot
from basketry.schema import EXPORT_TABLES

log = logging.getLogger(__name__)

# One in so many training pairs is held back to compare settings.
VALIDATION_FOLDS = 5


@dataclass(frozen=True)
class RatingsData:
    """Everything the recommender is trained from, materialized once."""

    triples: DataFrame
    customers: DataFrame
    products: DataFrame
    matrix: DataFrame  # user_idx, item_idx, rating, customer_id, stock_code, split

    @property
    def train(self) -> DataFrame:
        return self.matrix.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.matrix.where(F.col("split") == "test")


def ratings_from_clean(clean: DataFrame) -> RatingsData:
    """Triples, dictionaries and the split rating matrix.

    The triples and the matrix are checkpointed; both dictionaries come from
    one checkpointed distributed sort and only add a broadcast of range offsets.
    """
    checkpoint_root(clean.sparkSession)
    triples = ix.distinct_interactions(clean).checkpoint(eager=True)
    customers, products = ix.dictionaries(triples)
    matrix = ix.with_split(ix.rating_matrix(ix.interaction_ratings(triples), customers, products)).checkpoint(eager=True)
    return RatingsData(triples, customers, products, matrix)


def ratings_data(spark: SparkSession, data_dir: str) -> RatingsData:
    return ratings_from_clean(clean_lines(spark, data_dir))


def interaction_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, product, quantity) triples of the clean transactions."""
    return ix.distinct_interactions(clean_lines(spark, data_dir))


def pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating per (customer, product): number of distinct quantities bought."""
    return ix.interaction_ratings(interaction_triples(spark, data_dir))


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return interaction_triples(spark, data_dir).checkpoint(eager=True)


def customer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense customer index, most triples first."""
    return ix.customer_index(_triples(spark, data_dir))


def product_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense product index, most triples first."""
    return ix.product_index(_triples(spark, data_dir))


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their hash-based ``train``/``test`` split."""
    return ix.with_split(pair_ratings(spark, data_dir)).select("customer_id", "stock_code", "rating", "split")


def baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of predicting the mean training rating."""
    checkpoint_root(spark)
    return rec.mean_predictor_error(ratings_split(spark, data_dir).checkpoint(eager=True))


def recommender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with ratings, customers served (with a training pair) and unserved."""
    return ix.coverage(ratings_split(spark, data_dir))


def build_rating_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer index, product index and rating tables to a new folder; return the ratings."""
    target = out_dir or run_folder(spark, "ratings")
    data = ratings_data(spark, data_dir)
    data.customers.select("customer_id", "user_idx").write.parquet(f"{target}/customer_index")
    data.products.select("stock_code", "item_idx").write.parquet(f"{target}/product_index")
    data.matrix.select("user_idx", "item_idx", "rating").write.parquet(f"{target}/ratings")
    return spark.read.parquet(f"{target}/ratings")


def _model_key(data: RatingsData, params: rec.AlsParams) -> str:
    """Names the training pairs with their indices, in any order, and the settings."""
    row = F.xxhash64("user_idx", "item_idx", "rating", "customer_id", "stock_code")
    pairs = data.train.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(F.pmod(row, F.lit(1 << 31))).alias("s")).first()
    return hashlib.sha1(repr((tuple(pairs), params)).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class SavedModel:
    """A fitted model on storage, with the customer and product dictionaries it belongs to."""

    path: str

    def load(self) -> ALSModel:
        return ALSModel.load(f"{self.path}/model")

    def customers(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/customers")

    def products(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/products")


def saved_model(data: RatingsData, params: rec.AlsParams = rec.AlsParams(), refit: bool = False) -> SavedModel:
    """The ALS model of these ratings: found if any session has saved it, else fitted and saved.

    Models lie under the configured checkpoint folder, named by the ratings
    they were fitted on. ``refit`` fits anew and saves beside the others.
    """
    spark = data.matrix.sparkSession
    models = f"{lasting_root(spark).rstrip('/')}/basketry/models/als-{_model_key(data, params)}"
    saved = [] if refit else finished_writes(spark, f"{models}/*/done")
    if saved:
        return SavedModel(saved[-1].removesuffix("/done"))
    model = SavedModel(f"{models}/{uuid.uuid4().hex}")  # jobs that fit the same ratings at once save side by side
    rec.fit_als(data.train, params).save(f"{model.path}/model")
    data.customers.select("customer_id", "user_idx").write.parquet(f"{model.path}/customers")
    data.products.select("stock_code", "item_idx").write.parquet(f"{model.path}/products")
    spark.range(1).write.parquet(f"{model.path}/done")  # last, so a half-written model is never loaded
    return model


def trained_model(data: RatingsData, params: rec.AlsParams = rec.AlsParams(), refit: bool = False) -> ALSModel:
    """The model that :func:`saved_model` finds or fits."""
    return saved_model(data, params, refit).load()


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the model and report train, test and predicted pairs and hold-out RMSE."""
    data = ratings_data(spark, data_dir)
    model = trained_model(data)
    predictions = rec.predict(model, data.test)
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    scored = predictions.select(F.struct(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))).scalar()
    return data.matrix.agg(
        F.count_if(F.col("split") == "train").alias("train_pairs"),
        F.count_if(F.col("split") == "test").alias("test_pairs"),
    ).select("train_pairs", "test_pairs", scored["n"].alias("predicted_pairs"), scored["rmse"].alias("rmse"))


def tuned(data: RatingsData, ranks: Sequence[int] = (10, 20), reg_params: Sequence[float] = (0.01, 0.1, 1.0)) -> DataFrame:
    """Compare model settings on held-back training ratings, and measure the best on the test pairs.

    A fifth of the training pairs, by their hash, is for validation, the rest for fitting. Returns one row per rank
    and regularisation: ``rank, reg_param, validation_pairs, validation_rmse, chosen, test_rmse``. The lowest error
    wins; among equals, or without validation pairs, the lower rank and then the stronger regularisation. The chosen
    settings are then fitted on all training pairs. That model is saved, and only it sees the test pairs.
    """
    hashed = data.train.withColumn("held_back", F.floor(ix.split_hash() / 100) % VALIDATION_FOLDS == 0).checkpoint()
    validation, fitting = hashed.where("held_back"), hashed.where("not held_back")
    rows = []
    for rank, reg_param in itertools.product(ranks, reg_params):
        params = rec.AlsParams(rank=rank, reg_param=reg_param)
        n, error = 0, None
        if not fitting.isEmpty():
            err = F.col("rating").cast("double") - F.col("prediction").cast("double")
            n, error = rec.predict(rec.fit_als(fitting, params), validation).agg(F.count(F.lit(1)), F.sqrt(F.avg(err * err))).first()
        rows.append((params, n, error))
    best = min(rows, key=lambda row: (row[2] is None, row[2] or 0.0, row[0].rank, -row[0].reg_param))[0]
    test_error = None
    if not data.train.isEmpty():
        test_error = rec.rmse(rec.predict(trained_model(data, best), data.test)).first()["rmse"]
    report = [(p.rank, p.reg_param, n, error, p == best, test_error if p == best else None) for p, n, error in rows]
    schema = "rank int, reg_param double, validation_pairs bigint, validation_rmse double, chosen boolean, test_rmse double"
    return data.matrix.sparkSession.createDataFrame(report, schema)


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of six model settings on held-back training ratings, and that of the best on the test pairs."""
    return tuned(ratings_data(spark, data_dir))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every test pair whose customer and product occur in training."""
    data = ratings_data(spark, data_dir)
    model = trained_model(data)
    return rec.predict(model, data.test).select("customer_id", "stock_code", "rating", "prediction")


def model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the model and return its saved customer and product factors."""
    data = ratings_data(spark, data_dir)
    model = trained_model(data)
    target = f"{run_folder(spark, 'als_factors')}/factors"
    rec.factor_table(model, data.customers, data.products).write.parquet(target)
    return spark.read.parquet(target)


def top_recommendations(data: RatingsData, model: ALSModel, n: int = 10) -> DataFrame:
    """Top-``n`` products per rated customer under original ids (unserved customers get none)."""
    nested = rec.recommend_top_n(model, data.matrix.select("user_idx"), n)
    return rec.decode_recommendations(rec.flatten_recommendations(nested), data.customers, data.products)


def recommendations_table(spark: SparkSession) -> str:
    """Where recommendations are stored unless a job is given another place."""
    return f"{lasting_root(spark).rstrip('/')}/basketry/recommendations"


def store_top_recommendations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Recommend ten products to every rated customer and store them as a new snapshot of ``table``.

    The new snapshot replaces the previous run's rows for readers; earlier
    snapshots stay on storage.
    """
    data = ratings_data(spark, data_dir)
    model = trained_model(data)
    target = table or recommendations_table(spark)
    generated_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    recs = top_recommendations(data, model).withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
    stored = read_snapshot(spark, target, write_snapshot(recs, target))
    reach = ix.coverage(data.matrix).first()
    log.info(
        "recommendations stored at %s: %s customers indexed, %s served",
        target,
        reach["indexed_customers"],
        reach["served_customers"],
    )
    return stored.select("customer_id", "stock_code", "predicted_rating", "rank", "generated_at")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store recommendations and measure their held-out hits, recall and NDCG against the ten most popular products."""
    stored = store_top_recommendations(spark, data_dir)
    return rec.ranking_quality(ratings_split(spark, data_dir), stored)
