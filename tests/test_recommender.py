"""ALS on planted preferences, and the operators around the model.

The ratings are made up for the test: 40 customers and 30 products, rating 5
when customer and product ids have the same parity and 1 otherwise.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.operators import interactions, recommender


def _planted(spark):
    rows = [(c, f"P{p:02d}", 5 if c % 2 == p % 2 else 1) for c in range(40) for p in range(30)]
    return spark.createDataFrame(rows, "customer_id long, stock_code string, rating long")


def test_planted_preferences_are_recovered(spark):
    ratings = _planted(spark)
    triples = ratings.select("customer_id", "stock_code", F.col("rating").alias("quantity"))
    customers = interactions.customer_index(triples)
    products = interactions.product_index(triples)
    matrix = interactions.with_split(interactions.rating_matrix(ratings, customers, products)).cache()
    train = matrix.where("split = 'train'")
    test = matrix.where("split = 'test'")
    model = recommender.fit_als(train, recommender.AlsParams(blocks=2))
    error = recommender.rmse(recommender.predict(model, test)).first().rmse
    baseline = recommender.mean_predictor_error(matrix).first().rmse_all
    assert error < baseline / 5

    recs = recommender.decode_recommendations(
        recommender.flatten_recommendations(recommender.recommend_top_n(model, matrix.select("user_idx"), 10)),
        customers,
        products,
    ).collect()
    assert {r.customer_id for r in recs} == set(range(40))
    for r in recs:
        assert int(r.stock_code[1:]) % 2 == r.customer_id % 2
    assert all(1 <= r.rank <= 10 for r in recs)

    factors = recommender.factor_table(model, customers, products).collect()
    assert len(factors) == 70 and all(len(f.features) == 20 and min(f.features) >= 0 for f in factors)


def test_decode_keeps_customer_zero_and_drops_unknown_indices(spark):
    nested = spark.createDataFrame(
        [(0, [(0, 1.5), (-1, 9.0), (1, 0.5)]), (5, [(0, 1.0)])],
        "user_idx int, recommendations array<struct<item_idx:int, rating:float>>",
    )
    customers = spark.createDataFrame([(0, 0)], "customer_id long, user_idx int")
    products = spark.createDataFrame([("", 0), ("B", 1)], "stock_code string, item_idx int")
    out = recommender.decode_recommendations(recommender.flatten_recommendations(nested), customers, products)
    got = sorted((r.customer_id, r.stock_code, r.predicted_rating, r.rank) for r in out.collect())
    assert got == [(0, "", 1.5, 1), (0, "B", 0.5, 3)]


def test_split_is_stable_and_about_eighty_percent(spark):
    ratings = _planted(spark)
    a = {(r.customer_id, r.stock_code): r.split for r in interactions.with_split(ratings).collect()}
    b = {(r.customer_id, r.stock_code): r.split for r in interactions.with_split(ratings.repartition(7)).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "train") / len(a)
    assert 0.7 < share < 0.9


def test_random_split_is_an_option(spark):
    ratings = _planted(spark)
    split = interactions.with_random_split(ratings).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in split}
    assert set(counts) == {"train", "test"} and sum(counts.values()) == 1200
    assert 0.7 < counts["train"] / 1200 < 0.9


def _sales(spark):
    """Sales that give the planted ratings: a rating is a number of distinct quantities."""
    return _planted(spark).select("customer_id", "stock_code", F.explode(F.sequence(F.lit(1), F.col("rating"))).alias("quantity"))


def test_tuning_chooses_by_validation_pairs_only(spark):
    from basketry.plans.recommend import ratings_from_clean, tuned

    data = ratings_from_clean(_sales(spark))
    rows = tuned(data, ranks=(2, 4), reg_params=(0.01, 2.0)).collect()
    assert [(r.rank, r.reg_param) for r in rows] == [(2, 0.01), (2, 2.0), (4, 0.01), (4, 2.0)]
    (best,) = [r for r in rows if r.chosen]
    assert best.validation_rmse == min(r.validation_rmse for r in rows) and best.reg_param == 0.01
    assert [r.test_rmse is None for r in rows] == [not r.chosen for r in rows]
    assert best.test_rmse < 0.5 < recommender.mean_predictor_error(data.matrix).first().rmse_all
    assert 0 < rows[0].validation_pairs < data.train.count() / 3

    # Other test ratings lead to the same choice, and only change its reported error.
    matrix = data.matrix.withColumn("rating", F.when(F.col("split") == "test", F.lit(1)).otherwise(F.col("rating")))
    again = tuned(type(data)(data.triples, data.customers, data.products, matrix), ranks=(2, 4), reg_params=(0.01, 2.0)).collect()
    assert [tuple(r)[:5] for r in again] == [tuple(r)[:5] for r in rows]


def test_tuning_hashes_each_pair_once(spark, monkeypatch):
    from basketry.plans.recommend import ratings_from_clean, tuned

    data = ratings_from_clean(_sales(spark))
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def number(customer):
        hashed.add(1)
        return customer * 100

    monkeypatch.setattr(interactions, "split_hash", lambda: number("customer_id"))
    tuned(data, ranks=(2,), reg_params=(0.1,))
    assert hashed.value == data.train.count()


def test_changed_ratings_lead_to_a_new_model(spark):
    """The second fit is reused; one more sale is enough for another."""
    from basketry.plans.recommend import ratings_from_clean, trained_model

    sales = [(100 + i % 7, f"P{i % 5}", i % 3 + 1) for i in range(60)]
    schema = "customer_id bigint, stock_code string, quantity bigint"
    same = [trained_model(ratings_from_clean(spark.createDataFrame(sales, schema))) for _ in range(2)]
    changed = trained_model(ratings_from_clean(spark.createDataFrame([*sales, *((200, f"P{i}", 9) for i in range(5))], schema)))
    users = [model.userFactors.count() for model in (*same, changed)]
    assert same[0].uid == same[1].uid != changed.uid and users[0] < users[2]


@pytest.mark.parametrize("items, n", [(1, 3), (70, 10), (5000, 10)])
def test_best_items_are_the_true_top(items, n):
    rng = np.random.default_rng(items)
    users, products = rng.random((150, 4), np.float32), rng.random((items, 4), np.float32)
    users[7] = 0  # all products score alike
    places, scores = recommender.best_items(users, products, n)
    every = users @ products.T
    assert np.allclose(np.take_along_axis(every, places, 1), scores) and all(len({*row}) == min(n, items) for row in places)
    assert np.allclose(np.sort(scores, axis=1), np.sort(every, axis=1)[:, -n:])


def test_top_n_is_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommender, "USERS_PER_BLOCK", 7)
    monkeypatch.setattr(recommender, "ITEMS_PER_BLOCK", 4)
    rng = np.random.default_rng(1)
    factors = [[(i, row.tolist()) for i, row in enumerate(rng.random((n, 3), np.float32))] for n in (20, 11)]

    class Model:
        userFactors, itemFactors = (spark.createDataFrame(rows, "id int, features array<float>") for rows in factors)

    asked = spark.createDataFrame([(i,) for i in [*range(1, 20), 5, 99]], "user_idx int")  # one twice, one unknown
    rows = recommender.recommend_top_n(Model, asked, 5).collect()
    assert sorted(r.user_idx for r in rows) == [*range(1, 20)]
    for row in rows:
        scores = {i: float(np.dot(factors[0][row.user_idx][1], item)) for i, item in factors[1]}
        assert [r.item_idx for r in row.recommendations] == sorted(scores, key=scores.get, reverse=True)[:5]
        assert all(abs(scores[r.item_idx] - r.rating) < 1e-5 for r in row.recommendations)
