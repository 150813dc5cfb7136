"""From clean transactions to the customer-by-product rating matrix.

A rating is the number of **distinct quantities** a customer bought of a
product: the ratings are built from distinct (customer, product, quantity)
triples, so buying 2, 2 and 6 units rates 2.

Customers and products get dense indices from 0, most frequent first
(frequency = number of triples), ties by the id compared as text, so that
customer 10 precedes customer 2. The indices are assigned with the
distributed positions of :mod:`basketry.operators.ranking`; no label list is
ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import ordered_positions

# Seed text of the train/test hash, and the share of pairs kept for training.
SPLIT_SEED = "42"
TRAIN_PERCENT = 80


def distinct_interactions(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code, quantity) triples of clean transactions."""
    return clean.select("customer_id", "stock_code", "quantity").distinct()


def interaction_ratings(triples: DataFrame) -> DataFrame:
    """``rating`` per (customer_id, stock_code): how many distinct quantities were bought."""
    return triples.groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("rating"))


def customer_index(triples: DataFrame) -> DataFrame:
    """``customer_id, triples, user_idx``: dense index by triples desc, then id as text asc."""
    counts = triples.groupBy("customer_id").agg(F.count(F.lit(1)).alias("triples"))
    keyed = counts.withColumn("_text", F.col("customer_id").cast("string"))
    indexed = ordered_positions(keyed, [F.desc("triples"), F.asc("_text")], "_pos")
    return indexed.select("customer_id", "triples", F.col("_pos").cast("int").alias("user_idx"))


def product_index(triples: DataFrame) -> DataFrame:
    """``stock_code, triples, item_idx``: dense index by triples desc, then code asc by code point."""
    counts = triples.groupBy("stock_code").agg(F.count(F.lit(1)).alias("triples"))
    indexed = ordered_positions(counts, [F.desc("triples"), F.asc("stock_code")], "_pos")
    return indexed.select("stock_code", "triples", F.col("_pos").cast("int").alias("item_idx"))


def dictionaries(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer and product dictionaries (as :func:`customer_index` and :func:`product_index`) from one sort.

    Both are stacked into one table of (dictionary, triples, id as text)
    rows and sorted once: customers come first, so a product's index is its
    position minus the number of customers.
    """
    customers = triples.groupBy("customer_id").agg(F.count(F.lit(1)).alias("triples"))
    products = triples.groupBy("stock_code").agg(F.count(F.lit(1)).alias("triples"))
    stacked = customers.select(
        F.lit(0).alias("_dict"), "triples", F.col("customer_id").cast("string").alias("_text"), "customer_id",
        F.lit(None).cast("string").alias("stock_code"),
    ).unionByName(
        products.select(
            F.lit(1).alias("_dict"), "triples", F.col("stock_code").alias("_text"),
            F.lit(None).cast("bigint").alias("customer_id"), "stock_code",
        )
    )
    positioned = ordered_positions(stacked, [F.asc("_dict"), F.desc("triples"), F.asc("_text")], "_pos")
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    customer_index_df = positioned.where(F.col("_dict") == 0).select(
        "customer_id", "triples", F.col("_pos").cast("int").alias("user_idx")
    )
    product_index_df = positioned.where(F.col("_dict") == 1).select(
        "stock_code", "triples", (F.col("_pos") - n_customers).cast("int").alias("item_idx")
    )
    return customer_index_df, product_index_df


def rating_matrix(ratings: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Ratings under dense indices: ``user_idx, item_idx, rating`` plus the original ids.

    Both lookups are equi-joins on the id; adaptive execution broadcasts a
    dictionary when its measured size allows and splits skewed keys otherwise.
    """
    return (
        ratings.join(customers.select("customer_id", "user_idx"), "customer_id")
        .join(products.select("stock_code", "item_idx"), "stock_code")
        .select("user_idx", "item_idx", "rating", "customer_id", "stock_code")
    )


def split_hash(customer_id: Column | str = "customer_id", stock_code: Column | str = "stock_code", seed: str = SPLIT_SEED) -> Column:
    """First eight hex digits of MD5('seed|customer_id|stock_code') as an unsigned number."""
    cid = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    code = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    digest = F.md5(F.concat(F.lit(f"{seed}|"), cid.cast("string"), F.lit("|"), code))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def with_split(ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``split``: ``'train'`` when the pair's hash mod 100 is below ``train_percent``, else ``'test'``.

    The split depends only on the pair, never on partitioning or row order.
    """
    in_train = (split_hash(seed=seed) % 100) < train_percent
    return ratings.withColumn("split", F.when(in_train, F.lit("train")).otherwise(F.lit("test")))


def with_random_split(ratings: DataFrame, train_fraction: float = TRAIN_PERCENT / 100, seed: int = int(SPLIT_SEED)) -> DataFrame:
    """Add ``split`` drawn with Spark's seeded ``rand``, as ``DataFrame.randomSplit`` does.

    Unlike :func:`with_split`, which pair lands where depends on how the
    ratings are partitioned, so the result can change between clusters.
    """
    return ratings.withColumn(
        "split", F.when(F.rand(seed) < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    )


def coverage(split_ratings: DataFrame) -> DataFrame:
    """One row: customers with a rating, customers with a training pair, and the difference."""
    per_customer = split_ratings.groupBy("customer_id").agg(
        F.max(F.when(F.col("split") == "train", 1).otherwise(0)).alias("_served")
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("indexed_customers"),
        F.sum("_served").cast("bigint").alias("served_customers"),
    ).select(
        "indexed_customers",
        F.coalesce("served_customers", F.lit(0)).alias("served_customers"),
        (F.col("indexed_customers") - F.coalesce("served_customers", F.lit(0))).alias("unserved_customers"),
    )
