"""The whole batch run, from exports to stored recommendations and a consumed topic.

Steps, each writing its table before the next starts:

1. load, stack and clean the exports into the transactions table;
2. build the rating matrix and the customer and product dictionaries;
3. fit ALS on the training split and measure the hold-out error;
4. recommend ten products per rated customer and store them, replacing
   the previous run;
5. publish every clean transaction to the topic;
6. consume the topic into the transaction store with a checkpoint.

Any failing step raises, so a run never reports success after an error.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.operators import interactions as ix
from basketry.operators import recommender as rec
from basketry.plans.ingest import run_ingest
from basketry.plans.recommend import ratings_from_clean, top_recommendations
from basketry.plans.workspace import checkpoint_root, read_snapshot, run_folder, use_utc, write_snapshot
from basketry.streaming.messages import encode_messages
from basketry.streaming.store import StoreTarget, read_store, run_store_stream
from basketry.streaming.topic import Topic, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    raw_rows: int
    clean_rows: int
    rated_pairs: int
    indexed_customers: int
    served_customers: int
    stored_recommendations: int
    messages_published: int
    messages_stored: int
    rmse: float | None


def run_batch(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    topic: Topic | None = None,
    params: rec.AlsParams = rec.AlsParams(),
    max_per_batch: int | None = None,
    recommendations_table: str | None = None,
) -> RunSummary:
    """Run every step over the exports in ``data_dir``; tables go under ``work_dir``.

    ``max_per_batch`` can limit the messages of a micro-batch. Passing the
    same ``recommendations_table`` to every run makes each run's
    recommendations a new snapshot that replaces the previous run's.
    """
    use_utc(spark)
    checkpoint_root(spark)
    base = work_dir or run_folder(spark, "batch_run")
    topic = topic or Topic(location=f"{base}/topic", segment_messages=min(10_000, max_per_batch or 10_000))

    report = run_ingest(spark, data_dir, f"{base}/transactions")
    clean = spark.read.parquet(report.clean_path)

    data = ratings_from_clean(clean)
    data.customers.select("customer_id", "user_idx").write.parquet(f"{base}/customer_index")
    data.products.select("stock_code", "item_idx").write.parquet(f"{base}/product_index")
    data.matrix.select("user_idx", "item_idx", "rating").write.parquet(f"{base}/ratings")
    rated = data.matrix.count()
    reach = ix.coverage(data.matrix).first()

    model = rec.fit_als(data.train, params)
    model.save(f"{base}/als_model")
    error = rec.rmse(rec.predict(model, data.test)).first()["rmse"]

    generated_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    recs = top_recommendations(data, model).withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
    recommendations = recommendations_table or f"{base}/recommendations"
    stored_recs = read_snapshot(spark, recommendations, write_snapshot(recs, recommendations)).count()

    sent = Observation("published")
    publish(encode_messages(clean).observe(sent, F.count(F.lit(1)).alias("messages")), topic)
    published = sent.get["messages"]

    target = StoreTarget(store=f"{base}/store", checkpoint=f"{base}/store_checkpoint")
    run_store_stream(spark, topic, target, max_per_batch=max_per_batch)
    stored_messages = read_store(spark, target.store).count()

    summary = RunSummary(
        raw_rows=report.raw_rows,
        clean_rows=report.after_sign_filter,
        rated_pairs=int(rated),
        indexed_customers=int(reach["indexed_customers"]),
        served_customers=int(reach["served_customers"]),
        stored_recommendations=int(stored_recs),
        messages_published=int(published),
        messages_stored=int(stored_messages),
        rmse=None if error is None else float(error),
    )
    log.info("batch run: %s", summary)
    return summary


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch and return its one-row summary."""
    summary = run_batch(spark, data_dir)
    schema = (
        "raw_rows bigint, clean_rows bigint, rated_pairs bigint, indexed_customers bigint, served_customers bigint, "
        "stored_recommendations bigint, messages_published bigint, messages_stored bigint, rmse double"
    )
    return spark.createDataFrame([tuple(asdict(summary).values())], schema)
