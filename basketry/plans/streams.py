"""Message and streaming jobs over a data folder.

The folder's ``retail_messages`` table is a capture of the transactions
topic as the broker hands it out. Streaming jobs replay it: the capture is
written into a folder topic (see :mod:`basketry.streaming.topic`), consumed
from its earliest message with a checkpoint, and the resulting tables are
returned. Batch jobs read the same table directly.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketry.plans.ingest import clean_lines
from basketry.plans.workspace import run_folder, table_path, use_utc
from basketry.streaming import aggregates as agg
from basketry.streaming.messages import decode_messages, encode_messages, stored_transactions
from basketry.streaming.store import (
    DEFAULT_MAX_PER_BATCH,
    DEFAULT_TRIGGER_SECONDS,
    StoreTarget,
    batch_progress,
    read_quarantine,
    read_store,
    run_store_stream,
)
from basketry.streaming.topic import Topic, capture, publish, read_topic

log = logging.getLogger(__name__)

MESSAGES_TABLE = "retail_messages"


def captured_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured topic of a data folder as a batch table."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, MESSAGES_TABLE))


def _files_per_batch(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def replay_topic(spark: SparkSession, data_dir: str, folder: str, batches: int | None = None) -> Topic:
    """Write the captured messages into a folder topic that streams can consume.

    With ``batches``, files are so small that each of that many micro-batches
    has several files for every core.
    """
    messages = captured_messages(spark, data_dir)
    segment = 10_000
    if batches:
        segment = max(1, math.ceil(messages.count() / (batches * _files_per_batch(spark))))
    topic = Topic(location=folder, segment_messages=segment)
    capture(messages, topic)
    return topic


def encoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean transaction as a ``key, value`` message (not sent)."""
    return encode_messages(clean_lines(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish every clean transaction to ``topic`` (a fresh folder topic by default).

    Returns the published ``key, value`` pairs as the topic holds them.
    """
    topic = topic or Topic(location=f"{run_folder(spark, 'publish')}/topic")
    counted = Observation("published")
    publish(encoded_messages(spark, data_dir).observe(counted, F.count(F.lit(1)).alias("messages")), topic)
    log.info("published %s messages to %s", counted.get["messages"], topic.location)
    return read_topic(spark, topic).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole message table decoded in one batch."""
    return decode_messages(captured_messages(spark, data_dir))


def _targets(spark: SparkSession, job: str, quarantine: bool = False) -> tuple[str, StoreTarget]:
    base = run_folder(spark, job)
    return base, StoreTarget(
        store=f"{base}/store",
        checkpoint=f"{base}/checkpoint",
        quarantine=f"{base}/quarantine" if quarantine else None,
    )


def store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the start into the transaction store; return the store."""
    base, target = _targets(spark, "store_stream")
    topic = replay_topic(spark, data_dir, f"{base}/topic")
    run_store_stream(spark, topic, target)
    return read_store(spark, target.store)


def _interrupted_run(spark: SparkSession, data_dir: str, job: str) -> StoreTarget:
    base, target = _targets(spark, job)
    topic = replay_topic(spark, data_dir, f"{base}/topic", batches=6)
    limit = topic.segment_messages * _files_per_batch(spark)
    # Stop twice part-way, then drain, then restart once more with nothing left.
    run_store_stream(spark, topic, target, max_per_batch=limit, stop_after_batches=2)
    run_store_stream(spark, topic, target, max_per_batch=limit, stop_after_batches=2)
    run_store_stream(spark, topic, target, max_per_batch=limit)
    run_store_stream(spark, topic, target, max_per_batch=limit)
    return target


def restarted_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store built by a stream stopped and resumed from its checkpoint several times."""
    target = _interrupted_run(spark, data_dir, "restart_stream")
    return read_store(spark, target.store)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per committed micro-batch and the running total, across restarts."""
    target = _interrupted_run(spark, data_dir, "stream_progress")
    return batch_progress(spark, target.store)


def paced_store_stream(
    spark: SparkSession,
    data_dir: str,
    max_per_batch: int = DEFAULT_MAX_PER_BATCH,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Consume the topic at most ``max_per_batch`` messages per micro-batch, one trigger every few seconds."""
    base, target = _targets(spark, "paced_stream")
    messages = captured_messages(spark, data_dir)
    topic = Topic(location=f"{base}/topic", segment_messages=min(10_000, max_per_batch))
    capture(messages, topic)
    run_store_stream(spark, topic, target, max_per_batch=max_per_batch, trigger_seconds=trigger_seconds)
    return read_store(spark, target.store)


def quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload cannot be decoded, set aside while the stream runs."""
    base, target = _targets(spark, "quarantine_stream", quarantine=True)
    topic = replay_topic(spark, data_dir, f"{base}/topic")
    run_store_stream(spark, topic, target)
    return read_quarantine(spark, target.quarantine)


def stored_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's transaction store with invoice dates as UTC times."""
    return stored_transactions(store_stream(spark, data_dir))


def _report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    base = run_folder(spark, f"live_{report}")
    topic = replay_topic(spark, data_dir, f"{base}/topic")
    query = agg.start_report_stream(spark, topic, report, f"{base}/updates", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return agg.read_report(spark, report, f"{base}/updates")


def live_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue maintained by a streaming aggregation."""
    return _report(spark, data_dir, "monthly_revenue").select("month", "total_sales")


def live_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products with the most stream lines, maintained by a streaming aggregation."""
    return agg.top_products_view(_report(spark, data_dir, "top_products"))


def live_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest purchase, distinct invoices, spend and recency per customer, maintained by a stream."""
    return agg.customer_rfm_view(_report(spark, data_dir, "customer_invoices"))


def live_revenue_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue maintained by a stream that counts each message once, however often the producer sent it."""
    base = run_folder(spark, "live_revenue")
    topic = replay_topic(spark, data_dir, f"{base}/topic")
    agg.start_revenue_stream(spark, topic, f"{base}/revenue", f"{base}/checkpoint").awaitTermination()
    return agg.read_revenue(spark, f"{base}/revenue")
