"""Reports kept up to date while transaction messages stream in.

Each report is a Structured Streaming aggregation in **update** mode: Spark's
state store holds the running totals per key (partitioned across tasks and
checkpointed), and every micro-batch emits only the keys it changed. Those
changed rows are stored with ``foreachBatch`` batch by batch (see
:mod:`basketry.streaming.store`). The current report is the latest row per
key, found with a partial aggregation (``max_by`` over the batch id).

There is no watermark: a message that arrives weeks late still updates its
own month or customer, as the reports require. The state therefore grows
with the number of keys (months, products, customer invoices); on large
deployments use the RocksDB state store provider.

Revenue without retries is different: it remembers a digest of every message
it has counted, however long ago, and stores what each micro-batch adds.

Distinct counts are not supported inside streaming aggregations, so the
customer report keeps state per (customer, invoice): the number of distinct
invoices is the number of such keys, counted when the report is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.dates import utc_month, whole_days_between
from basketry.streaming.messages import stream_lines
from basketry.schema import AMOUNT, MESSAGE_SCHEMA
from basketry.streaming.store import decode_stream, read_batches, write_batch
from basketry.streaming.topic import Topic, subscribe


def monthly_revenue_updates(lines: DataFrame) -> DataFrame:
    """Running revenue per UTC month of dated stream lines."""
    return lines.where(F.col("invoice_ts").isNotNull()).groupBy(utc_month("invoice_ts").alias("month")).agg(
        F.sum("amount").alias("total_sales")
    )


def product_line_updates(lines: DataFrame) -> DataFrame:
    """Running number of stream lines per stock code."""
    return lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))


def customer_invoice_updates(lines: DataFrame) -> DataFrame:
    """Running latest time and spend per (customer, invoice)."""
    return lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("last_purchase"),
        F.sum("amount").alias("monetary"),
    )


# Report name -> (update aggregation, key columns).
REPORTS = {
    "monthly_revenue": (monthly_revenue_updates, ("month",)),
    "top_products": (product_line_updates, ("stock_code",)),
    "customer_invoices": (customer_invoice_updates, ("customer_id", "invoice_no")),
}


def start_report_stream(
    spark: SparkSession,
    topic: Topic,
    report: str,
    log_path: str,
    checkpoint: str,
    max_per_batch: int | None = None,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Start the streaming aggregation ``report`` over ``topic``, logging updates to ``log_path``."""
    aggregate, _ = REPORTS[report]
    updates = aggregate(stream_lines(decode_stream(subscribe(spark, topic, max_per_batch))))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, log_path)

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=f"{trigger_seconds} seconds") if trigger_seconds else writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of every key in an update log."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def report_schema(spark: SparkSession, report: str) -> T.StructType:
    """Columns of the update log of ``report`` (the same plan over an empty batch of messages)."""
    aggregate, _ = REPORTS[report]
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return aggregate(stream_lines(decode_stream(empty))).schema


def read_report(spark: SparkSession, report: str, log_path: str) -> DataFrame:
    """Current rows of ``report``: the latest stored row of each key."""
    _, keys = REPORTS[report]
    return latest_rows(read_batches(spark, log_path, report_schema(spark, report)), keys)


REVENUE_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("lines", T.LongType()), T.StructField("total_sales", AMOUNT)]
)


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """``lines`` and exact ``total_sales`` per UTC month of dated stream lines."""
    dated = lines.where(F.col("invoice_ts").isNotNull()).groupBy(utc_month("invoice_ts").alias("month"))
    return dated.agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(AMOUNT).alias("total_sales"))


def sent_once(messages: DataFrame) -> DataFrame:
    """One message of those with equal topic, key and value, which are one message sent again; null keys are equal.

    In a stream, the state store keeps a digest of 32 bytes and the key for each message, without a time limit:
    a copy can come at any time.
    """
    return messages.withColumn("_digest", F.sha2("value", 256)).dropDuplicates(["topic", "key", "_digest"]).drop("_digest")


def start_revenue_stream(
    spark: SparkSession, topic: Topic, store: str, checkpoint: str, max_per_batch: int | None = None
) -> StreamingQuery:
    """Start storing, for each micro-batch, the monthly revenue of messages that came for the first time."""
    lines = stream_lines(decode_stream(sent_once(subscribe(spark, topic, max_per_batch))))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(revenue_by_month(batch), batch_id, store)

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_revenue(spark: SparkSession, store: str) -> DataFrame:
    """Monthly ``lines`` and ``total_sales`` over all micro-batches so far."""
    added = read_batches(spark, store, REVENUE_SCHEMA).groupBy("month")
    return added.agg(F.sum("lines").alias("lines"), F.sum("total_sales").cast(AMOUNT).alias("total_sales"))


def top_products_view(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stock codes with most lines, ties by code."""
    return products.orderBy(F.desc("lines"), F.asc("stock_code")).limit(k).select("stock_code", "lines")


def customer_rfm_view(invoices: DataFrame) -> DataFrame:
    """Per customer from (customer, invoice) totals: last purchase, distinct invoices, spend, recency.

    Recency is counted back from the latest time of all stream lines, a
    scalar subquery.
    """
    per_customer = invoices.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )
    anchor = invoices.agg(F.max("last_purchase")).scalar()
    return per_customer.select(
        "customer_id",
        "last_purchase",
        "frequency",
        "monetary",
        whole_days_between("last_purchase", anchor).alias("recency"),
    )
