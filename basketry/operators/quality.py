"""Data-quality reports on the inputs: late messages, producer retries, overlapping exports.

All three are aggregations with map-side combining, so a hot partition, a
message resent many times or one very large invoice costs one partial row per
task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import parse_message_ts
from basketry.schema import RAW_COLUMNS

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def message_lateness(decoded: DataFrame) -> DataFrame:
    """Per topic, partition and UTC arrival day: messages and how many arrived late.

    ``decoded`` holds store rows with ``arrived_at``. Lateness is arrival
    time minus invoice time, counted for messages whose invoice time parses;
    ``late_hour``, ``late_day`` and ``late_week`` count messages more than an
    hour, a day and a week late.
    """
    ts = parse_message_ts("invoice_date")
    late = F.unix_timestamp("arrived_at") - F.unix_timestamp(ts)
    return (
        decoded.withColumn("_late", late)
        .groupBy("topic", "partition", F.date_format("arrived_at", "yyyy-MM-dd").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("_late").alias("dated"),
            F.count_if(F.col("_late") > HOUR_SECONDS).alias("late_hour"),
            F.count_if(F.col("_late") > DAY_SECONDS).alias("late_day"),
            F.count_if(F.col("_late") > 7 * DAY_SECONDS).alias("late_week"),
            (F.max("_late") / HOUR_SECONDS).alias("max_late_hours"),
        )
    )


def producer_retries(decoded: DataFrame) -> DataFrame:
    """Per topic and partition: messages, payloads sent more than once, extra copies and their amount.

    A retry repeats the key and the payload at a later offset of the same
    partition. ``extra_amount`` is the line total the extra copies would add
    to revenue if counted (quantity x price of the decoded line).
    """
    payloads = (
        decoded.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "key", "value")
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.max(F.col("quantity") * F.col("unit_price")).alias("_amount"),
        )
    )
    totals = decoded.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
    repeats = payloads.groupBy("topic", "partition").agg(
        F.count_if(F.col("_copies") > 1).alias("repeated_payloads"),
        F.sum(F.col("_copies") - 1).alias("extra_copies"),
        F.sum(F.when(F.col("_copies") > 1, (F.col("_copies") - 1) * F.col("_amount"))).alias("extra_amount"),
    )
    return totals.join(repeats, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "messages",
        F.coalesce("repeated_payloads", F.lit(0)).alias("repeated_payloads"),
        F.coalesce("extra_copies", F.lit(0)).cast("bigint").alias("extra_copies"),
        F.coalesce("extra_amount", F.lit(0)).cast("decimal(38,4)").alias("extra_amount"),
    )


def _line_hash():
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in RAW_COLUMNS]
    return F.xxhash64(*cols)


def export_overlap(stacked: DataFrame) -> DataFrame:
    """Per export: invoices, invoices also present in another export, and how many of those match.

    Each (export, invoice) is summarised by its line count and an
    order-independent hash of its lines (the sum of per-line hashes), so two
    exports hold the same lines for an invoice when both agree.
    """
    per_invoice = stacked.groupBy("source", "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_line_hash().cast("decimal(38,0)")).alias("digest"),
    )
    across = per_invoice.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("_sources"),
        F.count_distinct("lines", "digest").alias("_versions"),
    )
    flagged = per_invoice.join(across, "invoice_no")
    shared = F.col("_sources") > 1
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(shared).alias("shared_invoices"),
        F.count_if(shared & (F.col("_versions") == 1)).alias("identical_shared_invoices"),
        F.sum(F.when(shared, F.col("lines")).otherwise(0)).alias("lines_in_shared_invoices"),
    )
