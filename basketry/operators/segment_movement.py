"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import utc_month, whole_days_between
from basketry.operators.ranking import ordered_positions
from basketry.operators.retention import FIRST_REAL_DATE
from basketry.operators.rfm import with_segments
from basketry.plans.workspace import checkpoint_root
from basketry.schema import AMOUNT

_METRICS = ("recency", "frequency", "monetary")


def monthly_standing(clean: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer at the end of each month since their first purchase.

    Lines are reduced to one row per customer and month; an invoice counts from its first month on. A customer's
    months are then few, and each row is repeated for the months until the next one. ``clean`` needs real dates.
    """
    invoices = clean.groupBy("customer_id", "invoice_no", utc_month("invoice_ts").alias("month")).agg(
        F.max("invoice_ts").alias("last"), F.sum("total_amount").alias("spent")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    active = (
        invoices.withColumn("is_new", (F.col("month") == first).cast("int"))
        .groupBy("customer_id", "month")
        .agg(F.max("last").alias("last"), F.sum("is_new").alias("new"), F.sum("spent").alias("spent"))
        .checkpoint()
    )
    known = [r["month"] for r in active.select("month").distinct().orderBy("month").collect()]
    months = F.array(*map(F.lit, known)).cast("array<string>")
    so_far = Window.partitionBy("customer_id").orderBy("month")
    number = F.array_position(months, F.col("month"))
    until = F.coalesce(F.lead(number).over(so_far), F.lit(len(known) + 1))
    standing = active.select(
        "customer_id",
        F.max("last").over(so_far).alias("last"),
        F.sum("new").over(so_far).alias("frequency"),
        F.sum("spent").over(so_far).cast(AMOUNT).alias("monetary"),
        F.sequence(number, until - 1).alias("numbers"),
    ).withColumn("number", F.explode("numbers"))
    latest = active.groupBy("month").agg(F.max("last").alias("anchor"))
    latest = latest.select(F.array_position(months, F.col("month")).alias("number"), F.max("anchor").over(Window.orderBy("month")).alias("anchor"))
    # One row a month is broadcast.
    return standing.join(F.broadcast(latest), "number").select(
        "customer_id",
        F.element_at(months, F.col("number").cast("int")).alias("month"),
        whole_days_between("last", "anchor").alias("recency"),
        "frequency",
        "monetary",
    )


def _quartile_edges(standing: DataFrame) -> DataFrame:
    """Per month, the three customers' values above which a metric's next quartile begins, for each metric.

    All metrics and months are sorted at once, in one distributed sort. Among ``n`` sorted values, quartile ``k + 1``
    begins above the value at place ``floor(k (n - 1) / 4)``, counted from 0.
    """
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(AMOUNT).alias("value")) for m in _METRICS])
    stacked = standing.select("customer_id", "month", F.explode(values).alias("v")).select("month", "v.*", "customer_id")
    placed = ordered_positions(stacked, ["metric", "month", "value", "customer_id"], "place")
    groups = placed.groupBy("metric", "month").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    in_group = F.col("place") - F.col("start")
    edges = F.array(*[F.floor(k * (F.col("n") - 1) / 4) for k in (1, 2, 3)])
    # Three rows a month are broadcast. Places can coincide among few customers.
    chosen = placed.join(F.broadcast(groups), ["metric", "month"]).where(F.array_contains(edges, in_group))
    repeated = F.explode(F.filter(edges, lambda edge: edge == in_group))
    chosen = chosen.withColumn("edge", repeated)
    edge = F.struct("value", "customer_id")
    return chosen.groupBy("month").agg(*[F.array_sort(F.collect_list(F.when(F.col("metric") == m, edge))).alias(f"{m}_edges") for m in _METRICS])


def monthly_segments(standing: DataFrame) -> DataFrame:
    """``customer_id, month, rfm_segment`` of every row, scored among the customers of its month."""
    edges = _quartile_edges(standing)

    def quartile(metric: str, beyond) -> Column:
        return 1 + F.size(F.filter(f"{metric}_edges", beyond))

    value = lambda metric: F.col(metric).cast(AMOUNT)
    # One row a month is broadcast.
    scored = standing.join(F.broadcast(edges), "month").select(
        "customer_id",
        "month",
        (5 - quartile("recency", lambda e: value("recency") > e["value"])).alias("r_score"),
        quartile("frequency", lambda e: F.struct(value("frequency").alias("value"), "customer_id") > e).alias("f_score"),
        quartile("monetary", lambda e: value("monetary") > e["value"]).alias("m_score"),
    )
    return with_segments(scored).select("customer_id", "month", "rfm_segment")


def segment_movement(clean: DataFrame) -> DataFrame:
    """Customers per ``month``, ``from_segment`` and ``to_segment``, scored at the end of every month with a sale.

    ``from_segment`` is the segment of the month before, null in the month of a customer's first purchase. Lines
    without a real date are left out.
    """
    checkpoint_root(clean.sparkSession)
    standing = monthly_standing(clean.where(F.col("invoice_ts") >= F.lit(FIRST_REAL_DATE))).checkpoint()
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moved = monthly_segments(standing).withColumn("from_segment", before)
    return moved.groupBy("month", "from_segment", F.col("rfm_segment").alias("to_segment")).agg(F.count(F.lit(1)).alias("customers"))
