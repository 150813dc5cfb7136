"""Net sales: cancellations set against the sales they take back.

Per customer and product, units are a balance: sales add to it, cancellations take from it, and what a cancellation
asks beyond the balance is unmatched. With ``s`` the running sum of all changes, the units unmatched up to a line are
how far ``s`` has ever been below zero. So no line has to wait for the one before it: running sums and minima are
taken piece by piece, and the pieces of one busy customer and product lie in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.cleaning import line_total
from basketry.operators.retention import FIRST_REAL_DATE
from basketry.plans.workspace import checkpoint_root
from basketry.schema import AMOUNT

PAIR = ("customer_id", "stock_code")
_RECORD_BITS = 33  # monotonically_increasing_id() has the partition above these bits


def balance_changes(lines: DataFrame) -> DataFrame:
    """Sales and cancellations of each customer and product, those that may change places added up.

    Sales have a quantity above zero. Cancellations have one below zero and an invoice number that starts with ``C``.
    Both need a price above zero; other lines are left out. ``period`` is 1, for undated lines 0 (sales) or 2.
    """
    cancels = (F.col("quantity") < 0) & F.col("invoice_no").startswith("C")
    at = F.when(F.col("invoice_ts") >= F.lit(FIRST_REAL_DATE), F.col("invoice_ts"))
    return (
        lines.where((F.col("unit_price") > 0) & ((F.col("quantity") > 0) | cancels))
        .groupBy(
            *PAIR,
            F.when(at.isNotNull(), 1).when(cancels, 2).otherwise(0).alias("period"),
            at.alias("at"),
            cancels.alias("cancels"),
            F.when(cancels, F.col("unit_price")).alias("price"),
        )
        .agg(F.sum(F.col("quantity").cast("decimal(28,0)")).alias("units"), F.sum(line_total()).alias("amount"))
    )


def with_unmatched_units(changes: DataFrame) -> DataFrame:
    """Add ``unmatched``: the units of each cancellation that find no sale, earlier ones served first.

    Of cancellations at one time, the one with the higher price comes first. The changes are range-partitioned in
    this order, which splits a pair with very many of them, and stored, which fixes the pieces.
    """
    checkpoint_root(changes.sparkSession)
    order = [*PAIR, "period", "at", "cancels", F.desc("price")]
    partitions = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = changes.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    placed = sorted_.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("piece", F.shiftright("row", _RECORD_BITS))

    rows = Window.partitionBy(*PAIR, "piece").orderBy("row")
    walked = placed.withColumn("balance", F.sum("units").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    walked = walked.withColumn("lowest", F.min("balance").over(rows.rowsBetween(Window.unboundedPreceding, 0)))
    walked = walked.withColumn("lowest_before", F.min("balance").over(rows.rowsBetween(Window.unboundedPreceding, -1)))

    # A pair has at most one row a partition here.
    pieces = walked.groupBy(*PAIR, "piece").agg(F.sum("units").alias("change"), F.min("balance").alias("dip"))
    earlier = Window.partitionBy(*PAIR).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("start", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    pieces = pieces.withColumn("floor", F.least(F.lit(0), F.min(F.col("start") + F.col("dip")).over(earlier)))

    joined = walked.join(pieces.select(*PAIR, "piece", "start", "floor"), [*PAIR, "piece"])
    ever = lambda lowest: F.least("floor", F.col("start") + F.col(lowest))  # least() skips the null before a first row
    return joined.withColumn("unmatched", ever("lowest_before") - ever("lowest")).select(*changes.columns, "unmatched")


def net_sales(lines: DataFrame) -> DataFrame:
    """Gross, cancelled and net sales and unmatched units per ``customer_id`` and ``stock_code``.

    ``lines`` has the raw columns, none of them null, and ``invoice_ts``. A cancellation takes back units sold at or
    before its time, at its own price. Undated sales count as earlier than all others, undated cancellations as later.
    """
    matched = with_unmatched_units(balance_changes(lines))
    taken = F.when(F.col("cancels"), (-F.col("units") - F.col("unmatched")).cast("decimal(20,0)") * F.col("price"))
    zero = F.lit(0).cast(AMOUNT)
    sums = matched.groupBy(*PAIR).agg(
        F.coalesce(F.sum(F.when(~F.col("cancels"), F.col("amount"))).cast(AMOUNT), zero).alias("gross_sales"),
        F.coalesce(F.sum(taken).cast(AMOUNT), zero).alias("cancelled_sales"),
        F.sum("unmatched").cast("bigint").alias("unmatched_units"),
    )
    net = (F.col("gross_sales") - F.col("cancelled_sales")).cast(AMOUNT)
    return sums.select(*PAIR, "gross_sales", "cancelled_sales", net.alias("net_sales"), "unmatched_units")
