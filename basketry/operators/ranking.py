"""Global ranks and dense positions without a single-task window.

``Window.orderBy(...)`` with no partition moves the whole table into one task.
Instead, rows are range-partitioned on the full sort key and sorted within
each range. The sorted ranges are checkpointed, which fixes which row sits in
which range even if an executor is lost and work is recomputed. Each range
is then counted (one row per range), the counts are turned into starting
offsets (a table as small as the number of ranges, hence safe to broadcast),
and every row's position is its range's offset plus its place in the range.

Equal sort keys never straddle ranges in a way that matters: the sort key is
required to be a total order, and ranks with ties (``value_rank``) are taken
as the first position of each value, found with a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.plans.workspace import checkpoint_root

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33
_RECORD_MASK = (1 << _RECORD_BITS) - 1


def _range_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, shuffle)


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    position_col: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 0-based, gap-free ``position_col`` following the total order ``order``.

    ``order`` must make every row distinct (append an id column to break
    ties); positions are then unique and do not depend on the cluster layout.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _range_count(df, ranges)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    range_id = F.shiftright("_row_id", _RECORD_BITS)
    offsets = (
        ranged.groupBy(range_id.alias("_range"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_range", "_offset")
    )
    # One row per range: its size is bounded by the number of ranges chosen above.
    positioned = ranged.join(F.broadcast(offsets), range_id == F.col("_range"))
    return positioned.withColumn(
        position_col,
        (F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_RECORD_MASK))).cast("bigint"),
    ).drop("_row_id", "_range", "_offset")


def value_rank(
    df: DataFrame,
    value_col: str,
    id_col: str,
    rank_col: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly smaller ``value_col``.

    Equal values share a rank. Rows whose value is null get a null rank and
    do not count: they sort after every value, so they never precede one.
    ``id_col`` must be unique; it only breaks ties for the ordering and never
    changes a rank. The first position of each value comes from a partial
    aggregation, so a value held by a third of the rows costs one row per
    task before the shuffle.
    """
    positioned = ordered_positions(df, [F.asc_nulls_last(value_col), F.asc(id_col)], "_pos", ranges)
    firsts = (
        positioned.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg((F.min("_pos") + 1).alias(rank_col))
    )
    return positioned.drop("_pos").join(firsts, value_col, "left")


def running_total(df: DataFrame, order_col: str, value_col: str, total_col: str, block: int = 4096) -> DataFrame:
    """Add ``total_col`` = sum of ``value_col`` over rows with ``order_col`` up to this row's.

    ``order_col`` is an integer key that is unique per row (such as a batch
    id). Rows are grouped into blocks of ``block`` consecutive keys: each
    block's sum is a partial aggregation, block offsets are a prefix sum over
    one row per block, and the running sum inside a block is a window over at
    most ``block`` rows. No task sees more than one block plus the block table.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / block))
    sums = blocked.groupBy("_block").agg(F.sum(value_col).alias("_block_sum"))
    offsets = sums.select(
        "_block",
        F.coalesce(
            F.sum("_block_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocked.withColumn("_within", F.sum(value_col).over(within))
        .join(offsets, "_block")
        .withColumn(total_col, F.col("_offset") + F.col("_within"))
        .drop("_block", "_within", "_offset")
    )
