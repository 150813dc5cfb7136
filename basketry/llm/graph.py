"""Connected components of a table of links, and helpers for rows compared in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.workspace import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it is connected to: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each round gives a node the least label among its neighbours and then
    that label's own label, so a chain's length halves; rounds go on until no label changes.
    """
    checkpoint_root(links.sparkSession)
    both = links.select(F.col("a").alias("node"), F.col("b").alias("next")).unionAll(links.select("b", "a"))
    both = both.where("node != next").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        targets = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        moved = lower.join(targets, "low").select(
            "node", F.least("low", "lowest").alias("component"), (F.least("low", "lowest") < F.col("component")).alias("changed")
        )
        moved = moved.checkpoint()
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels


def in_blocks(rows: DataFrame, key: str, weight: str | None, capacity: int) -> DataFrame:
    """Copy the rows of each ``key`` into blocks so that any two of them meet in some block.

    The rows of a key are dealt over as many parts as its total ``weight`` (null: its number of rows) holds
    ``capacity``; a block is a pair of parts. Keys with one row are dropped. The result is partitioned by the new
    column ``block`` and sorted by it.
    """
    size = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.ceil(size / F.lit(capacity)).cast("int").alias("_parts"))
        .where("_rows > 1")
        .select(key, F.greatest("_parts", F.lit(1)).alias("_parts"))
        .checkpoint()
    )
    part = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    dealt = rows.join(sizes, key).withColumn("_part", part)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_parts") - 1),
        lambda other: F.xxhash64(F.col(key), F.least("_part", other), F.greatest("_part", other)),
    )
    return (
        dealt.select("*", F.explode(pairs).alias("block"))
        .drop(key, "_parts", "_part")
        .repartition("block")
        .sortWithinPartitions("block")
    )


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``block`` into tables that hold every block whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        blocks = batch.column("block").to_numpy()
        if held and held[-1].column("block")[-1].as_py() != blocks[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        last = int(np.searchsorted(blocks, blocks[-1], side="left"))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``n`` items just as all their links would.

    ``linked(i, others)`` says which of ``others`` link with ``i``. An item that has been reached is not compared
    again, so a dense group costs about one comparison an item.
    """
    found: list[tuple[int, int]] = []
    rest, queue = np.arange(n), []
    while len(rest):
        if not queue:
            queue.append(int(rest[0]))
            rest = rest[1:]
            continue
        i = queue.pop()
        hit = linked(i, rest)
        reached = rest[hit].tolist()
        found += [(i, j) for j in reached]
        queue += reached
        rest = rest[~hit]
    return found
