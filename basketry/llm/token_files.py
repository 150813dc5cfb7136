"""Token files: subword ids in a byte-aligned variable-length coding, most frequent ids shortest.

A token file set is a folder with two Parquet tables:

* ``ranks``: ``rank`` and ``id``, the ids by falling frequency. Values in the files are ranks.
* ``documents``: one row per document in stream order, with ``control`` and ``data``. A value takes 1 to 4 bytes of
  ``data``, low byte first; ``control`` holds each value's length less one in two bits, four values a byte. The last
  control byte is padded with values of one byte, so ``n_tokens`` says how many values are real.

Spark's own writer commits the files, so a lost executor leaves no partial document behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.hashing import text_slices
from basketry.llm.subwords import binary_rows, default_tokenizer, subword_encoder
from basketry.plans.workspace import checkpoint_root, run_folder, table_path

# Lengths of the four values that each control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> (2 * np.arange(4))) & 3) + 1
# Bytes of text encoded in one go: a worker keeps the memory that its largest slice took.
_SLICE_BYTES = 1 << 20
_PARTITION_BITS = 33  # monotonically_increasing_id() has the partition above these bits


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned numbers below 2**32."""
    values = values.astype("<u4")
    more = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    padded = np.zeros(-(-len(more) // 4) * 4, np.uint8)
    padded[: len(more)] = more
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers packed into ``control`` and ``data``."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    bytes_ = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    values = bytes_[starts]
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        if len(longer) == 0:
            break
        values[longer] |= bytes_[starts[longer] + k] << np.uint32(8 * k)
    return values


def _encode(path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(path)
        for part in (part for batch in batches for part in text_slices(batch, _SLICE_BYTES)):
            ids, lengths = encoder.encode_all(part.column("text"))
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("place"), binary_rows(np.insert(ids, ends, end_id), lengths + 1)],
                ["doc_id", "place", "ids"],
            )

    return encode


def _count(dtype: np.dtype):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype))
            short, long = sorted((total, counts), key=len)
            total = long.astype(np.int64)
            total[: len(short)] += short
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return count


def _pack_rows(rank_of: np.ndarray, dtype: np.dtype):
    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, dtype) for x in batch.column("ids").to_pylist()]
            packed = [pack(rank_of[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary())],
                ["doc_id", "place", "n_tokens", "control", "data"],
            )

    return pack_rows


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, place: Column | None = None
) -> None:
    """Encode the ``text`` of every document, end it with ``end_id`` and write a token file set to ``folder``.

    Documents are stored by rising ``place`` (an expression over ``docs``; null: ``doc_id``). A null or empty text is
    the end id alone. Rows that repeat a doc_id are each stored, and rows without one come first. Other columns are
    not read. The folder must be new; it also keeps the ids as first encoded, in ``encoded``.
    """
    spark = docs.sparkSession
    encoder = subword_encoder(tokenizer)
    dtype = encoder.dtype
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (F.col("doc_id") if place is None else place).cast("long").alias("place"))
    encoded = placed.mapInArrow(_encode(tokenizer, end_id), "doc_id long, place long, ids binary")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")

    counts = encoded.select("ids").mapInArrow(_count(dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = sorted(counts.collect(), key=lambda r: (-r["n"], r["id"]))  # at most as many rows as the tokenizer has ids
    ids = np.array([r["id"] for r in ranked], np.int64)
    rank_of = np.zeros(max([encoder.size, *(ids + 1)]), np.uint32)
    rank_of[ids] = np.arange(len(ids))
    spark.createDataFrame(list(enumerate(ids.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")

    # Ordered before packing: finding the ranges reads the rows once more.
    ordered = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    schema = "doc_id long, place long, n_tokens long, control binary, data binary"
    ordered.mapInArrow(_pack_rows(rank_of, dtype), schema).write.option("compression", "zstd").parquet(f"{folder}/documents")


def _unpack_rows(id_of: np.ndarray):
    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
            ids = [id_of[unpack(control, data, n)].tobytes() for control, data, n in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("place"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                ["doc_id", "place", "n_tokens", "ids"],
            )

    return unpack_rows


def _stored_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, np.ndarray]:
    """The packed documents of a token file set, and the id of each rank."""
    ranks = spark.read.parquet(f"{folder}/ranks").collect()  # at most as many rows as the tokenizer has ids
    id_of = np.zeros(len(ranks), "<u4")
    for row in ranks:
        id_of[row["rank"]] = row["id"]
    return spark.read.parquet(f"{folder}/documents"), id_of


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``place``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    stored, id_of = _stored_rows(spark, folder)
    return stored.mapInArrow(_unpack_rows(id_of), "doc_id long, place long, n_tokens long, ids binary")


def with_starts(rows: DataFrame, value: str, *order: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all rows before this one in the given order."""
    ranged = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint()
    )
    ranged = ranged.withColumn("_range", F.shiftright("_at", _PARTITION_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))
    # One row per partition is broadcast.
    return ranged.join(F.broadcast(offsets), "_range").withColumn("start", start).drop("_at", "_range", "_offset")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids) for ids in batch.column("ids").to_pylist()]
        columns = [batch.column(c) for c in ("doc_id", "place", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "place", "n_tokens", "ids_crc32"])


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token file set: ``doc_id``, ``place``, ``n_tokens`` and ``ids_crc32``, the checksum of a document's ids.

    Ids are unpacked and summed up in one step: each further one would take another Python worker for every task.
    """
    stored, id_of = _stored_rows(spark, folder)
    unpack_rows = _unpack_rows(id_of)
    return stored.mapInArrow(lambda batches: _checksums(unpack_rows(batches)), "doc_id long, place long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token file set and say where each document's ids lie in the whole stream, with their checksum."""
    checkpoint_root(spark)
    sums = token_checksums(spark, folder).checkpoint()
    return with_starts(sums, "n_tokens", "place", "doc_id").select("doc_id", "start", "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files in order of doc_id, read them back and index them."""
    folder = run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder, default_tokenizer())
    return token_index(spark, folder)
