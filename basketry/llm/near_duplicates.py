"""Groups of near-duplicate documents, found by MinHash bands and odd sketches and confirmed on full shingle sets.

1. Every document gets ``BANDS * ROWS`` MinHash values of its word shingles. Documents with equal shingle sets form a
   class; only the smallest id of each class goes on.
2. The MinHash samples of a document are folded into an odd sketch: a bitmap in which each sample flips one bit. The
   number of differing bits of two sketches estimates their similarity, most precisely for similar documents.
3. Classes that share a band are compared by their sketches. Links at a loose threshold form clusters that contain
   every true group.
4. Within a cluster, the full shingle sets decide which documents are linked.

A band shared by very many classes, or a cluster with very many shingles, is dealt over blocks of bounded size such
that any two members meet in a block. No block emits more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bitmaps import key_bitmap, may_contain
from basketry.llm.graph import components, in_blocks, spanning_links, whole_blocks
from basketry.llm.hashing import Words, hash_shingles, hash_words, mix, text_slices
from basketry.plans.workspace import checkpoint_root, table_path

# Two documents of similarity 0.8 share no band with probability (1 - 0.8**4)**32, below 1e-7.
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
# Sketches are compared at a similarity so far below the real threshold that their error loses no link.
LOOSE_MARGIN = 0.25
SKETCHES_PER_BLOCK = 4096
SHINGLES_PER_BLOCK = 2_000_000

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def distinct_sets(shingles: Words) -> Words:
    """The sorted distinct shingles of every text."""
    sets = [np.unique(shingles.of(i)) for i in range(len(shingles.starts) - 1)]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return Words(np.concatenate([*sets, np.empty(0, np.uint64)]), starts)


def minhashes(sets: Words) -> np.ndarray:
    """``BANDS * ROWS`` MinHash values for each non-empty set, one row per set."""
    filled = np.flatnonzero(np.diff(sets.starts))
    out = np.empty((len(filled), len(_FACTORS)), np.uint32)
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    begin = 0
    while begin < len(filled):  # about 64k shingles at a time stay in the cache
        first = sets.starts[filled[begin]]
        end = max(begin + 1, int(np.searchsorted(sets.starts[filled], first + (1 << 16))))
        last = sets.starts[filled[end - 1] + 1]
        block, starts = values[first:last], sets.starts[filled[begin:end]] - first
        for k, factor in enumerate(_FACTORS):
            out[begin:end, k] = np.minimum.reduceat(block * factor, starts)
        begin = end
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Fold each row of MinHash samples into a bitmap of parities, as rows of 64-bit words."""
    n, k = samples.shape
    bit = mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flips = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float) -> float:
    """Expected number of differing bits of two odd sketches at this Jaccard similarity."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * BANDS * ROWS * (1 - similarity) / SKETCH_BITS))


def _signatures(shingle_words: int):
    schema = "doc_id long, n_shingles long, set_key string, bands array<long>, sketch binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            sets = distinct_sets(hash_shingles(hash_words(batch.column("text")), shingle_words, short_as_one=True))
            sizes = np.diff(sets.starts)
            filled = np.flatnonzero(sizes)
            samples = minhashes(sets)
            sketches = odd_sketches(samples)
            rows = samples.reshape(len(filled), BANDS, ROWS).astype(np.uint64)
            band = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band + rows[:, :, k])
            keys, bands, folded = [None] * len(sizes), [None] * len(sizes), [None] * len(sizes)
            for at, i in enumerate(filled):
                own = sets.of(i)
                keys[i] = f"{sizes[i]}-{np.sum(own, dtype=np.uint64)}-{np.sum(mix(own), dtype=np.uint64)}"
                bands[i], folded[i] = band[at].view(np.int64), sketches[at].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(folded, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    return sign, schema


def _links(ids: np.ndarray, blocks: np.ndarray, link) -> pa.RecordBatch:
    """Apply ``link(begin, end)`` to each run of equal ``blocks``; link every item it reached with the least id there.

    As each block names its groups by their least id, blocks with the same members repeat the same links.
    """
    least, first = ids.copy(), np.arange(len(ids))
    edges = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1, append=blocks[-1] + 1))
    for begin, end in zip(edges, edges[1:]):
        for i, j in link(begin, end):  # i was reached before j
            top = first[begin + j] = first[begin + i]
            least[top] = min(least[top], ids[begin + j])
    linked = ids != least[first]
    return pa.RecordBatch.from_arrays([pa.array(least[first][linked]), pa.array(ids[linked])], ["a", "b"])


def _similar_sketches(similarity: float):
    most = most_differing_bits(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            sketches = np.array([np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()])

            def link(begin: int, end: int) -> list[tuple[int, int]]:
                own = sketches[begin:end]
                return spanning_links(
                    end - begin, lambda i, others: np.bitwise_count(own[others] ^ own[i]).sum(axis=1, dtype=np.int64) <= most
                )

            yield _links(table["id"].to_numpy(), table["block"].to_numpy(), link)

    return compare


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect ``sets`` as all pairs with ``100 * intersection >= percent * union`` would."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)
    left, of = (codes, starts), np.arange(len(sets))  # shingles of the documents in `of`

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        nonlocal left, of
        if 2 * len(others) <= len(of):  # most have been reached: leave out their shingles from now on
            left = np.concatenate([codes[starts[o] : starts[o + 1]] for o in others]), np.concatenate([[0], np.cumsum(sizes[others])])
            of = others
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[left[0]], left[1][:-1], dtype=np.int64)[np.searchsorted(of, others)]
        marked[own] = False
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return spanning_links(len(sets), linked)


def _similar_sets(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            yield _links(table["id"].to_numpy(), table["block"].to_numpy(), lambda a, b: linked_sets(sets[a:b], percent))

    return compare


def _sets_of(ids: np.ndarray, shingle_words: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_contain(ids, doc_ids.astype(np.int64))))
            sets = distinct_sets(hash_shingles(hash_words(batch.column("text")), shingle_words, short_as_one=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(sets.starts), pa.int64()),
                 pa.array([sets.of(i).tobytes() for i in range(batch.num_rows)], pa.binary())],
                ["id", "weight", "shingles"],
            )

    return gather


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are not read. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept`` (whether that is the document itself),
    one row per input row.

    A document with fewer words than a shingle has its whole word sequence as its only shingle. One without words,
    or with null text, has ``n_shingles`` 0 and is linked with nothing. Rows that repeat a doc_id are each returned.
    Rows without a doc_id are not compared: they have a null ``component_id`` and are kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id is not null")
    sign, schema = _signatures(shingle_words)
    signed = named.mapInArrow(sign, schema).checkpoint()
    classes = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("id"))
        .checkpoint()
    )
    singles = signed.join(classes, "set_key").where("doc_id = id").select("id", "bands", "sketch").dropDuplicates(["id"])
    singles = singles.checkpoint()

    banded = singles.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band").checkpoint()
    met = banded.join(shared, "band").join(singles.select("id", "sketch"), "id")
    loose = (
        in_blocks(met.checkpoint(), "band", None, SKETCHES_PER_BLOCK)
        .mapInArrow(_similar_sketches(percent / 100 - LOOSE_MARGIN), "a long, b long")
        .distinct()
    )
    clusters = components(loose)

    member_ids = key_bitmap(clusters, "node")
    sets = named.mapInArrow(_sets_of(member_ids, shingle_words), "id long, weight long, shingles binary")
    clustered = sets.dropDuplicates(["id"]).join(clusters.withColumnRenamed("node", "id"), "id").checkpoint()
    exact = in_blocks(clustered, "component", "weight", SHINGLES_PER_BLOCK).mapInArrow(_similar_sets(percent), "a long, b long")
    groups = components(exact).select(F.col("node").alias("id"), "component")
    placed = classes.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component")).checkpoint()

    grouped = signed.select("doc_id", "n_shingles", "set_key").join(placed, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    found = grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    unnamed = texts.where("doc_id is null").mapInArrow(sign, schema)
    return found.unionAll(unnamed.select("doc_id", "n_shingles", F.lit(None).cast("long"), F.lit(True)))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), shingle_words=4)
