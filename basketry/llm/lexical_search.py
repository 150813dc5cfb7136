"""Ranked lexical search: the best documents for each of a set of query texts, by term frequency and rarity.

1. An index pass folds the terms of every document into a Bloom signature. Signatures of documents of similar size are
   stored bit by bit, as slices: slice ``b`` has one bit for each document, set if the document's signature has bit
   ``b``. A term that occurs ``2**k`` times also counts as ``k`` further terms.
2. A search reads only the slices. Those of a term, combined, say which documents may hold it; the sum over a query's
   terms, each with the most it can add, is an upper bound of every document's score.
3. The documents with the highest bounds are scored exactly, which gives each query a score that its last result
   reaches at least. All documents whose bound reaches it for some query are then scored exactly.

Queries are searched ``QUERIES_PER_PASS`` at a time, and only their terms go to the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.bitmaps import key_bitmap, may_contain
from basketry.llm.hashing import Words, hash_words, mix, text_slices
from basketry.plans.workspace import checkpoint_root, table_path

QUERIES_PER_PASS = 1000
HASHES, BITS_PER_TERM = 2, 12
LEVELS = 3  # a term counts again from 2 and from 4 occurrences on
_MOST_BLOCK_BITS = 1 << 24
_LEAST_SLICES, _MOST_SLICES = 64, 1 << 20
_INDEX_BYTES = 1 << 23
_NO_TERM = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SEEDS = mix(np.arange(1, LEVELS * HASHES + 1, dtype=np.uint64))
# What a term adds to a score, for each unit of its weight, stays below this for any number of occurrences.
_MOST_PER_WEIGHT = 1_000_000


def terms(texts: pa.Array) -> Words:
    """Hashes of the terms of each text: runs of ASCII letters, digits and characters beyond ASCII; ``A-Z`` as ``a-z``."""
    return hash_words(texts, _NO_TERM)


def _bits(keys: np.ndarray, level: int, slices: int) -> Iterator[np.ndarray]:
    """Slices that stand for each term at a level."""
    for seed in _SEEDS[level * HASHES : (level + 1) * HASHES]:
        yield (mix(keys ^ seed) & np.uint64(slices - 1)).astype(np.int64)


def slice_signatures(found: Words) -> Iterator[tuple[np.ndarray, bytes]]:
    """Documents (places in ``found``) and bit slices of each block of documents of similar size."""
    own = [np.unique(found.of(i), return_counts=True) for i in range(len(found.starts) - 1)]
    sizes = np.array([sum(int((n >= 1 << k).sum()) for k in range(LEVELS)) for _, n in own], np.int64)
    wanted = np.clip(2.0 ** np.ceil(np.log2(np.maximum(sizes, 1) * BITS_PER_TERM)), _LEAST_SLICES, _MOST_SLICES).astype(np.int64)
    for slices in np.unique(wanted[sizes > 0]).tolist():
        alike = np.flatnonzero((wanted == slices) & (sizes > 0))
        most = max(8, _MOST_BLOCK_BITS // slices)
        for docs in (alike[i : i + most] for i in range(0, len(alike), most)):
            bits = np.zeros((slices, len(docs)), bool)
            for column, doc in enumerate(docs):
                keys, n = own[doc]
                for level in range(LEVELS):
                    for at in _bits(keys[n >= 1 << level], level, slices):
                        bits[at, column] = True
            yield docs, np.packbits(bits, axis=1).tobytes()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in text_slices(batch, _INDEX_BYTES)):
        found, ids = terms(part.column("text")), part.column("doc_id").to_numpy(zero_copy_only=False)
        lengths = np.diff(found.starts)
        for docs, slices in slice_signatures(found):
            columns = [pa.array([ids[docs]], pa.list_(pa.int64())), pa.array([lengths[docs]], pa.list_(pa.int64())), pa.array([slices], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "lengths", "slices"])


def index_documents(docs: DataFrame) -> DataFrame:
    """Sliced signatures of all documents with a doc_id and a term; rows hold a block of documents each."""
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(_index, "doc_ids array<long>, lengths array<long>, slices binary")


@dataclass(frozen=True)
class Queries:
    """Terms and weights of queries, and what scoring needs to know of all documents."""

    ids: np.ndarray
    terms: np.ndarray  # distinct, sorted
    used: list[np.ndarray]  # of each query: places in `terms`
    repeats: list[np.ndarray]  # and how often it has each
    documents: int = 0
    total: int = 0
    weights: np.ndarray | None = None
    least: np.ndarray | None = None  # score that each query's last result reaches at least

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 75 + 25 * lengths * self.documents // max(1, self.total)

    def bounds(self, lengths: np.ndarray, slices: bytes) -> Iterator[np.ndarray]:
        """For each query, an upper bound of the score of every document of a block."""
        n = len(lengths)
        rows = np.frombuffer(slices, np.uint8).reshape(-1, -(-n // 8))
        bits = [[at for at in _bits(self.terms, level, len(rows))] for level in range(LEVELS)]
        factor = 12.0 * self.length_factor(lengths)
        reached = [(1e9 * tf / (1000 * tf + factor)) for tf in ((2 << k) - 1 for k in range(LEVELS - 1))] + [np.full(n, float(_MOST_PER_WEIGHT))]
        gains = np.diff(reached, axis=0, prepend=0.0)
        for used, repeats in zip(self.used, self.repeats):
            weights, bound = (self.weights[used] * repeats).astype(np.float64), np.zeros(n)
            for level in range(LEVELS):
                held = np.bitwise_and.reduce([rows[at[used]] for at in bits[level]])
                bound += gains[level] * (weights @ np.unpackbits(held, axis=1, count=n))
            yield bound

    def scores(self, found: Words) -> Iterator[np.ndarray]:
        """For each query, the exact score of every text whose terms were ``found``."""
        lengths = np.diff(found.starts)
        at, known = places(self.terms, found.hashes)
        counts = np.zeros((len(self.terms), len(lengths)), np.int64)
        np.add.at(counts, (at[known], np.repeat(np.arange(len(lengths)), lengths)[known]), 1)
        factor = 12 * self.length_factor(lengths)
        for used, repeats in zip(self.used, self.repeats):
            tf = counts[used]
            yield (self.weights[used] * repeats) @ (1_000_000_000 * tf // (1000 * tf + factor))


def places(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it does."""
    if len(table) == 0:
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _read_queries(items: DataFrame) -> Queries:
    rows = items.toArrow().combine_chunks()  # at most about QUERIES_PER_PASS
    found = terms(rows["text"].combine_chunks()) if rows.num_rows else Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    own = [np.unique(found.of(i), return_counts=True) for i in range(rows.num_rows)]
    every = np.unique(found.hashes)
    return Queries(rows["item_id"].to_numpy(), every, [np.searchsorted(every, keys) for keys, _ in own], [n for _, n in own])


def _statistics(wanted: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, holding = 0, 0, np.zeros(len(wanted), np.int64)
        for part in (part for batch in batches for part in text_slices(batch)):
            found = terms(part.column("text"))
            lengths = np.diff(found.starts)
            documents, total = documents + int((lengths > 0).sum()), total + len(found.hashes)
            at, known = places(wanted, found.hashes)
            pairs = np.unique(np.repeat(np.arange(len(lengths)), lengths)[known] * len(wanted) + at[known])
            holding += np.bincount(pairs % max(1, len(wanted)), minlength=len(wanted))
        keys = np.concatenate([[-2, -1], np.arange(len(wanted))])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([[documents, total], holding]))], ["key", "n"])

    return count


def _weighted(queries: Queries, docs: DataFrame) -> Queries:
    counted = docs.select("text").mapInArrow(_statistics(queries.terms), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    n = dict(map(tuple, counted.collect()))  # one row a term
    documents = n.get(-2, 0)
    holding = [n.get(i, 0) for i in range(len(queries.terms))]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding], np.int64)
    return replace(queries, documents=documents, total=n.get(-1, 0), weights=weights, least=np.ones(len(queries.ids), np.int64))


def _highest_bounds(queries: Queries, top: int):
    """The ``top`` documents with the highest bounds for each query, of the blocks of a task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, ids = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), np.int64)
        for block in (row for batch in batches for row in batch.to_pylist()):
            own = np.array([*queries.bounds(np.array(block["lengths"]), block["slices"])]).reshape(len(queries.ids), len(block["doc_ids"]))
            bounds = np.concatenate([bounds, own], axis=1)
            ids = np.concatenate([ids, np.broadcast_to(np.array(block["doc_ids"]), own.shape)], axis=1)
            best = np.argsort(-bounds, axis=1, kind="stable")[:, :top]
            bounds, ids = np.take_along_axis(bounds, best, 1), np.take_along_axis(ids, best, 1)
        query = np.repeat(np.arange(len(queries.ids)), ids.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids.ravel()), pa.array(bounds.ravel())], ["query", "doc_id", "bound"])

    return find


def _not_excluded(queries: Queries):
    """Documents whose bound reaches the least score of some query."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            reached = np.zeros(len(block["doc_ids"]), bool)
            for bound, least in zip(queries.bounds(np.array(block["lengths"]), block["slices"]), queries.least):
                reached |= bound * (1 + 1e-9) >= least
            yield pa.RecordBatch.from_arrays([pa.array(np.array(block["doc_ids"], np.int64)[reached])], ["doc_id"])

    return find


def _exact(queries: Queries, chosen: np.ndarray):
    """Scores, of at least ``queries.least``, of the documents whose id may be in the bitmap ``chosen``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(chosen, batch.column("doc_id").to_numpy(zero_copy_only=False))))
            for part in text_slices(batch, 1 << 19):
                ids = part.column("doc_id").to_numpy()
                for query, scores in enumerate(queries.scores(terms(part.column("text")))):
                    own = np.flatnonzero(scores >= queries.least[query])
                    if len(own):
                        columns = [pa.array(np.full(len(own), query)), pa.array(ids[own]), pa.array(scores[own])]
                        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return score


def _best(rows: DataFrame, value: str, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(value), "doc_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def _search_pass(queries: Queries, docs: DataFrame, index: DataFrame, top: int) -> DataFrame:
    queries = _weighted(queries, docs)
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = "query long, doc_id long, score long"
    first = _best(index.mapInArrow(_highest_bounds(queries, top), "query long, doc_id long, bound double"), "bound", top)
    likely = _best(named.mapInArrow(_exact(queries, key_bitmap(first, "doc_id")), scored), "score", top)
    least = queries.least.copy()
    for row in likely.where(F.col("rank") == top).collect():  # at most one row a query
        least[row["query"]] = row["score"]
    queries = replace(queries, least=least)
    chosen = key_bitmap(index.mapInArrow(_not_excluded(queries), "doc_id long"), "doc_id")
    best = _best(named.mapInArrow(_exact(queries, chosen), scored), "score", top)
    numbers = docs.sparkSession.createDataFrame(list(enumerate(queries.ids.tolist())), "query long, item_id long")
    return best.join(numbers, "query").select("item_id", "rank", "doc_id", "score")  # one row a query on the right


def search(items: DataFrame, docs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are not read. Equal
    scores go by rising doc_id. Documents without an id are counted in the statistics but not returned; rows that
    repeat an id are each ranked, and so are rows that repeat an item. A null text has no terms: as an item it finds
    nothing.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    index = index_documents(docs).checkpoint()
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // QUERIES_PER_PASS))
    found = None
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        part = _search_pass(_read_queries(own), docs, index, top)
        found = part if found is None else found.unionAll(part)
    return found


def best_documents_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return search(*(spark.read.parquet(table_path(data_dir, name)) for name in ("benchmark", "documents")))
