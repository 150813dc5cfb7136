"""Documents that contain a benchmark item, also in an edited copy.

An item of n words is cut into so many blocks that n // 5 changed words leave at least one block whole. In each block,
the word triple that is rarest in the corpus is the block's seed, so every copy with at most a fifth of its words
changed holds a seed. Seeds lead to passages, and a Smith-Waterman alignment of passage and item decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.bitmaps import key_bitmap, may_contain
from basketry.llm.hashing import hash_shingles, hash_words, text_slices
from basketry.plans.workspace import checkpoint_root, table_path

SEED_WORDS = 3
LEAST_ITEM_WORDS = 5
# A match earns 1, a changed, missing or added word costs 1: a fifth changed leaves 0.8 - 0.2.
LEAST_SCORE = 0.6
_CELLS = 1 << 21


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = hash_words(batch.column("text"))
        grams = hash_shingles(words, SEED_WORDS)
        rows = []
        for i, item in enumerate(batch.column("item_id").to_pylist()):
            n = int(words.starts[i + 1] - words.starts[i])
            if n < LEAST_ITEM_WORDS:
                continue
            cuts = np.linspace(0, n, min(n // 5 + 1, n // SEED_WORDS) + 1).astype(int)
            for block, (begin, end) in enumerate(zip(cuts, cuts[1:])):
                own = grams.of(i)[begin : end - SEED_WORDS + 1]
                rows += [(item, words.of(i).tobytes(), block, at, int(g)) for at, g in enumerate(own.view(np.int64))]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "item_words", "block", "at", "gram"]
        )


def _gram_counts(bitmap: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            grams = hash_shingles(hash_words(batch.column("text")), SEED_WORDS).hashes
            found, n = np.unique(grams[may_contain(bitmap, grams)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return count


def _passages(bitmap: np.ndarray, reach: int):
    """Passages around seeds: seeds at most ``reach`` words apart share one, which extends ``reach`` words beyond them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = hash_words(batch.column("text"))
            grams = hash_shingles(words, SEED_WORDS)
            hits = np.flatnonzero(may_contain(bitmap, grams.hashes))
            doc = np.searchsorted(grams.starts, hits, side="right") - 1
            at = hits - grams.starts[doc]
            new = np.ones(len(hits), bool)
            new[1:] = (np.diff(doc) > 0) | (np.diff(at) > reach)
            edges = [*np.flatnonzero(new), len(hits)]
            doc_ids, rows = batch.column("doc_id"), []
            for begin, end in zip(edges, edges[1:]):
                i, low = doc[begin], max(0, at[begin] - reach)
                passage = words.of(i)[low : at[end - 1] + SEED_WORDS + reach]
                rows.append((doc_ids[i].as_py(), int(low), passage.tobytes(), np.unique(grams.hashes[hits[begin:end]]).view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "first_word", "passage", "grams"]
            )

    return find


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item with its passage: 1 for equal words, -1 for a changed, missing or added one."""
    n, m = max(map(len, items)), max(map(len, passages))
    # Padding words are unlike each other, so they never match.
    item = np.array([np.pad(x, (0, n - len(x)), constant_values=1) for x in items])
    passage = np.array([np.pad(x, (0, m - len(x)), constant_values=2) for x in passages])
    column = np.arange(m + 1, dtype=np.int32)
    above = np.zeros((len(items), m + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(n):
        step = np.where(passage == item[:, i, None], np.int32(1), np.int32(-1))
        row = np.maximum(above - 1, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + step)
        # The best start of a run of added words, at one point a word.
        above = np.maximum.accumulate(row + column, axis=1) - column
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [np.frombuffer(x, np.uint64) for x in batch.column("item_words").to_pylist()]
        passages = [np.frombuffer(x, np.uint64) for x in batch.column("passage").to_pylist()]
        order = np.argsort([len(p) for p in passages])
        scores = np.zeros(len(items), np.int64)
        begin = 0
        while begin < len(order):  # passages of like length are aligned together
            end = begin + 1
            while end < len(order) and (end + 1 - begin) * len(passages[order[end]]) <= _CELLS:
                end += 1
            own = order[begin:end]
            scores[own] = alignment_scores([items[k] for k in own], [passages[k] for k in own])
            begin = end
        sizes = pa.array([len(x) for x in items], pa.int64())
        columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(scores), sizes]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "matched", "item_length"])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id``, ``item_id`` and ``score``.

    ``score`` is the alignment score per item word, 1 for a literal copy; pairs below ``least_score`` are left out. At
    the default, every copy of an item of six or more words with at most a fifth of them changed is found; a copy of a
    five-word item needs three unchanged words in a row. ``docs`` has ``doc_id`` and ``text``,
    ``benchmark`` has ``item_id`` and ``text``; other columns are not read.

    Items of fewer than five words, or with null text, are not searched for: ordinary texts contain them. Rows
    without a doc_id, or items without an item_id, are searched like others and reported under null. Repeated rows
    give one pair.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    schema = "item_id long, item_words binary, block long, at long, gram long"
    grams = items.mapInArrow(_item_seeds, schema).checkpoint()

    counts = texts.select("text").mapInArrow(_gram_counts(key_bitmap(grams, "gram")), "gram long, n long")
    counts = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    rarest = F.min_by("gram", F.struct("n", "at")).alias("gram")
    seeds = grams.join(counts, "gram").groupBy("item_id", "item_words", "block").agg(rarest).drop("block").checkpoint()

    reach = (grams.agg(F.max(F.length("item_words"))).first()[0] or 0) // 8 * 5 // 4
    schema = "doc_id long, first_word long, passage binary, grams array<long>"
    passages = texts.mapInArrow(_passages(key_bitmap(seeds, "gram"), reach), schema)
    passages = passages.withColumn("passage_id", F.monotonically_increasing_id()).checkpoint()
    met = passages.select("passage_id", F.explode("grams").alias("gram")).join(seeds, "gram")
    met = met.select("passage_id", "item_id", "item_words").distinct()
    pairs = met.join(passages.select("passage_id", "doc_id", "passage"), "passage_id")
    pairs = pairs.select("doc_id", "item_id", "item_words", "passage")
    scored = pairs.mapInArrow(_align, "doc_id long, item_id long, matched long, item_length long")
    score = F.col("matched") / F.col("item_length")
    return scored.where(score >= least_score).groupBy("doc_id", "item_id").agg(F.max(score).alias("score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the documents table that contain an item of the benchmark table."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark)
