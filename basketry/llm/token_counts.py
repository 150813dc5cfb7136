"""Token counts of whole texts, looked up piece by piece.

A byte-level BPE file cuts a text into short pieces before it looks for tokens, so a text has as many tokens as its
pieces have. Texts are cut at places where such a piece always begins; the parts are found and hashed in numpy.

Their lengths come from two tables. The first holds frequent parts and goes out with the job. Parts that it lacks are
encoded once by each worker, which remembers them in a second table of the same fixed size. No part is ever shuffled.
What the tables hold only decides how fast a text is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.hashing import EXACT_VALUES, hash_spans, text_bytes, text_slices
from basketry.llm.subwords import default_tokenizer, part_starts, subword_encoder
from basketry.plans.workspace import table_path

FREQUENT_BITS, WORKER_BITS = 16, 20
# Texts from which the frequent parts are learned.
SAMPLE_TEXTS, SAMPLERS = 4_000, 8


class LengthTable:
    """Token counts by the hash of a part; one of the parts with the same place stays."""

    def __init__(self, bits: int):
        self.keys, self.lengths = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.uint32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The length of each part, 0 if it isn't known."""
        place = keys & np.uint64(len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.lengths[place], np.uint32(0))

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        place = keys & np.uint64(len(self.keys) - 1)
        self.keys[place] = keys
        stays = self.keys[place] == keys
        self.lengths[place[stays]] = lengths[stays]


@lru_cache(maxsize=2)
def _worker_table(tokenizer: str) -> LengthTable:
    return LengthTable(WORKER_BITS)


class TokenCounter:
    """Counts the tokens of texts with a byte-level BPE file and a table of frequent parts."""

    def __init__(self, tokenizer: str, frequent: LengthTable):
        self.encoder, self.frequent, self.known = subword_encoder(tokenizer), frequent, _worker_table(tokenizer)

    def _encoded_lengths(self, parts: list[str]) -> np.ndarray:
        encoded = self.encoder.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return np.fromiter(map(len, encoded), np.uint32, len(parts))

    def part_lengths(self, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and number of tokens of every part."""
        end = np.append(begin[1:], len(data))
        keys = hash_spans(data, begin, end, EXACT_VALUES)
        lengths = self.frequent.get(keys)
        missed = np.flatnonzero(lengths == 0)
        lengths[missed] = self.known.get(keys[missed])
        missed = missed[lengths[missed] == 0]
        new, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
        if len(new):
            buffer, at = data.tobytes(), missed[first]
            found = self._encoded_lengths([buffer[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist())])
            self.known.put(new, found)
            lengths[missed] = found[which]
        return keys, lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text, 0 for null."""
        data, offsets = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(len(texts), np.int64)
        begin = part_starts(data, offsets)
        totals = np.concatenate([[0], np.cumsum(self.part_lengths(data, begin)[1], dtype=np.int64)])
        counts = np.diff(totals[np.searchsorted(begin, offsets)])
        joined = data.tobytes()
        if any(mark.encode() in joined for mark in self.encoder.special):
            for i, text in enumerate(texts.to_pylist()):  # such a string is one token wherever it stands
                if text and any(mark in text for mark in self.encoder.special):
                    counts[i] = len(self.encoder.encode_directly(text)) // self.encoder.dtype.itemsize
        return counts


def _frequent_parts(tokenizer: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, keys, lengths, counts = TokenCounter(tokenizer, LengthTable(0)), *(np.empty(0, t) for t in (np.uint64, np.uint32, np.int64))
        for part in (part for batch in batches for part in text_slices(batch)):
            data, offsets = text_bytes(part.column("text"))
            if len(data) == 0:
                continue
            own_keys, own_lengths = counter.part_lengths(data, part_starts(data, offsets))
            own, first, n = np.unique(own_keys, return_index=True, return_counts=True)
            joined, n = np.concatenate([keys, own]), np.concatenate([counts, n])
            keys, first_of, which = np.unique(joined, return_index=True, return_inverse=True)
            lengths = np.concatenate([lengths, own_lengths[first]])[first_of]
            counts = np.bincount(which, n).astype(np.int64)
        best = np.argsort(-counts, kind="stable")[: 1 << FREQUENT_BITS]
        yield pa.RecordBatch.from_arrays([pa.array(keys[best].view(np.int64)), pa.array(lengths[best], pa.int64()), pa.array(counts[best])], ["key", "length", "n"])

    return find


def frequent_parts(docs: DataFrame, tokenizer: str, sample_texts: int = SAMPLE_TEXTS) -> LengthTable:
    """Lengths of the parts that are frequent in about ``sample_texts`` of the texts.

    The sample only decides which parts need no encoding on the workers; counts don't depend on it.
    """
    share = sample_texts / max(sample_texts, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)).select("text")
    found = sample.repartition(SAMPLERS).mapInArrow(_frequent_parts(tokenizer), "key long, length long, n long")
    rows = found.toArrow().sort_by("n")  # at most SAMPLERS * 2**FREQUENT_BITS rows; the most frequent part keeps a place
    table = LengthTable(FREQUENT_BITS)
    table.put(rows["key"].to_numpy().view(np.uint64), rows["length"].to_numpy().astype(np.uint32))
    return table


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer`` is a byte-level BPE file that adds no prefix space and normalizes nothing. Begin and end tokens are
    not counted. A null text is empty and has no token. Repeated rows and rows without a doc_id are each returned;
    other columns than ``doc_id`` and ``text`` are not read.
    """
    texts = docs.select("doc_id", "text")
    frequent = frequent_parts(texts, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer, frequent)
        for part in (part for batch in batches for part in text_slices(batch)):
            n_bytes = np.diff(text_bytes(part.column("text"))[1])
            columns = [part.column("doc_id").cast(pa.int64()), pa.array(n_bytes), pa.array(counter.count(part.column("text")))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), default_tokenizer())
