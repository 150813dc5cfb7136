"""Spelling variants: frequent words of a corpus that differ by one letter, grouped under the most frequent form.

1. Tasks count the words of their texts; the counts are added up.
2. Words are compared as counts of letters. The squared distance of two such counts is at most 2 if the words differ
   by one inserted, deleted or replaced letter. The letters form ``GROUPS`` groups, of which such a change touches at
   most two, so the words agree in all letters of the others. Words that agree in some two groups form a block.
3. Within a block, sorted by length, numpy multiplies slices of the count matrix. The Gram matrix gives all squared
   distances; pairs at most 2 apart whose lengths differ by at most one are checked letter by letter.

Blocks of very many words are dealt over smaller ones such that any two words still meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.graph import in_blocks, whole_blocks
from basketry.plans.workspace import checkpoint_root

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
LEAST_LETTERS, LEAST_COUNT = 5, 3
GROUPS = 4
WORDS_PER_BLOCK = 8192
_SLICE = 256
_ENDS = 32
_MOST_COUNTED = 1_000_000

# All letters of words have one byte in Latin-1. Those beyond a-z share six columns of the count matrix, which can
# only make words look closer than they are.
_COLUMNS = 32
_COLUMN_OF = 26 + np.arange(256) % 6
_COLUMN_OF[ord("a") : ord("z") + 1] = np.arange(26)
_BY_FREQUENCY = "etaoinshrdlucmfwypvbgkjqxz"  # in English; dealt in turn, each group gets common and rare letters
_GROUP_OF = np.arange(_COLUMNS) % GROUPS
_GROUP_OF[[ord(c) - ord("a") for c in _BY_FREQUENCY]] = np.arange(26) % GROUPS
_KEPT = [np.isin(_GROUP_OF, kept) for kept in combinations(range(GROUPS), GROUPS - 2)]
_WEIGHTS = np.random.default_rng(1).integers(1, 1 << 62, _COLUMNS, dtype=np.int64)  # spread letter counts over keys


def _count_words(least_letters: int):
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    counts.update(pattern.findall(text.as_py().encode("latin-1", "replace").lower()))
                if len(counts) > _MOST_COUNTED:
                    yield counted()
                    counts.clear()
        yield counted()

    return count


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row for each word, one column for each letter (see ``_COLUMN_OF``)."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * _COLUMNS + _COLUMN_OF[letters], minlength=len(words) * _COLUMNS).reshape(-1, _COLUMNS)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = letter_counts([w.encode("latin-1") for w in batch.column("word").to_pylist()])
        for i, kept in enumerate(_KEPT):
            key = counts[:, kept] @ _WEIGHTS[kept] * len(_KEPT) + i
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(key)], ["id", "n", "key"])


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


class _Letters:
    """The first and last ``_ENDS`` letters of different words, for checking many pairs at once."""

    def __init__(self, words: list[bytes]):
        ends = [np.array(side, f"S{_ENDS}").view(np.uint64).reshape(-1, _ENDS // 8) for side in (words, [w[::-1] for w in words])]
        self.words, self.lengths, self.ends = words, np.array([len(w) for w in words]), ends

    def one_edit_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same = np.zeros(len(left), np.int64)  # letters before the first and after the last difference
        for side in self.ends:
            going = np.arange(len(left))
            for k in range(_ENDS // 8):  # eight letters at a time
                differ = side[left[going], k] ^ side[right[going], k]
                lowest = differ & (~differ + np.uint64(1))
                same[going] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
                going = going[differ == 0]
        longer = np.maximum(self.lengths[left], self.lengths[right])
        found = same >= longer - 1
        for i in np.flatnonzero(longer > _ENDS):
            found[i] = one_edit_apart(self.words[left[i]], self.words[right[i]])
        return found


def near_pairs(words: list[bytes], blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of places of words one edit apart in the same block; words are sorted by block and length."""
    letters = _Letters(words)
    lengths = letters.lengths
    counts = letter_counts(words).astype(np.float32)
    squares = (counts * counts).sum(axis=1)
    rounding = squares * np.float32(1e-5)  # below 1, so without effect, for words of up to 300 letters
    block_ends = np.searchsorted(blocks, blocks, side="right")
    for a in range(0, len(words), _SLICE):
        b = min(a + _SLICE, len(words))
        for c in range(a, block_ends[b - 1], _SLICE):
            d = min(c + _SLICE, block_ends[b - 1])
            if blocks[c] == blocks[b - 1] and lengths[c] > lengths[b - 1] + 1:
                break  # only longer words follow
            distance = squares[a:b, None] + squares[c:d] - 2 * (counts[a:b] @ counts[c:d].T)
            left, right = np.nonzero(distance <= 2 + rounding[a:b, None])
            left, right = left + a, right + c
            own = (left < right) & (blocks[left] == blocks[right]) & (np.abs(lengths[left] - lengths[right]) <= 1)
            left, right = left[own], right[own]
            found = letters.one_edit_apart(left, right)
            yield np.stack([left[found], right[found]], axis=1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_blocks(batches):
        words = [w.encode("latin-1") for w in table["id"].to_pylist()]
        pairs = np.concatenate([*near_pairs(words, table["block"].to_numpy())])
        # Words of one length come in any order. A pair found in several blocks must look the same in all of them.
        turned = np.fromiter((words[a] > words[b] for a, b in pairs.tolist()), bool, len(pairs))
        pairs[turned] = pairs[turned, ::-1]
        a, b = (table.take(pa.array(side)) for side in pairs.T)
        yield from pa.table([a["id"], a["n"], b["id"], b["n"]], ["word", "n", "other", "other_n"]).to_batches()


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of the texts with at least that many letters and occurrences, and the form each is a variant of.

    A word is a longest run of Latin letters, with ``A-Z`` as ``a-z``. Returns ``word``, ``form`` (the most frequent
    word one edit away, if it occurs at least twice as often; among equals the first in code-point order), ``root``
    (where following the forms ends; the word itself without a form), ``n`` (occurrences), ``n_near`` (words one edit
    away) and ``form_n``.

    Null and empty texts have no words. Repeated rows count each time. Other columns than ``text`` are not read.
    """
    checkpoint_root(docs.sparkSession)
    counted = docs.select("text").mapInArrow(_count_words(least_letters), "word string, n long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).checkpoint()

    keyed = words.mapInArrow(_keys, "id string, n long, key long").checkpoint()
    dealt = in_blocks(keyed, "key", None, WORDS_PER_BLOCK).sortWithinPartitions("block", F.length("id"))
    pairs = dealt.mapInArrow(_compare, "word string, n long, other string, other_n long").distinct()
    sides = F.array(F.struct("word", F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")).alias("near")),
                    F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("n"), "word").alias("near")))
    near = pairs.select(F.explode(sides).alias("side")).select("side.*").groupBy("word")
    best = near.agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    is_form = -F.col("best.n") >= 2 * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ).checkpoint()

    # Each step to a form at least doubles n, and each round doubles the number of steps taken.
    longest = int(words.agg(F.max("n")).first()[0] or 1).bit_length()
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(longest.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
