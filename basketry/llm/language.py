"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text is read as lower-case letters; everything else counts as a gap. Each run of one to three characters is hashed
to one of ``BUCKETS`` features. Training counts features per language on the executors; the matrix of their log
probabilities has a fixed size per language and goes out with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.workspace import table_path

BUCKETS = 1 << 16
LONGEST = 3
UNDETERMINED = "und"
_GAP = 32
_SMOOTHING = 0.1
_BLOCK_CHARACTERS = 1 << 18
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks: index of the first, letters of the block, and each text's bounds in it."""
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end] or "") <= _BLOCK_CHARACTERS):
            size += len(texts[end] or "")
            end += 1
        lowered = [(t or "").lower() for t in texts[begin:end]]
        gap = " " * LONGEST  # keeps runs within one text
        codes = np.frombuffer((gap + gap.join(lowered) + gap).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(t) + LONGEST for t in lowered])
        starts = ends - [len(t) for t in lowered]
        yield begin, np.where(_is_letter()[codes], codes, np.uint32(_GAP)), starts, ends
        begin = end


def _features(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Feature of the run of each length that ends at every character."""
    rolled = np.zeros(len(letters), np.uint32)
    for k in range(LONGEST):
        rolled[k:] += letters[: len(letters) - k] * _MULTIPLIERS[k]
        spread = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * k)
        yield spread >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log probability of each feature (rows) in each language (columns)."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its posterior probability."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return found, scores
        for first, letters, starts, ends in _blocks(texts):
            filled = np.flatnonzero(np.add.reduceat(np.append(letters != _GAP, False), np.stack([starts, ends], 1).ravel())[::2] * (ends > starts))
            if len(filled) == 0:
                continue
            bounds = np.stack([starts[filled], ends[filled]], 1).ravel()
            total = np.tile(self.log_prior, (len(filled), 1))
            for features in _features(letters):
                total += np.add.reduceat(self.log_likelihood[features], bounds, dtype=np.float64)[::2]
            best = total.argmax(axis=1)
            posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            for at, language, score in zip(first + filled, best, posterior):
                found[at], scores[at] = self.languages[language], score
        return found, scores


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages, texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text").to_pylist()
        for language in set(languages):
            own = totals.setdefault(language, np.zeros(BUCKETS, np.int64))
            for _, letters, _, _ in _blocks([texts[i] for i in np.flatnonzero(languages == language)]):
                for features in _features(letters):
                    own += np.bincount(features, minlength=BUCKETS)
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        columns = [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "n"])


def train_language_model(labelled: DataFrame, most_documents: int = 10_000) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null are left out.

    About ``most_documents`` documents of each language are used, chosen by a hash of their text, so that training
    costs the same for any corpus. The languages themselves must be few enough to list.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    documents = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(documents)
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, min(1.0, most_documents / documents[language])).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counted = chosen.mapInArrow(_count_features, "lang string, feature long, n long")
    counts = np.full((BUCKETS, len(languages)), _SMOOTHING)
    place = {language: i for i, language in enumerate(languages)}
    for row in counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS a language
        counts[row["feature"], place[row["lang"]]] += row["n"]
    prior = np.log(np.array([documents[x] for x in languages], float) / max(1, sum(documents.values())))
    return LanguageModel(languages, prior, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predicted_language(model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    ``lang`` is one of the model's languages, or ``und`` with score 0 for a text that is null or has no letter.
    """

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; other columns than ``doc_id`` and ``text`` are not read."""
    found = docs.select("doc_id", predicted_language(model, "text").alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def fold(doc_id: str, folds: int) -> Column:
    """Number below ``folds`` from a checksum of the id's text, the same for a document on any cluster."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the documents of fold 1 of 3 are held out from training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
