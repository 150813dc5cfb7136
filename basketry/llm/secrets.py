"""Secrets in texts: known forms by pattern, others because they look more like random strings than like names.

Two character Markov models, of random strings and of ordinary identifiers, are trained from labelled samples. A long
run of identifier characters is reported if its likelihood ratio outweighs how rare secrets are.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.workspace import table_path

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_RUN = 20
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_RUN)

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# One secret in a million runs: the evidence that a run must bring.
LEAST_LOG_RATIO = math.log(1e6)

# Character codes: 0 for any other character, which also begins a string.
_CODES = np.zeros(256, np.int64)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, len(ALPHABET) + 1)
_N = len(ALPHABET) + 1


def _steps(text: str) -> np.ndarray:
    """Each character with the one before it, as one number."""
    codes = _CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    return np.concatenate([[0], codes[:-1]]) * _N + codes


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        random = np.array(batch.column("random").to_pylist(), bool)
        texts = batch.column("text").to_pylist()
        for label in (False, True):
            own = [_steps(texts[i]) for i in np.flatnonzero(random == label)]
            counts = np.bincount(np.concatenate([*own, np.empty(0, np.int64)]), minlength=_N * _N)
            seen = np.flatnonzero(counts)
            columns = [pa.array([label] * len(seen), pa.bool_()), pa.array(seen), pa.array(counts[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["random", "step", "n"])


def train_string_models(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character after each other one.

    ``samples`` has ``text`` and ``random`` (whether the string is a random one); rows with a null are left out.
    """
    labelled = samples.where("text is not null and random is not null").select("text", "random")
    counted = labelled.mapInArrow(_count_steps, "random boolean, step long, n long").groupBy("random", "step").agg(F.sum("n").alias("n"))
    counts = np.full((2, _N * _N), 0.5)
    for row in counted.collect():  # a fixed number of character pairs
        counts[int(row["random"]), row["step"]] += row["n"]
    log_p = np.log(counts / counts.reshape(2, _N, _N).sum(axis=2).repeat(_N, axis=1))
    return log_p[1] - log_p[0]


def labelled_strings(docs: DataFrame, most_documents: int = 5_000) -> DataFrame:
    """Samples to train from: identifiers made of the corpus's own words, and strings of hashed bytes.

    About ``most_documents`` documents with text are used. Ordinary samples are runs of three words written as
    identifiers usually are, and single characters repeated, as in rulers. Random ones are in hexadecimal and base64.
    """
    n = docs.where("text is not null").count()
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < min(1.0, most_documents / max(1, n)) * (1 << 20)
    texts = docs.where(drawn).select("text")
    words = F.regexp_extract_all("text", F.lit("([A-Za-z]+)"))
    runs = texts.select(words.alias("w")).select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - 2), F.lit(3)), lambda i: F.slice("w", i, 3))).alias("run"))
    forms = F.array(F.array_join("run", "_"), F.array_join("run", "-"), F.array_join("run", "/"), F.initcap(F.array_join("run", " ")), F.upper(F.array_join("run", "_")))
    names = runs.select(F.explode(forms).alias("text")).select(F.replace("text", F.lit(" "), F.lit("")).alias("text"), F.lit(False).alias("random"))
    rulers = texts.select(F.explode(F.split(F.lit(ALPHABET), "")).alias("c")).select(F.repeat("c", F.lit(LEAST_RUN)), F.lit(False))
    digest = F.sha2("text", 256)
    coded = F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"))
    return names.unionAll(rulers).unionAll(texts.select(F.explode(coded), F.lit(True)))


def find_spans(text: str | None, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of every secret, in order."""
    if not text:
        return []
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if max(map(len, text.split()), default=0) >= LEAST_RUN:  # each other form is one long run without white space
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        starts = sorted(start for start, _, _ in spans)
        ends = sorted(end for _, _, end in spans)
        for m in _RUN.finditer(text):
            # A span that starts before the run's end overlaps it, unless it has ended by the run's start.
            if bisect_left(starts, m.end()) == bisect_right(ends, m.start()):
                if ratios[_steps(m[0])].sum() >= LEAST_LOG_RATIO:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secret_spans(ratios: np.ndarray, text: Column | str) -> Column:
    """An array of ``kind``, ``start`` and ``end`` (in characters, end exclusive) for each text, in order of start."""

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(t, ratios)] for t in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(find, "array<struct<kind: string, start: long, end: long>>")(text)


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``secrets`` (spans, see :func:`secret_spans`) of every row; null and empty texts have none.

    Other columns than ``doc_id`` and ``text`` are not read, and repeated rows are each returned.
    """
    return docs.select("doc_id", secret_spans(ratios, "text").alias("secrets"))


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: number of each known form, checksum of those spans, and all spans as text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_secrets(docs, train_string_models(labelled_strings(docs)))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(line(known), 256).alias("base_sha256")
    return found.select("doc_id", *(number(k) for k in KINDS[:3]), digest, line(F.col("secrets")).alias("spans"), number("random"))
