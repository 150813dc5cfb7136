"""License notices in texts, by MinHash bands over overlapping windows and exact shingle containment.

Words are compared without letter case and without punctuation at their ends; those that are only punctuation, such as
comment marks, are passed over. Only texts that share a shingle with a template are searched. A template of t shingles is looked for in windows of t + t // 2 shingles, placed so that every run of t shingles lies
whole in one of them. A window and the template share a band if the least shingle by that band's hash is the same in
both. Each template size has as many bands as keep the chance of missing a notice below ``MISSED``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.license_texts import NOTICES, WORDINGS
from basketry.llm.native import let, positions, words
from basketry.plans.workspace import table_path

SHINGLE_WORDS = 5
SHORT_SHINGLE_WORDS = 2  # for notices of fewer than SHINGLE_WORDS words
LEAST_CONTAINMENT = 0.8
MISSED = 0.001

PUNCTUATION = string.punctuation + "\u2018\u2019\u201c\u201d\u00ab\u00bb\u2013\u2014\u2022\u00a9"


def _bare(word: Column) -> Column:
    return F.btrim(word, F.lit(PUNCTUATION))


def _bare_words(text: Column) -> Column:
    return F.filter(F.transform(words(F.lower(text)), _bare), lambda w: w != "")


def _shingle(w: Column, i: Column, length: int) -> Column:
    return F.xxhash64(*(w[i + k] for k in range(length)))


def _shingles(w: Column, length: int) -> Column:
    return F.transform(positions(w, length), lambda i: _shingle(w, i, length))


def bands(size: int) -> int:
    """Bands for templates of ``size`` shingles, from the least similarity of a matching window."""
    needed = math.ceil(LEAST_CONTAINMENT * size)
    similarity = needed / (size + size // 2 + size - needed)
    return 1 if similarity == 1 else math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _least(shingles: Column, k: Column) -> Column:
    """Least hash of band ``k``."""
    return F.array_min(F.transform(shingles, lambda s: F.xxhash64(k, s)))


def _colliding(shingles: Column) -> Column:
    """Windows that share a band with a template of the row's ``size``, whose least hashes are in ``minima``."""
    half = F.floor(F.col("size") / 2).cast("int")
    window = lambda i: F.slice(shingles, i + 1, F.col("size") + half)
    shared = lambda w: F.exists("minima", lambda m: F.array_contains(m["least"], _least(w, m["k"])))
    hits = F.filter(positions(shingles, 1, half + 1), lambda i: let(window(i), shared))
    return F.transform(hits, lambda i: F.struct(i.alias("at"), window(i).alias("window")))


def anchors(wordings: Iterable[tuple[list[str], int]]) -> list[str]:
    """Words of which a text has at least one if it matches any of the wordings, given with their shingle lengths.

    Without the shingles that hold a wording's anchors, too few are left to match.
    """
    found: set[str] = set()
    for own, length in wordings:
        left = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)}
        needed = math.ceil(LEAST_CONTAINMENT * len(left))
        for word in sorted(set(own), key=lambda w: (w not in found, -len(w), w)):
            if not left or len(left) < needed:
                break
            found.add(word)
            left = {s for s in left if word not in s}
    return sorted(found)


def find_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = WORDINGS) -> DataFrame:
    """Notices that occur in each document: ``doc_id``, ``license``, ``containment`` and ``first_word``.

    ``notices`` has one wording or several for each license. ``containment`` is the share of a wording's word shingles
    found in one window, at least 0.8; ``first_word`` is the 0-based word, between white space, at which the first such
    wording begins. ``docs`` has ``doc_id`` and ``text``; other columns are not read. Texts that are null or shorter
    than two words have no notice; notices shorter than that can't be looked for. Repeated documents give one row for
    each license.

    ``notices`` must be few enough to name in a query: they become constants of its plan.
    """
    spark = docs.sparkSession
    wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
    table = spark.createDataFrame(wordings, "license string, text string").select("license", _bare_words(F.col("text")).alias("w"))
    length = F.when(F.size("w") < SHINGLE_WORDS, SHORT_SHINGLE_WORDS).otherwise(SHINGLE_WORDS)
    shingles = F.when(length == SHINGLE_WORDS, _shingles(F.col("w"), SHINGLE_WORDS)).otherwise(_shingles(F.col("w"), SHORT_SHINGLE_WORDS))
    templates = table.select("license", "w", length.alias("length"), F.array_distinct(shingles).alias("template"))
    templates = templates.withColumn("size", F.size("template")).where("size > 0")
    most = max((bands(r["size"]) for r in templates.select("size").distinct().collect()), default=0)
    minima = F.array(*(_least(F.col("template"), F.lit(k)) for k in range(most))).cast("array<bigint>")
    known = templates.withColumn("minima", minima).collect()
    templates = templates.drop("w")
    words_to_meet = anchors((r["w"], r["length"]) for r in known)
    wanted = {n: sorted({s for r in known if r["length"] == n for s in r["template"]}) for n in {r["length"] for r in known}}
    kinds = []
    for n, size in sorted({(r["length"], r["size"]) for r in known}):
        own = [r for r in known if (r["length"], r["size"]) == (n, size)]
        kinds.append((n, size, [(k, [r["minima"][k] for r in own]) for k in range(bands(size))], [s for r in own for s in r["template"]]))
    schema = "length int, size int, minima array<struct<k:int,least:array<bigint>>>, shingles array<bigint>"

    def shares_a_shingle(w: Column) -> Column:
        found = F.lit(False)
        for n, values in wanted.items():
            found |= F.exists(positions(w, n), lambda i: _shingle(w, i, n).isin(values))
        return found

    def of_length(w: Column) -> Column:
        return F.when(F.col("length") == SHINGLE_WORDS, _shingles(w, SHINGLE_WORDS)).otherwise(_shingles(w, SHORT_SHINGLE_WORDS))

    meets = lambda text: reduce(or_, map(text.contains, words_to_meet), F.lit(False))
    searched = docs.select("doc_id", "text").where(let(F.lower("text"), meets)).where(let(_bare_words(F.col("text")), shares_a_shingle))
    searched = searched.crossJoin(F.broadcast(spark.createDataFrame(kinds, schema)))
    none = F.array().cast("array<struct<at:int,window:array<bigint>>>")
    met = let(let(_bare_words(F.col("text")), of_length), lambda s: F.when(F.arrays_overlap(s, "shingles"), _colliding(s)).otherwise(none))
    met = searched.select("doc_id", "text", "length", "size", F.explode(met).alias("met")).select("doc_id", "text", "length", "size", "met.*")
    contained = F.size(F.array_intersect("window", "template")) / F.col("size")
    matches = met.join(F.broadcast(templates), ["length", "size"]).withColumn("containment", contained).where(F.col("containment") >= LEAST_CONTAINMENT)
    # From the place among the bare words to that among all words.
    begin = F.col("at") + F.array_position(F.transform("window", lambda s: F.array_contains("template", s)), True).cast("int") - 1
    places = let(words(F.col("text")), lambda w: F.filter(positions(w), lambda i: _bare(w[i]) != ""))
    matches = matches.select("doc_id", "license", "containment", F.get(places, begin).alias("at"))
    return matches.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("at").alias("first_word"))


def notices_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents table."""
    return find_notices(spark.read.parquet(table_path(data_dir, "documents")))
