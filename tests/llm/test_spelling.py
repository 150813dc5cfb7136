"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from basketry.llm import spelling as sp


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    n = {w: k for w, k in n.items() if k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    words += ["lettertwice" * 4, "lettertwice" * 3 + "letter" + "twicf", "Straße", "ÉCOLE", "école"]
    for w in words[:80]:
        at = rng.randrange(len(w))
        words += [w[:at] + w[at + 1 :], w[:at] + rng.choice("abé") + w[at:], w[:at] + "c" + w[at + 1 :]]
    weights = [rng.random() ** 6 for _ in words]
    texts: list = [" ".join(rng.choice([w, w.upper() if w.isascii() else w]) + rng.choice([".", "", "7", "ł"]) for w in rng.choices(words, weights, k=300)) for _ in range(20)]
    return [None, "", "1 2 3", *texts, texts[0]]


def test_matches_all_pairs(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        df = spark.createDataFrame([(t, "other") for t in texts], "text string, word string").repartition(4)
        assert {tuple(r) for r in sp.spelling_variants(df).collect()} == brute_force(texts)


def test_small_blocks_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(sp, "WORDS_PER_BLOCK", 5)
    monkeypatch.setattr(sp, "_SLICE", 3)
    texts = made_up_texts(3)
    got = sp.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in got.collect()} == brute_force(texts)
    assert sp.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_pairs_look_the_same_in_whatever_order_words_arrive():
    ids = ["slate", "plate", "plate", "slate"]
    rows = pa.RecordBatch.from_arrays([pa.array(ids), pa.array([3, 9, 9, 3]), pa.array([1, 1, 2, 2])], ["id", "n", "block"])
    found = pa.Table.from_batches(sp._compare(iter([rows]))).to_pylist()
    assert found == [{"word": "plate", "n": 9, "other": "slate", "other_n": 3}] * 2


def test_very_long_words(spark):
    words = ["ab" * 4000 + "c", "ab" * 4000 + "d", "ab" * 4000, "b" * 9001, "b" * 9000]
    texts = [" ".join(words)] * 3 + [words[0]] * 5
    got = sp.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in got.collect()} == brute_force(texts)
