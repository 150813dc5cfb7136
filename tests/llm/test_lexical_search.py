"""Ranked search against exact scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from basketry.llm import lexical_search as ls

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items: list[tuple], docs: list[tuple], top: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n, total = sum(map(bool, lengths)), sum(lengths)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for (doc, c), length in zip(counts, lengths):
            m = 75 + 25 * length * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return found


def made_up_rows(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    words = [f"{'aAbé'[i % 4]}w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    text = lambda k: rng.choice([" ", "-", ", "]).join(rng.choices(words, weights, k=k))
    docs = [text(rng.choice([1, 5, 40, 200])) for _ in range(300)]
    docs += [docs[7]] * 30 + [None, "", "!?", text(30_000)]
    rng.shuffle(docs)
    numbered = [(i * 7 % 1009, t) for i, t in enumerate(docs)] + [(None, docs[3]), (14, "bw2 again")]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(50, None), (51, "..."), (52, "nowhere"), (53, "nowhere BW5 bw5")]
    return items, numbered


def search(spark, items, docs, top=20):
    items = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int")
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    return {tuple(r) for r in ls.search(items, docs, top).collect()}


def test_matches_exact_scores(spark):
    items, docs = made_up_rows(1)
    assert search(spark, items, docs) == brute_force(items, docs, 20)


def test_small_blocks_and_passes(spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERIES_PER_PASS", 9)
    monkeypatch.setattr(ls, "_MOST_BLOCK_BITS", 1 << 12)
    items, docs = made_up_rows(2)
    assert search(spark, items, docs, 3) == brute_force(items, docs, 3)


def test_empty_tables(spark):
    items, docs = made_up_rows(3)
    assert search(spark, items, []) == search(spark, [], docs) == set()


def test_bounds_are_never_below_scores():
    items, docs = made_up_rows(4)
    found = ls.terms(pa.array([t for _, t in docs]))
    wanted = ls.terms(pa.array([t for _, t in items]))
    every = np.unique(wanted.hashes)
    own = [np.unique(wanted.of(i), return_counts=True) for i in range(len(items))]
    weights = np.arange(len(every)) + 1
    queries = ls.Queries(np.arange(len(items)), every, [np.searchsorted(every, k) for k, _ in own], [n for _, n in own], len(docs), len(found.hashes), weights)
    scores = np.array([*queries.scores(found)])
    reached = 0
    for at, slices in ls.slice_signatures(found):
        bounds = np.array([*queries.bounds(np.diff(found.starts)[at], slices)])
        assert (bounds * (1 + 1e-9) >= scores[:, at]).all()
        reached += len(at)
    assert reached == sum(bool(terms(t)) for _, t in docs)
