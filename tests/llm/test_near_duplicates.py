"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from basketry.llm import near_duplicates as nd


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(docs: list[tuple], size: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in docs}
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(root)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited_copies(seed: int) -> list[tuple]:
    """Made-up texts: groups of copies with a few changed words, beside unrelated and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    texts: list = [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "A b C d", "é è", "É è"]
    for length in (12, 60, 150, 400):
        base = [word() for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = word()
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    texts += [" ".join(word() for _ in range(rng.randint(5, 80))) for _ in range(40)]
    texts.append(" ".join(word() for _ in range(60_000)))
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("size", [4, 5])
def test_matches_all_pairs(spark, size):
    docs = edited_copies(size)
    df = spark.createDataFrame(docs, "doc_id int, text string").withColumn("kept", F.lit("other")).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(df, size).collect()}
    assert got == brute_force(docs, size)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nd, "SKETCHES_PER_BLOCK", 7)
    monkeypatch.setattr(nd, "SHINGLES_PER_BLOCK", 900)
    docs = edited_copies(9)
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(docs, 4)


def test_odd_rows(spark):
    docs = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (4, None)]
    got = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 4).collect()
    rows = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got))
    assert rows == [(0, 3, None, True), (1, 3, 1, True), (1, 3, 1, True), (3, 3, 1, False), (4, 0, 4, True)]
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_estimate_similarity():
    import numpy as np

    rng = np.random.default_rng(3)
    for shared in (0.95, 0.8, 0.5):
        n = 2000
        common = rng.integers(0, 2**63, int(n * 2 * shared / (1 + shared)), dtype=np.uint64)
        a, b = (np.unique(np.concatenate([common, rng.integers(0, 2**63, n - len(common), dtype=np.uint64)])) for _ in "ab")
        sketches = nd.odd_sketches(nd.minhashes(nd.Words(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))))
        bits = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        assert nd.most_differing_bits(shared + 0.13) <= bits + 1 and bits <= nd.most_differing_bits(shared - 0.13)
