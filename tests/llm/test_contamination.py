"""Benchmark leaks: alignment against a plain Smith-Waterman, edited copies, odd rows."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm.contamination import alignment_scores, contaminated


def plain_alignment(a, b) -> int:
    above, best = [0] * (len(b) + 1), 0
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (1 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best


SEQUENCE = st.lists(st.integers(10, 14), min_size=1, max_size=12)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(SEQUENCE, SEQUENCE), min_size=1, max_size=4))
def test_alignment(pairs):
    items, passages = ([np.array(x, np.uint64) for x in side] for side in zip(*pairs))
    assert alignment_scores(items, passages).tolist() == [plain_alignment(a, b) for a, b in pairs]


def test_finds_edited_copies_only(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 4)))
    items = [[word() for _ in range(rng.randint(5, 60))] for _ in range(40)]
    docs, want = [], set()
    for doc_id in range(200):
        k = doc_id % 40
        copy = list(items[k])
        if doc_id % 2:  # at most a fifth of the words is changed, left out or added
            for at in sorted(rng.sample(range(len(copy)), rng.randint(0, len(copy) // 5)), reverse=True):
                copy[at : at + 1] = rng.choice([[word()], [], [copy[at], word()]])
            want.add((doc_id, k))
        else:  # every third word is another
            copy[::3] = [word() for _ in copy[::3]]
        around = [[word() for _ in range(rng.randint(0, 300))] for _ in "ab"]
        docs.append((doc_id, " ".join([*around[0], *copy, *around[1]]).upper()))
    got = contaminated(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(k, "\n".join(i)) for k, i in enumerate(items)], "item_id int, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_odd_rows(spark):
    item = "What is the tallest mountain in Europe"
    benchmark = spark.createDataFrame([(1, item, "x"), (1, item, "y"), (2, None, "x"), (3, "too short", "x"), (None, "a b c d e", "x")], "item_id long, text string, score string")
    docs = [(1, None), (2, ""), (3, f"Q: {item} ?"), (3, f"Q: {item} ?"), (None, "a b c d e"), (5, "too short"), (6, "word " * 100_000 + item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(contaminated(docs, benchmark).collect(), key=str)
    assert [(r.doc_id, r.item_id, r.score) for r in got] == [(3, 1, 1.0), (6, 1, 1.0), (None, None, 1.0)]
    assert contaminated(docs.limit(0), benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0
