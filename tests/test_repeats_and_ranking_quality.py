"""Sales reported by several sources, the quality of top-ten lists, and topic offsets, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from basketry.operators.recommender import ranking_quality


def test_ranking_quality_matches_brute_force(spark):
    rng = random.Random(4)
    pairs = {(c, f"P{p}"): "test" if rng.random() < 0.3 else "train" for c in range(30) for p in range(25) if rng.random() < 0.4}
    pairs |= {(98, "P1"): "test", (99, "P1"): "train"}  # neither customer has both kinds
    listed = {c: rng.sample([f"P{p}" for p in range(25)], 10) for c in range(30)}
    split = spark.createDataFrame([(*pair, kind) for pair, kind in pairs.items()], "customer_id long, stock_code string, split string")
    recs = spark.createDataFrame(
        [(c, p, rank) for c, own in listed.items() for rank, p in enumerate(own, 1)], "customer_id long, stock_code string, rank int"
    )
    got = ranking_quality(split, recs).first()

    trained = Counter(p for (_, p), kind in pairs.items() if kind == "train")
    popular = sorted(trained, key=lambda p: (-trained[p], p))[:10]
    tests = {c: {p for (d, p), kind in pairs.items() if d == c and kind == "test"} for c in range(30)}
    judged = [c for c in tests if tests[c] and any(d == c and kind == "train" for (d, _), kind in pairs.items())]
    expected = [len(judged)]
    for own in (listed, dict.fromkeys(judged, popular)):
        hits = {c: [r for r, p in enumerate(own[c], 1) if p in tests[c]] for c in judged}
        gain = lambda ranks: sum(1 / math.log2(r + 1) for r in ranks)
        expected.append(sum(map(len, hits.values())))
        expected.append(sum(len(hits[c]) / len(tests[c]) for c in judged) / len(judged))
        expected.append(sum(gain(hits[c]) / gain(range(1, min(10, len(tests[c])) + 1)) for c in judged) / len(judged))
    assert all(math.isclose(a, b) for a, b in zip(got, expected, strict=True))

    nobody = ranking_quality(split.where("false"), recs).first()
    assert tuple(nobody) == (0, 0, None, None, 0, None, None)
