"""Secret spans against a plain search; all credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from basketry.llm import secrets as sc


@pytest.fixture(scope="module")
def ratios(spark, sf001):
    return sc.train_string_models(sc.labelled_strings(spark.read.parquet(f"{sf001}/documents.parquet")))


def plain_search(text: str) -> list[str]:
    name = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{sc.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_known_forms(spark, ratios):
    rng = random.Random(4)
    parts = ["token", "Token", "paſſword", "API_KEY", "api_key", "secret", "=", ":", " ", "  ", '"', "'", "abc", "abcdef", "AKIA", "AKIA" * 5, "0123456789ABCDEF", "deadbeef" * 3, "é", "🙂", "\n", "="]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        got = [f"{sc.KINDS[k]}:{a}:{b}" for a, k, b in sc.find_spans(text, ratios) if k < 3]
        assert got == plain_search(text), text


def test_models_tell_random_strings_from_names(ratios):
    rng = random.Random(8)
    randoms = ["".join(rng.choices(sc.ALPHABET[:62], k=32)) for _ in range(300)]
    names = ["the_other_anderson_handler", "TheInteractionRetentionHandler", "internationalization-notes", "content/posts/another-story", "=" * 40, "-" * 60, "ONTHEOTHERHANDANDER"]
    hits = lambda texts: sum(bool(sc.find_spans(f"see {t} here", ratios)) for t in texts)
    assert hits(randoms) > 290 and hits(names) == 0


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in sc.secrets_of_documents(spark, sf001).collect():
        want = plain_search(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row.n_assign == sum(w.startswith("assign") for w in want)
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == want


def test_odd_rows(spark, ratios):
    docs = [(1, None), (2, ""), (None, "password=hunter22"), (4, "x " * 300_000 + "password=hunter22"), (4, "token: short")]
    got = sc.find_secrets(spark.createDataFrame(docs, "doc_id long, text string").repartition(2), ratios)
    assert sorted((r.doc_id or 0, [s.start for s in r.secrets]) for r in got.collect()) == [(0, [0]), (1, []), (2, []), (4, []), (4, [600_000])]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sc.find_secrets(empty, sc.train_string_models(sc.labelled_strings(empty))).count() == 0
