"""The rule ledger against a plain count of each measurement."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECES = st.sampled_from(["a", "b", "É", "c#", "|", " ", " ", " ", "\n", "\n", "\t", "\x0b", " ", "<b>", "🙂"])


def measure(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    symbols = sum(c in qr.SYMBOLS for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(inside)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=60).map("".join)), min_size=40, max_size=60))
def test_measurements(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, failed string")
    for row in qr.ledger(docs).collect():
        assert tuple(row)[1:7] == measure(texts[row.doc_id]), repr(texts[row.doc_id])


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in qr.judged_documents(spark, sf001).collect():
        n_words, _, _, _, _, repeated = measured = measure(texts[row.doc_id])
        assert tuple(row)[1:7] == measured
        assert row.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row.kept and row.base_failed)


def test_policies_read_bits_only(spark):
    rows = [(1, 0), (2, qr.mask(("too_few_words",))), (3, qr.mask(("too_few_words", "many_symbols"))), (4, qr.mask(("many_symbols",)))]
    judged = spark.createDataFrame(rows, "doc_id long, failed long")
    assert [r.doc_id for r in judged.where(qr.passes(qr.BASE_POLICY)).collect()] == [1, 4]
    got = {r["rule"]: (r["fail"], r["only"]) for r in qr.ablation(judged, ("too_few_words", "many_symbols")).collect()}
    assert got == {"too_few_words": (2, 1), "many_symbols": (2, 1)}


def test_long_and_missing_texts(spark):
    docs = spark.createDataFrame([(1, "one two three " * 60_000), (None, None)], "doc_id long, text string")
    long, none = sorted(qr.ledger(docs).collect(), key=lambda r: -r.n_words)
    assert long.n_repeat_words == long.n_words == 180_000
    assert tuple(none)[:7] == (None, 0, 0, 0, 0, 0, 0) and none.failed == 1
    assert qr.ledger(docs.limit(0)).count() == 0
