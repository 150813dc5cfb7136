"""Token counts against encoding whole texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm import token_counts as tc
from basketry.llm.subwords import default_tokenizer

PIECES = st.sampled_from(
    [" ", "  ", "\n", "\t", " ", "\u0085", " ", "　", "\x1c", "\x7f", "a", "Word", "don't", "'s", "'S", "'", ".", ",", "...", "é", "ó,", "12", "½", "中文", "<|endoftext|>", "🙂", "_"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=14).map("".join)), max_size=5))
def test_counts_like_whole_texts(tokenizer, texts):
    counter = tc.TokenCounter(default_tokenizer(), tc.LengthTable(4))
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == want


def test_full_tables_only_forget(tokenizer, monkeypatch):
    counter = tc.TokenCounter(default_tokenizer(), tc.LengthTable(1))
    counter.known = tc.LengthTable(3)
    texts = [" ".join(f"word{i * k} x{i}" for i in range(200)) for k in range(5)]
    for _ in range(2):
        assert counter.count(pa.array(texts)).tolist() == [len(tokenizer.encode(t).ids) for t in texts]


def test_every_row_is_counted(spark, tokenizer):
    texts = [None, "", "Hello there.\nHello again", "x" * 5000, "ñandú " * 70_000, "Hello there.\nHello again", "a " * 1024, "a" + " a" * 1024]
    docs = [(i if i != 3 else None, t, 5) for i, t in enumerate(texts)] + [(1, "again", 5)]
    df = spark.createDataFrame(docs, "doc_id int, text string, n_tokens int").repartition(3)
    got = sorted(((r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in tc.count_tokens(df, default_tokenizer()).collect()))
    want = [(i or -1, t or "", len(tokenizer.encode(t or "").ids)) for i, t, _ in docs]
    assert got == sorted((i, len(t.encode()), n, n > 1024) for i, t, n in want)
    assert tc.count_tokens(df.where("false"), default_tokenizer()).count() == 0
