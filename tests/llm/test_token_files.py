"""Token files against direct encoding, and packing against a plain rule."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm import token_files as tf
from basketry.llm.subwords import default_tokenizer, subword_encoder

PIECES = st.sampled_from([" ", "  ", "\n", "\t", " ", "a", "Word", "don't", "'s", ".", ",", "...", "é", "12", "½", "中文", "<|endoftext|>", "🙂", "_", "\x1c"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.lists(PIECES, max_size=14).map("".join), max_size=5))
def test_parts_encode_like_whole_texts(texts):
    encoder = subword_encoder(default_tokenizer())
    direct = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    ids, lengths = encoder.encode_all(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(x) for x in direct]
    assert ids.tolist() == [i for x in direct for i in x]


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=50))
def test_packing_round_trip(values):
    control, data = tf.pack(np.array(values, np.uint32))
    assert tf.unpack(control, data, len(values)).tolist() == values
    assert len(data) == sum(max(1, -(-v.bit_length() // 8)) for v in values) and len(control) == -(-len(values) // 4)


def test_files_hold_every_document(spark, tmp_path):
    texts = [None, "", "Hello there.\nHello again", "x" * 5000, "Hello there.\nHello again", "tab\t \n  end ", "word " * 70_000]
    docs = [(i * 5 % 7, t, "other") for i, t in enumerate(texts)] + [(3, "again", "other")]
    df = spark.createDataFrame(docs, "doc_id long, text string, ids string").repartition(3)
    tf.write_token_files(df, f"{tmp_path}/tokens", default_tokenizer())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want, start = [], 0
    encoded = [(i, [*(tokenizer.encode(t or "", add_special_tokens=False).ids), 2]) for i, t, _ in docs]
    got = tf.token_index(spark, f"{tmp_path}/tokens").collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(
        (i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in encoded
    )
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == start
        want.append(row.doc_id)
        start += row.n_tokens
    assert want == sorted(want)


def test_empty_table(spark, tmp_path):
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/tokens", default_tokenizer())
    assert tf.token_index(spark, f"{tmp_path}/tokens").count() == 0


def test_long_texts_are_encoded_a_megabyte_at_a_time():
    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": ["word " * 100_000] * 4, "place": [1, 2, 3, 4]})
    assert [part.num_rows for part in tf._encode(default_tokenizer(), 2)(iter([rows]))] == [2, 2]


def test_reading_back_takes_one_python_worker_a_task(spark, tmp_path):
    tf.write_token_files(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), f"{tmp_path}/tokens", default_tokenizer())
    plan = tf.token_checksums(spark, f"{tmp_path}/tokens")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
