"""Language identification: held-out accuracy, texts without letters, odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.llm.language import identify_languages, language_of_documents, train_language_model


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held_out = language_of_documents(spark, sf01).where("held_out").join(docs, "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_prediction_depends_on_the_text_alone(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_language_model(docs)
    texts = [r.text for r in docs.select("text").collect()]
    together = model.predict(texts)
    for i in range(0, len(texts), 17):
        alone = model.predict([texts[i]])
        assert alone[0][0] == together[0][i] and abs(alone[1][0] - together[1][i]) < 1e-9


def test_odd_rows(spark):
    labelled = [("the cat and the dog", "en", "x"), ("der Hund und die Katze", "de", "x"), (None, "fr", "x"), ("le chat", None, "x")]
    model = train_language_model(spark.createDataFrame(labelled, "text string, lang string, score string"))
    assert model.languages == ["de", "en"]
    docs = [(1, None), (2, ""), (3, "12 + 3 = ?!\n"), (4, "The Dog"), (4, "The Dog"), (None, "und der " * 90_000), (6, "日本")]
    got = identify_languages(spark.createDataFrame(docs, "doc_id long, text string").withColumn("lang_pred", F.lit(1)), model)
    rows = [(r.doc_id, r.lang_pred) for r in got.collect()]
    assert sorted(rows[:5], key=str) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert rows[5] == (None, "de") and rows[6][1] in ("de", "en")
    assert got.where("score < 0 or score > 1 or (lang_pred = 'und') != (score = 0)").count() == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train_language_model(empty)
    assert identify_languages(empty, model).count() == 0
    assert model.predict(["word"])[0] == ["und"]
