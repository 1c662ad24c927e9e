"""Held-out accuracy of the classifiers on the landed tables, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tremorlens.llm import language, quality, queries, toxicity


def shares(scored, truth, labels) -> dict:
    rows = scored.where("held_out").join(labels.where(F.col(truth).isNotNull()), "doc_id").groupBy(truth).agg(F.avg("predicted")).collect()
    return {r[0]: r[1] for r in rows}


def test_languages_of_unseen_documents(spark, sf01):
    found = queries.document_languages(spark, sf01).where("held_out")
    lang = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    assert found.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_unseen_documents(spark, sf01):
    share = shares(queries.document_quality(spark, sf01), "quality", spark.read.parquet(f"{sf01}/labels.parquet"))
    assert share[1] > 0.97 and share[0] < 0.1


def test_toxicity_of_unseen_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    share = shares(queries.document_toxicity(spark, root), "toxic", spark.read.parquet(f"{root}/labels.parquet"))
    assert share[1] > 0.7 and share[0] < 0.01


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "x"), (3, "123 !?", "x"), (4, "word " * 9_000, "x")], "doc_id bigint, text string, score string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int, lang string")
    good = quality.score_quality(docs, quality.fit_quality(docs, none))
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none))
    assert [tuple(r) for r in good.select("score", "predicted").collect()] == [(0.0, 0)] * 4
    assert [tuple(r) for r in toxic.select("score", "predicted").collect()] == [(0.0, 0)] * 4
    labelled = spark.createDataFrame([(1, "the cat sat", "en"), (2, "der Hund lief", "de")], "doc_id bigint, text string, lang string")
    found = language.predict_language(docs, language.fit_language(labelled)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, False]


def test_a_recurring_word_counts_once_in_a_long_text():
    # Made-up words; the long text is read in several pieces that all hold the suspicious one.
    model = toxicity.ToxicityModel([b"grumblefink", b"snarkwobble"], [b"word", b"other"])
    once = model.evidence(["grumblefink word"], 1)[0]
    assert once > 0
    assert model.evidence(["grumblefink " + "word " * 450_000], 1)[0] == once
    assert model.evidence([("grumblefink " + "word " * 450_000) * 3, "snarkwobble grumblefink"], 2).tolist() == [once, model.evidence(["grumblefink snarkwobble"], 1)[0]]
