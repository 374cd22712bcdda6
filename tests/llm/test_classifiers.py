from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablecraft.llm import language, quality
from tablecraft.llm.samples import held_out
from tablecraft.llm.tables import read


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    known = read(spark, folder, "documents").select("doc_id", "lang")
    found = language.identify_languages(spark, folder).where("held_out").join(known, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_quality_of_held_out_documents(spark, folder):
    known = read(spark, folder, "labels")
    found = quality.score_documents(spark, folder).where("held_out").join(known, "doc_id")
    shares = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.25


def test_languages_of_odd_texts(clashing_docs):
    model = language.fit(*_profiles({"aa": "aaa abab baa", "zz": "zzz xyz zyx"}))
    found = {r["doc_id"]: r for r in language.predict(clashing_docs, model).collect()}
    rows = clashing_docs.collect()
    assert language.predict(clashing_docs, model).count() == len(rows)
    for r in rows:
        if r["doc_id"] != 5:  # used twice
            assert (found[r["doc_id"]]["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def _profiles(texts):
    import numpy as np

    return np.array([language.ngram_profile(t) for t in texts.values()]), list(texts)


def test_codewords_differ():
    for n in (1, 2, 4, 5, 6, 40):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_nothing_to_learn_from(odd_docs, no_docs, spark):
    assert {r["lang_pred"] for r in language.predict(odd_docs, language.train(no_docs)).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert quality.keep_good(odd_docs, odd_docs, labels).count() == odd_docs.count()
    assert quality.keep_good(no_docs, odd_docs, labels).count() == 0


def test_scores_of_odd_texts(clashing_docs, spark):
    rows = [(i, i % 2, 0) for i in range(60)] + [(3, 1, 0), (3, 0, 0), (None, 1, 0), (4, None, 0)]
    labels = spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")
    model = quality.train(clashing_docs, labels)
    rows = quality.with_quality(clashing_docs, model, "quality_score").collect()
    assert len(rows) == clashing_docs.count() and all(0 <= r["quality_score"] <= 1 for r in rows)


def test_a_fifth_is_held_out(spark):
    share = spark.range(10_000).agg(F.avg(held_out(F.col("id")).cast("int"))).first()[0]
    assert 0.18 < share < 0.22


def test_letters_of_every_plane_count():
    assert language.ngram_profile("\U00030001") is not None and language.ngram_profile("\U0001F642 1") is None
