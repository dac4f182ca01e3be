"""Language identification: held-out accuracy, odd texts, and independence from how rows are split."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewtrend.llm import language

# Sentences made up for the test.
SAMPLES = {
    "en": ["the cat and the dog are with the other house", "this is what they think of that thing"],
    "de": ["der hund und die katze sind mit dem haus", "das ist nicht was sie von der sache denken"],
}


@pytest.fixture(scope="module")
def small(spark):
    rows = [(t, lang, 1.5) for lang, texts in SAMPLES.items() for t in texts] + [("x", None, 0.0), (None, "fr", 0.0)]
    return spark.createDataFrame(rows, "text string, lang string, score double")


def test_odd_texts(spark, small):
    model = language.train(small)
    assert model.languages == ["de", "en"]
    texts = [None, "", " 123 !", "the house with the dog", "Das Haus ist nicht der Hund", "the " * 200_000, "a"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "id int, text string, score int")
    got = {r.id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (3, 4, 5)] == ["en", "de", "en"]
    assert all(0 < got[i][1] <= 1 for i in (3, 4, 5, 6))


def test_prediction_ignores_neighbours(small):
    model = language.train(small)
    texts = [b"der hund", b"and the", b"", "é".encode(), b"zz"]
    together, shares = model.predict(texts)
    alone = [model.predict([t]) for t in texts]
    assert together == [names[0] for names, _ in alone]
    assert np.allclose(shares, [s[0] for _, s in alone])


def test_no_labelled_rows(spark, small):
    model = language.train(small.where("false"))
    assert [r.lang_pred for r in language.identify(small, model).collect()] == ["und"] * small.count()
    assert language.identify(small.where("false"), language.train(small)).collect() == []


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = language.train(docs.where(~held_out))
    again = language.train(docs.where(~held_out).repartition(5))
    assert np.array_equal(model.weights, again.weights) and np.array_equal(model.priors, again.priors)
    got = language.identify(docs.where(held_out), model)
    right = got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
