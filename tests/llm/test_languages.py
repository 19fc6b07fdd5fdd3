import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from fianchetto.llm.languages import Model, _chances, document_languages, fit, fit_languages, word_languages
from fianchetto.llm.scratch import distinct_texts

TEXTS = {"en": "the house and the garden with water", "de": "das haus und der garten mit wasser", "fr": "la maison et le jardin avec eau"}


def test_forward_backward_same_as_all_paths():
    rng = np.random.default_rng(3)
    score, moves, first = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 4, 5, 9])
    expected, pairs = np.zeros((3, 3)), np.zeros((3, 3))
    found = _chances(score, first, moves, expected)
    for a, b in zip(first, first[1:]):
        total, steps = np.zeros((b - a, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=b - a):
            weight = np.exp(sum(score[a + k, x] for k, x in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:])))
            total[np.arange(b - a), list(path)] += weight
            np.add.at(steps, (path[:-1], path[1:]), weight)
        assert np.allclose(found[a:b], total / total.sum(axis=1, keepdims=True).clip(1e-9))
        pairs += steps / total[:1].sum().clip(1e-9)
    assert np.allclose(expected, pairs)


def test_switches_and_odd_texts(spark):
    model = fit([t for t in TEXTS.values() for _ in range(60)], [k for k in TEXTS for _ in range(60)])
    rows = [TEXTS["en"] + " " + TEXTS["de"], None, "", " \n", "12 34 !!", "haus " * 30000, "été"]
    docs = spark.createDataFrame([(None if k == 6 else k, t, "x") for k, t in enumerate(rows)], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in word_languages(docs, model).collect()}
    assert (found[0]["run_starts"], found[0]["run_languages"]) == ([0, 7], ["en", "de"])
    assert [(found[k]["language"], found[k]["score"]) for k in range(1, 5)] == [("und", 0)] * 4
    assert found[5]["language"] == "de" and found[None]["language"] in TEXTS
    assert word_languages(docs.where("false"), model).collect() == []
    assert {r["language"] for r in word_languages(docs, fit([], [])).collect()} == {"und"}
    assert fit_languages(docs.select("text", F.lit(None).cast("string").alias("lang"))).languages == []
    assert isinstance(model, Model)


def test_copies_do_not_crowd_out_languages(spark):
    rows = [(text, lang) for lang, text in TEXTS.items() for _ in range(1200)] + [("el gato y la casa", "es"), ("la luna y el sol", "es"), ("x", None), (None, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert fit_languages(docs).languages == ["de", "en", "es", "fr"]
    assert sorted(distinct_texts(docs.dropna(), 1, "lang").toPandas()["lang"]) == ["de", "en", "es", "fr"]
    assert distinct_texts(docs.dropna(), 5).count() == 5


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = (document_languages(spark, folder).where("held_out")
             .join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null"))
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
