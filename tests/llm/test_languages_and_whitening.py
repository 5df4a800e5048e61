"""Language identification by held-out accuracy, whitening against exact arithmetic.  All rows are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eavcast.llm import language_id, whitening

SYLLABLES = {"one": "ba ke lo mi nu ra", "two": "sch ter ung ein ich au", "three": "que eux oi ent is ba"}


def text_in(language: str, seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=draw.randrange(1, 4))) for _ in range(n_words))


def languages_of(docs, model):
    return {r.doc_id: r.found for r in docs.select("doc_id", language_id.identify(docs, model).alias("found")).collect()}


def test_held_out_languages(spark):
    rows = [(k, text_in(name, k, 5 + k % 40), name) for k, name in enumerate([*SYLLABLES] * 60)]
    odd = [(1000, None, "one"), (1001, "", "one"), (1002, "12 _ !", "one"), (1003, text_in("one", 1, 50) * 2000, None),
           (None, "Ba ke", "one"), (1004, "Ba ke. " + text_in("two", 1, 30_000), "one")]
    docs = spark.createDataFrame(rows + odd + rows[:3], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 2 = 0"), n_landmarks=20)
    found = languages_of(docs, model)
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([found[k].language == name for k, _, name in rows if k % 2]) > 0.97
    assert [tuple(found[k]) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert (found[1003].language, found[1004].language) == ("one", "two")
    assert all(0 <= f.score <= 1 for f in found.values())


def test_languages_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert tuple(languages_of(docs, language_id.train(docs))[1]) == ("und", 0.0)
    assert languages_of(docs.limit(0), language_id.train(docs.limit(0))) == {}


@pytest.mark.parametrize("low, high", [(0, 1), (-500, 500), (2**61 - 9, 2**61), (-2**61, 2**61)])
def test_cross_products_are_exact(low, high):
    rows = np.random.default_rng(1).integers(low, high, (131, 4))
    exact = rows.astype(object)
    assert (whitening.cross_products(rows) == exact.T @ exact).all()


def test_whitened_components(spark):
    vectors = np.random.default_rng(2).normal(size=(90, 3)) @ [[3, 1, 0], [0, 1, 0], [0, 0, .01]]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *vectors[:5].tolist(), *odd])]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, n string").repartition(4)
    got = whitening.whiten(table, components=2, offset=7).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.concatenate([vectors, vectors[:5]])).astype(int) + 7
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert got["vec_id"].tolist() == np.repeat(np.arange(95), 2).tolist()
    assert got["n"].unique().tolist() == [95]
    assert got["deviation"].map(int).tolist() == np.repeat(((95 * x - x.sum(axis=0)) ** 2).sum(axis=1), 2).tolist()
    whitened = got["whitened"].to_numpy().reshape(-1, 2)
    np.testing.assert_allclose(np.abs(whitened), np.abs(centred @ axes[:, :0:-1] / np.sqrt(values[:0:-1])), rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got["explained"][:2], values[:0:-1] / values.sum())
    np.testing.assert_allclose(whitened.T @ whitened / 95, np.eye(2), atol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_vectors_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(one).collect() == whitening.whiten(one.limit(0)).collect() == []


def test_deviation_beyond_a_long(spark):
    rows = [(k, [k * 1e12, 1.0]) for k in range(50)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).toPandas()
    x = [int(1024 * k * 10**12) for k in range(50)]
    assert got.sort_values("vec_id")["deviation"].map(int).tolist() == [(50 * v - sum(x)) ** 2 for v in x]
