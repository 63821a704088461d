"""Similarity-Bayes classifier and metrics on the worked examples."""

import zlib

import pytest

from conftest import sf_dir
from tessera.operators import classifiers as bayes
from tessera.plans import apps


def test_scores_and_prior_tie_break(spark):
    train = spark.createDataFrame([("x1", [-1.0, -1.0], "A"), ("x2", [1.0, 1.0], "A"), ("x3", [2.0, 2.0], "B")],
                                  "app_id string, features array<double>, label string")
    model = bayes.fit(train)
    test = spark.createDataFrame([("t1", [2.0, 2.0]), ("t2", [1.0, 1.0])], "app_id string, features array<double>")
    scores = {(r["app_id"], r["label"]): r["score"] for r in bayes.class_scores(model, test).collect()}
    assert scores[("t1", "A")] == pytest.approx(-1.130334, abs=1e-6)
    assert scores[("t1", "B")] == pytest.approx(-0.477121, abs=1e-6)
    assert scores[("t2", "A")] == pytest.approx(-0.778151, abs=1e-6)
    assert scores[("t2", "B")] == pytest.approx(-1.079181, abs=1e-6)
    preds = {r["app_id"]: r["prediction"] for r in bayes.predict(model, test).collect()}
    assert preds == {"t1": "B", "t2": "A"}


def test_wide_vectors(spark):
    width = 10_000
    rows = [(f"x{i}", [float(i % 2 + j % 3) for j in range(width)], "AB"[i % 2]) for i in range(8)]
    train = spark.createDataFrame(rows, "app_id string, features array<double>, label string")
    model = bayes.fit(train).checkpoint()
    means = {r["label"]: r["mean"] for r in model.collect()}
    assert means == {"A": rows[0][1], "B": rows[1][1]}
    preds = {r["app_id"]: r["prediction"] for r in bayes.predict(model, train).collect()}
    assert preds == {r[0]: r[2] for r in rows}


def test_means_skip_null_components(spark):
    train = spark.createDataFrame([("x1", [1.0, None], "A"), ("x2", [3.0, None], "A"), ("x3", [None, 2.0], "B")],
                                  "app_id string, features array<double>, label string")
    assert {r["label"]: r["mean"] for r in bayes.class_means(train).collect()} == {"A": [2.0, None], "B": [None, 2.0]}


def test_holdout_split_uses_crc32(spark):
    rows = apps.holdout_split(spark, sf_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        want = "holdout" if zlib.crc32(r["app_id"].encode("utf-8")) % 5 == 0 else "fit"
        assert r["role"] == want


def test_holdout_accuracy_is_consistent(spark):
    r = apps.bayes_holdout_accuracy(spark, sf_dir("sf0.01")).first()
    n_hold = sum(1 for x in apps.holdout_split(spark, sf_dir("sf0.01")).collect() if x["role"] == "holdout")
    assert r["n"] == n_hold and 0 <= r["n_correct"] <= r["n"]
    assert r["accuracy"] == pytest.approx(r["n_correct"] / r["n"])


def test_model_roundtrip(spark, tmp_folder):
    before = {r["label"]: tuple(r) for r in apps.fitted_model(spark, sf_dir("sf0.001")).collect()}
    after = {r["label"]: tuple(r) for r in apps.model_roundtrip(spark, sf_dir("sf0.001"), tmp_folder + "/m").collect()}
    assert before == after
