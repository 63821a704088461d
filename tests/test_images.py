"""Image features and learners against NumPy and brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tessera.operators import boosting, learners


def test_best_stump_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 4, size=(40, 3)).astype(float)
    y = (x[:, 1] > 1).astype(int) * 2 + (rng.random(40) < 0.1)
    df = spark.createDataFrame([(list(map(float, a)), int(b)) for a, b in zip(x, y)], "features array<double>, label int")
    got = boosting.best_stump(df).first()
    best = None
    labels = sorted(set(y.tolist()))
    for j in range(3):
        vals = sorted(set(x[:, j]))[:-1]
        for t in vals:
            left, right = y[x[:, j] <= t], y[x[:, j] > t]
            def vote(part):
                counts = [int((part == lab).sum()) for lab in labels]
                return labels[int(np.argmax(counts))], max(counts)
            (ll, lc), (rl, rc) = vote(left), vote(right)
            cand = ((40 - lc - rc) / 40, j, t, ll, rl)
            if best is None or cand[:3] < best[:3]:
                best = cand
    assert (got["error"], got["feature"], got["threshold"], got["left_label"], got["right_label"]) == \
        pytest.approx(best)


def test_boosting_learns_separable_classes(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        c = i % 3
        v = rng.normal(0, 0.3, 4)
        v[c] += 3
        rows.append((i, [float(a) for a in v], c))
    df = spark.createDataFrame(rows, "id long, components array<double>, label int")
    stumps = boosting.samme_fit(df, "components", "label", rounds=10, bins=16)
    pred = boosting.samme_predict(df, stumps, [0, 1, 2], "components")
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_forest_prediction_is_the_majority_of_its_trees(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 30, (400, 5))
    y = (x[:, 0] + x[:, 1] + rng.integers(0, 12, 400)) // 18
    df = spark.createDataFrame([(i, [int(v) for v in r], int(c)) for i, (r, c) in enumerate(zip(x, y))],
                               "id long, v array<int>, label int")
    model = learners.random_forest(df, "v", trees=7, max_depth=4)
    got = {r["id"]: r["prediction"] for r in learners.majority_vote(model, df, "v").collect()}
    votes = [[tree.predict(Vectors.dense(r)) for tree in model.trees] for r in x[:60].astype(float)]
    for i, vote in enumerate(votes):
        counts = [vote.count(float(c)) for c in range(int(max(vote)) + 1)]
        assert got[i] == counts.index(max(counts))


def test_forest_splits_between_any_two_values(spark):
    """Classes that alternate every three of 900 values: finer than 256 bins can tell apart."""
    df = spark.createDataFrame([([i, 0], i // 3 % 2) for i in range(900)], "v array<int>, label int")
    model = learners.random_forest(df, "v", trees=15)
    found = learners.majority_vote(model, df, "v").where("label = prediction").count()
    assert found > 0.9 * 900


def test_best_split_matches_brute_force():
    rng = np.random.default_rng(8)
    x, weights = rng.integers(0, 6, (30, 4)), np.eye(3)[rng.integers(0, 3, 30)] * rng.integers(1, 4, (30, 1))
    purity = lambda sides: sum((s ** 2).sum() / s.sum() for s in sides)
    best = max(purity([weights[x[:, j] <= t].sum(axis=0), weights[x[:, j] > t].sum(axis=0)]) for j in range(4) for t in set(x[:, j]) - {x[:, j].max()})
    column, threshold, left, right = learners._best_split(x, weights)
    assert np.array_equal(left, weights[x[:, column] <= threshold].sum(axis=0)) and purity([left, right]) == pytest.approx(best)


def test_network_gradients_come_from_one_partition_a_core(spark, monkeypatch):
    given = []
    monkeypatch.setattr(learners.MultilayerPerceptronClassifier, "fit", lambda self, data: given.append(data.rdd.getNumPartitions()))
    rows = spark.createDataFrame([([float(i), 1.0], i % 2) for i in range(100)], "v array<double>, label int").repartition(50)
    learners.neural_network(rows, "v", 2)
    assert given[0] <= spark.sparkContext.defaultParallelism
