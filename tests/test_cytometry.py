"""Validity gate, researcher counts and k-means on small hand-made rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tessera.operators import clustering as km
from tessera.operators import cohorts
from tessera.plans import cytometry
from tessera.sources.tables import EXPERIMENTS, MEASUREMENTS


def measurement_rows(spark, rows):
    full = [(s, a, b, None, None, None, 0.0, 0.0, None, None, None, 0.0) + (None,) * 5 for s, a, b in rows]
    return spark.createDataFrame(full, MEASUREMENTS)


def test_researcher_counts(spark):
    m = measurement_rows(spark, [("S1", 1, 150000), ("S1", 0, 5), ("S1", 7, 7), ("S2", 150001, 5),
                                 ("S2", 5, 5), ("S3", -1, 5), ("S4", None, 5)])
    # Made-up names for the test.
    e = spark.createDataFrame([("S1", None, None, None, None, None, None, "Ann; Bo"),
                               ("S2", None, None, None, None, None, None, "Bo;"),
                               ("S3", None, None, None, None, None, None, "Cy"),
                               ("S4", None, None, None, None, None, None, " Di ;; Di;")], EXPERIMENTS)
    counts = cohorts.sample_valid_counts(cohorts.valid_measurements(m))
    got = {r["researcher"]: r["n_measurements"] for r in
           cohorts.researcher_measurement_counts(cohorts.researcher_samples(e, counts)).collect()}
    assert got == {"Ann": 2, "Bo": 3}


def points(spark, xs):
    return spark.createDataFrame([("s", float(x), 0.0, 0.0) for x in xs], "sample_id string, ly6c double, cd11b double, sca1 double")


def test_kmeans_drops_empty_clusters(spark):
    pts = points(spark, [0, 1, 2, 9, 100])
    cents = [(1, 0.0, 0.0, 0.0), (2, 100.0, 0.0, 0.0), (3, 1000.0, 0.0, 0.0)]
    assigned, final = km.kmeans(pts, cents, 10)
    summary = {r["cluster_id"]: (r["n_points"], r["ly6c"]) for r in km.cluster_summary(spark, assigned, final).collect()}
    assert summary == {1: (4, 3.0), 2: (1, 100.0)}


def test_trim_keeps_nearest_and_drops_singletons(spark):
    pts = points(spark, [0, 1, 2, 9, 100])
    assigned = km.assign(pts, [(1, 3.0, 0.0, 0.0), (2, 100.0, 0.0, 0.0)])
    kept = sorted(r["ly6c"] for r in km.trim_outliers(assigned, 90).collect())
    assert kept == [0.0, 1.0, 2.0]


def test_trim_matches_brute_force_on_ties(spark):
    rng = np.random.default_rng(3)
    xs = np.round(rng.normal(0, 2, 3000) * 8) / 8
    pts = spark.createDataFrame([("s", float(x), float(abs(x) % 1), 0.0) for x in xs],
                                "sample_id string, ly6c double, cd11b double, sca1 double")
    assigned = km.assign(pts, [(1, 0.0, 0.0, 0.0), (2, 4.0, 0.0, 0.0)]).cache()
    got = sorted(tuple(r) for r in km.trim_outliers(assigned, 90, accuracy=100).collect())
    rows = sorted((tuple(r) for r in assigned.collect()), key=lambda r: (r[4], r[5], r[1], r[2], r[3]))
    want = []
    for cid in {r[4] for r in rows}:
        members = [r for r in rows if r[4] == cid]
        want += members[: len(members) * 90 // 100]
    assert got == sorted(want)


def test_kmeans_cost_never_rises(spark):
    rng = np.random.default_rng(1)
    pts = spark.createDataFrame([("s", *map(float, rng.normal(size=3))) for _ in range(400)],
                                "sample_id string, ly6c double, cd11b double, sca1 double").cache()
    cents = km.centroid_list(km.box_seeded_centroids(spark, pts, 4, 7))
    costs = []
    for _ in range(5):
        a = km.assign(pts, cents)
        costs.append(a.agg(F.sum(F.col("distance") ** 2)).first()[0])
        cents = km.lloyd(pts, cents, 1)
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_box_seeds_inside_box(spark):
    pts = points(spark, [0, 1, 2, 9, 100])
    rows = km.box_seeded_centroids(spark, pts, 10, 5).collect()
    assert [r["cluster_id"] for r in rows] == list(range(1, 11))
    assert all(0.0 <= r["ly6c"] <= 100.0 and r["cd11b"] == 0.0 for r in rows)


@pytest.mark.parametrize("start", [(0.0, 0.001), (900.0, 901.0)])
def test_trim_finds_the_cut_from_any_bracket(spark, monkeypatch, start):
    pts = points(spark, list(range(200)))
    assigned = km.assign(pts, [(1, 0.0, 0.0, 0.0)])
    quantiles = F.percentile_approx
    monkeypatch.setattr(km.F, "percentile_approx", lambda *a: F.array(F.max(F.lit(start[0])), F.max(F.lit(start[1]))))
    kept = sorted(r["ly6c"] for r in km.trim_outliers(assigned, 90).collect())
    monkeypatch.setattr(km.F, "percentile_approx", quantiles)
    assert kept == [float(x) for x in range(180)]


def test_kmeans_cost_follows_the_rounds(spark):
    d = sf_dir("sf0.001")
    pts = np.array([tuple(r)[1:] for r in cytometry.points(spark, d).collect()])
    rows = sorted(cytometry.kmeans_cost(spark, d, k=4, rounds=3).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rows] == [0, 1, 2, 3]
    for r, after in zip(rows, [*rows[1:], None]):
        cents = np.array([tuple(c)[1:] for c in r["centroids"]])
        squares = ((pts[:, None] - cents[None]) ** 2).sum(axis=2)
        assert r["n_points"] == len(pts) and np.isclose(r["cost"], squares.min(axis=1).sum())
        if after:
            nearest = squares.argmin(axis=1)
            want = {c["cluster_id"]: pts[nearest == i].mean(axis=0) for i, c in enumerate(r["centroids"]) if (nearest == i).any()}
            assert {c["cluster_id"] for c in after["centroids"]} == set(want)
            assert all(np.allclose(tuple(c)[1:], want[c["cluster_id"]]) for c in after["centroids"])
