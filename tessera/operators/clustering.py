"""K-means over marker points with exact per-cluster outlier trimming.

Design
------
* Centroids are model-sized (k rows). Each round turns them into literals of one
  projection, so assigning a point is a codegen'd ``least`` over k distances: no
  join, no broadcast of a table, no shuffle. The round's new centroids come from one
  aggregate whose partial sums are combined map-side; only k rows reach the driver.
* The points are persisted once and read by every round; the loop never grows the
  plan, because each round starts again from the persisted points.
* Trimming keeps the ``floor(n * keep_pct / 100)`` nearest points of every cluster.
  A window partitioned by cluster would put a whole cluster in one task, so instead
  each cluster's cut is bracketed by approximate quantiles, rows strictly inside the
  bracket are kept or dropped outright, and only the thin boundary band is ranked
  by a window. The result is exact; an unlucky bracket moves until it holds the cut.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cohorts import POINT_COLUMNS

CENTROID_SCHEMA = T.StructType(
    [T.StructField("cluster_id", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in POINT_COLUMNS])


def bounding_box(points: DataFrame, cols=POINT_COLUMNS) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return points.agg(*aggs)


def _fractions(k: int, dims: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).random((k, dims))


def box_seeded_centroids(spark: SparkSession, points: DataFrame, k: int = 10, seed: int = 7,
                         cols=POINT_COLUMNS) -> DataFrame:
    """k centroids drawn uniformly inside the points' bounding box, ids 1..k."""
    box = bounding_box(points, cols).first()
    frac = _fractions(k, len(cols), seed)
    rows = []
    for i in range(k):
        coords = []
        for j, c in enumerate(cols):
            lo, hi = box[f"min_{c}"], box[f"max_{c}"]
            coords.append(float(lo + frac[i, j] * (hi - lo)))
        rows.append((i + 1, *coords))
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def range_seeded_centroids(spark: SparkSession, k: int = 10, lo: float = -1.0, hi: float = 6.0,
                           seed: int = 7) -> DataFrame:
    """k centroids uniform in [lo, hi) per coordinate, rounded to six decimals."""
    frac = _fractions(k, len(POINT_COLUMNS), seed)
    rows = [(i + 1, *[round(float(lo + frac[i, j] * (hi - lo)), 6) for j in range(len(POINT_COLUMNS))])
            for i in range(k)]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def centroid_list(centroids) -> list[tuple]:
    if isinstance(centroids, DataFrame):
        centroids = [tuple(r) for r in centroids.select("cluster_id", *POINT_COLUMNS).collect()]
    return sorted((int(r[0]), *[float(v) for v in r[1:]]) for r in centroids)


def _double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def assign(points: DataFrame, centroids) -> DataFrame:
    """Each point with its nearest centroid (ties: lowest id) and the distance to it.

    The centroids become three constant arrays that the optimizer folds into single
    literals; generated code reads them by reference, so a round's code does not
    change with the centroid values. Distances are plain double columns, the minimum
    a ``least`` and the id the first centroid reaching it. The expressions are
    written as SQL text so that building them costs one call into the JVM.
    """
    cents = centroid_list(centroids)
    if not cents:
        raise ValueError("no centroids to assign to")
    k = len(cents)
    keep = [f"`{c}`" for c in points.columns]
    arrays = [f"array({', '.join(_double(c[1 + j]) for c in cents)}) AS `_c{j}`"
              for j in range(len(POINT_COLUMNS))]
    ids = f"array({', '.join(str(c[0]) for c in cents)}) AS `_ids`"
    with_arrays = points.selectExpr(*keep, *arrays, ids)
    dists = []
    for i in range(k):
        terms = " + ".join(f"(`{col}` - `_c{j}`[{i}]) * (`{col}` - `_c{j}`[{i}])"
                           for j, col in enumerate(POINT_COLUMNS))
        dists.append(f"sqrt({terms}) AS `_d{i}`")
    with_d = with_arrays.selectExpr(*keep, "`_ids`", *dists)
    nearest = f"least({', '.join(f'`_d{i}`' for i in range(k))})" if k > 1 else "`_d0`"
    winner = "CASE " + " ".join(f"WHEN `_d{i}` = `distance` THEN `_ids`[{i}]" for i in range(k)) + " END"
    with_min = with_d.selectExpr(*keep, "`_ids`", *[f"`_d{i}`" for i in range(k)], f"{nearest} AS `distance`")
    return with_min.selectExpr(*keep, f"CAST({winner} AS INT) AS cluster_id", "distance")


def centroid_update(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("n"), *[F.avg(c).alias(c) for c in POINT_COLUMNS])


def lloyd(points: DataFrame, centroids, rounds: int = 10) -> list[tuple]:
    """Run exactly ``rounds`` Lloyd rounds; a centroid left without points is dropped.

    ``points`` should be persisted by the caller. Returns the final centroids.
    """
    cents = centroid_list(centroids)
    for _ in range(rounds):
        if not cents:
            break
        rows = centroid_update(assign(points, cents)).collect()
        cents = sorted((int(r["cluster_id"]), *[float(r[c]) for c in POINT_COLUMNS]) for r in rows)
    return cents


def lloyd_costs(points: DataFrame, centroids, rounds: int = 10) -> list[tuple]:
    """(round, points, cost, centroids) before the first Lloyd round and after each.

    Cost is the points' total squared distance to their centroids. The pass that measures a
    round's centroids also gives those of the next.
    """
    cents, found = centroid_list(centroids), []
    for r in range(rounds + 1):
        rows = (assign(points, cents).groupBy("cluster_id").agg(
            F.count("*").alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("cost"),
            *[F.avg(c).alias(c) for c in POINT_COLUMNS]).collect() if cents else [])
        found.append((r, sum(x["n"] for x in rows), float(math.fsum(x["cost"] for x in rows)), cents))
        cents = sorted((int(x["cluster_id"]), *[float(x[c]) for c in POINT_COLUMNS]) for x in rows)
    return found


def sample_populations(assigned: DataFrame, cents: list[tuple]) -> DataFrame:
    """Cells of every sample in every cluster that has any, 0 included, beside the cluster's centroid."""
    used = {r[0] for r in assigned.select("cluster_id").distinct().collect()}
    cents = [c for c in cents if c[0] in used]
    if not cents:
        cents = [(0, *[0.0] * len(POINT_COLUMNS))]
    counts = assigned.groupBy("sample_id").agg(
        F.count("*").alias("n_sample"), *[F.count_if(F.col("cluster_id") == c[0]).alias(f"n{c[0]}") for c in cents])
    cells = F.array(*[F.struct(F.lit(c[0]).alias("cluster_id"), F.col(f"n{c[0]}").alias("n_cells"),
                               *[F.lit(x).alias(name) for name, x in zip(POINT_COLUMNS, c[1:])]) for c in cents])
    return (counts.select("sample_id", "n_sample", F.inline(cells))
            .withColumn("share", F.col("n_cells") / F.col("n_sample")))


def cluster_summary(spark: SparkSession, assigned: DataFrame, cents: list[tuple]) -> DataFrame:
    """Cluster sizes from the final assignment beside the final centroids, rounded to 6 places."""
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").alias("n_points"))
    cdf = F.broadcast(spark.createDataFrame(cents, CENTROID_SCHEMA))
    return (sizes.join(cdf, "cluster_id")
            .select("cluster_id", "n_points", *[F.round(c, 6).alias(c) for c in POINT_COLUMNS]))


def kmeans(points: DataFrame, centroids, rounds: int = 10) -> tuple[DataFrame, list[tuple]]:
    """Lloyd k-means; returns the final assignment (lazy) and the final centroids."""
    pts = points.persist(StorageLevel.MEMORY_AND_DISK)
    cents = lloyd(pts, centroids, rounds)
    return assign(pts, cents), cents


def _next_bracket(lo: float, hi: float, lower: bool) -> tuple[float, float]:
    """The neighbouring range of distances, twice as wide, on the side where the cut lies."""
    width = 2 * max(hi - lo, 1e-6 * max(abs(lo), abs(hi)), 1e-9)
    return (lo - width, lo) if lower else (hi, hi + width)


def trim_outliers(assigned: DataFrame, keep_pct: int = 90, accuracy: int = 100000) -> DataFrame:
    """Keep the ``floor(n * keep_pct / 100)`` points of each cluster nearest its centroid.

    Equal distances are ordered by the coordinates. Exact at any cluster size; see
    the module notes for how the cut is found without a per-cluster window. Aggregate
    passes return k rows each: one for approximate quantiles, then one or more that count
    the points around them until a narrow band is known to hold the cut. The last pass
    ranks only that band.
    """
    frac = keep_pct / 100.0
    slack = 2.0 / accuracy
    stats = (assigned.groupBy("cluster_id")
             .agg(F.count("*").alias("n"),
                  F.percentile_approx("distance", [max(0.0, frac - slack), min(1.0, frac + slack)],
                                      accuracy).alias("qs"))
             .collect())
    quota, brackets = {}, {}
    for r in stats:
        cid, n = int(r["cluster_id"]), int(r["n"])
        q = n * keep_pct // 100
        quota[cid] = (n, q)
        if 0 < q < n:
            brackets[cid] = (float(r["qs"][0]), float(r["qs"][1]))
    below, missed = {}, dict(brackets)
    while missed:
        def lookup(i):
            m = F.create_map(*[x for c, b in missed.items() for x in (F.lit(c), F.lit(b[i]))])
            return F.element_at(m, F.col("cluster_id"))
        counted = (assigned.where(F.col("cluster_id").isin(list(missed)))
                   .groupBy("cluster_id")
                   .agg(F.sum((F.col("distance") < lookup(0)).cast("long")).alias("below"),
                        F.sum((F.col("distance") <= lookup(1)).cast("long")).alias("upto"))
                   .collect())
        for r in counted:
            cid = int(r["cluster_id"])
            lo, hi = brackets[cid] = missed.pop(cid)
            below[cid] = int(r["below"])
            if not below[cid] <= quota[cid][1] <= r["upto"]:
                missed[cid] = _next_bracket(lo, hi, lower=below[cid] > quota[cid][1])
    bounds = []
    for cid, (n, q) in quota.items():
        if q == 0:
            bounds.append((cid, -1.0, -1.0, 0))
        elif q == n:
            bounds.append((cid, math.inf, -1.0, 0))
        else:
            lo, hi = brackets[cid]
            bounds.append((cid, lo, hi, q - below[cid]))
    bdf = F.broadcast(assigned.sparkSession.createDataFrame(
        bounds, "cluster_id INT, _lo DOUBLE, _hi DOUBLE, _need BIGINT"))
    tagged = assigned.join(bdf, "cluster_id")
    cols = assigned.columns
    inside = tagged.where(F.col("distance") < F.col("_lo"))
    band = tagged.where((F.col("distance") >= F.col("_lo")) & (F.col("distance") <= F.col("_hi")))
    w = Window.partitionBy("cluster_id").orderBy("distance", *POINT_COLUMNS)
    ranked = band.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_need"))
    return inside.select(*cols).unionByName(ranked.select(*cols))
