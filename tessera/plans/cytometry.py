"""Flow-cytometry jobs: valid events, per-sample and per-researcher counts, k-means.

K-means runs on the (ly6c, cd11b, sca1) points of valid events. ``kmeans_clusters``
seeds k centroids inside the points' bounding box; ``trimmed_kmeans_clusters`` seeds
them in a fixed range, clusters, drops each cluster's farthest tenth and clusters the
remaining points again from the same seeds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clustering as km
from tessera.operators import cohorts, distributions
from tessera.session import scratch_path
from tessera.sources.tables import read_table

DEFAULT_K = 10
DEFAULT_SEED = 7
ROUNDS = 10
KEEP_PCT = 90


def valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.valid_measurements(read_table(spark, data_dir, "measurements"))


def sample_valid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.sample_valid_counts(valid_measurements(spark, data_dir))


def researcher_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.researcher_samples(read_table(spark, data_dir, "experiments"),
                                      sample_valid_counts(spark, data_dir))


def researcher_measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.researcher_measurement_counts(researcher_samples(spark, data_dir))


def marker_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each marker's values are distributed in every sample and for every researcher.

    The summaries of the samples are stored; researchers' are merged from them.
    """
    path = scratch_path(spark, "marker-summaries")
    distributions.marker_summaries(valid_measurements(spark, data_dir)).write.parquet(path)
    return distributions.marker_distributions(spark.read.parquet(path), read_table(spark, data_dir, "experiments"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.valid_points(read_table(spark, data_dir, "measurements"))


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return km.bounding_box(points(spark, data_dir))


def box_seeded_centroids(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    return km.box_seeded_centroids(spark, points(spark, data_dir), k, seed)


def nearest_centroid(spark: SparkSession, data_dir: str, centroids=None) -> DataFrame:
    pts = points(spark, data_dir)
    cents = centroids if centroids is not None else km.box_seeded_centroids(spark, pts, DEFAULT_K, DEFAULT_SEED)
    return km.assign(pts, cents)


def centroid_update(spark: SparkSession, data_dir: str, centroids=None) -> DataFrame:
    return km.centroid_update(nearest_centroid(spark, data_dir, centroids))


def _kmeans(spark, data_dir, k, seed, rounds, centroids):
    pts = points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    cents = centroids if centroids is not None else km.box_seeded_centroids(spark, pts, k, seed)
    return km.kmeans(pts, cents, rounds)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                    rounds: int = ROUNDS, centroids=None) -> DataFrame:
    assigned, cents = _kmeans(spark, data_dir, k, seed, rounds, centroids)
    return km.cluster_summary(spark, assigned, cents)


def cluster_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                        rounds: int = ROUNDS, centroids=None) -> DataFrame:
    assigned, _ = _kmeans(spark, data_dir, k, seed, rounds, centroids)
    return assigned


def trim_outliers(spark: SparkSession, data_dir: str, keep_pct: int = KEEP_PCT) -> DataFrame:
    return km.trim_outliers(cluster_assignments(spark, data_dir), keep_pct)


def trimmed_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                            rounds: int = ROUNDS, keep_pct: int = KEEP_PCT, centroids=None) -> DataFrame:
    initial = km.centroid_list(centroids if centroids is not None
                          else km.range_seeded_centroids(spark, k, seed=seed))
    pts = points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    first, _ = km.kmeans(pts, initial, rounds)
    kept = km.trim_outliers(first, keep_pct).select("sample_id", *cohorts.POINT_COLUMNS)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    second, cents = km.kmeans(kept, initial, rounds)
    return km.cluster_summary(spark, second, cents)


def kmeans_cost(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                rounds: int = ROUNDS, centroids=None) -> DataFrame:
    """Centroids and total squared distance after each k-means round, to follow convergence."""
    pts = points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    cents = centroids if centroids is not None else km.box_seeded_centroids(spark, pts, k, seed)
    found = km.lloyd_costs(pts, cents, rounds)
    pts.unpersist()
    return spark.createDataFrame(found, "round int, n_points bigint, cost double, centroids array<struct<"
                                 "cluster_id: int, ly6c: double, cd11b: double, sca1: double>>")


def sample_cell_populations(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                            rounds: int = ROUNDS, centroids=None) -> DataFrame:
    """How each sample's cells divide among the clusters, beside the sample's experiment."""
    assigned, cents = _kmeans(spark, data_dir, k, seed, rounds, centroids)
    details = read_table(spark, data_dir, "experiments").select("sample_id", "day", "subject", "kind").distinct()
    return km.sample_populations(assigned, cents).join(details, "sample_id", "left").select(
        "sample_id", "day", "subject", "kind", "cluster_id", "n_cells", "n_sample", "share", *cohorts.POINT_COLUMNS)


# --- DuckDB statements of the same results -------------------------------------------

_VALID = """valid AS (
  SELECT sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1 FROM measurements
  WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000)"""

VALID_MEASUREMENTS_SQL = f"WITH {_VALID} SELECT * FROM valid"
SAMPLE_VALID_COUNTS_SQL = f"WITH {_VALID} SELECT sample_id, count(*) AS n FROM valid GROUP BY sample_id"

_RESEARCHERS = f"""{_VALID},
counts AS (SELECT sample_id, count(*) AS n FROM valid GROUP BY sample_id),
names AS (
  SELECT DISTINCT sample_id, trim(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS researcher
  FROM (SELECT sample_id, unnest(string_split(regexp_replace(researchers, ';+$', ''), ';')) AS name
        FROM experiments WHERE researchers IS NOT NULL)),
rs AS (
  SELECT n.sample_id, n.researcher, c.n FROM names n JOIN counts c USING (sample_id)
  WHERE n.researcher <> '')"""

RESEARCHER_SAMPLES_SQL = f"WITH {_RESEARCHERS} SELECT sample_id, researcher, n FROM rs"
RESEARCHER_MEASUREMENT_COUNTS_SQL = (
    f"WITH {_RESEARCHERS} SELECT researcher, CAST(sum(n) AS BIGINT) AS n_measurements FROM rs GROUP BY researcher")

_POINTS = f"""{_VALID},
pts AS (SELECT row_number() OVER () AS pid, sample_id, ly6c, cd11b, sca1 FROM valid
        WHERE ly6c IS NOT NULL AND cd11b IS NOT NULL AND sca1 IS NOT NULL
          AND lower(CAST(ly6c AS VARCHAR)) <> 'nan' AND lower(CAST(cd11b AS VARCHAR)) <> 'nan'
          AND lower(CAST(sca1 AS VARCHAR)) <> 'nan')"""
# NaN is tested through text: DuckDB drops isnan() filters on Parquet columns whose
# statistics carry no NaN count.

BOUNDING_BOX_SQL = f"""WITH {_POINTS}
SELECT min(ly6c) AS min_ly6c, max(ly6c) AS max_ly6c, min(cd11b) AS min_cd11b, max(cd11b) AS max_cd11b,
       min(sca1) AS min_sca1, max(sca1) AS max_sca1 FROM pts"""


def _dbl(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _box_seeds_sql(k: int, seed: int) -> str:
    frac = km._fractions(k, 3, seed)
    values = ", ".join(f"({i + 1}, {_dbl(frac[i, 0])}, {_dbl(frac[i, 1])}, {_dbl(frac[i, 2])})" for i in range(k))
    return f"""box AS (
  SELECT min(ly6c) AS a0, max(ly6c) AS a1, min(cd11b) AS b0, max(cd11b) AS b1, min(sca1) AS s0, max(sca1) AS s1
  FROM pts),
fr(cluster_id, fa, fb, fc) AS (VALUES {values}),
c0 AS (SELECT cluster_id, a0 + fa * (a1 - a0) AS ly6c, b0 + fb * (b1 - b0) AS cd11b,
              s0 + fc * (s1 - s0) AS sca1 FROM fr, box)"""


def _range_seeds_sql(k: int, seed: int, lo: float = -1.0, hi: float = 6.0) -> str:
    frac = km._fractions(k, 3, seed)
    vals = ", ".join(
        "(" + ", ".join([str(i + 1)] + [_dbl(round(float(lo + frac[i, j] * (hi - lo)), 6)) for j in range(3)]) + ")"
        for i in range(k))
    return f"c0(cluster_id, ly6c, cd11b, sca1) AS (VALUES {vals})"


def _assign_sql(src: str, cents: str) -> str:
    return f"""SELECT p.pid, p.sample_id, p.ly6c, p.cd11b, p.sca1, c.cluster_id,
    sqrt((p.ly6c - c.ly6c) * (p.ly6c - c.ly6c) + (p.cd11b - c.cd11b) * (p.cd11b - c.cd11b)
         + (p.sca1 - c.sca1) * (p.sca1 - c.sca1)) AS distance
  FROM {src} p, {cents} c
  QUALIFY row_number() OVER (PARTITION BY p.pid ORDER BY distance, c.cluster_id) = 1"""


def _rounds_sql(src: str, first: int, rounds: int, prefix: str) -> str:
    parts = []
    prev = f"{prefix}{first}"
    for r in range(1, rounds + 1):
        parts.append(f"{prefix}a{r} AS ({_assign_sql(src, prev)})")
        cur = f"{prefix}{first + r}"
        parts.append(f"{cur} AS (SELECT cluster_id, avg(ly6c) AS ly6c, avg(cd11b) AS cd11b, avg(sca1) AS sca1 "
                     f"FROM {prefix}a{r} GROUP BY cluster_id)")
        prev = cur
    parts.append(f"{prefix}final AS ({_assign_sql(src, prev)})")
    return ",\n".join(parts), prev


def _kmeans_sql(k: int = DEFAULT_K, seed: int = DEFAULT_SEED, rounds: int = ROUNDS) -> tuple[str, str]:
    body, last = _rounds_sql("pts", 0, rounds, "c")
    head = f"WITH {_POINTS},\n{_box_seeds_sql(k, seed)},\n{body}"
    return head, last


def _summary_sql(final: str, last: str) -> str:
    return f"""SELECT f.cluster_id, count(*) AS n_points, round(c.ly6c, 6) AS ly6c, round(c.cd11b, 6) AS cd11b,
  round(c.sca1, 6) AS sca1 FROM {final} f JOIN {last} c USING (cluster_id)
GROUP BY f.cluster_id, c.ly6c, c.cd11b, c.sca1"""


_KM_HEAD, _KM_LAST = _kmeans_sql()
KMEANS_CLUSTERS_SQL = _KM_HEAD + "\n" + _summary_sql("cfinal", _KM_LAST)
CLUSTER_ASSIGNMENTS_SQL = _KM_HEAD + "\nSELECT sample_id, ly6c, cd11b, sca1, cluster_id, distance FROM cfinal"
_TRIM = """trimmed AS (
  SELECT pid, sample_id, ly6c, cd11b, sca1, cluster_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, ly6c, cd11b, sca1) AS r,
           count(*) OVER (PARTITION BY cluster_id) AS n
    FROM cfinal) WHERE r <= (n * 90) // 100)"""
TRIM_OUTLIERS_SQL = (_KM_HEAD + ",\n" + _TRIM
                     + "\nSELECT sample_id, ly6c, cd11b, sca1, cluster_id, distance FROM trimmed")


def _trimmed_kmeans_sql(k: int = DEFAULT_K, seed: int = DEFAULT_SEED, rounds: int = ROUNDS) -> str:
    first, _ = _rounds_sql("pts", 0, rounds, "c")
    second, last2 = _rounds_sql("kept", 0, rounds, "d")
    return (f"WITH {_POINTS},\n{_range_seeds_sql(k, seed)},\n{first},\n{_TRIM},\n"
            f"kept AS (SELECT pid, sample_id, ly6c, cd11b, sca1 FROM trimmed),\nd0 AS (SELECT * FROM c0),\n{second}\n" + _summary_sql("dfinal", last2))


TRIMMED_KMEANS_CLUSTERS_SQL = _trimmed_kmeans_sql()
SAMPLE_CELL_POPULATIONS_SQL = _KM_HEAD + f""",
samples AS (SELECT sample_id, count(*) AS n_sample FROM cfinal GROUP BY sample_id),
cells AS (SELECT sample_id, cluster_id, count(*) AS n FROM cfinal GROUP BY sample_id, cluster_id),
details AS (SELECT DISTINCT sample_id, day, subject, kind FROM experiments)
SELECT s.sample_id, e.day, e.subject, e.kind, c.cluster_id, coalesce(n, 0) AS n_cells, n_sample,
  coalesce(n, 0) / n_sample AS share, c.ly6c, c.cd11b, c.sca1
FROM samples s CROSS JOIN (SELECT * FROM {_KM_LAST} WHERE cluster_id IN (SELECT cluster_id FROM cells)) c
LEFT JOIN cells n ON n.sample_id IS NOT DISTINCT FROM s.sample_id AND n.cluster_id = c.cluster_id
LEFT JOIN details e ON e.sample_id = s.sample_id"""
