"""App-category jobs: the similarity-Bayes classifier over TF-IDF vectors and its metrics.

Training rows are distinct 'train' apps with a vector and a label (the greatest
label when an app has several); test rows are distinct 'test' apps with a vector.
The test batch's own labels serve only as the hold-out truth for the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import classifiers as bayes
from tessera.operators import metrics
from tessera.session import scratch_path
from tessera.sources.tables import read_table

FOLDS = 5


def _inputs(spark, data_dir):
    return read_table(spark, data_dir, "app_vectors"), read_table(spark, data_dir, "app_labels")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, labels = _inputs(spark, data_dir)
    return bayes.labelled_rows(vectors, labels, "train")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.class_priors(training_rows(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.class_means(training_rows(spark, data_dir))


def fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.fit(training_rows(spark, data_dir))


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = _inputs(spark, data_dir)
    return bayes.class_scores(fitted_model(spark, data_dir), bayes.unlabelled_rows(vectors, "test"))


def similarity_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _ = _inputs(spark, data_dir)
    return bayes.predict(fitted_model(spark, data_dir), bayes.unlabelled_rows(vectors, "test"))


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions paired with their true labels by app id."""
    _, labels = _inputs(spark, data_dir)
    return similarity_bayes_predictions(spark, data_dir).join(bayes.truth_labels(labels), "app_id")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored_rows(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_metrics(scored_rows(spark, data_dir))


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classifier_evaluation(scored_rows(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scored_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    return bayes.holdout_roles(training_rows(spark, data_dir), folds)


def bayes_holdout_accuracy(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    train = training_rows(spark, data_dir)
    roles = bayes.holdout_roles(train, folds)
    with_role = train.join(roles, "app_id")
    model = bayes.fit(with_role.where(F.col("role") == "fit"))
    held = with_role.where(F.col("role") == "holdout")
    pred = bayes.predict(model, held).join(held.select("app_id", "label"), "app_id")
    m = metrics.overall_metrics(pred)
    return m.select("n", "n_correct", "accuracy")


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted model as a Parquet table in a new folder and read it back."""
    target = path or scratch_path(spark, "bayes-model")
    fitted_model(spark, data_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("label", "n", "prior", "mean")


# --- DuckDB statements of the same results -------------------------------------------

_TRAIN = """truth AS (SELECT app_id, max(label) AS label FROM app_labels GROUP BY app_id),
train AS (
  SELECT v.app_id, v.features, t.label FROM (
    SELECT app_id, any_value(features) AS features FROM app_vectors
    WHERE batch = 'train' AND features IS NOT NULL GROUP BY app_id) v JOIN truth t USING (app_id)),
test AS (SELECT app_id, any_value(features) AS features FROM app_vectors
         WHERE batch = 'test' AND features IS NOT NULL GROUP BY app_id),
dlen AS (SELECT len(features) AS d FROM train GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1),
priors AS (SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior FROM train GROUP BY label),
pos AS (SELECT t.label, u.i, u.x FROM train t, dlen,
        LATERAL (SELECT unnest(range(1, len(t.features) + 1)) AS i, unnest(t.features) AS x) u
        WHERE len(t.features) = dlen.d),
means AS (SELECT label, list(m ORDER BY i) AS mean FROM (
  SELECT label, i, avg(x) AS m FROM pos GROUP BY label, i) GROUP BY label),
model AS (SELECT p.label, p.n, p.prior, m.mean FROM priors p JOIN means m USING (label)),
scores AS (
  SELECT s.app_id, s.label, log10(s.prior) - sum(log10(1 + abs(s.x - s.mu)) ORDER BY s.i) AS score FROM (
    SELECT t.app_id, m.label, m.prior, u.i, u.x, m.mean[u.i] AS mu
    FROM test t, model m,
    LATERAL (SELECT unnest(range(1, len(t.features) + 1)) AS i, unnest(t.features) AS x) u) s
  GROUP BY s.app_id, s.label, s.prior),
pred AS (SELECT app_id, arg_max(label, (score, label)) AS prediction FROM scores GROUP BY app_id),
scored AS (SELECT p.app_id, t.label, p.prediction FROM pred p JOIN truth t USING (app_id)),
conf AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY ALL),
classes AS (SELECT label AS class FROM scored UNION SELECT prediction FROM scored),
counts AS (
  SELECT c.class,
    (SELECT count(*) FROM scored WHERE label = c.class AND prediction = c.class) AS tp,
    (SELECT count(*) FROM scored WHERE label <> c.class AND prediction = c.class) AS fp,
    (SELECT count(*) FROM scored WHERE label = c.class AND prediction <> c.class) AS fn,
    (SELECT count(*) FROM scored WHERE label <> c.class AND prediction <> c.class) AS tn
  FROM classes c)"""

CLASS_PRIORS_SQL = f"WITH {_TRAIN} SELECT label, n, prior FROM priors"
CLASS_MEANS_SQL = f"WITH {_TRAIN} SELECT label, mean FROM means"
CLASS_SCORES_SQL = f"WITH {_TRAIN} SELECT app_id, label, score FROM scores"
SIMILARITY_BAYES_PREDICTIONS_SQL = f"WITH {_TRAIN} SELECT app_id, prediction FROM pred"
MODEL_ROUNDTRIP_SQL = f"WITH {_TRAIN} SELECT label, n, prior, mean FROM model"
CONFUSION_MATRIX_SQL = f"WITH {_TRAIN} SELECT label, prediction, n FROM conf"
OVERALL_METRICS_SQL = f"""WITH {_TRAIN}
SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS n_correct,
  CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS accuracy,
  CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS micro_precision,
  CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS micro_recall,
  CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / nullif(count(*), 0) AS micro_f1
FROM scored"""
CLASSIFIER_EVALUATION_SQL = f"""WITH {_TRAIN},
r AS (SELECT *, CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
             CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall FROM counts)
SELECT class, tp, fp, fn, tn, precision, recall,
  2 * precision * recall / nullif(precision + recall, 0) AS f1,
  CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy FROM r"""
CLASSIFICATION_REPORT_SQL = f"""WITH {_TRAIN},
r AS (SELECT class, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
             coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall, tp + fn AS support FROM counts),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM r)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM f"""
