"""Similarity-Bayes classifier over dense feature vectors.

The model is one row per class: the class prior and the position-wise mean of its
training vectors. A vector x scores ``log10(prior_c) - sum_i log10(1 + |x_i - mean_c,i|)``
against class c and is assigned the best-scoring class, ties to the greatest label.

Scale notes: fitting is two aggregates grouped by label (partial sums combined
map-side). The fitted model is bounded by classes x dimensions and reaches the scoring
expression as the value of a scalar subquery, so vectors may be thousands of positions
wide. Scoring is a narrow projection over the test rows: no join, no shuffle, no cross
product with a model table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.vectors import dominant_length, mean_vectors


def labelled_rows(vectors: DataFrame, labels: DataFrame, batch: str | None = "train",
                  id_col: str = "app_id") -> DataFrame:
    """Distinct ids of a batch with non-null features and their greatest label."""
    rows = vectors
    if batch is not None:
        rows = rows.where(F.col("batch") == batch)
    rows = rows.where(F.col("features").isNotNull()).select(id_col, "features").dropDuplicates([id_col])
    truth = labels.groupBy(id_col).agg(F.max("label").alias("label"))
    return rows.join(truth, id_col)


def unlabelled_rows(vectors: DataFrame, batch: str = "test", id_col: str = "app_id") -> DataFrame:
    return (vectors.where((F.col("batch") == batch) & F.col("features").isNotNull())
            .select(id_col, "features").dropDuplicates([id_col]))


def truth_labels(labels: DataFrame, id_col: str = "app_id") -> DataFrame:
    return labels.groupBy(id_col).agg(F.max("label").alias("label"))


def class_priors(train: DataFrame) -> DataFrame:
    counts = train.groupBy("label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("prior"))


def class_means(train: DataFrame, length: int | None = None) -> DataFrame:
    d = length if length is not None else dominant_length(train)
    same = train.where(F.size("features") == d)
    return mean_vectors(same, "label", "features").withColumnRenamed("features", "mean")


def fit(train: DataFrame) -> DataFrame:
    """The model table: (label, n, prior, mean), one row per class."""
    return class_priors(train).join(class_means(train), "label").select("label", "n", "prior", "mean")


def _scored(model: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """Each row's id and an array of (score, label) structs, one per class of the model."""
    classes = model.agg(F.collect_list(F.struct("label", "prior", "mean"))).scalar()

    def score(m: Column) -> Column:
        distances = F.zip_with("features", m["mean"], lambda x, mu: F.log10(1 + F.abs(x - mu)))
        total = F.aggregate(distances, F.lit(0.0), lambda acc, t: acc + t)
        return F.struct((F.log10(m["prior"]) - total).alias("score"), m["label"].alias("label"))

    return (rows.select(id_col, "features", classes.alias("classes"))
            .select(id_col, F.transform("classes", score).alias("scores")))


def class_scores(model: DataFrame, rows: DataFrame, id_col: str = "app_id") -> DataFrame:
    scored = _scored(model, rows, id_col).select(id_col, F.explode("scores").alias("s"))
    return scored.select(id_col, "s.label", "s.score")


def predict(model: DataFrame, rows: DataFrame, id_col: str = "app_id") -> DataFrame:
    """Best class per row; ties go to the greatest label (max over (score, label))."""
    return _scored(model, rows, id_col).select(id_col, F.array_max("scores")["label"].alias("prediction"))


def holdout_roles(train: DataFrame, folds: int = 5, id_col: str = "app_id") -> DataFrame:
    """'holdout' when CRC-32 of the UTF-8 id modulo ``folds`` is 0, else 'fit'."""
    crc = F.crc32(F.col(id_col).cast("binary"))
    role = F.when(F.pmod(crc, F.lit(folds)) == 0, "holdout").otherwise("fit")
    return train.select(id_col, role.alias("role"))
