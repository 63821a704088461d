"""Position-wise statistics over array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dominant_length(df: DataFrame, col: str = "features") -> int:
    """The most common array length (ties: the longer); 0 for an empty input."""
    row = (df.groupBy(F.size(col).alias("len")).agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), F.desc("len")).first())
    return int(row["len"]) if row else 0


def mean_vectors(df: DataFrame, key: str, col: str) -> DataFrame:
    """(``key``, ``col``) with the per-position means of ``col``; null components are left out.

    Positions are rows of one aggregate, so the plan stays small however wide the vectors are.
    """
    means = (df.select(key, F.posexplode_outer(col).alias("pos", "x"))
             .groupBy(key, "pos").agg(F.avg("x").alias("x")))
    placed = F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "x"))))
    return means.groupBy(key).agg(F.transform(placed, lambda p: p["x"]).alias(col))
