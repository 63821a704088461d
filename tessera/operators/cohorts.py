"""Cytometry cohort operators: the scatter validity gate and event counts.

Events per sample are heavily skewed, so counts are plain ``groupBy().count()``:
Spark combines map-side and only one row per sample and task is shuffled. Counts
are taken before the join to the (small) experiments table, never after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip

POINT_COLUMNS = ["ly6c", "cd11b", "sca1"]


def valid_measurements(measurements: DataFrame, lo: int = 1, hi: int = 150000,
                       gate=("fsc_a", "ssc_a")) -> DataFrame:
    """Events whose scatter values are all non-null and within [lo, hi]."""
    cond = F.lit(True)
    for c in gate:
        cond = cond & F.col(c).isNotNull() & F.col(c).between(lo, hi)
    return measurements.where(cond).select("sample_id", *gate, *POINT_COLUMNS)


def valid_points(measurements: DataFrame) -> DataFrame:
    """Valid events with all three marker coordinates present and not NaN."""
    cond = F.lit(True)
    for c in POINT_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return valid_measurements(measurements).where(cond).select("sample_id", *POINT_COLUMNS)


def sample_valid_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("sample_id").agg(F.count("*").alias("n"))


def researcher_names(experiments: DataFrame, sep: str = ";") -> DataFrame:
    """One row per distinct (sample, researcher); names are stripped, empty ones dropped."""
    trimmed = F.regexp_replace("researchers", f"{sep}+$", "")
    names = F.transform(F.split(trimmed, sep), lambda s: strip(s))
    names = F.array_distinct(F.filter(names, lambda s: s != F.lit("")))
    return (experiments.where(F.col("researchers").isNotNull())
            .select("sample_id", F.explode(names).alias("researcher")))


def researcher_samples(experiments: DataFrame, counts: DataFrame) -> DataFrame:
    return researcher_names(experiments).join(counts, "sample_id").select("sample_id", "researcher", "n")


def researcher_measurement_counts(researcher_rows: DataFrame) -> DataFrame:
    return researcher_rows.groupBy("researcher").agg(F.sum("n").cast("bigint").alias("n_measurements"))
