"""Explicit schemas of the input tables and a loader that applies them.

Jobs never infer schemas: each table is read with the schema below, so a file with
a wrong column type fails at the scan instead of deep inside a job, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("woeid", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("place_type_id", T.StringType()),
    T.StructField("place_url", T.StringType()),
])

PHOTOS = T.StructType([
    T.StructField("photo_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("date_taken", T.TimestampNTZType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("accuracy", T.IntegerType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("sample_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("researchers", T.StringType()),
])

MARKERS = ["cd48", "ly6g", "cd117", "sca1", "cd11b", "cd150", "cd11c", "b220", "ly6c"]
EXTRAS = [f"extra_{i}" for i in range(1, 6)]

MEASUREMENTS = T.StructType(
    [T.StructField("sample_id", T.StringType()),
     T.StructField("fsc_a", T.IntegerType()),
     T.StructField("ssc_a", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKERS + EXTRAS]
)

PATIENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("diseases", T.StringType()),
    T.StructField("drug_response", T.StringType()),
])

GENE_EXPRESSION = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("gene_id", T.IntegerType()),
    T.StructField("expression_value", T.FloatType()),
])

APP_VECTORS = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

APP_LABELS = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("label", T.StringType()),
])

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("pixels", T.ArrayType(T.ShortType())),
    T.StructField("label", T.IntegerType()),
])

IMAGE_CLASSES = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("label_name", T.StringType()),
])

SCHEMAS = {
    "places": PLACES,
    "photos": PHOTOS,
    "experiments": EXPERIMENTS,
    "measurements": MEASUREMENTS,
    "patients": PATIENTS,
    "gene_expression": GENE_EXPRESSION,
    "app_vectors": APP_VECTORS,
    "app_labels": APP_LABELS,
    "images": IMAGES,
    "image_classes": IMAGE_CLASSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
