"""Areas where photos lie densely, found by density clustering of places (DBSCAN).

Places are points on a sphere, put into cubes as wide as the search radius, so that all
neighbours of a point lie in the 27 cubes around it, also across the date line and at the
poles. Places with equal coordinates are one point with their photos added up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip
from tessera.functions.urls import LOCALITY, NEIGHBOURHOOD
from tessera.operators.graphs import connected_components
from tessera.session import ensure_checkpoint_dir

EARTH_KM = 6371.0


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between points with latitude and longitude in degrees."""
    lat = F.radians(F.col(f"{b}.latitude")) - F.radians(F.col(f"{a}.latitude"))
    lon = F.radians(F.col(f"{b}.longitude")) - F.radians(F.col(f"{a}.longitude"))
    half = (F.pow(F.sin(lat / 2), 2) + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * F.pow(F.sin(lon / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def photographed_places(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Localities and neighbourhoods with usable coordinates and their number of distinct photos.

    Of several such rows of a place, the one with the least URL counts, then type, latitude and
    longitude; missing coordinates come last.
    """
    row = F.struct("place_url", "type", F.col("latitude").isNull(), "latitude", F.col("longitude").isNull(), "longitude")
    local = places.withColumn("type", strip("place_type_id")).where(F.col("type").isin(LOCALITY, NEIGHBOURHOOD))
    kept = local.groupBy("place_id").agg(F.min(row).alias("row")).select("place_id", "row.latitude", "row.longitude").where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    counts = photos.groupBy("place_id").agg(F.count_distinct("photo_id").alias("n_photos")).where("n_photos > 0")
    return kept.join(counts, "place_id")


def _neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """(a, b, km) for all points within the radius of each other, each point with itself too."""
    width = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) * (1 + 1e-9)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cubed = points.select(F.struct("point", "latitude", "longitude").alias("p"),
                          *(F.floor(EARTH_KM * axis / width).alias(c) for axis, c in zip(axes, "xyz")))
    around = cubed.withColumnRenamed("p", "a")
    for c in "xyz":
        around = around.withColumn(c, F.explode(F.array(*(F.col(c) + step for step in (-1, 0, 1)))))
    return (around.join(cubed.withColumnRenamed("p", "b"), list("xyz")).withColumn("km", _distance_km("a", "b"))
            .where(F.col("km") <= radius_km).select(F.col("a.point").alias("a"), F.col("b.point").alias("b"), "km"))


def hot_spots(photos: DataFrame, places: DataFrame, radius_km: float = 25.0, min_photos: int = 100) -> DataFrame:
    """(place_id, hot_spot, is_core, n_photos, n_near) for every place in a hot spot.

    ``n_near`` counts the photos within the radius. Places with ``min_photos`` of them are
    core; core places within the radius of each other share a hot spot, named by its least
    core place. Other places join the nearest core place within the radius.
    """
    ensure_checkpoint_dir(photos.sparkSession)
    found = photographed_places(photos, places).checkpoint()
    points = found.groupBy("latitude", "longitude").agg(F.min("place_id").alias("point"), F.sum("n_photos").alias("photos"))
    pairs = _neighbours(points, radius_km).checkpoint()
    near = pairs.join(points.select(F.col("point").alias("b"), "photos"), "b").groupBy("a").agg(F.sum("photos").alias("n_near"))
    near = near.withColumnRenamed("a", "point").checkpoint()
    core = near.where(F.col("n_near") >= min_photos).select("point")
    to_core = pairs.join(core.withColumnRenamed("point", "b"), "b")
    groups = connected_components(to_core.join(core.withColumnRenamed("point", "a"), "a"), "a", "b").toDF("core", "component")
    nearest = to_core.groupBy("a").agg(F.min(F.struct("km", "b")).alias("nearest")).select(F.col("a").alias("point"), "nearest.b")
    joined = (nearest.withColumnRenamed("b", "core").join(groups, "core", "left")
              .select("point", F.coalesce("component", "core").alias("hot_spot")).join(near, "point")
              .join(points.select("point", "latitude", "longitude"), "point"))
    return found.join(joined, ["latitude", "longitude"]).select(
        "place_id", "hot_spot", (F.col("n_near") >= min_photos).alias("is_core"), "n_photos", "n_near")
