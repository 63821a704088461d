"""Locality operators over places and photos: dedup, joins, counts and tag rankings.

Scale notes
-----------
* Photo counts are ``count(DISTINCT photo_id)`` per locality. Spark plans this as a
  two-level aggregate whose first shuffle is keyed by (locality, photo_id), so the
  one locality that holds a tenth of all photos is spread over every task, and
  repeated photo rows collapse map-side.
* Places are reduced to one row per place_id before any join, so a photo never fans
  out. The places side is small after that and adaptive execution broadcasts it at
  run time when its measured size is under the broadcast threshold; otherwise the
  sort-merge join's skewed partitions are split by the skew-join rule.
* Top-k per locality uses a window with a constant limit, which Spark executes with
  a partial ``WindowGroupLimit`` before the shuffle: at most k rows per locality and
  task cross the network however many distinct tags the hot locality has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import tags as tagf
from tessera.functions.text import has_visible_char, strip, tokens
from tessera.functions.urls import LOCALITY, NEIGHBOURHOOD, locality_url, url_to_name
from tessera.operators.patterns import frequent_patterns

LOCALITY_TYPES = (LOCALITY, NEIGHBOURHOOD)


def _smallest_url_per_place(places: DataFrame) -> DataFrame:
    best = F.min(F.struct("place_url", "place_type_id")).alias("best")
    return (places.groupBy("place_id").agg(best)
            .select("place_id", "best.place_type_id", "best.place_url"))


def _typed_places(places: DataFrame) -> DataFrame:
    return places.select("place_id", strip("place_type_id").alias("place_type_id"), "place_url")


def place_dedup(places: DataFrame) -> DataFrame:
    """One row per place_id, any type: the smallest URL wins, then the smaller type."""
    return _smallest_url_per_place(_typed_places(places))


def kept_places(places: DataFrame, types=LOCALITY_TYPES) -> DataFrame:
    """Locality and neighbourhood rows, then one per place_id (smallest URL).

    Rows of other types never compete for a place_id, so a locality row is kept even if a
    region row has a smaller URL.
    """
    typed = _typed_places(places).where(F.col("place_type_id").isin(*types))
    return _smallest_url_per_place(typed)


def photo_place_join(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Every distinct photo with its kept place, or nulls when it has none."""
    distinct_photos = photos.select("photo_id", "place_id", "tags").dropDuplicates(["photo_id"])
    return (distinct_photos.join(kept_places(places), "place_id", "left")
            .select("photo_id", "place_id", "place_type_id", "place_url", "tags"))


def _counted(photos: DataFrame, places: DataFrame, count_untagged: bool) -> DataFrame:
    p = photos.select("photo_id", "place_id", "tags")
    if not count_untagged:
        p = p.where(has_visible_char("tags"))
    joined = p.join(kept_places(places), "place_id")
    return joined.select(
        "photo_id",
        locality_url(F.col("place_url"), F.col("place_type_id")).alias("locality_url"),
        "tags")


def counted_photos(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct tagged photos with the URL of their locality."""
    return _counted(photos, places, False).distinct()


def photo_localities(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Each counted photo once, with the URL of the locality it rolls up to."""
    return _counted(photos, places, False).dropDuplicates(["photo_id"])


def locality_photo_counts(photos: DataFrame, places: DataFrame,
                          count_untagged: bool = False) -> DataFrame:
    """Distinct counted photos per locality URL, with the locality's display name."""
    counted = _counted(photos, places, count_untagged)
    return (counted.groupBy("locality_url")
            .agg(F.count_distinct("photo_id").alias("n_photos"))
            .select("locality_url", url_to_name(F.col("locality_url")).alias("locality"), "n_photos"))


def top_localities(counts: DataFrame, k: int = 50) -> DataFrame:
    """The first k localities by count, then name, then URL, all descending, ranked from 1."""
    order = [F.desc("n_photos"), F.desc("locality"), F.desc("locality_url")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "locality", "locality_url", "n_photos")


def locality_tag_tokens(photos: DataFrame, places: DataFrame, top: DataFrame) -> DataFrame:
    """Surviving tag occurrences of the counted photos of the given top localities.

    ``top`` has at most k rows, so it is broadcast; the semi-join runs before the
    photo dedup and the explode, which then only touch the top localities' photos.
    """
    top_urls = F.broadcast(top.select("locality_url"))
    photos_of_top = (_counted(photos, places, False)
                     .join(top_urls, "locality_url", "left_semi")
                     .dropDuplicates(["photo_id"]))
    return surviving_tags(photos_of_top)


def surviving_tags(counted: DataFrame) -> DataFrame:
    """Tag occurrences of counted photos, without years and parts of the locality's name."""
    exploded = counted.select("photo_id", "locality_url", F.explode(tokens("tags")).alias("tag"))
    tag, url = F.col("tag"), F.col("locality_url")
    return exploded.where(~tagf.names_place(tag, url) & ~tagf.is_year(tag))


def locality_tag_counts(tag_tokens: DataFrame) -> DataFrame:
    return tag_tokens.groupBy("locality_url", "tag").agg(F.count("*").alias("n"))


def locality_tag_ranks(tag_counts: DataFrame, k: int = 10) -> DataFrame:
    """Rank tags within each locality by count descending, then tag ascending; keep k."""
    w = Window.partitionBy("locality_url").orderBy(F.desc("n"), F.asc("tag"))
    ranked = tag_counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("locality_url", "rank", "tag", "n")


def top_locality_tags(top: DataFrame, tag_ranks: DataFrame) -> DataFrame:
    """Top localities with their rendered tag list; localities without tags drop out."""
    rendered = (tag_ranks.groupBy("locality_url")
                .agg(tagf.render_ranked(F.collect_list(F.struct("rank", "tag", "n"))).alias("top_tags")))
    joined = F.broadcast(top).join(rendered, "locality_url")
    order = [F.desc("n_photos"), F.desc("locality_url")]
    return joined.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "locality", "locality_url", "n_photos", "top_tags")


def distinctive_tags(tag_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k tags of each locality with the greatest TF-IDF score, localities being the documents.

    A tag that every locality has scores 0 and is left out. ``tag_counts`` is read three
    times, so callers should pass a stored table.
    """
    n_all = tag_counts.select("locality_url").distinct().count()
    spread = tag_counts.groupBy("tag").agg(F.count("*").alias("n_localities"))
    score = F.round(F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_localities")), 6)
    scored = tag_counts.join(spread, "tag").withColumn("score", score).where("score > 0")
    w = Window.partitionBy("locality_url").orderBy(F.desc("score"), F.asc("tag"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("locality_url", "rank", "tag", "n", "n_localities", "score"))


def located_photos(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct photos with a time and a locality: owner, day, ``at`` (their order) and url."""
    taken = photos.where(F.col("date_taken").isNotNull()).select("photo_id", "owner", "date_taken", "place_id").distinct()
    return taken.join(kept_places(places), "place_id").select(
        "owner", F.to_date("date_taken").alias("day"), F.struct("date_taken", "photo_id").alias("at"),
        locality_url(F.col("place_url"), F.col("place_type_id")).alias("url"))


def locality_flows(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Moves between localities: neighbouring photos of one owner, in order of time, that differ in place.

    An owner's photos are compared within each day, then the days' first and last photos with
    each other, so that an owner with very many photos is spread over many tasks.
    """
    located = located_photos(photos, places)
    within = located.select("owner", F.lag("url").over(Window.partitionBy("owner", "day").orderBy("at")).alias("from_url"),
                            F.col("url").alias("to_url"))
    days = located.groupBy("owner", "day").agg(F.min_by("url", "at").alias("first"), F.max_by("url", "at").alias("last"))
    between = days.select("owner", F.lag("last").over(Window.partitionBy("owner").orderBy("day")).alias("from_url"),
                          F.col("first").alias("to_url"))
    return (within.union(between).where("from_url != to_url").groupBy("from_url", "to_url")
            .agg(F.count("*").alias("n_moves"), F.count_distinct("owner").alias("n_owners")))


def frequent_tours(photos: DataFrame, places: DataFrame, min_owners: int = 100) -> DataFrame:
    """Lists of two or more localities that at least ``min_owners`` owners visit in that order.

    Only localities with enough owners can be part of a tour, and of an owner's photos in one
    place on one day only the first matters, so an owner's walk is one short array.
    """
    located = located_photos(photos, places)
    visited = located.select("owner", "url").distinct().groupBy("url").count().where(F.col("count") >= min_owners)
    before = F.lag("url").over(Window.partitionBy("owner", "day").orderBy("at"))
    moved = (located.join(visited, "url", "left_semi").withColumn("before", before)
             .where(F.col("before").isNull() | (F.col("before") != F.col("url"))))
    walks = moved.groupBy("owner").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "url"))), lambda stop: stop["url"]).alias("items"))
    return frequent_patterns(walks, min_owners).where("size >= 2").select(F.col("items").alias("tour"), F.col("support").alias("n_owners"))
