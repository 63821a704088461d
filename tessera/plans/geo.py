"""Photo-locality jobs: counts per locality, the top localities and their tag report.

Each function takes a session and the folder holding the input tables and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.urls import name_to_url, url_to_name
from tessera.operators import places as ops
from tessera.operators.graphs import walk_shares
from tessera.operators.hot_spots import hot_spots
from tessera.session import ensure_checkpoint_dir, scratch_path
from tessera.sources.tables import read_table
from tessera.sources.text import latest_run, new_run_folder, read_count_lines, write_lines


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "photos"), read_table(spark, data_dir, "places")


def place_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.place_dedup(read_table(spark, data_dir, "places"))


def locality_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kept_places(read_table(spark, data_dir, "places"))


def photo_place_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.photo_place_join(*_inputs(spark, data_dir))


def photo_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.photo_localities(*_inputs(spark, data_dir))


def locality_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.locality_photo_counts(*_inputs(spark, data_dir))


def locality_photo_counts_with_untagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.locality_photo_counts(*_inputs(spark, data_dir), count_untagged=True)


def top_localities(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return ops.top_localities(locality_photo_counts(spark, data_dir), k)


def locality_tag_tokens(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    photos, places = _inputs(spark, data_dir)
    top = ops.top_localities(ops.locality_photo_counts(photos, places), k)
    return ops.locality_tag_tokens(photos, places, top)


def locality_tag_counts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return ops.locality_tag_counts(locality_tag_tokens(spark, data_dir, k))


def locality_tag_ranks(spark: SparkSession, data_dir: str, k: int = 50, n_tags: int = 10) -> DataFrame:
    return ops.locality_tag_ranks(locality_tag_counts(spark, data_dir, k), n_tags)


def top_locality_tags(spark: SparkSession, data_dir: str, k: int = 50, n_tags: int = 10) -> DataFrame:
    photos, places = _inputs(spark, data_dir)
    top = ops.top_localities(ops.locality_photo_counts(photos, places), k)
    ranks = ops.locality_tag_ranks(ops.locality_tag_counts(ops.locality_tag_tokens(photos, places, top)),
                                   n_tags)
    return ops.top_locality_tags(top, ranks)


def distinctive_locality_tags(spark: SparkSession, data_dir: str, n_tags: int = 10) -> DataFrame:
    """The tags that set each locality apart from all others."""
    ensure_checkpoint_dir(spark)
    tags = ops.surviving_tags(ops.counted_photos(*_inputs(spark, data_dir)))
    return ops.distinctive_tags(ops.locality_tag_counts(tags).checkpoint(), n_tags)


def locality_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often photographers moved from one locality to another."""
    return ops.locality_flows(*_inputs(spark, data_dir))


def frequent_tours(spark: SparkSession, data_dir: str, min_owners: int = 100) -> DataFrame:
    """Lists of localities that many photographers visit in the same order."""
    return ops.frequent_tours(*_inputs(spark, data_dir), min_owners)


def locality_ranking(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Localities by the share of time that a traveller following photographers' moves spends there."""
    shares = walk_shares(locality_flows(spark, data_dir), "from_url", "to_url", "n_moves", damping)
    return shares.select(F.col("node").alias("locality_url"), "score")


def photo_hot_spots(spark: SparkSession, data_dir: str, radius_km: float = 25.0, min_photos: int = 100) -> DataFrame:
    """Areas where photos lie densely, whatever locality they belong to."""
    return hot_spots(*_inputs(spark, data_dir), radius_km, min_photos)


def locality_name_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = locality_places(spark, data_dir).select("place_url").distinct()
    named = urls.withColumn("name", url_to_name(F.col("place_url")))
    back = named.withColumn("url_back", name_to_url(F.col("name")))
    return back.withColumn("same", F.col("url_back") == F.col("place_url"))


# --- DuckDB statements of the same results -------------------------------------------

_KEPT_PLACES = """
typed AS (
  SELECT place_id, regexp_replace(place_type_id, '^\\s+|\\s+$', '', 'g') AS place_type_id, place_url
  FROM places),
kept AS (
  SELECT place_id, place_type_id, place_url FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url, place_type_id) AS r
    FROM typed WHERE place_type_id IN ('7', '22')) WHERE r = 1),
counted AS (
  SELECT DISTINCT ph.photo_id,
    CASE WHEN k.place_type_id = '22' THEN regexp_replace(k.place_url, '/[^/]*$', '') ELSE k.place_url END
      AS locality_url,
    ph.tags
  FROM photos ph JOIN kept k ON ph.place_id = k.place_id
  WHERE regexp_matches(ph.tags, '[^\\s]')),
loc_counts AS (
  SELECT locality_url,
    replace(array_to_string(list_reverse(list_filter(string_split(locality_url, '/'), lambda s: s <> '')),
            ', '), '+', ' ') AS locality,
    count(DISTINCT photo_id) AS n_photos
  FROM counted GROUP BY locality_url)
"""

LOCALITY_PHOTO_COUNTS_SQL = "WITH " + _KEPT_PLACES + "SELECT locality_url, locality, n_photos FROM loc_counts"

TOP_LOCALITIES_SQL = "WITH " + _KEPT_PLACES + """
SELECT CAST(rank AS INTEGER) AS rank, locality, locality_url, n_photos FROM (
  SELECT *, row_number() OVER (ORDER BY n_photos DESC, locality DESC, locality_url DESC) AS rank
  FROM loc_counts) WHERE rank <= 50
"""

_TAG_TOKENS = _KEPT_PLACES + """,
top AS (
  SELECT *, row_number() OVER (ORDER BY n_photos DESC, locality DESC, locality_url DESC) AS rank
  FROM loc_counts QUALIFY rank <= 50),
toks AS (
  SELECT c.photo_id, c.locality_url, unnest(list_filter(string_split(c.tags, ' '), lambda s: s <> '')) AS tag
  FROM counted c WHERE c.locality_url IN (SELECT locality_url FROM top)),
kept_toks AS (
  SELECT photo_id, locality_url, tag FROM toks
  WHERE NOT list_contains(string_split(replace(lower(locality_url), '+', ''), '/'), lower(tag))
    AND NOT coalesce(regexp_full_match(regexp_replace(tag, '[^\\x00-\\x7F]', '', 'g'), '[0-9]+')
        AND TRY_CAST(regexp_replace(tag, '[^\\x00-\\x7F]', '', 'g') AS HUGEINT) BETWEEN 1900 AND 2020, false)),
tag_counts AS (
  SELECT locality_url, tag, count(*) AS n FROM kept_toks GROUP BY ALL),
tag_ranks AS (
  SELECT locality_url, CAST(row_number() OVER (PARTITION BY locality_url ORDER BY n DESC, tag) AS INTEGER)
    AS rank, tag, n FROM tag_counts QUALIFY rank <= 10)
"""

LOCALITY_TAG_TOKENS_SQL = "WITH " + _TAG_TOKENS + "SELECT photo_id, locality_url, tag FROM kept_toks"
LOCALITY_TAG_COUNTS_SQL = "WITH " + _TAG_TOKENS + "SELECT locality_url, tag, n FROM tag_counts"
LOCALITY_TAG_RANKS_SQL = "WITH " + _TAG_TOKENS + "SELECT locality_url, rank, tag, n FROM tag_ranks"

TOP_LOCALITY_TAGS_SQL = "WITH " + _TAG_TOKENS + """,
rendered AS (
  SELECT locality_url, string_agg(tag || '=' || CAST(n AS VARCHAR) || ',', ' ' ORDER BY rank) AS top_tags
  FROM tag_ranks GROUP BY locality_url)
SELECT CAST(row_number() OVER (ORDER BY t.n_photos DESC, t.locality_url DESC) AS INTEGER) AS rank,
  t.locality, t.locality_url, t.n_photos, r.top_tags
FROM top t JOIN rendered r USING (locality_url)
"""

DISTINCTIVE_LOCALITY_TAGS_SQL = "WITH " + _TAG_TOKENS.replace(
    "WHERE c.locality_url IN (SELECT locality_url FROM top)", "") + """,
spread AS (SELECT tag, count(*) AS n_localities FROM tag_counts GROUP BY tag),
scored AS (
  SELECT locality_url, tag, n, n_localities,
    round(n * ln((SELECT count(DISTINCT locality_url) FROM tag_counts) / n_localities), 6) AS score
  FROM tag_counts JOIN spread USING (tag))
SELECT locality_url, CAST(row_number() OVER (PARTITION BY locality_url ORDER BY score DESC, tag) AS INTEGER) AS rank,
  tag, n, n_localities, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

LOCALITY_FLOWS_SQL = "WITH " + _KEPT_PLACES + """,
located AS (
  SELECT DISTINCT ph.photo_id, ph.owner, ph.date_taken,
    CASE WHEN k.place_type_id = '22' THEN regexp_replace(k.place_url, '/[^/]*$', '') ELSE k.place_url END AS url
  FROM photos ph JOIN kept k ON ph.place_id = k.place_id WHERE ph.date_taken IS NOT NULL),
steps AS (
  SELECT owner, lag(url) OVER (PARTITION BY owner ORDER BY date_taken, photo_id) AS from_url, url AS to_url FROM located)
SELECT from_url, to_url, count(*) AS n_moves, count(DISTINCT owner) AS n_owners
FROM steps WHERE from_url <> to_url GROUP BY ALL
"""

PLACE_DEDUP_SQL = """
SELECT place_id, place_type_id, place_url FROM (
  SELECT place_id, regexp_replace(place_type_id, '^\\s+|\\s+$', '', 'g') AS place_type_id, place_url,
    row_number() OVER (PARTITION BY place_id
                       ORDER BY place_url, regexp_replace(place_type_id, '^\\s+|\\s+$', '', 'g')) AS r
  FROM places) WHERE r = 1
"""

LOCALITY_PLACES_SQL = "WITH " + _KEPT_PLACES + "SELECT place_id, place_type_id, place_url FROM kept"

PHOTO_PLACE_JOIN_SQL = f"""
SELECT p.photo_id, p.place_id, l.place_type_id, l.place_url, p.tags
FROM (SELECT DISTINCT photo_id, place_id, tags FROM photos) p
LEFT JOIN ({LOCALITY_PLACES_SQL}) l ON p.place_id = l.place_id
"""

PHOTO_LOCALITIES_SQL = "WITH " + _KEPT_PLACES + "SELECT photo_id, locality_url, tags FROM counted"

LOCALITY_PHOTO_COUNTS_WITH_UNTAGGED_SQL = LOCALITY_PHOTO_COUNTS_SQL.replace(
    "WHERE regexp_matches(ph.tags, '[^\\s]')", "")

LOCALITY_NAME_ROUNDTRIP_SQL = f"""
WITH u AS (SELECT DISTINCT place_url FROM ({LOCALITY_PLACES_SQL})),
n AS (SELECT place_url,
  replace(array_to_string(list_reverse(list_filter(string_split(place_url, '/'), lambda s: s <> '')), ', '),
          '+', ' ') AS name FROM u)
SELECT place_url, name,
  '/' || replace(array_to_string(list_reverse(string_split(name, ', ')), '/'), ' ', '+') AS url_back,
  ('/' || replace(array_to_string(list_reverse(string_split(name, ', ')), '/'), ' ', '+')) = place_url AS same
FROM n
"""


def text_sink(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write ``locality<TAB>n_photos`` lines to a new run folder and read them back."""
    root = output_root or scratch_path(spark, "locality-counts")
    write_lines(locality_photo_counts(spark, data_dir), ["locality", "n_photos"], new_run_folder(root))
    return read_count_lines(spark, latest_run(spark, root), "locality", "n_photos")


TEXT_SINK_SQL = "WITH " + _KEPT_PLACES + "SELECT locality, n_photos FROM loc_counts"
