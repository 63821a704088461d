"""Locality counts, rankings and tag reports on small hand-made rows."""

from pyspark.sql import functions as F

from tessera.operators import places as ops
from tessera.sources.tables import PHOTOS, PLACES

# Made-up places and photos for the test.
PLACE_ROWS = [
    ("p1", None, None, None, None, "7", "/Australia/NSW/Sydney"),
    ("p2", None, None, None, None, "22", "/Australia/NSW/Sydney/Bondi"),
    ("p3", None, None, None, None, "7", "/United+States/New+York/New+York"),
    ("p4", None, None, None, None, "8", "/Australia/NSW"),
    ("p5", None, None, None, None, " 7\t", "/France/Paris"),
    ("p6", None, None, None, None, "8", "/A/Region"),
    ("p6", None, None, None, None, "7", "/A/Region/Town"),
]
PHOTO_ROWS = [
    (1, "o", "opera sydney 2009", None, "p1", 1),
    (2, "o", "", None, "p1", 1),
    (3, "o", "bondi opera  opera", None, "p2", 1),
    (4, "o", "NewYork taxi 2021", None, "p3", 1),
    (5, "o", "taxi 2008年", None, "p3", 1),
    (6, "o", "state", None, "p4", 1),
    (7, "o", "paris 1900", None, "p5", 1),
    (8, "o", "lost", None, "p9", 1),
    (4, "o", "NewYork taxi 2021", None, "p3", 1),
    (9, "o", "town", None, "p6", 1),
    (10, "o", None, None, "p1", 1),
]


def frames(spark):
    return spark.createDataFrame(PHOTO_ROWS, PHOTOS), spark.createDataFrame(PLACE_ROWS, PLACES)


def test_counts_roll_up_neighbourhoods_and_skip_untagged(spark):
    photos, places = frames(spark)
    got = {r["locality_url"]: (r["locality"], r["n_photos"])
           for r in ops.locality_photo_counts(photos, places).collect()}
    assert got["/Australia/NSW/Sydney"] == ("Sydney, NSW, Australia", 2)
    assert got["/United+States/New+York/New+York"] == ("New York, New York, United States", 2)
    assert got["/France/Paris"] == ("Paris, France", 1)
    # A locality row wins over a region row with a smaller URL for the same place.
    assert got["/A/Region/Town"] == ("Town, Region, A", 1)
    assert "/Australia/NSW" not in got


def test_untagged_variant_counts_every_photo(spark):
    photos, places = frames(spark)
    got = {r["locality_url"]: r["n_photos"]
           for r in ops.locality_photo_counts(photos, places, count_untagged=True).collect()}
    assert got["/Australia/NSW/Sydney"] == 4


def test_top_localities_order(spark):
    photos, places = frames(spark)
    top = ops.top_localities(ops.locality_photo_counts(photos, places), 3).collect()
    assert [(r["rank"], r["locality"], r["n_photos"]) for r in top] == [
        (1, "Sydney, NSW, Australia", 2),
        (2, "New York, New York, United States", 2),
        (3, "Town, Region, A", 1)]


def test_tag_report_drops_place_names_and_years(spark):
    photos, places = frames(spark)
    top = ops.top_localities(ops.locality_photo_counts(photos, places), 50)
    ranks = ops.locality_tag_ranks(ops.locality_tag_counts(ops.locality_tag_tokens(photos, places, top)))
    report = {r["locality_url"]: (r["rank"], r["top_tags"]) for r in ops.top_locality_tags(top, ranks).collect()}
    assert report["/United+States/New+York/New+York"][1] == "taxi=2, 2021=1,"
    assert report["/Australia/NSW/Sydney"][1] == "opera=3, bondi=1,"
    assert "/France/Paris" not in report
    assert "/A/Region/Town" not in report


def test_place_dedup_strips_types(spark):
    _, places = frames(spark)
    got = {r["place_id"]: (r["place_type_id"], r["place_url"]) for r in ops.place_dedup(places).collect()}
    assert got["p5"] == ("7", "/France/Paris")
    assert got["p6"] == ("8", "/A/Region")
    # A region row of the same place does not compete with its locality row.
    assert {r["place_id"]: r["place_url"] for r in ops.kept_places(places).collect()}["p6"] == "/A/Region/Town"


def test_count_plan_has_no_python_and_prunes_columns(spark):
    photos, places = frames(spark)
    plan = ops.locality_photo_counts(photos, places)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_year_tags(spark):
    from tessera.functions.tags import is_year
    df = spark.createDataFrame([("2009",), ("02008",), ("2008年",), ("1899",), ("２００８",), ("2021",),
                                ("0000000000000002000",), ("abc",)], "t string")
    got = {r["t"]: r["y"] for r in df.select("t", is_year(F.col("t")).alias("y")).collect()}
    assert got == {"2009": True, "02008": True, "2008年": True, "1899": False, "２００８": False,
                   "2021": False, "0000000000000002000": True, "abc": False}
