"""Place URL expressions: roll-up to the locality, display names and their inverse.

A place URL looks like ``/Country/Region/City[/Neighbourhood]`` with spaces written
as ``+``. Nothing is percent-decoded: ``%C3%A9`` stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEIGHBOURHOOD = "22"
LOCALITY = "7"


def locality_url(url: Column, place_type: Column) -> Column:
    """A neighbourhood's URL minus its last segment; any other URL unchanged."""
    return F.when(place_type == F.lit(NEIGHBOURHOOD),
                  F.regexp_replace(url, r"/[^/]*$", "")).otherwise(url)


def url_to_name(url: Column) -> Column:
    """``/A/B+C/D`` becomes ``D, B C, A``: non-empty segments reversed, '+' to space."""
    segments = F.filter(F.split(url, "/"), lambda s: s != F.lit(""))
    return F.translate(F.array_join(F.reverse(segments), ", "), "+", " ")


def name_to_url(name: Column) -> Column:
    """Inverse of ``url_to_name``; lossy when a segment itself holds ', '."""
    return F.concat(F.lit("/"),
                    F.translate(F.array_join(F.reverse(F.split(name, ", ")), "/"), " ", "+"))


def url_segments_folded(url: Column) -> Column:
    """Lower-case URL segments with '+' deleted, for matching tags against place names."""
    return F.split(F.translate(F.lower(url), "+", ""), "/")
