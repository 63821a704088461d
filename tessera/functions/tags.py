"""Tag predicates and rendering for locality tag reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.urls import url_segments_folded


def names_place(tag: Column, url: Column) -> Column:
    """True when the tag, lower-cased, equals a segment of the lower-cased URL with '+' deleted."""
    return F.array_contains(url_segments_folded(url), F.lower(tag))


def is_year(tag: Column, lo: int = 1900, hi: int = 2020) -> Column:
    """True when the tag, with non-ASCII characters deleted, is all digits within [lo, hi].

    So ``2008年`` and ``02008`` are years, while full-width digits are not. Never null.
    """
    ascii_part = F.regexp_replace(tag, r"[^\x00-\x7F]", "")
    # Leading zeros are dropped first, so digit strings of any length compare exactly.
    significant = F.regexp_replace(ascii_part, r"^0+", "")
    value = F.when(F.length(significant) <= 9, significant).try_cast("int")
    return F.coalesce(ascii_part.rlike(r"^[0-9]+$") & F.coalesce(value, F.lit(0)).between(lo, hi),
                      F.lit(False))


def render_ranked(ranked: Column) -> Column:
    """Render an array of (rank, tag, n) structs as ``tag=n,`` items joined by spaces."""
    ordered = F.array_sort(ranked)
    return F.array_join(
        F.transform(ordered, lambda r: F.concat(r["tag"], F.lit("="), r["n"].cast("string"), F.lit(","))),
        " ")
