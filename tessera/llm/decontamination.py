"""Find test items inside documents, so that training data can leave them out.

A short item inside a long document has nearly no share in the document's own MinHash, so
the search is one of containment: an item's signature holds, for each of several hash
functions, the item's shingle with the least value. A document that contains a share c of
the item holds each of these with probability c. Items are partitioned by size: those with
no more shingles than there are functions are searched by all of their shingles, longer
ones by their signature; at a containment of 0.8, 24 functions miss one pair in 10**16.
Every pair found is then verified by counting the item's shingles in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FUNCTIONS = 24
BROADCAST_ROWS = 200_000
# Scripts written without spaces between words.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, each letter is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"[{UNSPACED}]", " $0 ")
    cleaned = F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " ")
    return F.split(F.trim(cleaned), " ")


def _shingles(words: str, size: int) -> Column:
    """Digests of all runs of ``size`` words; none if there are fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size))))


def _small(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` to be broadcast if they are few; larger ones are joined by a shuffle."""
    return F.broadcast(rows) if len(rows.select(F.lit(1)).take(limit + 1)) <= limit else rows


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, share: float = 0.8,
                    text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
                    item_id: str = "item_id") -> DataFrame:
    """(``doc_id``, ``item_id``, n_shingles, n_found) for each item that a document contains.

    An item is contained if at least ``share`` of its distinct shingles occur in the document.
    Case, punctuation and spacing make no difference. An item with fewer than
    ``shingle_words`` words is one shingle: the document must have all its words in a row.
    Texts without a word and rows without an id match nothing. Repeated rows count once.
    """
    worded = (items.where(F.col(item_id).isNotNull()).select(F.col(item_id).alias("item"), _words(item_text).alias("words"))
              .where("words[0] != ''"))
    lengths = [r[0] for r in worded.select(F.least(F.size("words"), F.lit(shingle_words))).distinct().collect()]
    longest = F.coalesce(*(_shingles("words", n) for n in range(shingle_words, 0, -1)))
    known = worded.select("item", F.array_distinct(longest).alias("shingles"))
    least = F.array_distinct(F.array(*(
        F.array_min(F.transform("shingles", lambda s, i=i: F.struct(F.xxhash64(s, F.lit(i)).alias("value"), s.alias("shingle"))))["shingle"]
        for i in range(FUNCTIONS))))
    signature = F.when(F.size("shingles") <= FUNCTIONS, F.col("shingles")).otherwise(least)
    searched = known.select(F.explode(signature).alias("shingle")).distinct()
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    none = F.array().cast("array<bigint>")
    every_length = F.concat(none, *(F.coalesce(_shingles("words", n), none) for n in sorted(lengths)))
    in_docs = lambda rows: rows.select("doc", _words("text").alias("words")).select(
        "doc", F.explode(every_length).alias("shingle"))
    candidates = in_docs(texts).join(_small(searched, BROADCAST_ROWS), "shingle", "left_semi").select("doc").distinct()
    every = known.select("item", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle")).distinct()
    return (in_docs(texts.join(candidates, "doc", "left_semi")).join(_small(every, BROADCAST_ROWS), "shingle")
            .distinct().groupBy("doc", "item", "n_shingles").agg(F.count("*").alias("n_found"))
            .where(F.col("n_found") >= share * F.col("n_shingles"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), F.col("n_shingles").cast("long"), "n_found"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item: five-word shingles, four fifths of the item."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
