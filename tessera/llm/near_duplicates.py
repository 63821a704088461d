"""Group documents whose sets of word shingles are nearly equal, by an exact join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold;
a group is what links connect. No link is missed:

* Documents with equal sets are joined first and go on as one.
* Shingles are put in one order for the whole corpus: those of a single document first, then
  rare, then frequent ones. Two similar sets must share a shingle within a short prefix of
  that order. A document with enough text of its own has only its own shingles there and
  needs no comparison at all.
* Rare shingles in the prefix are index keys by themselves. Frequent ones would pair up
  half the corpus, so the prefix is extended by some length c, within which similar sets
  share more than c shingles. Frequent ones are dealt to c classes, two shared ones must
  fall into one class, and pairs of the same class are the keys.
* Documents that keys connect are candidates; large groups of them are split by the sizes of
  their sets. Sets are compared in chunks of bounded size, each with one common pivot of the
  candidate group. Of the documents that this leaves apart from the pivot's group, those with
  a key that another group has are compared with the other chunks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import blocks
from tessera.operators.graphs import connected_components
from tessera.session import scratch_path

NO_ID = np.iinfo(np.int64).max
WIDTH = 6
ALONE, RARE, FREQUENT = 0, 1, 2
PREPARED = "id long, n_shingles long, set_key long, keys array<long>, shingles binary"


def _size_classes(percent: int, largest: int) -> np.ndarray:
    """Least sizes of classes such that similar sets are at most one class apart."""
    sizes = [1]
    while sizes[-1] <= largest:
        sizes.append(sizes[-1] * 100 // percent + 1)
    return np.array([*sizes, sizes[-1] * 100 // percent + 1])


class _Sets:
    """The shingle sets of one block's documents: flat arrays sorted by document and digest."""

    def __init__(self, rows: pa.Table, text: str, doc_id: str, shingle_words: int):
        words = blocks.Words(rows[text], lower=True)
        self.ids = rows[doc_id].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        n_words = np.diff(words.first)
        starts = words.windows(shingle_words)
        short = np.flatnonzero((n_words > 0) & (n_words < shingle_words))
        grams = blocks.Sequence(words.values)
        digests = np.concatenate([grams.digests(starts, starts + shingle_words),
                                  grams.digests(words.first[short], words.first[short + 1])])
        doc = np.concatenate([words.text_of()[starts], short]).astype(np.uint32)
        order = np.argsort(digests)
        order = order[np.argsort(doc[order], kind="stable")]
        doc, digests = doc[order], digests[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (digests[1:] != digests[:-1])
        self.doc, self.digests = doc[new].astype(np.int64), digests[new]
        self.sizes = np.bincount(self.doc, minlength=len(self.ids))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(blocks.mixed(self.digests + np.uint64(1)), dtype=np.uint64)])
        ends = np.cumsum(self.sizes)
        self.keys = blocks.mixed(sums[ends] - sums[ends - self.sizes] + self.sizes.astype(np.uint64))

    def equal_sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of non-empty sets, the first document of each, and all documents by key."""
        filled = np.flatnonzero(self.sizes)
        order = filled[np.lexsort((filled, self.ids[filled], self.keys[filled]))]
        new = np.ones(len(order), bool)
        new[1:] = self.keys[order[1:]] != self.keys[order[:-1]]
        return self.keys[order[new]], order[new], filled

    def keep(self, docs: np.ndarray) -> None:
        """Go on with the sets of these documents only."""
        chosen = np.zeros(len(self.ids), bool)
        chosen[docs] = True
        chosen = chosen[self.doc]
        self.doc, self.digests = self.doc[chosen], self.digests[chosen]

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct digests cut to the bytes that travel, their documents (at most 255), and each one's place."""
        cut = self.digests & ~np.uint64((1 << 8 * (8 - WIDTH)) - 1)
        distinct = np.unique(cut)
        place = np.searchsorted(distinct, cut)
        return distinct, np.minimum(np.bincount(place, minlength=len(distinct)), 255).astype(np.uint8), place

    def index_keys(self, kind: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, key) rows; similar sets have a key in common. ``kind`` is each shingle's."""
        order = np.lexsort((self.digests, kind, self.doc))
        doc, digests, kind = self.doc[order], self.digests[order], kind[order]
        first = np.searchsorted(doc, np.arange(len(self.ids)))
        rank = np.arange(len(doc)) - first[doc]
        size = self.sizes[doc]
        prefix = size - -(-size * percent // 100) + 1
        rare = (kind == RARE) & (rank < prefix)
        docs, keys = [doc[rare]], [digests[rare]]
        classes = _size_classes(percent, int(self.sizes.max(initial=1)))
        own = np.searchsorted(classes, size, side="right") - 1
        for size_class in (own, own + 1):
            extra = np.maximum(1, classes[size_class] * (100 - percent) // 100)
            at = np.flatnonzero((kind == FREQUENT) & (rank < prefix + extra))
            group = (digests[at] % extra[at].astype(np.uint64)).astype(np.int64)
            at, group = (x[np.lexsort((digests[at], group, doc[at]))] for x in (at, group))
            gap = 1
            while gap < len(at):
                pair = np.flatnonzero((doc[at[gap:]] == doc[at[:-gap]]) & (group[gap:] == group[:-gap]))
                if not len(pair):
                    break
                a, b = digests[at[pair]], digests[at[pair + gap]]
                docs.append(doc[at[pair]])
                keys.append(blocks.mixed(blocks.mixed(a) + b + size_class[at[pair]].astype(np.uint64)))
                gap += 1
        return np.concatenate(docs), np.concatenate(keys)


def _earlier_elsewhere(keys: np.ndarray, least: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Which keys another block has with a smaller id, or with the same one and comes first."""
    distinct = np.unique(keys)
    at = np.searchsorted(distinct, keys)
    first = np.full(len(distinct), NO_ID)
    np.minimum.at(first, at, least)
    tied = first[at] == least
    holder = np.full(len(distinct), NO_ID)
    np.minimum.at(holder, at[tied], source[tied])
    return ~tied | (holder[at] < source)


def _similar_parts(rows: pa.Table, percent: int, by_side: bool) -> np.ndarray:
    """For each row of ``shingles``, the first row that links connect it with.

    With ``by_side``, only rows of different ``side`` are compared. Overlaps are counted by
    matrix products over slices of the shingles that two rows or more have.
    """
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["shingles"]]
    sizes = rows["n_shingles"].to_numpy()
    distinct, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    row, shared = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), count[place] > 1
    row, column = row[shared], column[place[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, step = np.zeros((len(sets), len(sets)), np.float64), 4096
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [a, a + step])
        has = np.zeros((len(sets), step), np.float32)
        has[row[low:high], column[low:high] - a] = 1
        common += has @ has.T
    linked = common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    if by_side:
        side = rows["side"].to_numpy()
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        new = np.where(linked, root[None, :], len(sets)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def _links(chunks: DataFrame, keys: list[str], percent: int, by_side: bool = False) -> DataFrame:
    """Links that connect the similar documents of every chunk: one per document at most."""
    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        root = _similar_parts(rows, percent, by_side)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[root[linked]])})

    return chunks.groupBy(*keys).applyInArrow(compare, "a long, b long")


def _by_size(parts: DataFrame, sizes: DataFrame, percent: int, chunk_docs: int) -> DataFrame:
    """``parts`` with a ``size_class``: sets too different in size to be similar need no comparison.

    A class is as wide as similar sets can differ, so a document of a large part joins its own
    class and the next. Small parts stay whole.
    """
    width = max(1.001 * math.log(100 / percent), 0.001)
    large = parts.groupBy("part").count().where(F.col("count") > chunk_docs).select("part", F.lit(True).alias("large"))
    own = F.floor(F.log("n_shingles") / width).cast("int")
    return (parts.join(large, "part", "left").join(sizes, "id")
            .select("part", "id", F.explode(F.when(F.col("large"), F.array(own, own + 1)).otherwise(F.array(F.lit(-1))))
                    .alias("size_class")))


def _all_links(parts: DataFrame, key_lists: DataFrame, sets: DataFrame, percent: int, chunk_docs: int) -> DataFrame:
    """Links among the documents of each candidate ``part``.

    Documents are dealt to chunks by their ids alone, so that their shingles are joined once.
    """
    part = ["part", "size_class"]
    chunks = F.ceil(F.count("*") / chunk_docs).cast("int").alias("chunks")
    split = _by_size(parts, sets.select("id", "n_shingles"), percent, chunk_docs).checkpoint()
    dealt = (split.join(split.groupBy(part).agg(chunks, F.min("id").alias("pivot"), F.count("*").alias("docs")), part)
             .where("docs > 1").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int")).checkpoint())
    pivots = (dealt.where("id = pivot and chunks > 1")
              .withColumn("chunk", F.explode(F.expr("filter(sequence(0, chunks - 1), c -> c != chunk)"))))
    columns = [*part, "chunk", "id"]
    links = _links(dealt.select(columns).union(pivots.select(columns)).join(sets, "id"), [*part, "chunk"], percent)
    large = dealt.where("chunks > 1").select(*part, "id")
    if not large.take(1):
        return links
    links = links.checkpoint()
    groups = connected_components(links, "a", "b").toDF("id", "component")
    grouped = large.join(groups, "id", "left").select(*part, "id", F.coalesce("component", "id").alias("group"))

    # Similar documents have a key in common: only keys that several groups have can link more,
    # and a part that is one group by now needs no second look.
    apart = grouped.groupBy(part).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select(part)
    held = grouped.join(apart, part).join(key_lists, "id").select(*part, "id", "group", F.explode("keys").alias("key"))
    open_keys = (held.groupBy("size_class", "key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").select("size_class", "key"))
    open_docs = held.join(open_keys, ["size_class", "key"]).select(*part, "id", "group").distinct().checkpoint()
    mains = open_docs.groupBy(part).agg(chunks, F.min_by("group", "id").alias("main"))
    marked = open_docs.join(mains, part)
    pieces = marked.where("group != main").groupBy(part).agg(F.ceil(F.count("*") / chunk_docs).cast("int").alias("pieces"))
    sized = marked.join(pieces, part)
    left = (sized.where("group != main").withColumn("piece", F.pmod(F.xxhash64("id", F.lit(1)), "pieces").cast("int"))
            .withColumn("chunk", F.explode(F.expr("sequence(0, chunks - 1)"))).withColumn("side", F.lit(0)))
    right = (sized.withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
             .withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)"))).withColumn("side", F.lit(1)))
    columns = [*part, "piece", "chunk", "side", "id"]
    across = _links(left.select(columns).union(right.select(columns)).join(sets, "id"),
                    [*part, "piece", "chunk"], percent, by_side=True)
    return links.union(across)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text",
                          doc_id: str = "doc_id", frequent: int = 50, chunk_docs: int = 256,
                          block_bytes: int = 4 << 20) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    Words are runs of anything but ASCII white space with A-Z in lower case; a set holds the
    distinct runs of ``shingle_words`` words, or the whole text as one if it has fewer. Two
    documents link when their sets' Jaccard similarity is at least ``percent`` hundredths.
    ``component_id`` is the least id that links lead to. A null or blank text has no
    shingles and stays alone. Repeated rows are equal sets; rows without an id are grouped
    like others but never name a group.

    ``frequent`` and ``chunk_docs`` steer the work, not the result.
    """
    spark = docs.sparkSession
    n_blocks = blocks.count_blocks(docs, text, block_bytes)
    dealt, block = blocks.in_blocks(docs.select(doc_id, text), doc_id, text, n_blocks)
    grouped = dealt.groupBy(block)

    def send_sets(rows: pa.Table) -> pa.Table:
        s = _Sets(rows, text, doc_id, shingle_words)
        keys, first, _ = s.equal_sets()
        return blocks.sent_rows(rows[block][0].as_py(), n_blocks, keys, s.ids[first])

    def distinct_sets(rows: pa.Table, found: pa.Table) -> _Sets:
        s = _Sets(rows, text, doc_id, shingle_words)
        _, first, _ = s.equal_sets()
        s.keep(first[blocks.answers_of(found, 0) == 0])
        return s

    def send_shingles(rows: pa.Table, found: pa.Table) -> pa.Table:
        distinct, count, _ = distinct_sets(rows, found).counts()
        return blocks.sent_rows(rows[block][0].as_py(), n_blocks, distinct, count, WIDTH)

    def kinds(digests: np.ndarray, count: np.ndarray, _: np.ndarray) -> np.ndarray:
        distinct = np.unique(digests)
        at = np.searchsorted(distinct, digests)
        docs_with = np.bincount(at, weights=count, minlength=len(distinct))[at]
        return np.where(docs_with <= 1, ALONE, np.where(docs_with <= frequent, RARE, FREQUENT))

    def prepare(rows: pa.Table, found: pa.Table) -> pa.Table:
        s = distinct_sets(rows, found)
        _, _, place = s.counts()
        kind = blocks.answers_of(found, 1)[place]
        doc, keys = s.index_keys(kind, percent)
        order = np.lexsort((keys, doc))
        doc, keys = doc[order], keys[order].view(np.int64)
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])
        doc, keys = doc[new], keys[new]
        at = np.searchsorted(doc, np.arange(len(rows) + 1))
        # Shingles of a single document overlap with nothing; its count is enough.
        shared = s.digests[kind != ALONE]
        within = np.searchsorted(s.doc[kind != ALONE], np.arange(len(rows) + 1))
        has = np.diff(at) > 0
        return pa.table({
            "id": pa.array(s.ids), "n_shingles": pa.array(s.sizes.astype(np.int64)),
            "set_key": pa.array(s.keys.view(np.int64)),
            "keys": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(keys)),
            "shingles": pa.array([shared[within[i]:within[i + 1]].tobytes() if has[i] else None
                                  for i in range(len(rows))], pa.binary())})

    sets = blocks.merge(grouped.applyInArrow(send_sets, blocks.SENT), 0, "int64", _earlier_elsewhere)
    shingles = blocks.merge(grouped.cogroup(sets.groupBy("block")).applyInArrow(send_shingles, blocks.SENT),
                            1, "uint8", kinds, WIDTH)
    path = scratch_path(spark, "shingle-sets")
    (grouped.cogroup(sets.unionByName(shingles).groupBy("block")).applyInArrow(prepare, PREPARED)
     .write.parquet(path))
    prepared = spark.read.schema(PREPARED).parquet(path)

    # From here to the end a set is known by its key: ids can be missing, or shared by different texts.
    node = F.col("set_key").alias("id")
    key_lists = prepared.where("size(keys) > 0").select(node, "keys")
    keys = key_lists.select("id", F.explode("keys").alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("docs")).where("docs > 1")
    parts = connected_components(keys.join(heads, "key").select("id", "head"), "id", "head").toDF("id", "part")
    sets = prepared.where("shingles is not null").select(node, "n_shingles", "shingles")
    groups = connected_components(_all_links(parts, key_lists, sets, percent, chunk_docs), "a", "b").toDF("set_key", "component")

    least = prepared.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("least"))
    members = least.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    named = (members.join(members.groupBy("component").agg(F.min("least").alias("component_id")), "component")
             .select("set_key", "component_id"))
    found = prepared.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return found.select(known("id").alias(doc_id), "n_shingles",
                        F.when(F.col("n_shingles") > 0, known("component_id")).otherwise(known("id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
