"""Remove byte strings that occur more than once in a corpus, by suffix arrays.

A string of ``length`` bytes is a repeat if it also starts anywhere else, in the same
document or another; every byte that a repeat covers goes. Strings never run from one
document into the next, and they are judged on the input.

Suffix arrays of whole shards would mostly sort text that occurs once. So each shard
first cuts its texts into *stretches*: neighbouring strings that contain the same least
inner digest at the same place. Equal strings lie in stretches with the same least digest wherever they
are, which settles most of the text at the price of one digest per stretch: a least digest
seen once means nothing there repeats, and a stretch seen twice as a whole repeats
throughout. What remains are stretches that agree in part. Each shard builds the suffix
array of those (Larsson and Sadakane's doubling, refining only unsorted groups), takes the
common prefixes of neighbours as Kasai does, and so finds the strings that repeat within
it. The strings left go out in sorted arrays, which are merged across shards by binary
search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import blocks

REPEATED, OPEN = 1, 2


# Suffix arrays ------------------------------------------------------------------------

def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number in text order; zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(text)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in order; a suffix precedes its extensions.

    Suffixes are sorted by eight bytes, then groups of equal ones are split by the rank of
    the suffix that starts where the compared part ends, which doubles the compared length
    each time. Suffixes that are alone in their group are never touched again.
    """
    n = len(text)
    # Zeros stand for the end of the text, so a text that has some starts with single bytes.
    length = 8 if text.all() else 1
    first = _eights(text) if length == 8 else text.astype(np.uint64)
    order = np.argsort(first, kind="stable")
    new = np.diff(first[order], prepend=first[order[:1]]) != 0
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while length < n:
        sorted_rank = rank[order]
        same = np.concatenate([sorted_rank[1:] == sorted_rank[:-1], [False]])
        unsorted = np.flatnonzero(same | np.concatenate([[False], same[:-1]]))
        if not len(unsorted):
            break
        suffix = order[unsorted]
        after = suffix + length
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[suffix] * (n + 1) + second
        by_key = np.argsort(key, kind="stable")
        order[unsorted] = suffix = suffix[by_key]
        new = np.diff(key[by_key], prepend=-1) != 0
        rank[suffix] = np.maximum.accumulate(np.where(new, unsorted, 0))
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it.

    Going through the text from left to right, the shared length falls by one from a
    position to the next as long as the bytes before both suffixes are equal; only where
    they differ are bytes compared.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    before = np.empty(n, np.int64)
    before[order[0]] = -1
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0)
    follows[follows] = text[at[follows] - 1] == text[before[follows] - 1]
    fresh = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    eights = _eights(text)
    left, right = fresh[before[fresh] >= 0], before[fresh[before[fresh] >= 0]]
    starts = left
    while len(left):
        differ = eights[left] ^ eights[right]
        equal = np.full(len(left), 8)
        for i in range(8):
            equal[(differ >> np.uint64(8 * (7 - i)) != 0) & (equal == 8)] = i
        equal = np.minimum(equal, n - np.maximum(left, right))
        shared[starts] += equal
        on = (equal == 8) & (np.maximum(left, right) + 8 < n)
        starts, left, right = starts[on], left[on] + 8, right[on] + 8
    since = np.maximum.accumulate(np.where(follows, 0, at))
    return (shared[since] - (at - since))[order]


# Shards -------------------------------------------------------------------------------

class _Shard:
    """The strings of one shard's texts, and the stretches they fall into."""

    def __init__(self, texts: pa.ChunkedArray, length: int):
        self.length = length
        self.data, self.text_starts = blocks.joined_bytes(texts)
        self.bytes = blocks.byte_sequence(self.data)
        inner = -(-length // 2)
        inner_digests = self.bytes.runs(inner)
        bits = np.uint64(max(1, len(inner_digests).bit_length()))
        # Position in the low bits: of equal digests in a string, the first counts.
        placed = (inner_digests >> bits << bits) | np.arange(len(inner_digests), dtype=np.uint64)
        owner = blocks.sliding_min(placed, length - inner + 1) & ((np.uint64(1) << bits) - np.uint64(1))
        sizes = np.diff(self.text_starts)
        last = np.repeat(self.text_starts[1:] - 1, sizes) - length
        strings = np.flatnonzero(np.arange(len(self.data)) <= last)
        owner = owner[strings].astype(np.int64)
        new = np.ones(len(strings), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (strings[1:] != strings[:-1] + 1)
        self.starts = strings[new]
        self.ends = strings[np.append(np.flatnonzero(new)[1:], len(strings)) - 1] + 1 if len(strings) else strings
        least = inner_digests[owner[new]]
        whole = self.bytes.digests(self.starts, self.ends + length - 1) & ~np.uint64(1)
        order = np.lexsort((whole, least))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(least[order]) != 0) | (np.diff(whole[order]) != 0)
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.least, self.whole = least[self.first], whole[self.first]

    def several(self) -> np.ndarray:
        """Which distinct stretches occur more than once in the shard."""
        return np.bincount(self.kind, minlength=len(self.first)) > 1

    def strings_in(self, stretches: np.ndarray) -> np.ndarray:
        """Starts of all strings in the given stretches."""
        sizes = self.ends[stretches] - self.starts[stretches]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.sort(np.repeat(self.starts[stretches], sizes) + within)

    def digests(self, strings: np.ndarray) -> np.ndarray:
        return self.bytes.digests(strings, strings + self.length)

    def repeats(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One start for each distinct string, and whether it occurs more than once here."""
        inside = blocks.covered(strings, self.length, len(self.data))
        text = self.data[inside]
        order = suffix_array(text)
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(common_prefixes(text, order) < self.length)
        place = np.concatenate([[0], np.cumsum(inside)])[strings]
        _, first, count = np.unique(group[place], return_index=True, return_counts=True)
        return strings[first], count > 1


def _stretch_answers(least: np.ndarray, whole: np.ndarray, sender: np.ndarray) -> np.ndarray:
    """Tell each stretch whether it repeats as a whole, and one of each kind whether others agree in part."""
    several, whole = whole & np.uint64(1), whole & ~np.uint64(1)
    order = np.lexsort((sender, whole, least))
    least, whole = least[order], whole[order]
    new_least = np.concatenate([[True], least[1:] != least[:-1]])
    new = new_least | np.concatenate([[True], whole[1:] != whole[:-1]])
    kind, family = np.cumsum(new) - 1, np.cumsum(new_least) - 1
    repeated = np.bincount(kind, weights=1 + several[order].astype(float))[kind] > 1
    in_part = np.bincount(family, weights=new)[family] > 1
    out = np.empty(len(order), np.uint8)
    out[order] = REPEATED * repeated + OPEN * (in_part & new)
    return out


def _string_answers(digests: np.ndarray, several: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Look each string up among those of the other shards."""
    distinct = np.unique(digests)
    at = np.searchsorted(distinct, digests)
    return (np.bincount(at, minlength=len(distinct))[at] > 1) | (several > 0)


def remove_repeated_bytes(docs: DataFrame, length: int = 200, text: str = "text", doc_id: str = "doc_id",
                          shard_bytes: int = 2 << 20) -> DataFrame:
    """``docs`` with what is left of each text's UTF-8 bytes, and three counts.

    Adds ``kept`` (binary, the remaining bytes in order; a cut may fall inside a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (unbroken runs removed); names already taken
    get an underscore. Null texts count as empty, texts shorter than ``length`` stay whole,
    and repeated rows are documents of their own, so they remove each other.
    """
    n_shards = blocks.count_blocks(docs, text, shard_bytes)
    names = [blocks.unused_name(docs, c) for c in ("kept", "n_bytes", "n_removed", "n_spans")]
    dealt, shard = blocks.in_blocks(docs, doc_id, text, n_shards)
    grouped = dealt.groupBy(shard)

    def send_stretches(rows: pa.Table) -> pa.Table:
        s = _Shard(rows[text], length)
        return blocks.sent_rows(rows[shard][0].as_py(), n_shards, s.least, s.whole | s.several().astype(np.uint64))

    stretches = blocks.merge(grouped.applyInArrow(send_stretches, blocks.SENT), 0, "uint64", _stretch_answers)

    def send_strings(rows: pa.Table, found: pa.Table) -> pa.Table:
        s = _Shard(rows[text], length)
        strings, several = s.repeats(s.strings_in(s.first[blocks.answers_of(found, 0) & OPEN > 0]))
        digests = s.digests(strings)
        order = np.argsort(digests)
        return blocks.sent_rows(rows[shard][0].as_py(), n_shards, digests[order], several[order].astype(np.uint8))

    strings = blocks.merge(grouped.cogroup(stretches.groupBy("block")).applyInArrow(send_strings, blocks.SENT),
                           1, "uint8", _string_answers)

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        s = _Shard(rows[text], length)
        answers = blocks.answers_of(found, 0)
        whole = s.strings_in(np.flatnonzero(answers[s.kind] & REPEATED))
        open_strings = s.strings_in(s.first[answers & OPEN > 0])
        digests = s.digests(open_strings)
        in_part = open_strings[blocks.answers_of(found, 1)[np.searchsorted(np.unique(digests), digests)] > 0]
        removed = blocks.covered(np.concatenate([whole, in_part]), length, len(s.data))
        spans = removed & ~np.concatenate([[False], removed[:-1]])[:len(removed)]
        per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[s.text_starts])
        kept = ~removed
        kept[s.text_starts[1:] - 1] = False
        offsets = np.concatenate([[0], np.cumsum(kept)])[s.text_starts].astype(np.int64)
        left = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(s.data[kept])])
        rows = rows.drop_columns([shard]).append_column(names[0], left.cast(pa.binary()))
        for name, values in zip(names[1:], (np.diff(s.text_starts) - 1, per_text(removed), per_text(spans))):
            rows = rows.append_column(name, pa.array(values.astype(np.int64)))
        return rows

    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in names[1:])])
    return grouped.cogroup(stretches.unionByName(strings).groupBy("block")).applyInArrow(cut, schema)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in 200-byte strings that occur again anywhere.

    ``kept_sha256`` is the digest of the bytes that stay.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
