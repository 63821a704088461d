"""Blocks of documents, and an exchange of sorted digests between them.

Finding text that repeats anywhere in a corpus needs every digest of every text to meet
its equals. Shuffling one row per digest costs far more than the text itself, so:

* rows are dealt to *blocks* of a few megabytes of text by a hash of their id, or of their
  text if they have none;
* a block sends each distinct digest once, as sorted arrays cut into *buckets* of the
  digest space, so a passage that a third of all rows share is sent once per block;
* a bucket merges the sorted arrays and answers with one byte per digest sent;
* the block, regrouped with its answers, continues with what survived.

A block and a bucket both hold a bounded share of the corpus however large it is, and
nothing is collected on the driver. All steps are deterministic functions of the input,
so a lost executor only means that its blocks are computed again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "bucket int, block int, digests binary, extras binary"
ANSWERS = "block int, level int, bucket int, answers binary"
SLICE_BYTES = 1 << 19


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def count_blocks(docs: DataFrame, text: str, block_bytes: int) -> int:
    """How many blocks hold ``block_bytes`` of text each, at least two per core."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-total // block_bytes))


def in_blocks(docs: DataFrame, doc_id: str, text: str, n_blocks: int) -> tuple[DataFrame, str]:
    """``docs`` with a column that deals its rows to ``n_blocks`` blocks, and its name."""
    name = unused_name(docs, "block")
    dealt_by = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    return docs.withColumn(name, F.pmod(dealt_by, F.lit(n_blocks)).cast("int")), name


def packed(digests: np.ndarray, width: int) -> bytes:
    """The ``width`` high bytes of each 64-bit digest."""
    return digests.view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The digests of ``packed``, their other bytes zero."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, 8 - width:] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def sent_rows(block: int, n_buckets: int, digests: np.ndarray, extras: np.ndarray, width: int = 8) -> pa.Table:
    """One row per bucket with that bucket's slice of the sorted ``digests`` (uint64).

    Digests whose low bytes are zero travel as their ``width`` high bytes.
    """
    bucket = ((digests >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(n_buckets))) if len(bucket) else np.empty(0, int)
    ends = np.append(cuts[1:], len(bucket))
    return pa.table({
        "bucket": pa.array(bucket[cuts].astype(np.int32)),
        "block": pa.array(np.full(len(cuts), block, np.int32)),
        "digests": pa.array([packed(digests[a:b], width) for a, b in zip(cuts, ends)], pa.binary()),
        "extras": pa.array([extras[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def merge(sent: DataFrame, level: int, extra_type: str,
          decide: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int = 8) -> DataFrame:
    """Bring each bucket's digests together and answer every block.

    ``decide`` gets the digests, their extras and the number of the sending array, all of
    one bucket, and returns a byte for each.
    """
    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        digests = [unpacked(x.as_py(), width) for x in rows["digests"]]
        extras = [np.frombuffer(x.as_buffer(), extra_type) for x in rows["extras"]]
        sizes = [len(x) for x in digests]
        found = decide(np.concatenate(digests), np.concatenate(extras), np.repeat(np.arange(len(sizes)), sizes))
        parts = np.split(found.astype(np.uint8), np.cumsum(sizes)[:-1])
        return pa.table({
            "block": rows["block"].cast(pa.int32()),
            "level": pa.array(np.full(len(sizes), level, np.int32)),
            "bucket": rows["bucket"].cast(pa.int32()),
            "answers": pa.array([x.tobytes() for x in parts], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, ANSWERS)


def answers_of(rows: pa.Table, level: int) -> np.ndarray:
    """The bytes that answer a block's sorted digests of one level, in their order."""
    rows = rows.filter(pc.equal(rows["level"], level)).sort_by("bucket")
    return np.frombuffer(b"".join(rows["answers"].to_pylist()), np.uint8)


# Digests ------------------------------------------------------------------------------

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept for the next block."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Sequence:
    """Polynomial prefix sums of a sequence, giving the digest of any of its slices."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digests of the slices [start, end), equal for slices of equal content."""
        return mixed((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts]
                     + (ends - starts).astype(np.uint64))

    def runs(self, length: int) -> np.ndarray:
        """Digests of all slices of one length, by their start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * _power(_INVERSE, n))


def byte_sequence(data: np.ndarray) -> Sequence:
    return Sequence(_BYTE_VALUES[data])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, by the first of them."""
    n, have = len(x) - width + 1, 1
    if n <= 0:
        return x[:0]
    while 2 * have <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    return np.minimum(x[:n], x[width - have:width - have + n])


# Texts --------------------------------------------------------------------------------

def joined_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each text starts.

    The second array has one more element, the length of the first. Null is empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "").combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words (runs of anything but ASCII white space) of a block's texts.

    ``first[i]`` is the number of text i's first word; ``values`` are word digests.
    """

    def __init__(self, texts: pa.ChunkedArray, lower: bool = False):
        self.data, self.text_starts = joined_bytes(texts)
        space = _SPACES[self.data]
        before = np.concatenate([[True], space[:-1]]) if len(space) else space
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(space & ~before)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.values = self._digests(lower)

    def _digests(self, lower: bool) -> np.ndarray:
        """Digests of the words, a slice of the bytes at a time: prefix sums take many times their room."""
        values = np.empty(len(self.starts), np.uint64)
        cuts = np.searchsorted(self.starts, np.arange(0, len(self.data) + SLICE_BYTES, SLICE_BYTES))
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                low = self.starts[a]
                letters = self.data[low:self.ends[b - 1]]
                values[a:b] = byte_sequence(_LOWER[letters] if lower else letters).digests(self.starts[a:b] - low, self.ends[a:b] - low)
        return values

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """Starts of all windows of ``length`` words that lie within one text."""
        n = len(self.starts)
        last = np.repeat(self.first[1:], np.diff(self.first)) - length
        return np.flatnonzero(np.arange(n) <= last)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some [start, start + length)."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def without(texts: pa.ChunkedArray, starts: np.ndarray, data: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts of ``joined_bytes`` without the ``removed`` bytes; null stays null."""
    kept = ~removed
    kept[starts[1:] - 1] = False
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept, starts[:-1], dtype=np.int64))]).astype(np.int64)
    missing = pc.is_null(texts).to_numpy(zero_copy_only=False) if len(texts) else np.empty(0, bool)
    valid = pa.py_buffer(np.packbits(~missing, bitorder="little").tobytes())
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data[kept]), valid).cast(pa.string())
