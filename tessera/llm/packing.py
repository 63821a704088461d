"""Pack documents into training sequences of several permitted lengths.

A sequence length is counted in tokens of a byte-level vocabulary: one per UTF-8 byte and
one that ends each document. Longer documents are cut into pieces that fill the largest
sequence. Pieces go, longest first, into the open sequence that they leave least room in
(best fit). If none has room, the smaller pieces still to come tell how full a sequence of
each permitted length would get; the one with the least cost per token is opened. At the end
every sequence shrinks to the smallest permitted length that holds its contents.

Documents are packed in blocks of bounded size, side by side; a block leaves at most a few
sequences part-filled, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import blocks

CAPACITIES = (1024, 2048, 4096, 8192)
SEQUENCES = "sequence_id string, capacity int, n_tokens int, doc_ids array<long>, pieces array<int>, texts array<string>"


def _filled(space: int, sizes: list[int], sums: list[int], n: int) -> int:
    """How much of ``space`` the ``n`` smallest sizes can fill, taking the largest that fit in turn.

    ``sizes`` are in ascending order and ``sums[i]`` is the sum of the first i.
    """
    left = space
    while n := bisect_right(sizes, left, 0, n):
        fewer = bisect_left(sums, sums[n] - left, 0, n)
        left -= sums[n] - sums[fewer]
        n = fewer
    return space - left


def best_fit(sizes: list[int], capacities: tuple[int, ...], fixed_cost: int, long_length: int) -> list[tuple[int, list[int]]]:
    """(capacity, piece numbers) of each sequence; no size may exceed the largest capacity.

    A sequence costs its capacity, a share that grows with the square of it (as attention
    does; at ``long_length`` it is as much again), and a fixed share for being one more sequence.
    """
    cost = {c: c + c * c / long_length + fixed_cost for c in capacities}
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rising = [sizes[i] for i in reversed(order)]
    sums = [0, *accumulate(rising)]
    for placed, piece in enumerate(order, 1):
        size = sizes[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            to_come = len(order) - placed
            free = min((c for c in capacities if c >= size),
                       key=lambda c: (cost[c] / (size + _filled(c - size, rising, sums, to_come)), c))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(piece)
        if free > size:
            insort(room, (free - size, chosen))
    used = [sum(sizes[i] for i in b) for b in bins]
    return [(min(c for c in capacities if c >= n), b) for n, b in zip(used, bins)]


def _pieces(text: str, largest: int) -> list[tuple[str, int]]:
    """``text`` cut between characters into pieces of at most ``largest`` tokens, with their tokens."""
    data = text.encode()
    out, start = [], 0
    while len(data) + 1 - start > largest:
        end = start + largest
        while data[end:end + 1] and data[end] & 0xC0 == 0x80:
            end -= 1
        out.append((data[start:end].decode(), end - start))
        start = end
    return [*out, (data[start:].decode(), len(data) - start + 1)]


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, fixed_cost: int = 64, long_length: int = 65_536,
                   text: str = "text", doc_id: str = "doc_id", block_bytes: int = 8 << 20) -> DataFrame:
    """One row per sequence: sequence_id, capacity, n_tokens, doc_ids, pieces and texts.

    ``texts[i]`` is piece number ``pieces[i]``, from 0, of document ``doc_ids[i]``; the last
    piece of a document ends with its end token, which ``n_tokens`` counts. Null and empty texts take an end token only, repeated
    rows are packed each, rows without an id have a null id, other columns are left out.
    Capacities must be 4 or more, so that any character fits.
    """
    capacities = tuple(sorted(capacities))
    if capacities[0] < 4:
        raise ValueError("capacities must be 4 or more")
    n_blocks = blocks.count_blocks(docs, text, block_bytes)
    dealt, block = blocks.in_blocks(docs.select(doc_id, text), doc_id, text, n_blocks)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(doc_id, "ascending"), (text, "ascending")])
        ids, numbers, texts, sizes = [], [], [], []
        for i, t in zip(rows[doc_id].to_pylist(), rows[text].to_pylist()):
            for number, (piece, size) in enumerate(_pieces(t or "", capacities[-1])):
                ids.append(i)
                numbers.append(number)
                texts.append(piece)
                sizes.append(size)
        sequences = [(sorted(b), c) for c, b in best_fit(sizes, capacities, fixed_cost, long_length)]
        name = f"{rows[block][0].as_py():08d}"
        return pa.table({
            "sequence_id": pa.array([f"{name}-{i:06d}" for i in range(len(sequences))]),
            "capacity": pa.array([c for _, c in sequences], pa.int32()),
            "n_tokens": pa.array([sum(sizes[i] for i in b) for b, _ in sequences], pa.int32()),
            "doc_ids": pa.array([[ids[i] for i in b] for b, _ in sequences], pa.list_(pa.int64())),
            "pieces": pa.array([[numbers[i] for i in b] for b, _ in sequences], pa.list_(pa.int32())),
            "texts": pa.array([[texts[i] for i in b] for b, _ in sequences], pa.list_(pa.string()))})

    return dealt.groupBy(block).applyInArrow(pack, SEQUENCES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 to 8,192 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
