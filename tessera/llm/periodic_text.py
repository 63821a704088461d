"""Find words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words with period p that repeats at least four times. Whether two
places of a text go on alike, and for how long, is answered in constant time: suffixes are
sorted only at sampled places (a difference cover), two places reach samples after comparing
a few words, and a range minimum over the sorted samples tells the rest. Runs of period p
cover a place of the grid 0, p, 2p, ..., so all periods together look at n log n places, and
nearly all of those fail on their first words.

Texts are independent of each other, so Spark hands them to tasks as it reads them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks

# Any two places are, after the same few steps, both at a sampled place: one whose number
# modulo STEP is in COVER.
STEP, COVER = 7, (0, 1, 3)
_SLOT = np.full(STEP, -1)
_SLOT[list(COVER)] = range(len(COVER))
_SHIFT = np.array([[next(s for s in range(STEP) if (i + s) % STEP in COVER and (j + s) % STEP in COVER)
                    for j in range(STEP)] for i in range(STEP)])
MIN_REPEATS = 4
SLICE_BYTES = 4 << 20


def _ranked(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The rank of each pair among the distinct pairs of non-negative numbers."""
    return np.unique(high * (low.max(initial=0) + 1) + low, return_inverse=True)[1]


class CommonPrefixes:
    """Lengths of the common prefixes of any two suffixes of ``values``.

    ``values`` are non-negative. Every stretch that is compared must end in a value that
    occurs once, and so must ``values`` itself.
    """

    def __init__(self, values: np.ndarray):
        pad = values.max(initial=0) + 1 + np.arange(2 * STEP - len(values) % STEP)
        self.values = np.concatenate([values, pad])
        places = np.arange(len(self.values) - STEP)
        places = places[_SLOT[places % STEP] >= 0]
        ranks = self.values[places]
        for ahead in range(1, STEP):
            ranks = _ranked(ranks, self.values[places + ahead])
        # levels[k] ranks samples by the 2**k blocks of STEP values that follow.
        levels = [ranks]
        while levels[-1].max(initial=0) + 1 < len(places):
            ahead = len(COVER) << (len(levels) - 1)
            following = np.zeros(len(places), np.int64)
            following[:-ahead] = levels[-1][ahead:] + 1
            levels.append(_ranked(levels[-1], following))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        one, other = order[:-1].copy(), order[1:].copy()
        for k in reversed(range(len(levels))):
            inside = np.maximum(one, other) < len(places)
            alike = np.zeros(len(one), bool)
            alike[inside] = levels[k][one[inside]] == levels[k][other[inside]]
            one[alike] += len(COVER) << k
            other[alike] += len(COVER) << k
        whole = (one - order[:-1]) // len(COVER) * STEP
        shared = whole + self._compare(places[order[:-1]] + whole, places[order[1:]] + whole, np.full(len(one), STEP))
        # minima[k][i] is the least of shared[i:i + 2**k].
        self.minima = [shared]
        while 2 << (len(self.minima) - 1) <= len(shared):
            half = 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def _compare(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values agree from both places on, up to ``limit`` (at most STEP)."""
        alike = np.zeros(len(one), np.int64)
        last = len(self.values) - 1
        for ahead in range(int(limit.max(initial=0))):
            same = self.values[np.minimum(one + ahead, last)] == self.values[np.minimum(other + ahead, last)]
            alike += (alike == ahead) & (ahead < limit) & same
        return alike

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``one`` and ``other``, pair by pair."""
        shift = _SHIFT[one % STEP, other % STEP]
        found = self._compare(one, other, shift)
        on = np.flatnonzero(found == shift)
        a, b = ((x + shift)[on] for x in (one, other))
        a, b = (self.rank[x // STEP * len(COVER) + _SLOT[x % STEP]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[on[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << int(k))])
        return found


def _candidates(words: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of grid places whose next words repeat after the period.

    Texts come longest first, so those long enough for a period are the front of ``words``.
    """
    sizes = np.diff(first)
    places, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // MIN_REPEATS + 1):
        n_texts = np.searchsorted(-sizes, -max(min_words, MIN_REPEATS * period), side="right")
        end = first[n_texts]
        grid = words[:end:period]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * period
        for ahead in range(1, MIN_REPEATS):
            at = at[at + period + ahead < end]
            at = at[words[at + ahead] == words[at + period + ahead]]
        places.append(at)
        periods.append(np.full(len(at), period))
    return np.concatenate([np.empty(0, int), *places]), np.concatenate([np.empty(0, int), *periods])


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 6) -> tuple[np.ndarray, ...]:
    """Runs (text, start, length, period) of texts given as word values, by text, start and period.

    Text i is ``words[first[i]:first[i + 1]]``; starts count from the text's first word.
    """
    order = np.argsort(-np.diff(first), kind="stable")
    sizes = np.diff(first)[order]
    begin = np.concatenate([[0], np.cumsum(sizes)])
    words = words[np.repeat(first[:-1][order] - begin[:-1], sizes) + np.arange(begin[-1])]
    place, period = _candidates(words, begin, min_words)
    text = np.searchsorted(begin, place, side="right") - 1
    inside = place + period < begin[text + 1]
    place, period, text = place[inside], period[inside], text[inside]
    if not len(place):
        return (np.empty(0, np.int64),) * 4
    # Only texts with candidates go on, each between two values of its own.
    chosen, at = np.unique(text, return_inverse=True)
    sizes = sizes[chosen]
    starts = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])
    values = np.empty(starts[-1], np.int64)
    is_word = np.ones(len(values), bool)
    is_word[starts - 1] = False
    inside = np.repeat(begin[chosen] - (starts[:-1] - np.arange(len(chosen)) - 1), sizes) + np.arange(sizes.sum())
    values[is_word] = np.unique(words[inside], return_inverse=True)[1] + len(starts)
    values[~is_word] = np.arange(len(starts))
    one = place - begin[text] + starts[at]
    ahead = CommonPrefixes(values).lengths(one, one + period)
    back = CommonPrefixes(values[::-1].copy()).lengths(len(values) - one, len(values) - one - period)
    start, length = one - back - starts[at], back + period + ahead
    long = length >= np.maximum(min_words, MIN_REPEATS * period)
    found = np.unique(np.stack([order[text], start, length, period])[:, long], axis=1)
    # A stretch with period p also has the periods 2p, 3p, ...; the first is the smallest.
    smallest = np.append(True, (np.diff(found[:3]) != 0).any(axis=0))[:found.shape[1]]
    text, start, length, period = found[:, smallest]
    again = np.lexsort([period, start, text])
    return text[again], start[again], length[again], period[again]


def _collapsed(words: blocks.Words, texts: pa.ChunkedArray, dropped: np.ndarray) -> pa.Array:
    """Each text's words that are not ``dropped``, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    text = words.text_of()[kept]
    is_last = np.append(text[1:] != text[:-1], True)[:len(kept)]
    data = words.data.copy()
    data[words.ends] = 0x20
    steps = np.zeros(len(data) + 2, np.int8)
    steps[words.starts[kept]] += 1
    steps[words.ends[kept] + ~is_last] -= 1
    return blocks.without(texts, words.text_starts, data, np.cumsum(steps, dtype=np.int8)[:len(data)] == 0)


def collapse_periodic_text(docs: DataFrame, text: str = "text", min_words: int = 6) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; taken names get an underscore.

    Words are runs of anything but ASCII white space. ``runs`` lists (start, length, period)
    in words, by start, then period: every stretch of ``min_words`` words or more that repeats
    its smallest period at least four times and goes on no further. ``collapsed`` has the text's words,
    joined by single spaces, without those that only repeat a run's first period. All rows and
    columns stay; null or empty texts have no runs and collapse to null and to an empty text.
    """
    names = [blocks.unused_name(docs, c) for c in ("n_words", "runs", "collapsed")]

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.chunked_array([batch.column(batch.schema.names.index(text))])
        words = blocks.Words(texts)
        of_text, start, length, period = find_runs(words.values, words.first, min_words)
        at = words.first[of_text] + start
        steps = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(steps, at + period, 1)
        np.add.at(steps, at + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)],
                                          ["start", "length", "period"])
        offsets = np.searchsorted(of_text, np.arange(batch.num_rows + 1)).astype(np.int32)
        added = [pa.array(np.diff(words.first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), runs),
                 _collapsed(words, texts, np.cumsum(steps)[:-1] > 0)]
        return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.names.index(text))), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                yield search(batch.slice(a, b - a))

    given = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    added = [f"{names[0]} long", f"{names[1]} array<struct<start long, length long, period long>>", f"{names[2]} string"]
    return docs.mapInArrow(search_all, ", ".join(given + added))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one and digests of all runs and of the collapsed text."""
    found = collapse_periodic_text(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256")))
