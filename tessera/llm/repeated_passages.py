"""Remove passages that an earlier document already has.

A window of ``words`` consecutive words is a repeat if the same words also start in a
document with a smaller id; every word that such a window covers goes. Windows are judged
on the texts as given, so removing one passage never hides another.

The search doubles its length level by level. A window can only repeat if the shorter
windows inside it repeat, so the first level compares short windows (for 13 words: 7), and
only what repeats there is compared at twice that length, the last doubling ending at
``words``. A level stands for each window by the least digest among the shorter windows
inside it: equal windows choose the same one, and neighbouring windows mostly share it,
which leaves a fraction of the digests to exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import blocks

SHORTEST = 8
NO_ID = np.iinfo(np.int64).max


def level_lengths(words: int) -> list[int]:
    """Window lengths from the first level to ``words``, each at most twice the one before."""
    lengths = [words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class _Block:
    """The windows of one block that are still candidates at a level."""

    def __init__(self, rows: pa.Table, text: str, doc_id: str, lengths: list[int]):
        self.words = blocks.Words(rows[text])
        self.grams = blocks.Sequence(self.words.values)
        self.lengths = lengths
        ids = rows[doc_id].cast(pa.int64()).fill_null(NO_ID).to_numpy()
        self.ids = ids[self.words.text_of()]
        self.open = self.words.windows(lengths[-1])

    def level(self, number: int) -> None:
        """Group the open windows by what stands for them at this level."""
        length = self.lengths[number]
        keys = blocks.sliding_min(self.grams.runs(length), self.lengths[-1] - length + 1)[self.open]
        self.digests = np.unique(keys)
        self.group = np.searchsorted(self.digests, keys)
        self.least = np.full(len(self.digests), NO_ID)
        np.minimum.at(self.least, self.group, self.ids[self.open])

    def later(self) -> np.ndarray:
        """Which open windows stand in a later document than the block's first of their group."""
        return self.ids[self.open] > self.least[self.group]

    def narrow(self, answers: np.ndarray) -> None:
        self.open = self.open[answers[self.group] > 0]


def _shared(digests: np.ndarray, several: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Digests found in two documents: of one block, or of two blocks."""
    distinct = np.unique(digests)
    at = np.searchsorted(distinct, digests)
    return (np.bincount(at, minlength=len(distinct))[at] > 1) | (several > 0)


def _in_earlier(digests: np.ndarray, least: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Digests that another block has in a document with a smaller id."""
    distinct = np.unique(digests)
    at = np.searchsorted(distinct, digests)
    first = np.full(len(distinct), NO_ID)
    np.minimum.at(first, at, least)
    return first[at] < least


def remove_repeated_passages(docs: DataFrame, words: int = 13, text: str = "text", doc_id: str = "doc_id",
                             block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and two counts.

    ``n_words`` counts the words (runs of anything but ASCII white space) of the text as
    given and ``n_removed`` those cut, each with the white space behind it; other text stays
    byte for byte. All other columns pass through. A null text stays null and has no
    words; texts shorter than ``words`` never change; rows with equal ids count as one
    document and leave each other alone; a row without an id comes after all others.
    """
    lengths = level_lengths(words)
    n_blocks = blocks.count_blocks(docs, text, block_bytes)
    counts = [blocks.unused_name(docs, c) for c in ("n_words", "n_removed")]
    dealt, block = blocks.in_blocks(docs, doc_id, text, n_blocks)
    grouped = dealt.groupBy(block)
    answers = None

    def narrowed(rows: pa.Table, found: pa.Table | None, number: int) -> _Block:
        state = _Block(rows, text, doc_id, lengths)
        for earlier in range(number):
            state.level(earlier)
            state.narrow(blocks.answers_of(found, earlier))
        state.level(number)
        return state

    def sender(number: int):
        def send(rows: pa.Table, found: pa.Table | None) -> pa.Table:
            state = narrowed(rows, found, number)
            extras = state.least
            if number < len(lengths) - 1:
                extras = np.zeros(len(state.digests), np.uint8)
                extras[state.group[state.later()]] = 1
            return blocks.sent_rows(rows[block][0].as_py(), n_blocks, state.digests, extras)

        return (lambda rows, found: send(rows, found)) if number else (lambda rows: send(rows, None))

    for number in range(len(lengths)):
        together = grouped.cogroup(answers.groupBy("block")) if number else grouped
        sent = together.applyInArrow(sender(number), blocks.SENT)
        last = number == len(lengths) - 1
        new = blocks.merge(sent, number, "int64" if last else "uint8", _in_earlier if last else _shared)
        answers = answers.unionByName(new) if number else new

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        state = narrowed(rows, found, len(lengths) - 1)
        repeats = state.later() | (blocks.answers_of(found, len(lengths) - 1)[state.group] > 0)
        w = state.words
        gone = blocks.covered(state.open[repeats], words, len(w.starts))
        text_end = np.repeat(w.text_starts[1:] - 1, np.diff(w.first))
        until = np.minimum(np.append(w.starts[1:], len(w.data)), text_end)
        steps = np.zeros(len(w.data) + 1, np.int8)
        steps[w.starts[gone]] = 1
        steps[until[gone]] -= 1
        removed = np.cumsum(steps, dtype=np.int8)[:-1] > 0
        in_text = np.concatenate([[0], np.cumsum(gone)])[w.first]
        rows = rows.set_column(rows.column_names.index(text), text,
                               blocks.without(rows[text], w.text_starts, w.data, removed))
        rows = rows.drop_columns([block])
        for name, values in zip(counts, (np.diff(w.first), np.diff(in_text))):
            rows = rows.append_column(name, pa.array(values.astype(np.int64)))
        return rows

    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in counts)])
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat a 13-word passage of an earlier document.

    ``kept_sha256`` is the digest of the words that stay, joined by single spaces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs, words=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
