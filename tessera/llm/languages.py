"""Label the languages of texts, span by span.

Every word gets a score for every language from its letter sequences. Its script narrows
the choice: languages that the training texts do not write in that script are out. A text's
labels are the best path through its words (Viterbi), where each change of language costs
a penalty, so a foreign word does not start a span but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.blocks import unused_name

UNDETERMINED = "und"
BUCKET_BITS = 16
GRAMS = (2, 3, 4)
CHARACTERS = 0x30000
SLICE_BYTES = 4 << 20
PIECE_CHARS = 1 << 19

# First code point of each range, and its script.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Lower case of each letter, 0 for anything else; script of each character."""
    lower = np.zeros(CHARACTERS, np.uint32)
    for c in range(CHARACTERS):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    starts = np.array([start for start, _ in SCRIPTS])
    number = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return lower, number[np.searchsorted(starts, np.arange(CHARACTERS), side="right") - 1]


class _Letters:
    """The words (runs of letters) of some texts: flat arrays over all their characters."""

    def __init__(self, texts: list[str]):
        lower, script = _characters()
        data = np.frombuffer(("\n" + "".join(t + "\n" for t in texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
        data = np.minimum(data, CHARACTERS - 1)
        self.letters = lower[data]
        is_letter = np.concatenate([self.letters > 0, [False]]).astype(np.int8)
        change = np.diff(is_letter)
        self.starts, self.ends = np.flatnonzero(change == 1) + 1, np.flatnonzero(change == -1) + 1
        self.text_starts = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.script = script[data[self.starts]] if len(self.starts) else np.empty(0, np.uint8)

    def buckets(self, length: int) -> np.ndarray:
        """Bucket of the ``length`` characters that end at each position, where others than letters are alike."""
        letters = np.append(self.letters, 0).astype(np.uint64)
        code = np.zeros(len(letters), np.uint64)
        for back in range(length):
            code[back:] += letters[:len(letters) - back] * np.uint64(pow(0x9E3779B97F4A7C15, back + 1, 2**64))
        code ^= code >> np.uint64(29)
        return ((code * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter sequences, and the languages written in each script."""

    languages: list[str]
    weights: dict[int, np.ndarray]
    written: np.ndarray

    def word_scores(self, words: _Letters) -> np.ndarray:
        """A score for every word and language: each sequence within the word or at its edges counts."""
        total = np.zeros((len(words.starts), len(self.languages)), np.float32)
        for length, weights in self.weights.items():
            bucket = words.buckets(length)
            for i in range(len(self.languages)):
                sums = np.concatenate([[0], np.cumsum(weights[:, i][bucket], dtype=np.float64)])
                total[:, i] += sums[words.ends + 1] - sums[words.starts]
        return np.where(self.written[words.script], total, total.min(axis=1, keepdims=True, initial=0) - 100)


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Count the letter sequences of labelled texts; without any, ``und`` is the only language."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    counts = {length: np.zeros((1 << BUCKET_BITS, len(languages))) for length in GRAMS}
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for i, language in enumerate(languages):
        for text in (t for t, label in zip(texts, labels) if label == language):
            words = _Letters([text])
            scripts[:, i] += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
            inside = np.concatenate([words.letters > 0, [False]])
            inside[words.ends] = True
            for length in GRAMS:
                counts[length][:, i] += np.bincount(words.buckets(length)[inside], minlength=1 << BUCKET_BITS)
    weights = {}
    for length, count in counts.items():
        log = np.log((count + 0.1) / (count.sum(axis=0) + 0.1 * len(count)))
        weights[length] = ((log - log.mean(axis=1, keepdims=True)) / len(GRAMS)).astype(np.float32)
    written = scripts > 0.01 * scripts.sum(axis=0)
    written[~written.any(axis=1)] = True
    return LanguageModel(languages, weights, written)


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text.

    ``first`` holds each text's first word and the number of words. Texts advance together,
    word by word, the longest ones to the end.
    """
    n, states = scores.shape
    order = np.argsort(-np.diff(first), kind="stable")
    starts, lengths = first[:-1][order], np.diff(first)[order]
    running = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")
    top, stays = np.zeros(n, np.int64), np.zeros((n, states), bool)
    value = np.zeros((0, states))
    for t, count in enumerate(running):
        at = starts[:count] + t
        if t:
            value = value[:count]
            switched = value.max(axis=1, keepdims=True) - penalty
            stays[at] = value >= switched
            value = np.maximum(value, switched) + scores[at]
        else:
            value = scores[at].astype(np.float64)
        top[at] = value.argmax(axis=1)
    path = top.copy()
    for t in range(len(running) - 1, 0, -1):
        at = starts[:running[t]] + t
        path[at - 1] = np.where(stays[at, path[at]], path[at], top[at - 1])
    return path


def _pieces(texts: list[str]) -> Iterator[list[tuple[int, int, int]]]:
    """Batches of (text, start, end), of about ``PIECE_CHARS`` characters each, that cut no word."""
    batch, size = [], 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text) or not start:
            end = min(len(text), start + PIECE_CHARS)
            while end < len(text) and text[end - 1].isalpha():
                end += 1
            batch.append((i, start, end))
            size += end - start
            if size >= PIECE_CHARS:
                yield batch
                batch, size = [], 0
            if end == len(text):
                break
            start = end
    if batch:
        yield batch


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``; taken names get an underscore.

    ``spans`` lists (start, end, lang) in characters of the text. ``lang_pred`` is the
    language with most letters and ``score`` its share of them. A null text, or one without
    a letter, is ``und`` with score 0 and has no spans. All rows and columns stay.
    """
    names = [unused_name(docs, c) for c in ("lang_pred", "score", "spans")]

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        # Pieces of texts are scored in turn, so that only words stay in memory, not characters.
        scores, begins, lengths, counts = [], [], [], np.zeros(len(texts), np.int64)
        for pieces in _pieces(texts):
            words = _Letters([texts[i][a:b] for i, a, b in pieces])
            scores.append(model.word_scores(words))
            number, offset = (np.array([piece[k] for piece in pieces]) for k in (0, 1))
            in_piece = np.diff(words.first)
            begins.append(words.starts + np.repeat(offset - words.text_starts[:-1], in_piece))
            lengths.append(words.ends - words.starts)
            np.add.at(counts, number, in_piece)
        first = np.concatenate([[0], np.cumsum(counts)])
        path = best_paths(np.concatenate(scores), first, penalty)
        begin, sizes = np.concatenate(begins), np.concatenate(lengths)
        doc = np.repeat(np.arange(len(texts)), counts)
        states = len(model.languages)
        letters = np.bincount(doc * states + path, weights=sizes, minlength=len(texts) * states).reshape(-1, states)
        total = letters.sum(axis=1)
        best = letters.argmax(axis=1)
        found = [model.languages[i] if n else UNDETERMINED for i, n in zip(best, total)]
        new = np.ones(len(path), bool)
        new[1:] = (path[1:] != path[:-1]) | (doc[1:] != doc[:-1])
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(path))[:len(at)] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(begin[at].astype(np.int32)), pa.array((begin + sizes)[last].astype(np.int32)),
             pa.array([model.languages[i] for i in path[at]], pa.string())], ["start", "end", "lang"])
        offsets = np.searchsorted(doc[at], np.arange(len(texts) + 1)).astype(np.int32)
        columns = [pa.array(found), pa.array(letters.max(axis=1) / np.maximum(total, 1)),
                   pa.ListArray.from_arrays(pa.array(offsets), spans)]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    def label_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield label(batch.slice(a, b - a))

    added = f"{names[0]} string, {names[1]} double, {names[2]} array<struct<start int, end int, lang string>>"
    return docs.mapInArrow(label_all, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), added]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, per_language: int = 400, text: str = "text", lang: str = "lang",
             doc_id: str = "doc_id") -> LanguageModel:
    """A model of at most ``per_language`` documents of each language, outside the held-out ones.

    The sample is drawn by a hash of the id and is the only text that reaches the driver.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
    # First within shares of each language, so that no task ranks candidates from all partitions.
    share = F.pmod(F.xxhash64(doc_id, F.lit(1)), F.lit(256))
    first = lambda *within: F.row_number().over(Window.partitionBy(*within).orderBy(F.xxhash64(doc_id), doc_id))
    chosen = usable.select(doc_id, lang, share.alias("share"))
    for within in ([lang, "share"], [lang]):
        chosen = chosen.withColumn("rank", first(*within)).where(F.col("rank") <= per_language)
    chosen = chosen.select(doc_id)
    rows = usable.join(F.broadcast(chosen.distinct()), doc_id, "left_semi").select(text, lang).collect()
    return train([r[0] for r in rows], [r[1] for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labelled = label_languages(docs.select("doc_id", "text"), train_on(docs))
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
