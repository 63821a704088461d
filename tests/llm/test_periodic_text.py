"""Periodic runs against a search over all stretches, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.periodic_text import CommonPrefixes, collapse_periodic_text, find_runs


def runs_by_brute_force(words, min_words=6):
    """Every stretch whose smallest period repeats four times and that no neighbour extends."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 4 * period):
                stretch = words[start:start + length]
                if not any(all(stretch[i] == stretch[i + q] for i in range(length - q)) for q in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed_by_brute_force(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng):
    words = []
    while len(words) < rng.choice([0, 3, 8, 40, 150]):
        phrase = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += phrase * rng.choice([1, 1, 2, 4, 6])
    return words


def test_common_prefixes_of_all_pairs():
    rng = random.Random(3)
    for size in (1, 2, 7, 13, 14, 90):
        values = np.array([rng.randint(1, 2) for _ in range(size - 1)] + [0])
        one, other = (x.ravel() for x in np.meshgrid(range(size), range(size)))
        apart = one != other
        one, other = one[apart], other[apart]
        expected = [next(k for k in range(size + 1) if max(i, j) + k >= size or values[i + k] != values[j + k])
                    for i, j in zip(one, other)]
        assert CommonPrefixes(values).lengths(one, other).tolist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_up_words(rng) for _ in range(12)]
    texts.append(texts[0])
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = find_runs(np.array([ord(w) for t in texts for w in t], np.uint64), first)
    expected = [(i, *run) for i, t in enumerate(texts) for run in runs_by_brute_force(t)]
    assert list(zip(*(x.tolist() for x in found))) == expected


def test_collapse_keeps_rows_and_words(spark):
    rng = random.Random(5)
    spaces = [" ", "\n", "\t ", "\x0b"]
    texts = ["".join(rng.choice(spaces) + w for w in made_up_words(rng)) + rng.choice(["", " "]) for _ in range(60)]
    texts += [None, "", " ", "ha " * 50_000, "           ", "Ha ha Ha ha Ha ha Ha ha"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = {r["doc_id"]: r for r in collapse_periodic_text(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").translate({c: " " for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        runs = [tuple(r) for r in found[i]["runs_"]]
        assert found[i]["runs"] == i and found[i]["text"] == text and found[i]["n_words"] == len(words)
        if len(words) < 1000:
            assert runs == runs_by_brute_force(words)
        assert found[i]["collapsed"] == (None if text is None else collapsed_by_brute_force(words, runs))
    assert [tuple(r) for r in found[63]["runs_"]] == [(0, 50_000, 1)] and found[63]["collapsed"] == "ha"


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_periodic_text(none).agg(F.count("*")).first()[0] == 0
