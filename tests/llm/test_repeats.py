import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.blocks import in_blocks
from tessera.llm.near_duplicates import _earlier_elsewhere, near_duplicate_groups
from tessera.llm.repeated_bytes import common_prefixes, remove_repeated_bytes, suffix_array
from tessera.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, block int, n_words string"


def corpus(seed: int):
    """Made-up texts with copies, edits, shared passages, repeats within a text, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab cd éf gh ij kl mn op qr".split()) + str(rng.randint(0, 30))
    passage = [word() for _ in range(25)]
    texts = []
    for _ in range(40):
        words = [word() for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.4:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 9):]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += texts[:8] + [None, "", " \n", "ab", "x" * 300, "y z " * 80, "y z " * 80, "　wide　 space"]
    texts += [t.replace("1", "2", 1) for t in texts[:15]]
    rng.shuffle(texts)
    return [(i * 3 - 20, t, i, "taken") for i, t in enumerate(texts)]


@pytest.mark.parametrize("size, low, kinds", [(0, 97, 1), (1, 0, 2), (300, 0, 1), (400, 97, 2), (900, 0, 256)])
def test_suffix_array_and_common_prefixes(size, low, kinds):
    text = np.random.default_rng(size).integers(low, min(256, low + kinds), size).astype(np.uint8)
    data, order = text.tobytes(), suffix_array(text)
    want = sorted(range(size), key=lambda i: data[i:])
    assert order.tolist() == want
    shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:])]
    assert common_prefixes(text, order).tolist() == ([0] + shared)[:size]


@pytest.mark.parametrize("length", [7, 20])
def test_repeated_bytes_match_brute_force(spark, length):
    rows = corpus(length)
    data = [(r[1] or "").encode() for r in rows]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    want = {}
    for row, d in zip(rows, data):
        gone = np.zeros(len(d) + 1, int)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = 1
        spans = int((np.diff(gone, prepend=0) == 1).sum())
        want[row[0]] = (bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), spans)
    found = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length, shard_bytes=500)
    assert found.columns == ["doc_id", "text", "block", "n_words", "kept", "n_bytes", "n_removed", "n_spans"]
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found.collect()} == want


@pytest.mark.parametrize("words", [1, 5, 13, 20])
def test_repeated_passages_match_brute_force(spark, words):
    rows = corpus(words)
    split = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i in sorted(split):
        for a in range(len(split[i]) - words + 1):
            first.setdefault(tuple(split[i][a:a + words]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame(rows, SCHEMA), words, block_bytes=500).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        gone = [False] * len(split[i])
        for a in range(len(gone) - words + 1):
            if first[tuple(split[i][a:a + words])] < i:
                gone[a:a + words] = [True] * words
        row = found[i]
        assert WORD.findall(row.text or "") == [w for w, g in zip(split[i], gone) if not g]
        assert (row.n_words_, row.n_removed, row.n_words) == (len(gone), sum(gone), "taken")
        if not any(gone):
            assert row.text == text


def brute_groups(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[a:a + size]) for a in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("size, percent, frequent, chunk_docs", [(4, 85, 50, 256), (2, 60, 1, 4)])
def test_near_duplicate_groups_match_brute_force(spark, size, percent, frequent, chunk_docs):
    rng = random.Random(percent)
    base = [f"w{i}" for i in range(40)]
    rows = corpus(percent)
    for i in range(120):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(40)] = f"X{rng.randrange(200)}"
        rows.append((1000 + i, " ".join(words), 0, ""))
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size, percent, frequent=frequent,
                                  chunk_docs=chunk_docs, block_bytes=2000)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == brute_groups(rows, size, percent)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none).count() == remove_repeated_passages(none).count() == near_duplicate_groups(none).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    rows = spark.createDataFrame([(None, text, 0, ""), (4, text, 0, ""), (None, None, 0, "")], SCHEMA)
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_passages(rows).collect()} == {(None, 20), (4, 0), (None, 0)}
    assert {tuple(r) for r in near_duplicate_groups(rows).collect()} == {(None, 16, 4), (4, 16, 4), (None, 0, None)}


def test_rows_spread_over_blocks_without_ids_of_their_own(spark):
    """Equal sets from several blocks go on as one, whatever their ids."""
    words = [f"w{i}" for i in range(20)]
    upper = lambda k: " ".join(w.upper() if i == k else w for i, w in enumerate(words))
    rows = [(doc, upper(k), 0, "") for doc in (None, 7) for k in range(20)] + [(8, " ".join(reversed(words)), 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    dealt, block = in_blocks(table, "doc_id", "text", 8)
    assert dealt.where("doc_id is null").select(block).distinct().count() > 3
    found = [tuple(r) for r in near_duplicate_groups(table).collect()]
    assert Counter(found) == {(None, 16, 7): 20, (7, 16, 7): 20, (8, 16, 8): 1}
    keys, ids, blocks = np.array([5, 9, 5, 5], np.uint64), np.array([7, 7, 7, 7]), np.array([1, 1, 0, 2])
    assert _earlier_elsewhere(keys, ids, blocks).tolist() == [True, False, False, True]


def test_texts_without_an_id_of_their_own_do_not_connect_others(spark):
    text = lambda tag, end: " ".join(f"{tag}{i}" for i in range(60)) + end
    rows = [(None, text("a", ""), 0, ""), (None, text("b", ""), 0, ""), (1, text("a", " x"), 0, ""), (2, text("b", " x"), 0, ""),
            (9, text("c", ""), 0, ""), (9, text("d", ""), 0, ""), (3, text("c", " x"), 0, ""), (4, text("d", " x"), 0, "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [
        (0, 1), (0, 2), (1, 1), (2, 2), (3, 3), (4, 4), (9, 3), (9, 4)]


def test_kept_digest_of_the_job(spark, tmp_folder):
    from tessera.llm.repeated_passages import repeated_passages
    spark.createDataFrame([(1, " a  b\tc ", 0, ""), (2, None, 0, "")], SCHEMA).write.parquet(f"{tmp_folder}/documents.parquet")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert {tuple(r) for r in repeated_passages(spark, tmp_folder).collect()} == {(1, 3, 0, digest("a b c")), (2, 0, 0, digest(""))}
