"""The prefix trie against a plain one of nested prefixes, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.conversation_trie import prefix_trie


def trie_by_brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for prefix in members:
        subtree = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in subtree if len(p) == len(prefix) + 1]
        is_leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in subtree)
        rows.append((
            min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(children),
            sum(map(is_leaf, subtree)), sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p),
            hashlib.sha256(",".join(map(str, sorted(ends[prefix]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(seed):
    rng = random.Random(seed)
    made = {}
    for conv in range(-20, 90):
        start = made[rng.choice(list(made))][:rng.randint(0, 6)] if made and rng.random() < 0.7 else ()
        made[conv] = start + tuple((rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é!", "user"]))
                                   for _ in range(rng.randint(0, 3)))
    made |= {5000 + i: made[3] for i in range(0, 3000, 100)}
    made |= {7000 + i: (("user", "on"),) * (12 + i) for i in range(6)}
    return made


@pytest.mark.parametrize("container_turns", [3, 40, 10_000])
def test_trie_equals_brute_force(spark, container_turns):
    made = made_up_conversations(container_turns)
    rows = [(c, i * 2 - 1 if i else None, r or None, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "lost", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*made, None]], "conv_id long")
    found = prefix_trie(turns, ids, container_turns)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == trie_by_brute_force(made)


def test_repeated_turns_stay(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")] * 3 + [(2, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert [r["n_convs"] for r in prefix_trie(turns).orderBy("depth").collect()] == [2, 2, 1, 1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0
