"""Lines that many documents share, against a plain count, on texts made up for the tests."""

import random
from collections import defaultdict

from tessera.llm.frequent_lines import LineRuns, line_digests, remove_frequent_lines, without_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(SPACES).translate(LOWER)


def dropped_by_brute_force(rows, min_docs, min_chars=1):
    """{(id, text): (lines, dropped lines, text that stays)}; rows equal in both are one document."""
    docs = defaultdict(set)
    for doc, text in set(rows):
        for line in (text or "").split("\n"):
            docs[key(line)].add((doc, text))
    found = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(docs[key(x)]) < min_docs]
        found[doc, text] = (len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept))
    return found


def made_up_documents():
    rng = random.Random(11)
    lines = ["Home | About", "home | about \t", "", " ", "É", "é", " x", *(f"line {i}" for i in range(40))]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12)))) for i in range(120)]
    rows += [(200, None), (201, ""), (None, "line 1\nline 2"), (None, "line 1\nline 2"), (None, None)]
    rows += [(202, "line 1\n" * 3000 + "the end"), (203, "\n\n"), (1, "another text of the first\nline 1")]
    return rows + [(300 + i, "a copy\nof many\n") for i in range(60)] + rows[:2]


def test_lines_equal_brute_force(spark):
    rows = made_up_documents()
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, key string, n_lines int")
    for min_docs, min_chars in ((10, 1), (4, 3), (1, 0)):
        found = remove_frequent_lines(table, min_docs, min_chars, batches=5).collect()
        expected = dropped_by_brute_force(rows, min_docs, min_chars)
        by_row = lambda r: (r[0] is None, r[0], *map(str, r[1:]))
        assert (sorted([(r["doc_id"], r["text"], r["n_lines_"], r["n_dropped"]) for r in found], key=by_row)
                == sorted([(d, expected[d, t][2], *expected[d, t][:2]) for d, t in rows], key=by_row))
        assert {(r["key"], r["n_lines"]) for r in found} == {("x", 5)}


def test_index_over_arriving_batches(spark, tmp_path):
    """Batches added one by one find the lines that one pass over all of them finds."""
    rows = [r for r in made_up_documents() if r[0] is not None and r[1] is not None][:150]
    table = spark.createDataFrame(rows, "doc_id long, text string").dropDuplicates()
    runs = LineRuns(spark, str(tmp_path), enough=6)
    for number in range(6):
        runs.add(line_digests(table.where(f"doc_id % 6 = {number}")))
    assert [len(level) for level in runs.levels] == [2, 1]
    kept = without_lines(table, line_digests(table), runs.frequent())
    expected = dropped_by_brute_force(rows, 6)
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(d, expected[d, t][2]) for d, t in rows}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_frequent_lines(none, batches=2).columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert remove_frequent_lines(none, batches=2).count() == 0
