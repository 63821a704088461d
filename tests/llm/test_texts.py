import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from tessera.llm import chats, decontamination, languages, licenses, main_text, metric_search, packing
from tessera.llm.labelled_pages import labelled_page


# Made up for the tests: control strings and escapes where a template could take them for its own.
TRICKY = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>", "\\", "<\\|", "\\<|end|>\\\\", "<<SYS>>[[INST]", "", "é\n<s>"]


def test_chat_examples_read_back(spark):
    turns = [(1, t, role, text) for t, (role, text) in enumerate(itertools.product(["user", "assistant"], TRICKY))]
    turns += [(2, 0, "user", "only a question"), (3, None, None, None), (4, 1, "assistant", "b"), (4, 0, "<|text|>", "a"),
              (4, 2, "user", "c"), (5, 0, "assistant", "twice"), (5, 0, "assistant", "twice")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {}
    for r in chats.reply_examples(df).select("*", chats.read_back(chats.F.concat("context", chats.F.coalesce("reply", chats.F.lit("")), "closing")).alias("back")).collect():
        rows.setdefault(r.conv_id, []).append(r)
    for conv, examples in rows.items():
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in turns if c == conv))
        examples.sort(key=lambda r: r.example)
        assert [tuple(t) for t in examples[-1].back] == [t[1:] for t in own]
        replies = [i for i, t in enumerate(own) if t[1] == "assistant"]
        for i, example in zip(replies, examples):
            assert [tuple(t) for t in example.back] == [t[1:] for t in own[:i + 1]] and example.reply is not None
        assert len(examples) == len(replies) + (not replies or replies[-1] < len(own) - 1)


def test_digests_of_chat_examples(spark):
    """Against plain Python, with turns out of order, missing roles and texts, and no reply at all."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    roles = ["user", "assistant", None, "assistant"]
    turns = [(conv, 9 - i, roles[(conv + i) % 4], TRICKY[(conv * i) % 8]) for conv in range(12) for i in range(conv % 7)]
    turns += [(90, None, "assistant", "first"), (90, 0, "assistant", None), (91, 1, "user", "alone")]
    want = {}
    for conv in {t[0] for t in turns}:
        own = [(r or "", x or "") for _, r, x in sorted((t[1:] for t in turns if t[0] == conv), key=lambda t: -1 if t[0] is None else t[0])]
        loss = "".join(x for r, x in own if r == "assistant")
        want[conv] = (len(own), sha("".join(f"{r}\n{x}\n" for r, x in own)), len(loss), sha(loss))
    found = chats.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == want and len(found) == len(want)


def test_contained_items(spark):
    item = "The quick brown fox jumps over the lazy dog, and then it sleeps under the old tree."
    far = " ".join(f"w{i}" for i in range(3000))
    docs = [(1, f"{far} {item.upper()} {far}"), (2, item.replace("tree", "house")), (3, far), (4, None), (5, item[:30]),
            (6, re.sub(" ", " \n* ", item)), (None, item)]
    long_item = " ".join(f"v{i}" for i in range(60))
    items = [(10, item), (10, item), (11, "too few words"), (12, None), (13, long_item)]
    docs.append((7, long_item.replace("v30", "x")))
    found = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 10), (2, 10), (6, 10), (7, 13)}


def test_contained_items_without_spaces_and_short_ones(spark):
    chinese, thai = "请问下列哪一个城市是法国的首都", "เมืองหลวงของประเทศฝรั่งเศสคือเมืองใด"
    docs = [(1, f"前面还有别的文字{chinese}后面也有"), (2, f"ก่อน{thai}หลัง"), (3, "So: what is LOVE?"), (4, "what love is"), (5, "法国"), (6, None),
            (7, "love")]
    items = [(10, chinese), (11, thai), (12, "What is love"), (13, "法国"), (14, "?!"), (15, "")]
    found = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 10), (2, 11), (3, 12), (1, 13), (5, 13)}


def test_license_places_and_suppression(spark):
    texts = ["Released under the MIT License.", "x cc-by-nc CC BY NC; Apache license, version 2.0", None, "", "mit der Zeit",
             "Creative Commons Attribution-NonCommercial-ShareAlike", "under the mit license under the mit license",
             "GNU Lesser General Public License v3", "ünder the MIT licenseé"]
    rows = {r.doc_id: r for r in licenses.find_licenses(
        spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")).collect()}
    got = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in rows.items()}
    assert got == {0: (5, 1, 1, 1, "mit", "mit"), 1: (12, 3, 1, 7, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
                   2: (0, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""), 4: (3, 0, None, None, "", ""),
                   5: (5, 0, None, None, "", "cc-by-nc-sa"), 6: (8, 2, 0, 4, "mit", "mit"),
                   7: (6, 0, None, None, "", "lgpl-3"), 8: (4, 0, None, None, "", "")}
    assert len(licenses.signature_rules()) > 200


def test_base_phrases_equal_brute_force(spark):
    """Random texts of the phrases' own words, in both cases and with any separators between."""
    rng = random.Random(8)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    vocabulary = " ".join(phrases).split() + list(phrases) * 2 + ["é", "2x"]
    texts = ["".join(rng.choice([w, w.upper()]) + rng.choice([" ", "-", ", ", "\n"]) for w in rng.choices(vocabulary, k=rng.randint(0, 40)))
             for _ in range(300)]
    want = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for p, label in phrases.items() for at in range(len(words)) if words[at:at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == want


def matching(parts) -> list[str]:
    """Texts that a parsed pattern matches, with and without each optional part."""
    found = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL": ends = [chr(value)]
            case "NOT_LITERAL": ends = ["x"]
            case "IN": ends = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value]
            case "BRANCH": ends = [text for branch in value[1] for text in matching(branch)]
            case "SUBPATTERN": ends = matching(value[-1])
            case "MAX_REPEAT": ends = [""] * (value[0] == 0) + matching(value[2])
            case "ASSERT": ends = matching(value[1]) if value[0] < 0 else [""]
        found = [a + b for a in found for b in ends]
    return found


def test_license_rules_pass_their_own_keywords():
    rules = licenses.signature_rules()
    for rule in rules:
        for text in matching(re._parser.parse(rule["pattern"])):
            assert any(f" {k}" in f" {text}" for k in rule["keyword"].split("|")), (rule, text)
    assert len(licenses.NAMES) + len(licenses.SHORT_NAMES) + len(licenses.SENTENCES) + len(" ".join(licenses.SPDX.values()).split()) > 250


def test_licenses_by_identifier_short_name_and_text(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: ISC\nimport zlib": "isc", "# SPDX-License-Identifier: Zlib": "zlib",
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause": "apache-2,bsd-3-clause,mit",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2", "It is licensed under MIT.": "mit", "released under the terms of the ISC": "isc",
        "0BSD": "0bsd", "the Zero-Clause BSD license": "0bsd", "licensed under the GPL, version 3": "gpl-3",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided": "isc",
        "He came mit Isc and bsd; permission is hereby asked": "",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {list(texts)[r.doc_id]: r.labels for r in found.collect()} == texts


def test_best_paths_are_best():
    rng = np.random.default_rng(1)
    first = np.concatenate([[0], np.cumsum(rng.integers(0, 6, 20))])
    scores = rng.normal(0, 2, (first[-1], 3)).astype(np.float32)
    path = languages.best_paths(scores, first, 1.3)
    for a, b in zip(first, first[1:]):
        value = lambda p: sum(scores[a + i, s] for i, s in enumerate(p)) - 1.3 * sum(x != y for x, y in zip(p, p[1:]))
        assert value(path[a:b]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=b - a))), abs=1e-4)


def test_languages_of_mixed_and_odd_texts(spark):
    english = "the house and the garden were with them when they thought that this was the right thing"
    french = "les maisons sont dans la rue avec le jardin que nous avons vu quand il est parti pour une autre ville"
    russian = "дом стоит на улице и мы видим его каждый день когда идём в город"
    model = languages.train([english, french, russian], ["en", "fr", "ru"])
    docs = spark.createDataFrame([(1, english), (2, french), (3, russian), (4, None), (5, "12 !?"),
                                  (6, f"{french} {english}. {russian}")], "score long, text string")
    rows = {r.score: r for r in languages.label_languages(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(1, 6)] == ["en", "fr", "ru", "und", "und"]
    assert rows[4].score_ == 0 and rows[4].spans == [] and rows[1].score_ == 1
    assert [s.lang for s in rows[6].spans] == ["fr", "en", "ru"]
    assert rows[6].text[rows[6].spans[2].start:rows[6].spans[2].end] == russian


def test_languages_where_the_last_text_fills_a_piece(spark):
    """Nothing is left after a text that ends a batch and is as long as the pieces that are scored together."""
    model = languages.train(["the house", "la maison"], ["en", "fr"])
    long = "the house " * (languages.PIECE_CHARS // 10 + 1)
    docs = spark.createDataFrame([(1, "la maison"), (2, long)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.lang_pred for r in languages.label_languages(docs, model).collect()} == {1: "fr", 2: "en"}


def test_languages_where_many_short_texts_fill_a_piece(spark):
    """The last of many texts of ordinary length may be the one that completes a piece."""
    model = languages.train(["the house", "la maison"], ["en", "fr"])
    texts = {i: ("the house " if i % 2 else "la maison ") * 400 for i in range(languages.PIECE_CHARS // 4000 + 1)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.lang_pred for r in languages.label_languages(docs, model).collect()}
    assert found == {i: "en" if i % 2 else "fr" for i in texts}


def test_languages_of_a_table_that_ends_with_a_long_text(spark, tmp_folder):
    long = "the house " * (languages.PIECE_CHARS // 10 + 1)
    docs = spark.createDataFrame([(1, "the house", "en"), (2, long, "en")], "doc_id long, text string, lang string")
    docs.coalesce(1).write.parquet(f"{tmp_folder}/documents.parquet")
    assert {(r.doc_id, r.lang_pred) for r in languages.document_languages(spark, tmp_folder).collect()} == {(1, "en"), (2, "en")}


def test_main_text_of_unseen_layouts():
    model = main_text.train()
    extractor = main_text.Extractor(model)
    right = total = 0
    for seed in range(50_000, 50_150):
        html, labels = labelled_page(seed)
        found = extractor.labels([b for _, b in main_text.leaf_blocks(html)])
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right / total > 0.99
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>On &lt;tags&gt;</h1><p>One <b>bold\n  word.<br><p>Two&nbsp;&amp; three<!-- no -->"
            "<script>var t='</p>'</script><div class='comments'><p>I read this, and I liked it.</p></div></article><footer>&copy; me</footer>")
    assert extractor.text(page) == "On <tags>\nOne bold word.\nTwo & three"
    assert extractor.text(None) == extractor.text("") == extractor.text("<p") == ""


@pytest.mark.parametrize("tag", ["<svg-icon name='x'></svg-icon>", "<video-js>", "<button-group></button-group>", "<svg width='9'/>",
                                 "<svg/>", "<video src='a>b' />", "<svg><text>no</text></svg>", "<script src='a'/>no</script>",
                                 "<BUTTON\n>no</BUTTON >"])
def test_text_after_embedded_and_custom_elements(tag):
    page = f"<body><div>{tag}</div><article><p>The first.</p><p>The last.</p></article>"
    assert [text for text, _ in main_text.leaf_blocks(page)] == ["The first.", "The last."]


@pytest.mark.parametrize("n, spread", [(0, 3), (9, 2), (900, 4), (1500, 1)])
def test_tree_search_is_exact(n, spread):
    rng = np.random.default_rng(n)
    vectors = rng.integers(-spread, spread + 1, (n, 4))
    vectors[: n // 3] = vectors[:1]
    ids = rng.permutation(3 * n)[:n]
    rows, scores = metric_search.MTree(ids, vectors).search(ids[:15], vectors[:15], 6)
    for i in range(min(n, 15)):
        want = sorted((-int(vectors[i] @ v), int(j)) for v, j in zip(vectors, ids) if j != ids[i])[:6]
        assert [(-int(s), int(ids[r])) for r, s in zip(rows[i], scores[i]) if r >= 0] == want


def test_vector_search_leaves_out_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [2, 2]), (3, None), (4, [None, 9]), (5, []), (None, [9, 9]), (6, [1])]
    found = metric_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<int>"),
                                             metric_search.F.col("vec_id") == 1, 3, shard_rows=2)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 6), (1, 2, 6, 1), (1, 3, 5, 0)]


def test_nearest_vectors_of_a_table(spark, tmp_folder):
    """Components are cut down to steps of 1/64; vectors with a component that is no number take no part."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 6).astype(np.float32)]) for i in range(1, 90)]
    odd = [(100, [math.nan] * 6), (120, [math.inf] + [0.0] * 5), (140, None), (141, [9.0, None, 9.0, 9.0, 9.0, 9.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_folder}/embeddings.parquet")
    steps = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    want = set()
    for q in (20, 40, 60, 80):
        best = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:20]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = metric_search.nearest_vectors(spark, tmp_folder).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_empty_tables(spark):
    """No rows give no rows, with the same columns as ever."""
    docs = spark.createDataFrame([], "doc_id long, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<int>")
    model = languages.train(["the house", "la maison"], ["en", "fr"])
    for found in (main_text.extract_main_text(docs, main_text.train(), "text"), languages.label_languages(docs, model),
                  licenses.find_licenses(docs), metric_search.top_inner_products(vectors, metric_search.F.lit(True)),
                  chats.chat_digests(turns), packing.pack_documents(docs),
                  decontamination.contained_items(docs, docs, item_id="doc_id")):
        assert found.collect() == [] and found.columns


def test_packing_round_trip(spark):
    texts = ["é" * n for n in (0, 1, 7, 31, 200, 64, 63)] + [None, "𝄞" * 50] + ["abc"] * 20
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = {}
    for r in packing.pack_documents(df, (16, 32, 64), block_bytes=100).collect():
        fits = [c for c in (16, 32, 64) if c >= r.n_tokens]
        assert r.capacity == fits[0]
        assert r.n_tokens >= sum(len(t.encode()) for t in r.texts)
        for doc, piece, text in zip(r.doc_ids, r.pieces, r.texts):
            back.setdefault(doc, {})[piece] = text
    assert {d: "".join(p[i] for i in range(len(p))) for d, p in back.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_packing_opens_the_lengths_that_fill_best():
    """Mixed sizes use several lengths. Where the largest alone fits badly, less room is lost; else hardly more."""
    rng = random.Random(4)
    for low, high, share in ((50, 3000, 1.002), (1500, 3900, 0.998), (900, 2040, 1.0)):
        sizes = [rng.randint(low, high) for _ in range(2000)]
        several = packing.best_fit(sizes, packing.CAPACITIES, 64, 65_536)
        largest = packing.best_fit(sizes, (8192,), 64, 65_536)
        assert sorted(i for _, b in several for i in b) == list(range(2000))
        assert all(sum(sizes[i] for i in b) <= c for c, b in several)
        assert len({c for c, _ in several}) > 1 and sum(c for c, _ in several) <= share * sum(c for c, _ in largest)
