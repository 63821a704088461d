"""Round trips of the text sources and sinks, each in a fresh folder."""

import os

from conftest import sf_dir
from tessera.plans import genes, geo


def write(path, name, body):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_text_sink_round_trip(spark, tmp_folder):
    d = sf_dir("sf0.001")
    back = sorted(tuple(r) for r in geo.text_sink(spark, d, tmp_folder + "/out").collect())
    want = sorted((r["locality"], r["n_photos"]) for r in geo.locality_photo_counts(spark, d).collect())
    assert back == want
    again = sorted(tuple(r) for r in geo.text_sink(spark, d, tmp_folder + "/out").collect())
    assert again == want


def test_itemset_round_trip(spark, tmp_folder):
    d = sf_dir("sf0.01")
    back = sorted((tuple(r["items"]), r["support"]) for r in genes.itemset_roundtrip(spark, d, tmp_folder).collect())
    want = sorted((tuple(r["items"]), r["support"]) for r in genes.frequent_gene_triples(spark, d).collect())
    assert back == want
