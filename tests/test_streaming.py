"""Streaming counts survive a restart without losing or double-counting rows."""

import datetime
import math
import os
import random
import shutil
from collections import Counter
from itertools import combinations

from conftest import sf_dir
from oracle import assert_same
from tessera.plans import genes
from tessera.sources.tables import read_table
from tessera.streaming import gene_sets


def split_table(spark, table, folder, parts):
    staged = folder + "/staged"
    read_table(spark, sf_dir("sf0.01"), table).repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def test_set_updates_equal_mining_everything(spark, tmp_folder):
    """After every batch, of one basket or many, with drifting items and a batch that runs twice."""
    rng = random.Random(3)
    update = gene_sets.set_updater(tmp_folder, 0.3, 3)
    baskets = []
    for number, size in enumerate([0, 30, 1, 2, 25, 1, 60]):
        arrived = [(sorted(g for g in range(7) if rng.random() < (0.25, 0.6)[(g + number // 4) % 2]),) for _ in range(size)]
        for _ in range(2 if number == 4 else 1):
            update(spark.createDataFrame(arrived, "items array<int>"), number)
        baskets += [b for b, in arrived]
        counts = Counter(s for b in baskets for k in (1, 2, 3) for s in combinations(b, k))
        want = {s: n for s, n in counts.items() if n >= math.floor(0.3 * len(baskets))}
        found = gene_sets.current_gene_sets(spark, tmp_folder).collect()
        assert {tuple(r["items"]): r["support"] for r in found} == want and len(found) == len(want)


def test_gene_sets_over_restarts(spark, tmp_folder):
    files = split_table(spark, "patients", tmp_folder, 4)
    source = tmp_folder + "/source"
    os.makedirs(source)
    expression = read_table(spark, sf_dir("sf0.01"), "gene_expression")
    for some in (files[:3], files[3:]):
        for f in some:
            shutil.copy(f, source)
        gene_sets.gene_sets_stream(spark, source, expression, tmp_folder + "/ckpt", tmp_folder + "/out",
                                   max_files_per_trigger=2).awaitTermination()
    shutil.copy(files[0], os.path.join(source, "again-" + os.path.basename(files[0])))
    gene_sets.gene_sets_stream(spark, source, expression, tmp_folder + "/ckpt", tmp_folder + "/out").awaitTermination()
    assert_same(gene_sets.current_gene_sets(spark, tmp_folder + "/out"), sf_dir("sf0.01"), genes.FREQUENT_GENE_TRIPLES_SQL)
