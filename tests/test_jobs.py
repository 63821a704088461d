"""The command-line runner writes text lines, with streaming state settings of its session."""

from conftest import sf_dir
from tessera import jobs
from tessera.plans import genes
from tessera.sources.tables import read_table


def test_gene_sets_come_in_order_of_support(spark, tmp_folder):
    target = jobs.main(["frequent_gene_sets", "--input", sf_dir("sf0.001"), "--output", tmp_folder])
    lines = [r["value"].split("\t") for r in spark.read.text(target).collect()]
    want = genes.frequent_gene_sets(spark, sf_dir("sf0.001")).collect()
    assert lines == [[str(r["support"]), *map(str, r["items"])]
                     for r in sorted(want, key=lambda r: (-r["support"], r["items"]))]
