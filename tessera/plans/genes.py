"""Gene-expression jobs: cancer cohorts, frequent gene sets and association rules.

A transaction is a cancer patient's set of strongly expressed genes. Frequent sets
are mined level by level with a support threshold of ``floor(min_support * N)``
over the N transactions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import itemsets as ops
from tessera.operators.distributions import rank_sum_test
from tessera.operators.modules import correlations, modules
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.sources.text import latest_run, new_run_folder, read_itemsets, write_itemsets

MIN_SUPPORT = 0.3
COUNT_GENE = 42


def cancer_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancer_diagnoses(read_table(spark, data_dir, "patients"))


def strong_expression(spark: SparkSession, data_dir: str, gene_id: int | None = None) -> DataFrame:
    return ops.strong_expression(read_table(spark, data_dir, "gene_expression"), gene_id=gene_id)


def cancer_gene_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancer_gene_pairs(cancer_diagnoses(spark, data_dir), strong_expression(spark, data_dir))


def cancer_gene_counts(spark: SparkSession, data_dir: str, gene_id: int = COUNT_GENE) -> DataFrame:
    return ops.cancer_gene_counts(cancer_diagnoses(spark, data_dir), strong_expression(spark, data_dir, gene_id))


def cancer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cancer_baskets(cancer_diagnoses(spark, data_dir), strong_expression(spark, data_dir))


def support_threshold(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return ops.support_threshold(cancer_baskets(spark, data_dir), min_support)


def _mine(spark, data_dir, min_support, max_size):
    baskets = cancer_baskets(spark, data_dir)
    threshold = ops.support_threshold(baskets, min_support).first()["threshold"]
    return ops.frequent_itemsets(baskets, threshold, max_size)


def frequent_gene_sets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                       max_size: int = 2) -> DataFrame:
    return _mine(spark, data_dir, min_support, max_size)


def frequent_gene_triples(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return _mine(spark, data_dir, min_support, 3)


def all_frequent_gene_sets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return _mine(spark, data_dir, min_support, None)


def inflated_singleton_support(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    threshold = support_threshold(spark, data_dir, min_support).first()["threshold"]
    return ops.inflated_singleton_support(cancer_gene_pairs(spark, data_dir), threshold)


def gene_association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                           min_confidence: float = 0.0) -> DataFrame:
    return ops.association_rules(frequent_gene_triples(spark, data_dir, min_support), min_confidence)


def top_rules(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return ops.top_rules(gene_association_rules(spark, data_dir), n)


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.frequent_items(frequent_gene_sets(spark, data_dir))


def itemset_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.itemset_text(frequent_gene_sets(spark, data_dir))


def ranked_gene_sets(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Frequent gene sets in order of support; also written as text lines in that order."""
    root = output_root or scratch_path(spark, "ranked-gene-sets")
    ranked = ops.ranked_itemsets(frequent_gene_sets(spark, data_dir))
    write_itemsets(ranked.orderBy("rank"), new_run_folder(root))
    return ranked


def gene_cancer_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often patients with a cancer diagnosis express a gene strongly."""
    return ops.gene_cancer_associations(read_table(spark, data_dir, "patients"),
                                        read_table(spark, data_dir, "gene_expression"))


def responder_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose expression differs between patients who respond well and poorly to their drug."""
    responses = (read_table(spark, data_dir, "patients").where(F.col("drug_response").isin("good", "poor"))
                 .select("patient_id", (F.col("drug_response") == "good").alias("good")).distinct())
    value = F.col("expression_value")
    strongest = (read_table(spark, data_dir, "gene_expression").where(value.isNotNull() & ~F.isnan(value))
                 .groupBy("patient_id", "gene_id").agg(F.max(value).alias("value")))
    return (rank_sum_test(strongest.join(responses, "patient_id"), "gene_id", "value", "good")
            .withColumnsRenamed({"n_first": "n_good", "n_second": "n_poor"}))


def gene_modules(spark: SparkSession, data_dir: str, min_patients: int = 30, min_correlation: float = 0.2) -> DataFrame:
    """Genes that are expressed together across patients, grouped into modules."""
    value = F.col("expression_value").cast("double")
    strongest = (read_table(spark, data_dir, "gene_expression").where(F.abs(value) < float("inf"))
                 .groupBy("patient_id", "gene_id").agg(F.max(value).alias("value")).persist(StorageLevel.MEMORY_AND_DISK))
    genes = [r[0] for r in strongest.select("gene_id").distinct().orderBy("gene_id").collect()]
    found = correlations(strongest, "patient_id", "gene_id", "value").where((F.col("n") >= min_patients) & (F.col("r") >= min_correlation))
    links = [(r["a"], r["b"], r["r"]) for r in found.orderBy("a", "b").collect()]
    strongest.unpersist()
    weights = dict.fromkeys(genes, 0.0)
    for a, b, weight in links:
        weights[a] += weight
        weights[b] += weight
    return spark.createDataFrame([(g, m, weights[g]) for g, m in modules(links, genes).items()], "gene_id int, module int, link_weight double")


# --- DuckDB statements of the same results -------------------------------------------

_COHORT = """diag AS (
  SELECT DISTINCT patient_id, disease FROM (
    SELECT patient_id, unnest(list_filter(string_split(diseases, ' '), lambda s: s <> '')) AS disease
    FROM patients WHERE drug_response IS NOT NULL AND drug_response <> '' AND diseases IS NOT NULL)
  WHERE disease LIKE '%breast-cancer%' OR disease LIKE '%prostate-cancer%'
     OR disease LIKE '%pancreatic-cancer%' OR disease LIKE '%leukemia%' OR disease LIKE '%lymphoma%'),
strong AS (
  SELECT patient_id, gene_id, expression_value FROM gene_expression
  WHERE expression_value IS NOT NULL AND lower(CAST(expression_value AS VARCHAR)) <> 'nan'
    AND expression_value > CAST(1250000 AS FLOAT)),
baskets AS (
  SELECT DISTINCT patient_id, gene_id FROM strong WHERE patient_id IN (SELECT patient_id FROM diag)),
thr AS (
  SELECT count(DISTINCT patient_id) AS n_transactions,
         CAST(floor(CAST(0.3 AS DOUBLE) * count(DISTINCT patient_id)) AS BIGINT) AS threshold FROM baskets)"""

CANCER_DIAGNOSES_SQL = f"WITH {_COHORT} SELECT patient_id, disease FROM diag"
STRONG_EXPRESSION_SQL = f"WITH {_COHORT} SELECT * FROM strong"
CANCER_GENE_PAIRS_SQL = f"""WITH {_COHORT}
SELECT DISTINCT d.patient_id, d.disease, s.gene_id FROM diag d JOIN strong s USING (patient_id)"""
CANCER_GENE_COUNTS_SQL = f"""WITH {_COHORT}
SELECT CAST(row_number() OVER (ORDER BY n_patients DESC, disease) AS INTEGER) AS rank, disease, n_patients
FROM (SELECT disease, count(DISTINCT patient_id) AS n_patients FROM diag
      WHERE patient_id IN (SELECT patient_id FROM strong WHERE gene_id = 42) GROUP BY disease)"""
CANCER_BASKETS_SQL = f"WITH {_COHORT} SELECT patient_id, gene_id FROM baskets"
SUPPORT_THRESHOLD_SQL = f"WITH {_COHORT} SELECT n_transactions, threshold FROM thr"

_SETS = f"""{_COHORT},
s1 AS (SELECT [gene_id] AS items, count(*) AS support FROM baskets GROUP BY gene_id),
s2 AS (SELECT [a.gene_id, b.gene_id] AS items, count(*) AS support FROM baskets a JOIN baskets b
       ON a.patient_id = b.patient_id AND a.gene_id < b.gene_id GROUP BY a.gene_id, b.gene_id),
s3 AS (SELECT [a.gene_id, b.gene_id, c.gene_id] AS items, count(*) AS support FROM baskets a
       JOIN baskets b ON a.patient_id = b.patient_id AND a.gene_id < b.gene_id
       JOIN baskets c ON a.patient_id = c.patient_id AND b.gene_id < c.gene_id
       GROUP BY a.gene_id, b.gene_id, c.gene_id),
pairs_sets AS (SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM (
    SELECT * FROM s1 UNION ALL SELECT * FROM s2), thr WHERE support >= threshold),
triple_sets AS (SELECT items, CAST(len(items) AS INTEGER) AS size, support FROM (
    SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3), thr WHERE support >= threshold),
rules AS (
  SELECT a.items AS antecedent, list_filter(s.items, lambda x: NOT list_contains(a.items, x)) AS consequent,
         s.support, CAST(s.support AS DOUBLE) / CAST(a.support AS DOUBLE) AS confidence
  FROM triple_sets s JOIN triple_sets a ON s.size >= 2 AND a.size < s.size AND list_has_all(s.items, a.items))"""

FREQUENT_GENE_SETS_SQL = f"WITH {_SETS} SELECT items, size, support FROM pairs_sets"
FREQUENT_GENE_TRIPLES_SQL = f"WITH {_SETS} SELECT items, size, support FROM triple_sets"
GENE_ASSOCIATION_RULES_SQL = f"WITH {_SETS} SELECT antecedent, consequent, support, confidence FROM rules"
TOP_RULES_SQL = f"""WITH {_SETS}
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, support DESC, antecedent, consequent) AS INTEGER) AS rank,
  antecedent, consequent, support, confidence FROM rules
ORDER BY confidence DESC, support DESC, antecedent, consequent LIMIT 20"""
FREQUENT_ITEMS_SQL = f"WITH {_SETS} SELECT DISTINCT unnest(items) AS gene_id FROM pairs_sets"
ITEMSET_TEXT_SQL = f"""WITH {_SETS}
SELECT items, CAST(support AS VARCHAR) || chr(9) || array_to_string(items, chr(9)) AS tab_line,
  '(' || CAST(support AS VARCHAR) || ',{{' || array_to_string(items, ',') || '}})' AS tuple_line
FROM pairs_sets"""
INFLATED_SINGLETON_SUPPORT_SQL = f"""WITH {_COHORT},
pairs AS (SELECT DISTINCT d.patient_id, d.disease, s.gene_id FROM diag d JOIN strong s USING (patient_id))
SELECT gene_id, count(*) AS support FROM pairs, thr GROUP BY gene_id, threshold HAVING count(*) >= threshold"""


def itemset_roundtrip(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the frequent sets of up to three genes as ragged text lines and read them back."""
    root = output_root or scratch_path(spark, "itemsets")
    write_itemsets(frequent_gene_triples(spark, data_dir), new_run_folder(root))
    return read_itemsets(spark, latest_run(spark, root))


RANKED_GENE_SETS_SQL = f"""WITH {_SETS}
SELECT CAST(row_number() OVER (ORDER BY support DESC, items) AS INTEGER) AS rank, items, support FROM pairs_sets"""
GENE_CANCER_ASSOCIATIONS_SQL = f"""WITH {_COHORT},
measured AS (
  SELECT patient_id, gene_id, max(CASE WHEN expression_value > CAST(1250000 AS FLOAT) THEN 1 ELSE 0 END) AS strong
  FROM gene_expression WHERE expression_value IS NOT NULL AND lower(CAST(expression_value AS VARCHAR)) <> 'nan'
    AND patient_id IN (SELECT patient_id FROM patients
                       WHERE drug_response IS NOT NULL AND drug_response <> '' AND diseases IS NOT NULL)
  GROUP BY patient_id, gene_id),
pairs AS (SELECT DISTINCT disease, gene_id FROM diag JOIN measured USING (patient_id)),
counts AS (
  SELECT p.disease, p.gene_id, count(*) FILTER (d.patient_id IS NOT NULL) AS n_with,
    count(*) FILTER (d.patient_id IS NOT NULL AND strong = 1) AS n_with_strong,
    count(*) FILTER (d.patient_id IS NULL) AS n_without,
    count(*) FILTER (d.patient_id IS NULL AND strong = 1) AS n_without_strong
  FROM pairs p JOIN measured m ON p.gene_id = m.gene_id
  LEFT JOIN diag d ON d.patient_id = m.patient_id AND d.disease = p.disease GROUP BY p.disease, p.gene_id)
SELECT *, CAST(n_with_strong * (n_without - n_without_strong) AS DOUBLE)
  / nullif((n_with - n_with_strong) * n_without_strong, 0) AS odds_ratio FROM counts"""

ITEMSET_ROUNDTRIP_SQL = f"WITH {_SETS} SELECT items, support FROM triple_sets"
