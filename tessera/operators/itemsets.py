"""Cancer cohorts, frequent itemsets (level-wise) and association rules.

Scale notes
-----------
* A transaction becomes one sorted array of items, and equal ones one row with a count;
  ``patterns`` then mines them without joining on the transaction.
* Frequent sets never go to the driver; only each level's row count does, to stop
  at the first empty level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.patterns import frequent_patterns

CANCER_MARKERS = ("breast-cancer", "prostate-cancer", "pancreatic-cancer", "leukemia", "lymphoma")
STRONG_THRESHOLD = 1250000


def complete_records(patients: DataFrame) -> DataFrame:
    """Patients with known diseases and a drug response."""
    return patients.where(F.col("drug_response").isNotNull() & (F.col("drug_response") != "")
                          & F.col("diseases").isNotNull())


def cancer_diagnoses(patients: DataFrame, markers=CANCER_MARKERS) -> DataFrame:
    """Distinct (patient, disease token) pairs whose token contains a cancer marker.

    Patients with a null or empty drug response are skipped as incomplete records.
    Matching is case-sensitive.
    """
    exploded = complete_records(patients).select("patient_id", F.explode(tokens("diseases")).alias("disease"))
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.col("disease").contains(m)
    return exploded.where(hit).distinct()


def cancer_patients(patients: DataFrame, markers=CANCER_MARKERS) -> DataFrame:
    """Each patient_id with a cancer diagnosis once; also for streams, whose state holds these patients only."""
    hit = F.lit(False)
    for m in markers:
        hit = hit | F.col("diseases").contains(m)
    return complete_records(patients).where(hit).select("patient_id").dropDuplicates(["patient_id"])


def strong_expression(expression: DataFrame, threshold: float = STRONG_THRESHOLD,
                      gene_id: int | None = None) -> DataFrame:
    """Readings strictly above the threshold, compared in 32-bit float; NaN never passes."""
    v = F.col("expression_value")
    cond = v.isNotNull() & ~F.isnan(v) & (v > F.lit(threshold).cast("float"))
    if gene_id is not None:
        cond = cond & (F.col("gene_id") == gene_id)
    return expression.where(cond).select("patient_id", "gene_id", "expression_value")


def cancer_gene_pairs(diagnoses: DataFrame, strong: DataFrame) -> DataFrame:
    genes = strong.select("patient_id", "gene_id").distinct()
    return diagnoses.join(genes, "patient_id").select("patient_id", "disease", "gene_id")


def cancer_gene_counts(diagnoses: DataFrame, strong_gene: DataFrame) -> DataFrame:
    """Distinct patients per disease among those strongly expressing one gene, ranked."""
    with_gene = diagnoses.join(strong_gene.select("patient_id"), "patient_id", "left_semi")
    counts = with_gene.groupBy("disease").agg(F.count_distinct("patient_id").alias("n_patients"))
    order = [F.desc("n_patients"), F.asc("disease")]
    return counts.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "disease", "n_patients")


def cancer_baskets(diagnoses: DataFrame, strong: DataFrame) -> DataFrame:
    """Distinct (patient, gene) transactions of patients with a cancer diagnosis."""
    return (strong.select("patient_id", "gene_id")
            .join(diagnoses.select("patient_id"), "patient_id", "left_semi")
            .distinct())


def support_threshold(baskets: DataFrame, min_support: float = 0.3,
                      txn: str = "patient_id") -> DataFrame:
    n = baskets.agg(F.count_distinct(txn).alias("n_transactions"))
    return n.select("n_transactions",
                    F.floor(F.lit(float(min_support)) * F.col("n_transactions").cast("double"))
                    .cast("bigint").alias("threshold"))


def frequent_itemsets(baskets: DataFrame, threshold: int, max_size: int | None = 2,
                      txn: str = "patient_id", item: str = "gene_id") -> DataFrame:
    """All itemsets of 1..max_size items (None: any size) with support >= threshold.

    Returns (items sorted ascending, size, support).
    """
    sets = baskets.groupBy(txn).agg(F.array_sort(F.collect_set(item)).alias("items"))
    return frequent_patterns(sets, threshold, max_size)


def association_rules(itemsets: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Rules A -> S \\ A for every frequent S of 2+ items and non-empty proper subset A.

    Subsets come from bit masks over the sorted items; A's support is looked up by an
    equi-join on the item array (every subset of a frequent set is frequent).
    """
    big = itemsets.where(F.col("size") >= 2)
    masks = F.expr("sequence(1, shiftleft(1, size) - 2)")
    with_mask = big.select("items", "support", F.explode(masks).alias("_m"))
    ante = F.expr("filter(items, (x, i) -> (shiftright(_m, i) & 1) = 1)")
    rules = with_mask.select(ante.alias("antecedent"), F.array_except("items", ante).alias("consequent"),
                             "support")
    sup = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_sa"))
    joined = rules.join(sup, "antecedent")
    out = joined.select("antecedent", "consequent", "support",
                        (F.col("support").cast("double") / F.col("_sa").cast("double")).alias("confidence"))
    return out.where(F.col("confidence") >= min_confidence) if min_confidence > 0 else out


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    order = [F.desc("confidence"), F.desc("support"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedent", "consequent", "support", "confidence")


def inflated_singleton_support(pairs: DataFrame, threshold: int) -> DataFrame:
    """Support per gene counted once per (patient, disease) pair, so a patient with two
    cancer diagnoses counts twice; the per-diagnosis count beside the per-patient one."""
    return (pairs.groupBy("gene_id").agg(F.count("*").alias("support"))
            .where(F.col("support") >= threshold))


def frequent_items(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(F.explode("items").alias("gene_id")).distinct()


def itemset_text(itemsets: DataFrame) -> DataFrame:
    """The tab layout (support, then items) and the tuple layout ``(12,{3,42})``."""
    items_txt = F.transform("items", lambda x: x.cast("string"))
    tab = F.concat_ws("\t", F.col("support").cast("string"), items_txt)
    tup = F.concat(F.lit("("), F.col("support").cast("string"), F.lit(",{"),
                   F.array_join(items_txt, ","), F.lit("})"))
    return itemsets.select("items", tab.alias("tab_line"), tup.alias("tuple_line"))


def ranked_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent sets ranked by support descending, then items. One task ranks them: they are few."""
    order = Window.orderBy(F.desc("support"), F.asc("items"))
    return itemsets.select(F.row_number().over(order).cast("int").alias("rank"), "items", "support")


def gene_cancer_associations(patients: DataFrame, expression: DataFrame) -> DataFrame:
    """Per cancer diagnosis and gene, strong expression among patients with and without the diagnosis.

    A patient is measured for a gene by any reading that is a number, and strong by any
    strong one. ``odds_ratio`` is null where its divisor is 0.
    """
    value = F.col("expression_value")
    strong = (value > F.lit(STRONG_THRESHOLD).cast("float")).cast("int")
    measured = (expression.where(value.isNotNull() & ~F.isnan(value))
                .join(complete_records(patients).select("patient_id"), "patient_id", "left_semi")
                .groupBy("patient_id", "gene_id").agg(F.max(strong).alias("strong")))
    counts = lambda name: [F.count("*").alias(name), F.sum("strong").alias(f"{name}_strong")]
    having = (measured.join(cancer_diagnoses(patients), "patient_id")
              .groupBy("disease", "gene_id").agg(*counts("n_with")))
    everyone = measured.groupBy("gene_id").agg(*counts("n_all"))
    both = having.withColumnRenamed("gene_id", "gene").join(everyone, F.col("gene").eqNullSafe(F.col("gene_id"))).select(
        "disease", "gene_id", "n_with", "n_with_strong", (F.col("n_all") - F.col("n_with")).alias("n_without"),
        (F.col("n_all_strong") - F.col("n_with_strong")).alias("n_without_strong"))
    return both.withColumn("odds_ratio", F.expr(
        "CAST(n_with_strong AS DOUBLE) * (n_without - n_without_strong)"
        " / nullif(CAST(n_with - n_with_strong AS DOUBLE) * n_without_strong, 0D)"))
