"""Cohorts, itemsets and rules on small hand-made rows, and against brute force."""

from itertools import combinations

from tessera.operators import itemsets as ops
from tessera.sources.tables import GENE_EXPRESSION, PATIENTS


def cohort(spark):
    # Made-up patients for the test.
    patients = spark.createDataFrame([
        ("a", 1, "F", "1", "leukemia lymphoma", "good"),
        ("b", 1, "F", "1", "breast-cancer", "good"),
        ("c", 1, "F", "1", "hodgkin-lymphoma", "good"),
        ("d", 1, "F", "1", "asthma", "good"),
        ("e", 1, "F", "1", "Leukemia", "good"),
        ("f", 1, "F", "1", "leukemia", ""),
    ], PATIENTS)
    strong = 2000000.0
    expr = spark.createDataFrame(
        [("a", g, strong) for g in (1, 2, 42)] + [("b", g, strong) for g in (1, 42)]
        + [("c", 1, strong), ("c", 2, strong), ("c", 42, 1250000.05), ("d", 42, strong),
           ("e", 1, strong), ("f", 1, strong), ("a", 5, float("nan"))], GENE_EXPRESSION)
    diag = ops.cancer_diagnoses(patients)
    strong_rows = ops.strong_expression(expr)
    return diag, strong_rows, expr


def test_cancer_gene_counts(spark):
    diag, _, expr = cohort(spark)
    got = [(r["rank"], r["disease"], r["n_patients"])
           for r in ops.cancer_gene_counts(diag, ops.strong_expression(expr, gene_id=42)).orderBy("rank").collect()]
    assert got == [(1, "breast-cancer", 1), (2, "leukemia", 1), (3, "lymphoma", 1)]


def test_itemsets_and_rules(spark):
    diag, strong, _ = cohort(spark)
    baskets = ops.cancer_baskets(diag, strong)
    thr = ops.support_threshold(baskets).first()
    assert (thr["n_transactions"], thr["threshold"]) == (3, 0)
    sets = {tuple(r["items"]): r["support"] for r in ops.frequent_itemsets(baskets, 0, 3).collect()}
    assert sets == {(1,): 3, (2,): 2, (42,): 2, (1, 2): 2, (1, 42): 2, (2, 42): 1, (1, 2, 42): 1}
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
             for r in ops.association_rules(ops.frequent_itemsets(baskets, 0, 3)).collect()}
    assert len(rules) == 12
    assert rules[((2,), (1,))] == 1.0
    assert abs(rules[((1,), (2, 42))] - 1 / 3) < 1e-12
    inflated = {r["gene_id"]: r["support"] for r in
                ops.inflated_singleton_support(ops.cancer_gene_pairs(diag, strong), 0).collect()}
    assert (inflated[1], inflated[2], inflated[42]) == (4, 3, 3)


def test_unbounded_mining_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    baskets = {f"t{i}": sorted(rnd.sample(range(1, 12), rnd.randint(1, 7))) for i in range(120)}
    df = spark.createDataFrame([(t, g) for t, gs in baskets.items() for g in gs], "patient_id string, gene_id int")
    threshold = 9
    want = {}
    for gs in baskets.values():
        for k in range(1, len(gs) + 1):
            for c in combinations(gs, k):
                want[c] = want.get(c, 0) + 1
    want = {c: s for c, s in want.items() if s >= threshold}
    got = {tuple(r["items"]): r["support"] for r in ops.frequent_itemsets(df, threshold, None).collect()}
    assert got == want
    assert all(got[c] <= got[c[:-1]] for c in got if len(c) > 1)


def test_itemset_text(spark):
    df = spark.createDataFrame([([3, 42], 2, 12)], "items array<int>, size int, support bigint")
    r = ops.itemset_text(df).first()
    assert r["tab_line"] == "12\t3\t42" and r["tuple_line"] == "(12,{3,42})"
