"""Decision stumps and discrete multi-class boosting (SAMME, Zhu et al. 2009).

Exact best stump: per (position, value) label counts from one ``posexplode`` aggregate,
then running counts along each position by a window partitioned by position. The
number of groups is bounded by positions x distinct values, not by the rows.

Boosting bins every feature once at approximate quantiles and persists the bins.
Each round is one weighted histogram aggregate over (feature, bin, label), which
combines map-side and returns at most features x bins x classes rows; the driver
picks the stump from it. The logarithm of each row's weight is a column that every round
updates with its own stump; the table is checkpointed every few rounds.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.sql import double_array, double_literal

CHECKPOINT_ROUNDS = 10


def best_stump(train: DataFrame, col: str = "features", label: str = "label") -> DataFrame:
    """The (position, threshold) rule with the fewest misclassified rows, equal weights.

    x <= t goes left; each side predicts its most frequent label (ties: smallest).
    Thresholds are the values present at a position except its largest. Ties in
    error go to the smallest position, then the smallest threshold.
    """
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    n = train.count()
    cells = train.select(F.posexplode(col).alias("pos", "v"), F.col(label).alias("y"))
    counts = cells.groupBy("pos", "v").agg(
        F.array(*[F.sum(F.when(F.col("y") == lab, 1).otherwise(0)) for lab in labels]).alias("c"))
    totals = F.array(*[F.sum(F.element_at("c", i + 1)).over(Window.partitionBy("pos"))
                       for i in range(len(labels))])
    run = Window.partitionBy("pos").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.array(*[F.sum(F.element_at("c", i + 1)).over(run) for i in range(len(labels))])
    staged = counts.select("pos", "v", left.alias("l"), totals.alias("t"))
    staged = staged.withColumn("r", F.zip_with("t", "l", lambda a, b: a - b))
    lab_arr = F.array(*[F.lit(x) for x in labels])
    left_best = F.array_position("l", F.array_max("l"))
    right_best = F.array_position("r", F.array_max("r"))
    scored = staged.where(F.aggregate("r", F.lit(0).cast("bigint"), lambda a, b: a + b) > 0).select(
        F.col("pos").cast("int").alias("feature"), F.col("v").cast("double").alias("threshold"),
        F.element_at(lab_arr, left_best.cast("int")).alias("left_label"),
        F.element_at(lab_arr, right_best.cast("int")).alias("right_label"),
        ((F.lit(n) - F.array_max("l") - F.array_max("r")) / F.lit(float(n))).alias("error"))
    return scored.orderBy("error", "feature", "threshold").limit(1)


def quantile_edges(train: DataFrame, col: str, width: int, bins: int = 64,
                   rel_error: float = 1e-3) -> list[list[float]]:
    """Distinct approximate quantile cut points of every position of an array column."""
    probs = [i / bins for i in range(1, bins)]
    cols = [F.col(col)[j].alias(f"f{j}") for j in range(width)]
    q = train.select(*cols).approxQuantile([f"f{j}" for j in range(width)], probs, rel_error)
    return [sorted(set(float(x) for x in qs)) for qs in q]


def _bin_expr(col: str, edges: list[list[float]]):
    parts = [f"aggregate({double_array(e) if e else 'array(CAST(0 AS DOUBLE))'}, 0, "
             f"(acc, e) -> acc + IF(`{col}`[{j}] > e, 1, 0))" for j, e in enumerate(edges)]
    return F.expr("array(" + ", ".join(parts) + ")")


def _stump_from_histogram(rows, edges, classes):
    """Best weighted stump from (feature, bin, label, weight) rows."""
    k = len(classes)
    cls_index = {c: i for i, c in enumerate(classes)}
    width = len(edges)
    hist = [np.zeros((len(edges[j]) + 1, k)) for j in range(width)]
    for r in rows:
        hist[r["f"]][r["b"], cls_index[r["y"]]] += r["w"]
    total = sum(h.sum() for h in hist) / max(width, 1)
    best = None
    for j in range(width):
        if not edges[j]:
            continue
        cum = np.cumsum(hist[j], axis=0)[:-1]
        tot = hist[j].sum(axis=0)
        right = tot - cum
        correct = cum.max(axis=1) + right.max(axis=1)
        err = (total - correct) / total
        t = int(np.argmin(err))
        cand = (float(err[t]), j, t, int(cum[t].argmax()), int(right[t].argmax()))
        if best is None or cand[0] < best[0] - 1e-15:
            best = cand
    return best, total


def _log_weight_change(stump: dict) -> Column:
    """What a round adds to each row's log weight.

    A misclassified row's weight is multiplied by exp(alpha), and every weight divided by Z.
    """
    side = F.when(F.get("bins", F.lit(stump["feature"])) <= stump["bin"], stump["left_index"]).otherwise(stump["right_index"])
    return F.when(side != F.col("y"), F.lit(stump["alpha"] - stump["log_z"])).otherwise(F.lit(-stump["log_z"]))


def samme_fit(train: DataFrame, col: str, label: str = "label", rounds: int = 100,
              bins: int = 64) -> list[dict]:
    """Fit up to ``rounds`` weighted stumps; returns [{feature, threshold, left, right, error, alpha}]."""
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    width = train.select(F.max(F.size(col))).first()[0]
    edges = quantile_edges(train, col, width, bins)
    cls = F.array(*[F.lit(c) for c in classes])
    binned = train.select(_bin_expr(col, edges).alias("bins"),
                          (F.array_position(cls, F.col(label)) - 1).cast("int").alias("y"))
    # Written once to the checkpoint folder: every round rereads it, and a lost
    # executor costs a reread instead of a recomputation of the features.
    binned = binned.withColumn("log_weight", F.lit(0.0)).checkpoint(eager=True)
    n = binned.count()
    stumps = []
    for number in range(1, rounds + 1):
        weighted = binned.select("bins", "y", (F.exp("log_weight") / n).alias("w"))
        hist = (weighted.select(F.posexplode("bins").alias("f", "b"), "y", "w")
                .groupBy("f", "b", "y").agg(F.sum("w").alias("w")).collect())
        best, total = _stump_from_histogram(hist, edges, list(range(k)))
        if best is None:
            break
        err, j, t, lft, rgt = best
        if err >= 1.0 - 1.0 / k:
            break
        stump = dict(feature=j, bin=t, threshold=edges[j][t], left=classes[lft], right=classes[rgt],
                     left_index=lft, right_index=rgt, error=err)
        if err <= 0:
            stumps.append(dict(stump, alpha=1.0, log_z=0.0))
            break
        alpha = math.log((1.0 - err) / err) + math.log(k - 1)
        # Normalising constant of the update, for weights that sum to one before it.
        log_z = math.log((1.0 - err) + err * math.exp(alpha)) + math.log(total)
        stumps.append(dict(stump, alpha=alpha, log_z=log_z))
        binned = binned.withColumn("log_weight", F.col("log_weight") + _log_weight_change(stumps[-1]))
        if number % CHECKPOINT_ROUNDS == 0:
            binned = binned.checkpoint(eager=True)
    return stumps


def samme_predict(rows: DataFrame, stumps: list[dict], classes: list, col: str) -> DataFrame:
    """Class with the largest summed learner weight (ties: the smallest class).

    The fitted stumps are one constant array; a single ``aggregate`` folds them into
    per-class votes, so the expression stays flat however many rounds were fitted.
    """
    k = len(classes)
    index = {c: i for i, c in enumerate(classes)}
    learners = ", ".join(
        f"named_struct('f', {s['feature']}, 't', {double_literal(s['threshold'])}, "
        f"'l', {index[s['left']]}, 'r', {index[s['right']]}, 'a', {double_literal(s['alpha'])})"
        for s in stumps)
    votes = (f"aggregate(array({learners}), array_repeat(CAST(0 AS DOUBLE), {k}), "
             f"(acc, s) -> transform(acc, (v, c) -> v + IF(c = IF(`{col}`[s.f] <= s.t, s.l, s.r), s.a, 0D)))"
             if stumps else f"array_repeat(CAST(0 AS DOUBLE), {k})")
    cls_sql = "array(" + ", ".join(str(c) for c in classes) + ")"
    with_votes = rows.withColumn("_votes", F.expr(votes))
    pred = F.expr(f"element_at({cls_sql}, CAST(array_position(_votes, array_max(_votes)) AS INT))")
    return with_votes.withColumn("prediction", pred).drop("_votes")
