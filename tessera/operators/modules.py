"""Groups of variables that vary together: pairwise correlations and modules of their links.

Correlations come from a blocked matrix product. Variables are dealt to blocks of bounded size
and observations to slices; a task multiplies two blocks over one slice, and the sums of all
slices give exact correlations over the observations that have both values. The links are as
many as pairs of variables at most, however many observations there are, so the modules are
then found on the driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK, SLICE, ROWS = 512, 65_536, 4096
SUMS = ["n", "x", "y", "xx", "yy", "xy"]
LEAST_GAIN = 1e-10


def _products(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over one slice for all pairs of a variable of the low block and one of the high block."""
    row, _ = pd.factorize(rows["observation"])
    low, high = (rows["block"] == rows[side] for side in ("low", "high"))
    sides = []
    for chosen in (low.to_numpy(), high.to_numpy()):
        column, names = pd.factorize(rows["variable"].to_numpy()[chosen], sort=True)
        sides.append((row[chosen], column, rows["value"].to_numpy()[chosen], names))
    total = np.zeros((len(SUMS), len(sides[0][3]), len(sides[1][3])))
    for start in range(0, int(row.max()) + 1, ROWS):
        dense = []
        for at, column, value, names in sides:
            inside = (at >= start) & (at < start + ROWS)
            has, values = np.zeros((ROWS, len(names))), np.zeros((ROWS, len(names)))
            has[at[inside] - start, column[inside]] = 1
            values[at[inside] - start, column[inside]] = value[inside]
            dense.append((has, values))
        (a, x), (b, y) = dense
        total += np.stack([a.T @ b, x.T @ b, a.T @ y, (x * x).T @ b, a.T @ (y * y), x.T @ y])
    i, j = np.nonzero((total[0] > 0) & (sides[0][3][:, None] != sides[1][3][None, :]))
    found = pd.DataFrame({"a": sides[0][3][i], "b": sides[1][3][j], **dict(zip(SUMS, total[:, i, j]))})
    return found[found["a"] < found["b"]] if rows["low"].iloc[0] == rows["high"].iloc[0] else found


def correlations(values: DataFrame, observation: str, variable: str, value: str) -> DataFrame:
    """(a, b, n, r) for all pairs of variables with ``n`` > 0 observations in common.

    ``values`` has one number for each observation and variable it has a row for. ``r`` is null
    where one of the two is constant.
    """
    means = values.groupBy(variable).agg(F.avg(value).alias("mean"))
    n_blocks = -(-means.count() // BLOCK)
    slices = F.lit(values.select(F.approx_count_distinct(observation)).first()[0] // SLICE + 1)
    # Values less their mean, so that no digits are lost in the sums of squares.
    centred = values.join(means, variable).select(
        F.col(observation).alias("observation"), F.col(variable).alias("variable"), (F.col(value) - F.col("mean")).alias("value"),
        F.pmod(F.xxhash64(variable), F.lit(n_blocks)).cast("int").alias("block"), F.pmod(F.xxhash64(observation), slices).alias("slice"))
    other = F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))).alias("other")
    paired = centred.select("*", other).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    kind = values.schema[variable].dataType.simpleString()
    sums = (paired.groupBy("low", "high", "slice").applyInPandas(_products, f"a {kind}, b {kind}, " + ", ".join(f"{s} double" for s in SUMS))
            .groupBy("a", "b").agg(*(F.sum(s).alias(s) for s in SUMS)))
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    in_x, in_y = xx - x * x / n, yy - y * y / n
    # What rounding leaves of a constant's variance is not one.
    varies = (in_x > 1e-12 * xx) & (in_y > 1e-12 * yy)
    return sums.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), n.cast("long").alias("n"),
                       F.when(varies, (xy - x * y / n) / F.sqrt(in_x * in_y)).alias("r"))


def modules(links: list[tuple], nodes: list) -> dict:
    """Module of every node; a module is named by its least node.

    ``links`` are (a, b, weight), each pair once. Modularity is at a local maximum: no move of a
    node to another or a new module and no merger of two modules raises it.
    """
    near, degree = defaultdict(dict), defaultdict(float)
    for a, b, weight in links:
        near[a][b] = near[b][a] = weight
        degree[a] += weight
        degree[b] += weight
    total = sum(degree.values()) / 2
    module = {n: i for i, n in enumerate(nodes)}
    weight_of = defaultdict(float, {module[n]: degree[n] for n in nodes})
    gain = lambda inside, one, other: inside / total - one * other / (2 * total * total)
    changed = total > 0
    while changed:
        changed = False
        for node in sorted(near):
            inside = defaultdict(float)
            for other, weight in near[node].items():
                inside[module[other]] += weight
            own = module[node]
            weight_of[own] -= degree[node]
            gains = {m: gain(w, degree[node], weight_of[m]) for m, w in inside.items()}
            stay = gain(inside.get(own, 0.0), degree[node], weight_of[own])
            best = max(gains, key=gains.get)
            if max(gains[best], 0.0) > stay + LEAST_GAIN:
                module[node] = best if gains[best] > 0 else max(weight_of) + 1
                changed = True
            weight_of[module[node]] += degree[node]
        if not changed:
            between = defaultdict(float)
            for a, b, weight in links:
                if module[a] != module[b]:
                    between[min(module[a], module[b]), max(module[a], module[b])] += weight
            gains = {pair: gain(w, weight_of[pair[0]], weight_of[pair[1]]) for pair, w in between.items()}
            if gains and gains[pair := max(gains, key=gains.get)] > LEAST_GAIN:
                module = {n: pair[0] if m == pair[1] else m for n, m in module.items()}
                weight_of[pair[0]] += weight_of.pop(pair[1])
                changed = True
    least = {}
    for node in sorted(nodes):
        least.setdefault(module[node], node)
    return {node: least[module[node]] for node in nodes}
