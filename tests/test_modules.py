"""Correlations against NumPy and modules against every possible step, on values made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import modules as ops


def modularity(module, links):
    total, inside, degree = sum(w for *_, w in links), {}, {}
    for a, b, w in links:
        inside[module[a]] = inside.get(module[a], 0) + w * (module[a] == module[b])
        for n in (a, b):
            degree[module[n]] = degree.get(module[n], 0) + w
    return sum(inside.get(m, 0) / total - (d / (2 * total)) ** 2 for m, d in degree.items())


def test_correlations_match_numpy(spark, monkeypatch):
    """Three blocks of variables and several slices; missing and constant values included."""
    monkeypatch.setattr(ops, "BLOCK", 5)
    monkeypatch.setattr(ops, "SLICE", 60)
    rng = np.random.default_rng(1)
    data = rng.normal(1e6, 10, (300, 12)) + 8 * rng.normal(0, 1, (300, 1))
    data[:, 3] = 0.1
    data[rng.random(data.shape) < 0.3] = np.nan
    rows = [(f"p{i}", j, float(data[i, j])) for i, j in zip(*np.nonzero(~np.isnan(data)))]
    rows = [(p, int(j), v) for p, j, v in rows]
    found = {(r["a"], r["b"]): (r["n"], r["r"]) for r in
             ops.correlations(spark.createDataFrame(rows, "p string, g int, v double"), "p", "g", "v").collect()}
    assert set(found) == set(combinations(range(12), 2))
    for (a, b), (n, r) in found.items():
        both = data[~np.isnan(data[:, a]) & ~np.isnan(data[:, b])]
        assert n == len(both)
        assert r is None if 3 in (a, b) else r == pytest.approx(np.corrcoef(both[:, a], both[:, b])[0, 1], abs=1e-9)


@pytest.mark.parametrize("seed", range(8))
def test_no_step_raises_modularity(seed):
    rng = random.Random(seed)
    links = [(a, b, rng.random() + (a % 4 == b % 4)) for a, b in combinations(range(20), 2) if rng.random() < (0.8 if a % 4 == b % 4 else 0.2)]
    found = ops.modules(links, list(range(22)))
    assert found[20] == 20 and found[21] == 21 and all(found[m] == m <= n for n, m in found.items())
    best = modularity(found, links) + 1e-9
    for node in range(20):
        assert all(modularity(found | {node: m}, links) <= best for m in {*found.values(), 99})
    for a, b in combinations(set(found.values()), 2):
        assert modularity({n: a if m == b else m for n, m in found.items()}, links) <= best


def test_planted_modules_are_found():
    links = [(a, b, 1.0) for a, b in combinations(range(12), 2) if a // 4 == b // 4] + [(3, 4, 0.3), (7, 8, 0.3)]
    assert ops.modules(links, list(range(12))) == {n: n // 4 * 4 for n in range(12)}
    assert ops.modules([], [1, 2]) == {1: 1, 2: 2}
