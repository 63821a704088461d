"""Tours, hot spots and rankings against plain versions, on places and photos made up for the tests."""

import datetime
import math
import random
from itertools import permutations

import numpy as np
import pytest

from tessera.operators.graphs import walk_shares
from tessera.operators.hot_spots import hot_spots
from tessera.operators.places import frequent_tours
from tessera.sources.tables import PHOTOS, PLACES


def follows(walk, pattern):
    rest = iter(walk)
    return all(item in rest for item in pattern)


def patterns_by_brute_force(walks, threshold, largest):
    items = sorted({x for w in walks for x in w})
    counts = {p: sum(follows(w, p) for w in walks) for size in range(1, largest + 1) for p in permutations(items, size)}
    return {p: n for p, n in counts.items() if n >= threshold}


def place(place_id, latitude, longitude, kind="7", url=None):
    return (place_id, 1, latitude, longitude, place_id, kind, url or f"/C/R/{place_id}")


def photo(number, owner, place_id, taken=None):
    return (number, owner, "tag", taken, place_id, 16)


def test_tours_of_photographers(spark):
    """A neighbourhood counts as its locality, places between stops do not matter, copies change nothing."""
    day = lambda n: datetime.datetime(2010, 1, 1) + datetime.timedelta(hours=7 * n)
    places = spark.createDataFrame([place(p, 1.0, 1.0) for p in "abx"] + [place("n", 1.0, 1.0, " 22", "/C/R/b/n")], PLACES)
    walks = {"1@N": "aaxb", "2@N": "an", "3@N": "xabab", "4@N": "ba", "5@N": "ax"}
    rows = [photo(100 * i + j, owner, p, day(j)) for i, (owner, walk) in enumerate(walks.items()) for j, p in enumerate(walk)]
    photos = spark.createDataFrame(rows + rows[:5] + [photo(999, "5@N", "b", None)], PHOTOS)
    found = {tuple(r["tour"]): r["n_owners"] for r in frequent_tours(photos, places, 2).collect()}
    assert found == {("/C/R/a", "/C/R/b"): 3, ("/C/R/b", "/C/R/a"): 2, ("/C/R/a", "/C/R/x"): 2, ("/C/R/x", "/C/R/b"): 2}


def kilometres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def hot_spots_by_brute_force(where, counts, radius, min_photos):
    near = {p: {q: kilometres(where[p], where[q]) for q in where if kilometres(where[p], where[q]) <= radius} for p in where}
    n_near = {p: sum(counts[q] for q in near[p]) for p in where}
    core = {p for p in where if n_near[p] >= min_photos}
    spot = {}
    for p in sorted(core):
        if p not in spot:
            queue = [p]
            while queue:
                q = queue.pop()
                if q not in spot:
                    spot[q] = p
                    queue += [x for x in near[q] if x in core]
    for p in set(where) - core:
        nearest = min(((km, q) for q, km in near[p].items() if q in core), default=None)
        if nearest:
            spot[p] = spot[nearest[1]]
    return {(p, s, p in core, counts[p], n_near[p]) for p, s in spot.items()}


def test_hot_spots_equal_brute_force(spark):
    """Clusters in the open, across the date line and around a pole; places at equal coordinates."""
    rng = random.Random(6)
    where = {}
    for number, (lat, lon, spread) in enumerate([(10, 20, 0.6), (-3, 180, 0.5), (89.9, 0, 180), (48, 2, 0.2)]):
        for i in range(40):
            at = (min(90.0, lat + rng.uniform(-0.6, 0.6) * (1 if lat < 80 else 0.3)), (lon + rng.uniform(-1, 1) * spread + 180) % 360 - 180)
            where[f"p{number}{i:02}"] = at if i % 9 else where.get(f"p{number}00", at)
    counts = {p: rng.randint(1, 9) for p in where}
    rows = [place(p, *at) for p, at in where.items()] + [place("lost", None, 3.0), place("off", 95.0, 3.0), place("region", 10.0, 20.0, "8"),
                                                        place("p001", 10.0, 20.0, "8", "/A"), place("p002", None, None, "7", "/C/R/p002")]
    photos = [photo(i, "1@N", p) for i, p in enumerate([p for p, n in counts.items() for _ in range(n)] + ["lost", "off", "region", "none"])]
    found = hot_spots(spark.createDataFrame(photos + photos[:50], PHOTOS), spark.createDataFrame(rows, PLACES), 25.0, 40)
    assert {tuple(r) for r in found.collect()} == hot_spots_by_brute_force(where, counts, 25.0, 40)


def test_walk_shares_match_numpy(spark):
    """Both ways to compute them agree with the dense matrix; one node has no moves leaving it."""
    rng = random.Random(2)
    moves = {(a, b): rng.randint(1, 9) for a in range(12) for b in range(13) if a != b and rng.random() < 0.3}
    nodes = sorted({n for m in moves for n in m})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in moves.items():
        matrix[nodes.index(b), nodes.index(a)] = n
    total = matrix.sum(axis=0)
    matrix = np.where(total > 0, matrix / np.where(total > 0, total, 1), 1 / len(nodes))
    want = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        want = 0.5 * matrix @ want + 0.5 / len(nodes)
    table = spark.createDataFrame([(f"n{a}", f"n{b}", n) for (a, b), n in moves.items()], "a string, b string, n long")
    for in_memory in (1000, 0):
        found = {r["node"]: r["score"] for r in walk_shares(table, "a", "b", "n", 0.5, 1e-9, in_memory).collect()}
        assert np.allclose([found[f"n{n}"] for n in nodes], want, atol=1e-8) and len(found) == len(nodes)
    assert walk_shares(table.limit(0), "a", "b", "n").count() == 0


def test_walks_settle_in_few_steps(spark, monkeypatch):
    """Moves between all nodes mix at once; plain steps would take 150 to reach the tolerance."""
    rng = random.Random(4)
    table = spark.createDataFrame([(a, b, rng.randint(1, 9)) for a in range(20) for b in range(20) if a != b], "a int, b int, n int")
    steps, checkpoint = [], type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda self, *given: steps.append(self) or checkpoint(self, *given))
    found = walk_shares(table, "a", "b", "n", in_memory=0)
    assert len(steps) < 25
    assert found.agg({"score": "sum"}).first()[0] == pytest.approx(1, abs=1e-10)
