"""Exact search for the vectors with the highest inner products, with M-trees.

Inner products are no distances, so vectors get one more component that brings all of them
to the same norm; the nearest vectors to a query by Euclidean distance are then those with
the highest inner products.

An M-tree keeps vectors in pages. A page's node knows a routing vector, the radius that
covers everything below it, and each entry its distance to the routing vector. A search
opens pages best first: always the one that could still hold the highest score. By the
triangle inequality the stored distances bound an entry's score before its own distance is
computed, and a search ends when no page left can beat the results at hand. Bounds only
ever save work, results are those of a full comparison.

Vectors are dealt to shards with a tree each. Queries go to the shards in blocks, and their
best results of every shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE = 256
FANOUT = 16
SLACK = 1e-6


class MTree:
    """An M-tree over the rows of an integer matrix, with ties broken by least id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        norms = (self.vectors**2).sum(axis=1)
        self.norm = float(norms.max(initial=0))
        self.points = np.column_stack([self.vectors, np.sqrt(self.norm - norms)])
        # Of each node: routing point, radius, distance to the parent's routing point, least id, children or rows.
        self.routing: list[np.ndarray] = []
        self.radius: list[float] = []
        self.to_parent: list[float] = []
        self.least: list[int] = []
        self.children: list[list[int]] = []
        self.rows: list[np.ndarray] = []
        self.row_distance: list[np.ndarray] = []
        if len(ids):
            self._add(np.arange(len(ids)), None)

    def _add(self, rows: np.ndarray, parent: np.ndarray | None) -> int:
        """Build the node of some rows, and all nodes below it."""
        centre = self.points[rows].mean(axis=0)
        route = self.points[rows[((self.points[rows] - centre)**2).sum(axis=1).argmin()]]
        distance = np.sqrt(((self.points[rows] - route)**2).sum(axis=1))
        node = len(self.routing)
        self.routing.append(route)
        self.radius.append(float(distance.max()))
        self.to_parent.append(0.0 if parent is None else float(np.sqrt(((route - parent)**2).sum())))
        self.least.append(int(self.ids[rows].min()))
        self.children.append([])
        self.rows.append(rows if len(rows) <= PAGE else rows[:0])
        self.row_distance.append(distance if len(rows) <= PAGE else distance[:0])
        if len(rows) > PAGE:
            self.children[node] = [self._add(part, route) for part in self._split(rows)]
        return node

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Deal rows to the nearest of some far-apart members; equal vectors by order of id."""
        points = self.points[rows]
        seeds, nearest, owner = 0, np.full(len(rows), np.inf), np.zeros(len(rows), int)
        at = 0
        while seeds < FANOUT and nearest.max() > 0:
            distance = ((points - points[at])**2).sum(axis=1)
            closer = distance < nearest
            owner[closer], nearest[closer] = seeds, distance[closer]
            seeds, at = seeds + 1, int(nearest.argmax())
        parts = [rows[owner == i] for i in range(seeds)]
        if len(parts) == 1 or max(map(len, parts)) == len(rows):
            return np.array_split(rows[np.argsort(self.ids[rows], kind="stable")], min(FANOUT, -(-len(rows) // PAGE)))
        return parts

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of each query's ``k`` best rows; row -1 where there are fewer.

        All queries search side by side. In each round a query opens its most promising page,
        then the next two, four and so on, so that many queries share the work on a page.
        """
        n, nodes = len(queries), len(self.routing)
        if not nodes or not n:
            return np.full((n, k), -1), np.zeros((n, k), np.int64)
        queries = queries.astype(np.float64)
        square = (queries**2).sum(axis=1) + self.norm
        # One number ranks results: the score, then the smaller id.
        unit = 1 << len(self.ids).bit_length()
        by_id = np.argsort(self.ids, kind="stable")
        tie = np.empty(len(by_id), np.int64)
        tie[by_id] = unit - 1 - np.arange(len(by_id))
        none = np.iinfo(np.int64).min
        best = np.full((n, k), none)
        worst = best[:, 0].copy()
        page_tie = tie[by_id[np.searchsorted(self.ids[by_id], np.array(self.least))]]
        # The best result a waiting page could hold; none once opened, or before its parent is.
        could = np.full((n, nodes), none)
        to_route = np.zeros((n, nodes))

        def distances(who: np.ndarray, points: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(square[who][:, None] - 2 * (queries[who] @ points[:, :-1].T), 0))

        def bound(who: np.ndarray, distance: np.ndarray, ties: np.ndarray) -> np.ndarray:
            score = np.floor((square[who][:, None] - np.maximum(distance, 0)**2) / 2 + SLACK)
            return score.astype(np.int64) * unit + ties

        everyone = np.arange(n)
        to_route[:, :1] = distances(everyone, self.routing[0][None, :])
        could[:, :1] = bound(everyone, to_route[:, :1] - self.radius[0], page_tie[:1])
        going, width = everyone, 1
        while len(going):
            pages = np.argpartition(could[going], -width, axis=1)[:, -width:]
            hopeful = could[going[:, None], pages] > worst[going][:, None]
            who_all, page = np.repeat(going, hopeful.sum(axis=1)), pages[hopeful]
            going = going[hopeful.any(axis=1)]
            width = min(2 * width, nodes)
            order = np.argsort(page, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(page[order])) + 1) if len(order) else []:
                node, who = int(page[part[0]]), who_all[part]
                could[who, node] = none
                inner = bool(self.children[node])
                entries = np.array(self.children[node]) if inner else self.rows[node]
                stored = np.array([self.to_parent[c] for c in entries]) if inner else self.row_distance[node]
                radius = np.array([self.radius[c] for c in entries]) if inner else 0.0
                ties = page_tie[entries] if inner else tie[entries]
                nearest = np.abs(to_route[who, node][:, None] - stored) - radius
                worth = (bound(who, nearest, ties) > worst[who][:, None]).any(axis=0)
                if not worth.any():
                    continue
                entries, ties = entries[worth], ties[worth]
                if inner:
                    found = distances(who, np.stack([self.routing[c] for c in entries]))
                    to_route[np.ix_(who, entries)] = found
                    could[np.ix_(who, entries)] = bound(who, found - radius[worth], ties)
                    continue
                result = np.rint(queries[who] @ self.vectors[entries].T).astype(np.int64) * unit + ties
                result[query_ids[who][:, None] == self.ids[entries]] = none
                best[who] = np.partition(np.concatenate([best[who], result], axis=1), -k, axis=1)[:, -k:]
                worst[who] = best[who].min(axis=1)
        best = np.sort(best, axis=1)[:, ::-1]
        rows = np.where(best > none, by_id[(unit - 1 - best % unit) % len(by_id)], -1)
        return rows, best // unit


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id",
                       vector: str = "vector", shard_rows: int = 1 << 14, query_rows: int = 1 << 13) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` highest inner products, rank from 1.

    ``vector`` holds arrays of integers, ``queries`` says which rows are queries. Candidates
    are all rows but those with the query's own id; ties go to the smaller id. Null vectors,
    vectors with a null component and rows without an id take no part. Of vectors of unequal
    length the shorter one counts as ending in zeros. With fewer than ``k`` candidates, all
    are returned.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & F.forall(vector, lambda x: x.isNotNull())).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<int>").alias("vector"), queries.alias("asks"))
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    n_shards, n_blocks = max(1, -(-n // shard_rows)), max(1, -(-asking // query_rows))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    stored = rows.select(deal(n_shards).alias("shard"), every(n_blocks).alias("block"), F.lit(False).alias("asking"), "id", "vector")
    asked = rows.where("asks").select(every(n_shards).alias("shard"), deal(n_blocks).alias("block"), F.lit(True).alias("asking"), "id", "vector")

    def search(group: pa.Table) -> pa.Table:
        ids, matrix = group["id"].to_numpy(), _matrix(group["vector"], width or 0)
        asks = group["asking"].to_numpy()
        found, scores = MTree(ids[~asks], matrix[~asks]).search(ids[asks], matrix[asks], k)
        at = found >= 0
        return pa.table({
            "query_id": pa.array(np.repeat(ids[asks], at.sum(axis=1)), pa.int64()),
            "vec_id": pa.array(ids[~asks][found[at]], pa.int64()),
            "score": pa.array(scores[at].astype(np.int64))})

    found = stored.union(asked).groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, in steps of 1/64 per component."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("int"))
    return top_inner_products(embeddings.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
