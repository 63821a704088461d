"""Distributed learners behind array-column interfaces: a random forest and MLlib's neural network.

Inputs and outputs stay plain array columns; conversion to MLlib vectors happens only at
the estimator boundary.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, factorial, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SENT_ROWS = 1024
SPLIT_CELLS = 1 << 21


def _as_vectors(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.transform(col, lambda x: x.cast("double"))))


@dataclass(frozen=True)
class Forest:
    """Trees in common arrays: tree ``i`` starts at node ``i``, and a right child follows its left one.

    ``feature`` is -1 at leaves; rows with values up to ``threshold`` go left.
    """

    count: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    label: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree."""
        at = np.tile(np.arange(self.count), (len(rows), 1))
        row, tree = np.nonzero(self.feature[at] >= 0)
        while len(row):
            node = at[row, tree]
            node = self.left[node] + (rows[row, self.feature[node]] > self.threshold[node])
            at[row, tree] = node
            inner = self.feature[node] >= 0
            row, tree = row[inner], tree[inner]
        return at

    @property
    def trees(self) -> list[Tree]:
        return [Tree(self, i) for i in range(self.count)]


@dataclass(frozen=True)
class Tree:
    forest: Forest
    root: int

    def predict(self, features) -> float:
        node, forest = self.root, self.forest
        while forest.feature[node] >= 0:
            node = forest.left[node] + int(features[int(forest.feature[node])] > forest.threshold[node])
        return float(forest.label[node])


def _draws(keys: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often each tree's bootstrap draws each row: Poisson numbers that depend on key, tree and seed only."""
    steps = np.random.default_rng(seed).integers(1 << 63, size=trees, dtype=np.uint64)
    mixed = keys.astype(np.uint64)[:, None] ^ steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    below = np.cumsum([np.exp(-1) / factorial(i) for i in range(12)])
    return np.searchsorted(below, (mixed >> np.uint64(11)) / 2.0**53, side="right").astype(np.uint8)


def _choices(rng: np.random.Generator, nodes: int, width: int) -> np.ndarray:
    """For every node, different positions to split on, as many as the square root of the width."""
    found = rng.integers(width, size=(nodes, ceil(sqrt(width))))
    while True:
        ordered = np.sort(found, axis=1)
        again = np.flatnonzero((ordered[:, 1:] == ordered[:, :-1]).any(axis=1))
        if not len(again):
            return found.astype(np.int32)
        found[again] = rng.integers(width, size=(len(again), found.shape[1]))


def _best_split(values: np.ndarray, weights: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray] | None:
    """Column, threshold and class weights on both sides of the split with the least Gini impurity.

    ``weights`` has a column for each class. Every value present can be a split point.
    """
    total, best, found = weights.sum(axis=0), -1.0, None
    columns = max(1, SPLIT_CELLS // weights.size)
    for start in range(0, values.shape[1], columns):
        part = values[:, start:start + columns]
        order = np.argsort(part, axis=0, kind="stable")
        part = np.take_along_axis(part, order, axis=0)
        left = weights[order[:-1]].cumsum(axis=0)
        right = total - left
        purity = (left ** 2).sum(axis=2) / left.sum(axis=2) + (right ** 2).sum(axis=2) / right.sum(axis=2)
        purity[part[1:] == part[:-1]] = -1
        i, j = np.unravel_index(purity.argmax(), purity.shape) if purity.size else (0, 0)
        if purity.size and purity[i, j] > best:
            best = purity[i, j]
            found = start + int(j), (float(part[i, j]) + float(part[i + 1, j])) / 2, left[i, j], right[i, j]
    return found


def random_forest(train: DataFrame, col: str, label: str = "label", trees: int = 150, max_depth: int = 30,
                  seed: int = 42, key: str | None = None) -> Forest:
    """Random forest grown to purity or ``max_depth``; each split looks at the square root of the positions.

    All trees grow together, a level in each job. Rows stay where they are and send only the
    values that their nodes look at, so what is shuffled grows with the rows and not with the
    nodes. The driver keeps the trees. Labels are whole numbers from 0. The bootstrap draws rows
    by ``key``, or by their values without one.
    """
    rows = train.select(F.xxhash64(key or col).alias("key"), F.col(col).alias("x"), F.col(label).cast("int").alias("y"))
    counts = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    if not counts:
        raise ValueError("a forest needs training rows")
    width, classes, n = len(rows.first()["x"]), max(counts) + 1, sum(counts.values())
    # Every level visits every partition, so there are no more of them than the rows need.
    rows = rows.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, n // 8192)).persist(StorageLevel.MEMORY_AND_DISK)
    kind = np.dtype(to_arrow_type(rows.schema["x"].dataType.elementType).to_pandas_dtype())
    buckets = max(64, n // 1000)
    rng = np.random.default_rng(seed)
    forest = Forest(trees, np.full(trees, -1), np.zeros(trees), np.zeros(trees, np.int64),
                    np.full(trees, min(counts, key=lambda y: (-counts[y], y))))
    growing = np.arange(trees if len(counts) > 1 else 0)

    def sender(forest: Forest, growing: np.ndarray, looked_at: np.ndarray):
        place = np.full(len(forest.feature), -1)
        place[growing] = np.arange(len(growing))

        def send(batches):
            for whole in batches:
                for start in range(0, whole.num_rows, SENT_ROWS):
                    batch = whole.slice(start, SENT_ROWS)
                    x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                    drawn = _draws(batch["key"].to_numpy(), trees, seed)
                    at = place[forest.leaves(x)]
                    row, tree = np.nonzero((at >= 0) & (drawn > 0))
                    node = at[row, tree]
                    order = np.argsort(node % buckets, kind="stable")
                    row, tree, node = row[order], tree[order], node[order].astype(np.int32)
                    labels, times = batch["y"].to_numpy()[row].astype(np.int32), drawn[row, tree]
                    bucket, first = np.unique(node % buckets, return_index=True)
                    spans = [slice(a, b) for a, b in zip(first, [*first[1:], len(node)])]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": pa.array(bucket, pa.int32()),
                        "node": pa.array([node[s].tobytes() for s in spans], pa.binary()),
                        "label": pa.array([labels[s].tobytes() for s in spans], pa.binary()),
                        "times": pa.array([times[s].tobytes() for s in spans], pa.binary()),
                        "x": pa.array([x[row[s][:, None], looked_at[node[s]]].tobytes() for s in spans], pa.binary())})
        return send

    def split(sent: pd.DataFrame) -> pd.DataFrame:
        node, labels, times, x = (np.frombuffer(b"".join(sent[c]), t) for c, t in
                                  (("node", np.int32), ("label", np.int32), ("times", np.uint8), ("x", kind)))
        order = np.argsort(node, kind="stable")
        nodes, first = np.unique(node[order], return_index=True)
        x, found = x.reshape(len(node), -1), []
        for number, own in zip(nodes, np.split(order, first[1:])):
            weights = np.zeros((len(own), classes))
            weights[np.arange(len(own)), labels[own]] = times[own]
            best = _best_split(x[own], weights)
            if best:
                column, threshold, *sides = best
                found.append((number, column, threshold, *(int(s.argmax()) for s in sides), *(bool((s > 0).sum() > 1) for s in sides)))
        return pd.DataFrame(found, columns=["node", "column", "threshold", "left", "right", "left_mixed", "right_mixed"])

    for _ in range(max_depth):
        if not len(growing):
            break
        looked_at = _choices(rng, len(growing), width)
        sent = rows.mapInArrow(sender(forest, growing, looked_at), "bucket int, node binary, label binary, times binary, x binary")
        found = sent.groupBy("bucket").applyInPandas(split, "node int, column int, threshold double, left int, right int, "
                                                            "left_mixed boolean, right_mixed boolean").toPandas().sort_values("node")
        node, children = growing[found["node"]], len(forest.feature) + 2 * np.arange(len(found))
        forest.feature[node] = looked_at[found["node"], found["column"]]
        forest.threshold[node], forest.left[node] = found["threshold"], children
        added = 2 * len(found)
        forest = Forest(trees, np.append(forest.feature, np.full(added, -1)), np.append(forest.threshold, np.zeros(added)),
                        np.append(forest.left, np.zeros(added, np.int64)),
                        np.append(forest.label, found[["left", "right"]].to_numpy(np.int64).ravel()))
        growing = len(forest.feature) - added + np.flatnonzero(found[["left_mixed", "right_mixed"]].to_numpy(bool).ravel())
    rows.unpersist()
    return forest


def majority_vote(model: Forest, rows: DataFrame, col: str) -> DataFrame:
    """Rows with the class most trees vote for in ``prediction``; ties go to the least class."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("int")
    def vote(vectors: pd.Series) -> pd.Series:
        found = [np.empty(0, np.int32)]
        for start in range(0, len(vectors), SENT_ROWS):
            votes = shared.value.label[shared.value.leaves(np.stack(vectors.iloc[start:start + SENT_ROWS].to_numpy()))]
            counts = np.stack([(votes == c).sum(axis=1) for c in range(int(votes.max()) + 1)], axis=1)
            found.append(counts.argmax(axis=1).astype(np.int32))
        return pd.Series(np.concatenate(found))

    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).withColumn("prediction", vote(col))


def neural_network(train: DataFrame, col: str, target_size: int, label: str = "label",
                   hidden: tuple[int, ...] = (64,), max_iter: int = 100, seed: int = 42):
    """Feed-forward network with sigmoid hidden layers and a softmax output, trained by L-BFGS.

    In every step each partition sends gradients as large as the network, so there is one
    partition for each core and not more with more rows.
    """
    width = train.select(F.max(F.size(col))).first()[0]
    mlp = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="_y",
                                         layers=[width, *hidden, target_size], maxIter=max_iter,
                                         seed=seed, blockSize=128, solver="l-bfgs")
    data = _as_vectors(train, col).withColumn("_y", F.col(label).cast("double"))
    return mlp.fit(data.select("_vec", "_y").coalesce(train.sparkSession.sparkContext.defaultParallelism))


def predict_classes(model, rows: DataFrame, col: str) -> DataFrame:
    """Rows with ``prediction`` (int) and ``probability`` (array) columns added."""
    out = model.transform(_as_vectors(rows, col)).drop("prediction")
    out = out.withColumn("_p", vector_to_array("probability")).drop("probability", "_vec", "rawPrediction")
    best = F.array_position("_p", F.array_max("_p")) - 1
    return out.withColumn("prediction", best.cast("int")).withColumnRenamed("_p", "probability")
