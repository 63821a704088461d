"""Graphs given as tables of links: what is connected, and where a random walk ends up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its least neighbour, then its smaller ones. Each is a grouped minimum and a join, so a
    node with millions of links is never held in one place, and the number of rounds grows
    with the logarithm of the longest chain. Each round ends in a reliable checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().checkpoint()
    before = None
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.join(least, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(root, "high").where("low > root").select(F.col("low").alias("high"), "root")
        pairs = smaller.union(root).toDF("high", "low").distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct())


def _shares_by_arrays(links: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """``walk_shares`` of a graph that fits in memory: columns start, node and share."""
    ends, nodes = pd.factorize(pd.concat([links["node"], links["start"]], ignore_index=True))
    node, start = np.split(ends, 2)
    share = links["share"].to_numpy()
    scores, change = np.ones(len(nodes)), np.inf
    while change > tolerance * scores.sum():
        new = 1 + np.bincount(node, weights=scores[start] * share, minlength=len(nodes))
        change, scores = np.abs(new - scores).sum(), new
    return pd.DataFrame({"node": nodes, "score": scores / scores.sum()})


def _shares_by_joins(links: DataFrame, tolerance: float) -> DataFrame:
    """``walk_shares`` of a graph of any size.

    Nodes are numbered, so a step sends numbers only, not names. After each step all scores are
    multiplied by the one factor that balances their sum. Most of the error is in that sum, so
    few steps are left.
    """
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = (links.select("node").union(links.select("start")).distinct()
             .select("node", F.monotonically_increasing_id().alias("id")).checkpoint())
    numbered = (links.join(names.toDF("start", "from"), "start").join(names.toDF("node", "to"), "node")
                .select("from", "to", "share").repartition(parts, "from").checkpoint())
    n = names.count()
    scores = names.select("id", F.lit(1.0).alias("score"))
    while True:
        came = (numbered.join(scores, F.col("from") == F.col("id")).groupBy(F.col("to").alias("id"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("came")))
        both = scores.join(came, "id", "left").fillna(0.0, ["came"]).checkpoint()
        total, moved = both.agg(F.sum("score"), F.sum("came")).first()
        factor = n / (total - moved)
        stepped = F.lit(factor) * F.col("came") + 1
        change = both.agg(F.sum(F.abs(stepped - F.lit(factor) * F.col("score")))).first()[0]
        scores = both.select("id", stepped.alias("score"))
        if change <= tolerance * factor * total:
            return scores.join(names, "id").select("node", (F.col("score") / F.lit(factor * total)).alias("score"))


def walk_shares(moves: DataFrame, start: str, end: str, weight: str, damping: float = 0.85, tolerance: float = 1e-11,
                in_memory: int = 2_000_000) -> DataFrame:
    """(node, score): the share of time that a random walk spends at each node of ``moves``.

    At each step the walk follows a move, in proportion to its weight, with probability
    ``damping``; otherwise, and from a node without moves, it jumps to any node. All jumps
    bring every node the same amount, so the scores are in proportion to the solution of
    y = damping * M y + 1, which needs no sum over all nodes in between. Steps are repeated
    until they change less than ``tolerance`` of the total.

    Each step is a join and an aggregate. A table of at most ``in_memory`` moves needs no
    cluster for that, and 150 steps over arrays take less time than a single job.
    """
    spark = moves.sparkSession
    ensure_checkpoint_dir(spark)
    leaving = moves.groupBy(F.col(start).alias("start")).agg(F.sum(weight).alias("leaving"))
    links = (moves.select(F.col(start).alias("start"), F.col(end).alias("node"), F.col(weight).alias("weight")).join(leaving, "start")
             .select("start", "node", (F.lit(damping) * F.col("weight") / F.col("leaving")).alias("share")).checkpoint())
    n_links = links.count()
    if not n_links:
        return links.select("node", F.col("share").alias("score"))
    if n_links <= in_memory:
        return spark.createDataFrame(_shares_by_arrays(links.toPandas(), tolerance))
    return _shares_by_joins(links, tolerance)
