"""The prefix trie of a table of conversations: which turns they share, and what sharing saves.

Conversations that start alike can share the work on their common turns. Every distinct
beginning is a node of the trie, with its subtree's totals.

The trie is built in pieces (a burst trie). A container holds the rest of all conversations
below one head. Containers start with everything below the root; those with too many turns
burst: the turns that all of a container shares become its head, and the next turn deals the
conversations to new containers. What remains is small enough to be sorted and swept into
nodes, many containers side by side. Heads then take up the totals of what is below them,
deepest first. Equal conversations are one row with a count throughout, so that copies
neither burst containers nor meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir, scratch_path

# Turns are written as digests of ID characters, one after the other; the root is a turn without text.
ID = 32
ROOT = "0" * ID
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, head string")
SWEPT = ["container", "ids", "chars", "depth", "above", "head", "n_convs", "conv_id", "ends",
         "n_children", "n_leaves", "saved_tokens"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, chars): each conversation as the root and its turns' digests and lengths."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("id"), F.length(text).alias("chars")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.concat(F.lit(ROOT), F.array_join(F.transform("said", lambda t: t["id"]), "")).alias("ids"),
                       F.concat(F.array(F.lit(0)), F.transform("said", lambda t: t["chars"])).alias("chars"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from sorted rows of parts of its conversation ids."""
    key, found = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(found, ends=found["ends"].hexdigest())] if found else [], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())])
    for batch in batches:
        done = []
        for sequence, conv_id, n_convs, listed in zip(*(c.to_pylist() for c in batch.columns)):
            if sequence != key:
                if found:
                    done.append(dict(found, ends=found["ends"].hexdigest()))
                key, found = sequence, {"conv_id": conv_id, "n_convs": 0, "ends": hashlib.sha256()}
            elif found["n_convs"]:
                found["ends"].update(b",")
            found["n_convs"] += n_convs
            found["ends"].update(listed.encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    yield closed()


def _distinct(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence once, with its smallest conversation, their number and a digest of their ids.

    Ids are first joined in ranges of 1,024, so that no list grows with the number of copies.
    """
    listed = sequences.groupBy(F.md5("ids").alias("sequence"), F.expr("shiftright(conv_id, 10)").alias("part")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("listed"))
    ends = (listed.repartition("sequence").sortWithinPartitions("sequence", "part")
            .select("sequence", "conv_id", "n_convs", "listed").mapInArrow(_ends, "conv_id long, n_convs long, ends string"))
    return ends.join(sequences, "conv_id")


def _shared(one: Column, other: Column) -> Column:
    """How many turns two sequences have in common from their start."""
    places = F.sequence(F.lit(0), (F.greatest(F.length(one), F.length(other)) / ID).cast("int"))
    turn = lambda ids, i: F.substr(ids, (i * ID + 1).cast("int"), F.lit(ID))
    differ = F.transform(places, lambda i: (turn(one, i) == turn(other, i)) & (turn(one, i) != ""))
    return (F.array_position(differ, False) - 1).cast("int")


def _burst(rows: DataFrame, container_turns: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The containers that are small enough, and the heads of each round."""
    small, heads = [], []
    while True:
        sizes = rows.groupBy("container").agg(
            F.sum(F.size("chars")).alias("turns"), F.min(F.struct("ids", "chars")).alias("least"), F.max("ids").alias("greatest"),
            F.first("depth").alias("depth"), F.first("above").alias("above"), F.first("head").alias("head"),
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).where(F.col("turns") > container_turns)
        large = _stored(sizes.withColumn("shared", _shared(F.col("least.ids"), F.col("greatest"))), "heads")
        if large.isEmpty():
            return [*small, rows], heads
        small.append(rows.join(large.select("container"), "container", "left_anti"))
        opened = rows.join(large.select("container", "shared", F.col("conv_id").alias("top")), "container")
        length = F.col("shared") * ID
        ended = opened.where(F.length("ids") == length).select("container", "ends")
        heads.append(large.join(ended, "container", "left").select(
            "container", F.substr("least.ids", F.lit(1), length).alias("ids"),
            F.slice("least.chars", F.lit(1), F.col("shared")).alias("chars"), "depth", "above", "head", "n_convs", "conv_id",
            F.coalesce("ends", F.lit(NO_ENDS)).alias("ends")))
        rest = F.substr("ids", length + 1)
        rows = _stored(opened.where(F.length("ids") > length).select(
            F.md5(F.concat("container", F.substr("ids", length + 1, F.lit(ID)))).alias("container"), rest.alias("ids"),
            F.slice("chars", F.col("shared") + 1, F.size("chars")).alias("chars"), (F.col("depth") + F.col("shared")).alias("depth"),
            F.col("top").alias("above"), F.col("container").alias("head"), "n_convs", "conv_id", "ends"), "containers")


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    """The nodes of whole containers from their sorted sequences."""
    nodes, path = [], []
    last_container, last_ids = None, ""
    for container, ids, chars, depth, above, head, n_convs, conv_id, ends, n_children, n_leaves, saved in rows:
        alike = 0
        if container == last_container:
            while ids[alike * ID:(alike + 1) * ID] == last_ids[alike * ID:(alike + 1) * ID]:
                alike += 1
        last_container, last_ids = container, ids
        del path[alike:]
        for place in range(alike, len(chars)):
            parent = path[-1] if path else None
            path.append({"conv_id": conv_id, "depth": depth + place, "parent": parent, "parent_conv_id": above, "n_convs": 0,
                         "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "ends_sha256": NO_ENDS,
                         "head": None if parent else head, "chars": chars[place]})
            nodes.append(path[-1])
        end = path[-1]
        end |= {"n_convs": n_convs, "ends_sha256": ends, "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved}
        for node in path:
            node["conv_id"] = min(node["conv_id"], conv_id)
    for node in reversed(nodes):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if parent := node["parent"]:
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            for total in ("n_convs", "n_leaves", "saved_tokens"):
                parent[total] += node[total]
    names = [c.split()[0] for c in NODE.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([n[c] for n in nodes], pa.string() if c in ("ends_sha256", "head") else pa.int64()) for c in names], names)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers; a container waits until its last row has come."""
    waiting = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(waiting) >= 1000 and row[0] != waiting[-1][0]:
                yield _nodes(waiting)
                waiting = []
            waiting.append(row)
    yield _nodes(waiting)


def _swept(rows: DataFrame) -> DataFrame:
    dealt = rows.repartition("container").sortWithinPartitions("container", "ids").select(*SWEPT)
    return _stored(dealt.mapInArrow(_sweep, NODE), "nodes")


def _below(nodes: DataFrame) -> DataFrame:
    """What the containers below each head add up to."""
    return nodes.where(F.col("head").isNotNull()).groupBy(F.col("head").alias("container")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = 10_000) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_ids, which
    need not have turns. ``conv_id`` is a node's smallest conversation and ``n_convs`` their
    number. ``n_leaves`` counts the subtree's nodes without children; ``saved_tokens`` adds up,
    over the subtree, the characters of each node's last text once for every conversation but
    one. ``ends_sha256`` digests the ascending, comma-joined ids of the conversations that end
    at the node.

    Turns are taken in order of ``turn`` (null first); those that tie all stay, in the order of
    a digest of role and text. Null roles and texts are empty. Rows without a conversation id
    belong to no conversation. Other columns are ignored. No conversations make no nodes.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    sequences = _stored(_sequences(turns, conversations), "sequences")
    everything = _distinct(sequences).select(
        F.lit(ROOT).alias("container"), "ids", "chars", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("above"),
        F.lit(None).cast("string").alias("head"), "n_convs", "conv_id", "ends")
    small, heads = _burst(_stored(everything, "containers"), container_turns)
    nothing = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    found = [_swept(reduce(DataFrame.unionByName, small).select("*", *nothing))]
    below = _below(found[0])
    for round_heads in reversed(heads):
        totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
        found.append(_swept(round_heads.join(below, "container", "left").select(*round_heads.columns, *totals)))
        below = below.unionByName(_below(found[-1])).groupBy("container").agg(
            *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return reduce(DataFrame.unionByName, found).drop("head")
