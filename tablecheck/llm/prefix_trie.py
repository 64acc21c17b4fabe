"""How much conversations share: a trie of their common beginnings.

Every distinct sequence of first turns is a node.  Turns become numbers, conversations with
the same turns become one weighted row, and Spark deals the rows out in ranges of their
turns.  A task turns each portion of its range into a matrix of turn ids, padded with zeros
and sorted, and marks where a row first differs from the one above; up to each depth these
marks are the starts of the nodes, over which sums and minima are taken.

Only nodes on the first or last path of a portion can reach into another portion.  Their
partial figures are added up and joined into the tree in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import checkpointed

#: Most cells in a matrix of turn ids, unless a single conversation is longer.
CELLS = 2 ** 21
#: Stand for "no conversation" and for a conversation without an id; both come after all ids.
NONE, UNNAMED = 2 ** 63 - 1, 2 ** 63 - 2

NODE = "conv long, depth long, parent long, n_convs long, n_children long, n_leaves long, saved long, ended long"
PART = f"{NODE}, words long, key binary, parent_key binary"


class Trie(NamedTuple):
    """``nodes`` of the trie, and ``members``: each conversation's id with its ``ending``.

    Conversations have the same ``ending`` exactly when all their turns are equal.
    """

    nodes: DataFrame
    members: DataFrame


def turn_ids(turns: Column) -> Column:
    """128 bits for each turn's role and text, and the number of words in the text."""
    def one(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("role", "text"))
        return F.struct(F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                        F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long").alias("words"))

    return F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), one)


def _portions(lengths: np.ndarray) -> Iterator[slice]:
    """Consecutive rows whose padded matrix has at most CELLS cells, or single rows."""
    start, longest = 0, 0
    for row, length in enumerate(lengths.tolist()):
        longest = max(longest, length)
        if row > start and (row + 1 - start) * longest > CELLS:
            yield slice(start, row)
            start, longest = row, length
    yield slice(start, len(lengths))


def _path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each beginning of a path, the empty one included."""
    keys = [b"\0" * 16]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def portion_nodes(lengths: np.ndarray, turns: np.ndarray, words: np.ndarray, convs: np.ndarray, first: np.ndarray) -> Iterator[pd.DataFrame]:
    """The nodes of one portion of distinct paths, deepest first.

    ``turns`` holds two numbers for each turn of one path after the other.  ``convs`` and
    ``first`` are the number and the smallest id of each path's conversations.  Nodes on
    the first and last path have a ``key``, and their figures leave out all such nodes.
    """
    n, depth = len(lengths), int(lengths.max())
    present = np.arange(depth) < lengths[:, None]
    (a, code_a), (b, code_b) = (np.unique(part, return_inverse=True) for part in turns.T)
    ids, spoken = np.zeros((n, depth), "i8"), np.zeros((n, depth), "i8")
    ids[present] = np.unique(code_a * len(b) + code_b, return_inverse=True)[1] + 1
    spoken[present] = words
    order = np.lexsort(ids.T[::-1]) if depth else np.arange(n)
    starts = np.cumsum(lengths) - lengths
    edges = [_path_keys(turns[starts[row]:starts[row] + lengths[row]]) for row in (order[0], order[-1])]
    ids, spoken, lengths, convs, first = ids[order], spoken[order], lengths[order], convs[order], first[order]

    changed = np.ones((n, depth + 1), bool)
    changed[1:, 0] = False
    changed[1:, 1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    leaves, saved, below = np.zeros(n, "i8"), np.zeros(n, "i8"), np.zeros(n, "i8")
    for d in range(depth, -1, -1):
        at = np.flatnonzero(changed[:, d])
        there = lengths[at] >= d
        key = np.full(len(at), None, object)
        for place, path in zip((0, -1), edges):
            if there[place]:
                key[place] = path[d]
        inner = there & pd.isnull(key)
        n_convs, children = np.add.reduceat(convs, at), np.add.reduceat(below, at)
        own = (n_convs - 1) * (spoken[at, d - 1] if d else 0)
        leaves[at] += inner & (children == 0)
        saved[at] += np.where(inner, own, 0)
        node = {
            "conv": np.minimum.reduceat(first, at), "depth": np.full(len(at), d), "parent": np.full(len(at), NONE), "n_convs": n_convs,
            "n_children": children, "n_leaves": np.add.reduceat(leaves, at), "saved": np.add.reduceat(saved, at),
            "ended": np.where(lengths[at] == d, first[at], NONE), "words": spoken[at, d - 1] if d else np.zeros(len(at), "i8"), "key": key,
            "parent_key": np.full(len(at), None, object)}
        if d:
            above = np.flatnonzero(changed[:, d - 1])
            parent = np.searchsorted(above, at, side="right") - 1
            node["parent"] = np.minimum.reduceat(first, above)[parent]
            for place, path in zip((0, len(above) - 1), edges):
                if len(path) >= d:
                    node["parent_key"][parent == place] = path[d - 1]
        below[:] = 0
        below[at[inner]] = 1
        yield pd.DataFrame({name: values[there] for name, values in node.items()})


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted distinct paths, portion by portion."""
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (x.split() for x in PART.split(", "))])
    for batch in batches:
        if not batch.num_rows:
            continue
        path, convs, first = batch.columns
        lengths, flat = path.value_lengths().to_numpy(zero_copy_only=False).astype("i8"), path.flatten()
        a, b, words = (part.to_numpy(zero_copy_only=False) for part in flat.flatten())
        ends = np.cumsum(lengths)
        for rows in _portions(lengths):
            turns = slice(ends[rows.start] - lengths[rows.start], ends[rows.stop - 1])
            for nodes in portion_nodes(lengths[rows], np.stack([a[turns], b[turns]], axis=1), words[turns],
                                       convs.to_numpy()[rows], first.to_numpy()[rows]):
                yield pa.RecordBatch.from_pandas(nodes, schema=schema, preserve_index=False)


def join_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Edge nodes whose parts have been added up, with their figures carried up the tree."""
    edges = edges.sort_values("depth", ascending=False, ignore_index=True)
    place = {key: i for i, key in enumerate(edges["key"])}
    parent = np.array([place.get(key, -1) for key in edges["parent_key"]])
    depth, conv = edges["depth"].to_numpy(), edges["conv"].to_numpy()
    children, leaves, saved = edges["n_children"].to_numpy().copy(), np.zeros(len(edges), "i8"), np.zeros(len(edges), "i8")
    own = ((edges["n_convs"] - 1) * edges["words"]).to_numpy()
    bounds = np.flatnonzero(np.diff(depth, prepend=depth[0] + 1, append=-1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        leaves[start:end] += children[start:end] == 0
        saved[start:end] += own[start:end]
        if depth[start]:
            for total, part in ((children, 1), (leaves, leaves[start:end]), (saved, saved[start:end])):
                np.add.at(total, parent[start:end], part)
    return edges.assign(n_children=children, n_leaves=edges["n_leaves"] + leaves, saved=edges["saved"] + saved,
                        parent=np.where(parent < 0, NONE, conv[parent]))


def build_trie(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> Trie:
    """The trie of the conversations in ``chats``, one row each, with their turns in order.

    ``turns_col`` is an array of (role, text).  Nodes have the columns

    - ``id_col``: the smallest id of the node's conversations; with ``depth`` it names the node
    - ``parent``: the same of the node above, null for the root
    - ``n_convs``: conversations that start with the node's turns
    - ``n_children``, ``n_leaves``: nodes right below, and nodes without children from here down
    - ``saved_tokens``: words that needn't be read again if shared turns are read once, from here down
    - ``ended``: the smallest id of the conversations that end here, null if none does

    Null roles and texts are empty, and a null or empty list of turns ends at the root.  Rows
    without an id count, but name a node only where no other does, as null.  Repeated rows
    count each; without rows there is no node.  Ids are whole numbers, and a conversation's
    turn ids, not its texts, must fit in a task's memory.
    """
    named = F.coalesce(F.col(id_col).cast("long"), F.lit(UNNAMED)).alias("conv")
    chats = checkpointed(chats.select(named, turn_ids(F.col(turns_col)).alias("path")))
    paths = checkpointed(chats.groupBy("path").agg(F.count("*").alias("convs"), F.min("conv").alias("first")))
    ranges = paths.repartitionByRange("path").sortWithinPartitions("path")
    parts = checkpointed(ranges.mapInArrow(_range_nodes, PART))

    least = lambda *names: [F.min(name).alias(name) for name in names]
    total = lambda *names: [F.sum(name).alias(name) for name in names]
    edges = parts.where("key is not null").groupBy("key").agg(
        *least("conv", "depth", "parent"), *total("n_convs", "n_children", "n_leaves", "saved"), *least("ended", "words", "parent_key"))
    edges = checkpointed(edges.groupBy().applyInPandas(join_edges, PART))
    above = edges.select(F.col("key").alias("parent_key"), F.col("conv").alias("edge"))
    inner = parts.where("key is null").join(above, "parent_key", "left").withColumn("parent", F.coalesce("edge", "parent"))

    known = lambda name: F.when(F.col(name) < UNNAMED, F.col(name))
    columns = [name.split()[0] for name in NODE.split(", ")]
    nodes = inner.select(columns).unionByName(edges.select(columns)).select(
        known("conv").alias(id_col), "depth", known("parent").alias("parent"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), known("ended").alias("ended"))
    ending = F.struct(F.xxhash64(F.lit(0), "path").alias("a"), F.xxhash64(F.lit(1), "path").alias("b"))
    return Trie(nodes, chats.select(known("conv").alias(id_col), ending.alias("ending")))


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id and a digest of all ids of each ending; rows come sorted by ending and id."""
    def told(groups: list[tuple[int, "hashlib._Hash"]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([first for first, _ in groups], pa.int64()),
                                           pa.array([digest.hexdigest() for _, digest in groups], pa.string())], ["ended", "ends_sha256"])

    open_ending, groups = None, []
    for batch in batches:
        ids, ending = batch.column(0).to_numpy(), np.stack([part.to_numpy() for part in batch.column(1).flatten()], axis=1)
        starts = np.flatnonzero(np.r_[True, (ending[1:] != ending[:-1]).any(axis=1)]) if len(ids) else []
        for start, members in zip(starts, np.split(ids, starts[1:]) if len(ids) else []):
            text = ",".join(map(str, members.tolist()))
            if groups and tuple(ending[start]) == open_ending:
                groups[-1][1].update(f",{text}".encode())
            else:
                open_ending = tuple(ending[start])
                groups.append((int(members[0]), hashlib.sha256(text.encode())))
        yield told(groups[:-1])
        groups = groups[-1:]
    yield told(groups)


def with_digests(trie: Trie, id_col: str = "conv_id") -> DataFrame:
    """The trie's nodes with ``ends_sha256``: a digest of the ids, in order, of the conversations that end there.

    The ids of equal conversations pass through one task, sorted, without being held there.
    """
    members = trie.members.where(F.col(id_col).isNotNull()).repartition("ending").sortWithinPartitions("ending", id_col)
    digests = members.select(id_col, "ending").mapInArrow(_digest_groups, "ended long, ends_sha256 string")
    return trie.nodes.join(digests, "ended", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
