"""The trie of shared beginnings against counting every prefix one by one."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecheck.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def counted(chats):
    """Rows as ``with_digests`` returns them, from a dictionary of all prefixes."""
    chats = [(conv, tuple((role or "", text or "") for role, text in turns or [])) for conv, turns in chats]
    convs, below = defaultdict(list), defaultdict(set)
    for conv, turns in chats:
        for depth in range(len(turns) + 1):
            convs[turns[:depth]].append(conv)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(convs, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = (len(convs[node]) - 1) * words + sum(saved[child] for child in below[node])
    rows = []
    for node, members in convs.items():
        ends = sorted(conv for conv, turns in chats if turns == node)
        rows.append((min(members), len(node), min(convs[node[:-1]]) if node else None, len(members), len(below[node]),
                     leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def built(chats):
    nodes = prefix_trie.with_digests(prefix_trie.build_trie(chats))
    columns = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((tuple(row) for row in nodes.select(columns).collect()), key=lambda row: row[:2])


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations(spark, seed):
    """Few different turns, so that many conversations share beginnings or are equal."""
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["yes", "no it is", "", "a b c d"]))
    chats = [(conv, [turn() for _ in range(draw.choice([0, 1, 2, 3, 5, 8]))]) for conv in draw.sample(range(-500, 500), 400)]
    assert built(spark.createDataFrame(chats, SCHEMA).repartition(5)) == counted(chats)


def test_one_conversation_holds_most_turns_and_one_is_very_common(spark):
    long = [("user", f"turn {i % 7}") for i in range(3000)]
    chats = [(0, long), (1, long[:2000]), (2, long[:-1] + [("user", "other")])]
    chats += [(conv, [("user", "turn 0"), ("assistant", "hello there")]) for conv in range(3, 300)]
    assert built(spark.createDataFrame(chats, SCHEMA)) == counted(chats)


def test_nulls_and_repeated_rows(spark):
    chats = [(5, None), (6, []), (7, [(None, None), ("user", "a")]), (7, [("", ""), ("user", "a")]), (8, [("user", "é b c")])]
    frame = spark.createDataFrame(chats, SCHEMA).withColumns({name: F.lit(1) for name in ("path", "key", "conv", "depth")})
    rows = built(frame)
    assert [row[:6] for row in rows] == [(5, 0, None, 5, 2, 2), (7, 1, 5, 2, 1, 1), (7, 2, 7, 2, 0, 1), (8, 1, 5, 1, 0, 1)]
    assert rows[0][6] == 1 and rows[2][7] == hashlib.sha256(b"7,7").hexdigest()


def test_conversations_without_an_id_name_a_node_only_alone(spark):
    chats = [(None, [("user", "a")]), (None, [("user", "b")]), (3, [("user", "b")])]
    nodes = prefix_trie.build_trie(spark.createDataFrame(chats, SCHEMA)).nodes.collect()
    assert sorted((row.depth, row.n_convs, row.conv_id or -1, row.parent or -1) for row in nodes) == [(0, 3, 3, -1), (1, 1, -1, 3), (1, 2, 3, 3)]


def test_no_conversations_give_no_node(spark):
    assert built(spark.createDataFrame([], SCHEMA)) == []


def test_portions_bound_the_padded_matrix():
    lengths = np.array([3, 1, prefix_trie.CELLS + 5, 2, 2, prefix_trie.CELLS // 2, 1, 1])
    portions = list(prefix_trie._portions(lengths))
    assert [row for rows in portions for row in range(rows.start, rows.stop)] == list(range(len(lengths)))
    assert all(rows.stop - rows.start == 1 or (rows.stop - rows.start) * lengths[rows].max() <= prefix_trie.CELLS for rows in portions)
