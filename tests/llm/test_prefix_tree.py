"""The tree of common beginnings on made-up conversations, against a plain restatement."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from podium.llm import prefix_tree


def _restate(turns: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv, rows in turns.items():
        for d in range(len(rows) + 1):
            members[rows[:d]].append(conv)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    leaf = lambda node: not any(len(o) == len(node) + 1 for o in below[node])
    size = lambda node: len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if turns[c] == node)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), sum(len(o) == len(node) + 1 for o in below[node]),
             sum(map(leaf, below[node])), sum((len(members[o]) - 1) * size(o) for o in below[node]), hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("height", [2, 16])
def test_every_node(spark, height):
    draw = random.Random(height)
    turns = {c: tuple((draw.choice(["user", ""]), draw.choice(["yes", "é"])) for _ in range(draw.randint(0, 7))) for c in range(60)}
    long = tuple(("user", "again") for _ in range(20))
    turns |= {60: long, 61: long[:19], 62: long + (("user", ""),), 63: long}
    rows = [(c, i if i else None, role or None, text, "extra") for c, t in turns.items() for i, (role, text) in enumerate(t)] + [(None, 1, "user", "nobody's", "extra")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    every = spark.createDataFrame([(c,) for c in turns] * 2, "conv_id long")
    got = prefix_tree.build_tree(table, every, height).collect()
    expected = _restate(turns)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.build_tree(empty).count() == 0
    assert [tuple(r)[:4] for r in prefix_tree.build_tree(empty, spark.createDataFrame([(7,)], "conv_id long")).collect()] == [(7, 0, None, 1)]
