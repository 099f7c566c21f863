"""Shared openings of conversations against plain Python, on small made-up turns cut into many shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from viewsight.llm.conversation_trie import DoubleArray, ordered_turns, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, key string, turns string"


def made_up() -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(3)
    turns = [(role, text) for role in ("user", "assistant") for text in ("a", "b", "Größe", "")]
    talks = {i: pick.choices(turns, k=pick.randrange(1, 6)) for i in range(60)}
    talks |= {i: [turns[0], turns[1], turns[2]] for i in range(100, 140)}  # a large group of copies
    talks |= {i: [turns[0], turns[1], turns[2], turns[i % 3]] for i in range(140, 150)}
    talks[200] = [turns[0]] * 300  # one very long
    return talks


def expected(talks: dict[int, list]) -> dict:
    members = defaultdict(list)
    for c, path in talks.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = {}
    for p, found in members.items():
        below = [x for x in members if x[: len(p)] == p]
        children = sum(len(x) == len(p) + 1 for x in below)
        leaves = len({x[:-1] for x in below if len(x) > len(p)})
        leaves = len(below) - leaves
        ends = ",".join(str(c) for c in sorted(found) if len(talks[c]) == len(p))
        out[min(found), len(p)] = (
            min(members[p[:-1]]) if p else None, len(found), children, leaves,
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def nodes(df) -> dict:
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard_turns", [7, 100, 1 << 18])
def test_nodes_whatever_the_size_of_a_shard(spark, shard_turns):
    talks = made_up()
    rows = [(c, i, role, text or None, "x", "y") for c, path in talks.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    turns = ordered_turns(spark.createDataFrame(rows, TURNS).repartition(4))
    turns = turns.unionByName(turns.limit(1).selectExpr("cast(300 as long) as conv_id", "slice(turns, 1, 0) as turns"))  # nobody spoke
    assert nodes(prefix_nodes(turns, shard_turns)) == expected(talks | {300: []})


def test_order_of_turns_and_odd_rows(spark):
    rows = [(1, 2, "user", "last"), (1, None, None, "first"), (1, 0, "user", None), (None, 0, "user", "nobody's"), (2, 5, "", "first"), (2, 5, "", "first")]
    found = nodes(prefix_nodes(ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    assert found == expected({1: [("", "first"), ("user", ""), ("user", "last")], 2: [("", "first"), ("", "first")]})


def test_no_conversations(spark):
    assert prefix_nodes(ordered_turns(spark.createDataFrame([], TURNS))).collect() == []


def test_children_find_free_places():
    trie, pick = DoubleArray(4), np.random.default_rng(1)
    parents, seen = [0], {0}
    for _ in range(300):
        parent, turns = parents.pop(0), np.unique(pick.integers(0, 500, pick.integers(1, 9)))
        trie.add(np.full(len(turns), parent), turns)
        places = trie.step(np.full(len(turns), parent), turns).tolist()
        assert len(places) == len(turns) and not seen & set(places)
        seen |= set(places)
        parents += places
