"""The prefix tree against one built turn by turn, with shards small enough to cut through its nodes."""

import hashlib
import random

import pytest

from churnscope.llm import conversation_trie as module
from churnscope.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, note string"


def plainly(turns, convs=()):
    rows = {}
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            rows.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows.get(c, []))) for c in {*rows, *convs}}
    members = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(talk[:depth], []).append(conv)
    children = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (own + sum(below[c][0] for c in children[node]), sum(below[c][1] for c in children[node]) or 1)
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        up = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), up, len(convs), len(children[node]), below[node][1], below[node][0], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def talks(seed):
    """Made-up chat turns; few different ones, so that many conversations begin alike."""
    rng = random.Random(seed)
    rows = []
    for conv in range(1, 300):
        for turn in range(rng.choice([1, 1, 2, 3, 5, 9])):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "ab"[: rng.choice([1, 1, 1, 2])] * 3, "x"))
    rows += [(conv, turn, "user", "hello", None) for conv in range(300, 420) for turn in range(3)]  # equal conversations
    rows += [(500, turn, "user", "ab" * (turn % 3), None) for turn in range(400)]
    rows += [(501, None, None, None, None), (501, 1, "user", None, None), (None, 1, "user", "x", None), (502, 1, "", "", None)]
    return rows + [(conv, 1, "user", "again", None) for conv in (503, 503, 504, 504)]


@pytest.mark.parametrize("shard,cells", [(250_000, 1 << 22), (300, 1000), (40, 50)])
def test_equals_tree_built_turn_by_turn(spark, monkeypatch, shard, cells):
    monkeypatch.setattr(module, "SHARD_SIZE", shard)
    monkeypatch.setattr(module, "MATRIX_CELLS", cells)
    rows, silent = talks(shard), [600, 601, 5]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in [*silent, None]], "conv_id long")).collect()
    expected = plainly(rows, silent)
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_empty_and_turnless(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    got = prefix_trie(none, spark.createDataFrame([(3,), (4,)], "conv_id long")).collect()
    assert {tuple(r) for r in got} == plainly([], [3, 4])
