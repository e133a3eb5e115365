"""The trie of conversation prefixes against a plain version, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from hrlake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def made_up_turns() -> list[tuple]:
    """Many conversations with few different turns, so that they share beginnings; some turns are NULL or repeated."""
    rnd = random.Random(8)
    rows = []
    for conversation in range(300):
        common = conversation % 3 == 0
        for turn in range(rnd.randrange(1, 7)):
            text = "hello" if common and turn < 2 else rnd.choice(["a", "é", "", None, "longer text"])
            rows.append((conversation, turn if turn or rnd.random() < .9 else None, rnd.choice(["user", None]) if turn > 2 else "user", text, "x"))
    rows += [(400, None, None, None, "x"), (401, 1, "user", "b", "x"), (401, 1, "user", "a", "x"), (401, 1, "user", "a", "x"), (None, 1, "user", "a", "x")]
    return rows + [(500, i, "user", "on and on", "x") for i in range(1500)]


def expected(rows: list[tuple], others: list[int]) -> list[tuple]:
    whole: dict[int, list] = {i: [] for i in others}
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            whole.setdefault(conversation, []).append((turn is not None, turn or 0, role or "", text or ""))
    members: dict[tuple, list] = {}
    for conversation in sorted(whole):
        path = tuple(t[2:] for t in sorted(whole[conversation]))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conversation, len(path) == depth))
    children: dict[tuple, list] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[c] for c in children[node])
    return sorted((m[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(i) for i, last in m if last).encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize(("shard", "queue"), [(10_000, 1_000_000), (20, 3), (1, 2)])
def test_every_node_matches_a_plain_version(spark, monkeypatch, shard, queue):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "QUEUE_LENGTH", queue)
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    others = spark.createDataFrame([(1,), (600,), (601,), (601,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, others).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == expected(made_up_turns(), [600, 601])


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queue_spills_and_keeps_order():
    rnd = random.Random(1)
    queue, messages = prefix_trie.MessageQueue(10), [(rnd.randrange(40), i) for i in range(1000)]
    for message in messages:
        queue.push(message)
    taken = [m for key in range(40) for m in queue.take((key,))]
    assert sorted(taken) == sorted(messages) and [m[0] for m in taken] == sorted(m[0] for m in messages)
