"""The trie of conversation beginnings against a dictionary of prefixes; the conversations are made up for the tests."""

import random
from collections import defaultdict

import pytest

from hourvault.llm import prefix_trie


@pytest.mark.parametrize("range_turns", [1 << 15, 10])
def test_nodes_and_ends(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rng = random.Random(4)
    said = {c: [("user" if t % 2 else None, rng.choice(["hello  there", "a b c", None, ""])) for t in range(rng.randrange(6))]
            for c in range(-5, 120)}
    said[7] = [("user", "again and again")] * 400
    rows = [(c, t if t else None, role, text, "x", 0) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 0)],
                                  "conv_id long, turn int, role string, text string, part string, path int")
    nodes, ends = prefix_trie.shared_prefixes(turns, spark.createDataFrame([(c,) for c in said], "conv_id long"))
    members, stop = defaultdict(list), defaultdict(list)
    for c, conversation in sorted(said.items()):
        whole = tuple((role or "", text or "") for role, text in conversation)
        stop[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
    children = defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    got = [tuple(r) for r in nodes.select(columns).collect()]
    assert len(got) == len(members)
    assert set(got) == {(of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node],
                         saved[node]) for node, of in members.items()}
    found = defaultdict(list)
    for r in ends.orderBy("part").collect():
        found[r["conv_id"], r["depth"]] += r["ends"]
    assert found == {(members[node][0], len(node)): of for node, of in stop.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = prefix_trie.shared_prefixes(turns)
    assert nodes.count() == ends.count() == 0 == prefix_trie.ends_digests(ends).count()
