"""The trie of conversations against one built by hand-written loops."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riskloom.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[other] for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(spark, conversations):
    rows = [(conv, place, role, text) for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rows += [(conv, None, None, None) for conv in conversations]
    return spark.createDataFrame(rows, "conv_id long, position int, role string, text string").repartition(3)


def order(row):
    return tuple((value is None, value) for value in row)


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, shard):
    # made-up chat turns: few different ones, so that beginnings are shared
    draw = random.Random(5)
    conversations = {conv: [(draw.choice(("user", "assistant")), draw.choice(("", "hi", "é", "why?"))) for _ in range(draw.randrange(6))]
                     for conv in draw.sample(range(-5, 500), 120)}
    conversations[1000] = conversations[1001] = [("user", "hi")] * 40  # a long one, twice
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 5)
    trie = prefix_trie.conversation_trie(rows_of(spark, conversations))
    assert trie.columns == list(COLUMNS)
    assert sorted(map(tuple, trie.collect()), key=order) == sorted(brute_force(conversations), key=order)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, 1, None, None, 7), (1, 2, "user", "a", 7), (2, 1, "", "", 7), (2, 2, "user", "a", 7), (2, 2, "user", "a", 7),
            (None, 1, "user", "a", 7), (3, None, None, None, 7)]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, depth int")  # a column name of the result
    found = sorted(map(tuple, prefix_trie.conversation_trie(turns).collect()), key=order)
    same = [("", ""), ("user", "a")]
    assert found == sorted(brute_force({1: same, 2: [*same, ("user", "a")], 3: []}), key=order)
    assert prefix_trie.conversation_trie(turns.where("false")).count() == 0


def test_very_long_turns(spark):
    long = "wörd " * 200_000
    found = prefix_trie.conversation_trie(rows_of(spark, {1: [("user", long)], 2: [("user", long)], 3: [("user", long + "x")]}))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found.collect()) == [(0, 3, 1_200_000), (1, 1, 0), (1, 2, 1_200_000)]
