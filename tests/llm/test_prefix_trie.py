"""The trie and its totals against a plain one."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seatwise.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """{conv_id: [(role, text), ...]} to the rows of the trie."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out = []

    def visit(node):
        below = [visit(child) for child in children.get(node, [])]
        leaves = sum(b[0] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved = own + sum(b[1] for b in below)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below), leaves, saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
        return leaves, saved

    if conversations:
        visit(())
    return out


def made(seed, n, words, longest):
    """Conversations made up for the test; few words make them share prefixes."""
    rng = random.Random(seed)
    return {rng.randrange(10 ** 6): [(rng.choice("ab"), "é" * rng.randrange(words)) for _ in range(rng.randrange(longest))]
            for _ in range(n)}


@pytest.mark.parametrize(("small", "conversations"), [
    (20, made(1, 120, 2, 7)), (4096, made(2, 60, 3, 4)), (4096, {4: []}),
    (30, {5: [("a", "x")] * 90, 9: [("a", "x")] * 60, 3: [("a", "x")] * 30 + [("b", "y")]})])
def test_trie(spark, monkeypatch, small, conversations):
    monkeypatch.setattr(prefix_trie, "SMALL", small)
    monkeypatch.setattr(prefix_trie, "IDS", 1000)
    rows = [(c, k * 3, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("clash"))
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    key = lambda r: r[:2]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain(conversations), key=key)


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, None, "a", "first"), (1, 2, None, None), (1, 2, None, None), (2, 1, "a", "first"), (2, 2, "", ""),
            (2, 3, "", long), (3, 1, "a", "first"), (3, 5, "", ""), (3, 6, "", long), (None, 1, "a", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    one = [("a", "first"), ("", "")]
    expected = plain({1: [*one, ("", "")], 2: [*one, ("", long)], 3: [*one, ("", long)]})
    found = prefix_trie.prefix_trie(turns).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
