"""Fingerprints and groups against plain versions."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seatwise.llm import near_copies
from seatwise.llm.near_copies import (TRIPLES, drop_near_copies, link_fingerprints, simhash,
                                      spanning_links)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def plain_groups(prints, bits=4):
    return groups(prints, [(a, b) for a, b in combinations(prints, 2)
                           if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits])


def test_any_four_places_contain_a_triple():
    assert len(TRIPLES) == 20
    assert all(any(set(t) <= set(four) for t in TRIPLES) for four in combinations(range(8), 4))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "É a b  C\td e f g " * 9])
def test_simhash(text):
    assert simhash(text) % (1 << 64) == plain_simhash(text)


def cloud(rng, centres, size):
    """Signed fingerprints near a few centres."""
    out = set()
    for c in (rng.getrandbits(64) for _ in range(centres)):
        for _ in range(size):
            x = c
            for _ in range(rng.randint(0, 5)):
                x ^= 1 << rng.randrange(64)
            out.add(x - (1 << 64) if x >> 63 else x)
    return sorted(out)


def test_spanning_links_reach_the_same_groups():
    prints = cloud(random.Random(1), 5, 60)
    links = spanning_links(np.array(prints, np.int64).view(np.uint64), 4)
    signed = [tuple(int(x) - (1 << 64) if int(x) >> 63 else int(x) for x in pair) for pair in links]
    assert groups(prints, signed) == plain_groups(prints)


@pytest.mark.parametrize("block", [8, 4096])
def test_links_of_crowded_and_lone_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    prints = cloud(random.Random(2), 12, 40) + cloud(random.Random(3), 200, 1)
    rows = spark.createDataFrame([(p,) for p in set(prints)], "print long")
    links = [tuple(r) for r in link_fingerprints(rows).collect()]
    assert groups(sorted(set(prints)), links) == plain_groups(sorted(set(prints)))


def test_groups_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (3, text.upper()), (3, text.upper()), (9, "other words stand here"), (None, None),
            (7, ""), (None, "only one without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("x"))
    found = {(r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (None, 7), (7, 7), (None, None)}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([text.upper(), "other words stand here", "",
                                                             "only one without id"])
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_groups_without_id_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "v w x y z")], "doc_id long, text string")
    assert drop_near_copies(docs).count() == 2
