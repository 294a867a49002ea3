"""Groups of similar documents against all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import minhash_copies
from tests.llm.test_near_copies import groups


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(docs):
    sets = {i: s for i, t in docs.items() if (s := plain_set(t))}
    near = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return groups(docs, near)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


def corpus(seed, texts=12, copies=25):
    """Texts and copies with a few to many changed words, copies of copies too."""
    rng, docs = random.Random(seed), {}
    for _ in range(texts):
        family = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 5, 12, 60, 200]))]]
        for _ in range(copies):
            old = rng.choice(family)
            family.append(edited(rng, old, rng.randrange(1 + len(old) // 20)))
        docs.update((rng.randrange(10 ** 9), " ".join(f)) for f in family)
    return docs


@pytest.mark.parametrize(("seed", "block"), [(1, 8_000_000), (2, 4000)])
def test_groups_equal_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(minhash_copies, "BLOCK", block)
    docs = corpus(seed)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("root", F.lit("clash"))
    found = minhash_copies.near_copies(frame).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(docs)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(plain_set(t)) for i, t in docs.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_buckets_agree_as_often_as_shingles_do():
    rng, met = np.random.default_rng(5), 0
    for n in [7, 20, 50, 400] * 50:
        union = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        apart = max(1, round(n * 0.15))
        one, other = np.delete(union, slice(0, apart // 2)), np.delete(union, slice(apart // 2, apart))
        met += bool(np.isin(minhash_copies.buckets(one), minhash_copies.buckets(other)).any())
    assert met >= 198


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(150_000))
    rows = [(9, None), (8, ""), (7, " \t\n"), (6, "Two words"), (5, "two WORDS"), (4, "two"), (None, "two words"), (None, None),
            (3, long), (2, long + " more"), (1, "É é x"), (10, "é é x"), (11, "a b c d"), (11, "a b c d"), (11, "e f g h")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in minhash_copies.near_copies(frame).collect()),
                   key=str)
    assert found == sorted([
        (9, 0, 9, True), (8, 0, 8, True), (7, 0, 7, True), (6, 1, 5, False), (5, 1, 5, True), (4, 1, 4, True),
        (0, 1, None, True), (0, 0, None, True), (3, 149_998, 2, False), (2, 149_999, 2, True), (1, 1, 1, True),
        (10, 1, 10, True), (11, 2, 11, True), (11, 2, 11, True), (11, 2, 11, True)], key=str)
    assert minhash_copies.near_copies(frame.limit(0)).count() == 0
