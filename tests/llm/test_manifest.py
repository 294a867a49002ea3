"""Digests and proofs against a plain Merkle tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from seatwise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The top, and for each leaf the (before, after) of each step up."""
    nodes, ways = leaves, [[] for _ in leaves]
    held = [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        above, holds = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k in range(len(run)):
                for leaf in held[a + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest("".join(run)))
            holds.append([x for h in held[a:a + 8] for x in h])
        nodes, held = above, holds
    return nodes[0], ways


def plain(rows, received):
    """Per received row, in the order of ``rows``: what verify returns."""
    groups = {}
    for k, row in enumerate(rows):
        groups.setdefault(row[2], []).append((row[0], plain_leaf(row), k))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [plain_tree([leaf for _, leaf, _ in sorted(groups[g])]) for g in order]
    root, upper = plain_tree([top for top, _ in tops])
    out = []
    for (top, ways), above, g in zip(tops, upper, order, strict=True):
        for (doc, leaf, k), way in zip(sorted(groups[g]), ways, strict=True):
            node = plain_leaf(received[k])
            for before, after in way + above:
                node = digest(before + node + after)
            proof = digest("".join(b + a for b, a in way + above))
            out.append((doc, leaf, top, root, proof, node, node == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 700, "de": 8, None: 65, "ä": 1, "": 3},
                                   {f"l{k}": 1 + k for k in range(11)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(7 * n + 3, f"s{n % 3}" if n % 5 else None, lang, n if n % 4 else None,
             ("É Text " * (n % 4) if n % 7 else None) if n != 5 else "Long " * 60_000)
            for n, lang in enumerate(lang for lang, count in sizes.items() for _ in range(count))]
    # every third text is altered for the test
    received = [(*row[:4], row[4] and row[4].lower()) if row[0] % 3 == 0 else row for row in rows]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("part", F.lit("clash"))
    found = manifest.verify(manifest.build(frame), spark.createDataFrame(received, SCHEMA))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == plain(rows, received)


def test_odd_rows(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", "en", 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build(frame)
    asked = spark.createDataFrame([*rows, (2, "a", "en", 1, "x")], SCHEMA)
    found = sorted((r.doc_id or 0, r.leaf is None, r.verified) for r in manifest.verify(built, asked).collect())
    assert found[0] == (0, False, True) and found[-1] == (2, True, False)
    assert sum(v for i, _, v in found if i == 1) in (1, 2)  # copies of the first leaf of the id
    empty = manifest.build(frame.limit(0))
    assert empty.root is None
    assert [r.verified for r in manifest.verify(empty, frame.limit(1)).collect()] == [False]
    assert manifest.verify(built, frame.limit(0)).count() == 0
