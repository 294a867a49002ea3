"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most four bits share at least four of their
eight bytes, each at its place. An inverted index over positioned bytes
therefore finds every pair. One byte alone would list a 256th of all
fingerprints, so a posting list is keyed by three bytes at once: ``TRIPLES``
has three places inside any four. Within a list the shared bytes of a pair are
counted, pairs with at least the guaranteed number are kept, and their
differing bits verify them.

Equal fingerprints are merged first, so that exact copies cost nothing. Long
lists are cut into blocks, and every two blocks are compared by one task; what
comes out are links to one member of each linked set, never all its pairs.

Defined results for odd rows: texts that are null or have no word have the
fingerprint 0 and link like any other; documents without id are members, and a
component of them alone has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import components
from seatwise.llm.frames import free_name, staged, whole_groups

SHINGLE = 4
MAX_BITS = 4
SEED = 42
BLOCK = 4096  # fingerprints of a long posting list that are compared at once
FEW = 16  # lists up to this length are compared column by column

# The eight byte places fall into three classes; a triple lies within a class,
# or has two places in one class and the third in the next. Any four places
# contain such a triple.
_CLASSES = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [t for t in combinations(range(8), 3)
           if any(len(set(t) & set(c)) == 3 or len(set(t) & set(c)) == 2 and len(set(t) & set(d)) == 1
                  for c, d in zip(_CLASSES, _CLASSES[1:] + _CLASSES[:1], strict=True))]


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit k is set if it is set in over half of the hashes of the shingles,
    repeats included. A-Z count as a-z; words lie between ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    pieces = (line[a:b] for a, b in zip(starts, ends, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), "<u8", len(ends))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k:k + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The SimHash of a text column, as a signed long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def linked(one: np.ndarray, other: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    """Which pairs share enough positioned bytes and then differ in few bits."""
    differs = one ^ other
    shared = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = np.flatnonzero(shared >= 8 - max_bits)
    return found[np.bitwise_count(differs[found]) <= max_bits]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links from one member of each linked set to all its others. Members
    leave the list as they are reached."""
    links, rest = [], prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = linked(rest, reached.pop(), max_bits)
            links += [(root, x) for x in rest[near]]
            reached += list(rest[near])
            rest = np.delete(rest, near)
    return links


def _links_of_lists(max_bits: int):
    """Links within posting lists that arrive one after another, as rows
    (list, print) sorted by list."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(in_lists, whole_groups(batches, ["list"]))

    def in_lists(rows: pd.DataFrame) -> pd.DataFrame:
        lists, prints = rows["list"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.diff(lists, prepend=lists[:1] - 1))
        sizes = np.diff(starts, append=len(lists))
        long = np.repeat(sizes > FEW, sizes)
        few, few_lists = prints[~long], lists[~long]
        ones, others = [], []
        for step in range(1, FEW):
            same = np.flatnonzero(few_lists[step:] == few_lists[:-step])
            if not len(same):
                break
            near = same[linked(few[same], few[same + step], max_bits)]
            ones.append(few[near])
            others.append(few[near + step])
        for a, n in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
            pairs = np.array(spanning_links(prints[a:a + n], max_bits), np.uint64).reshape(-1, 2)
            ones.append(pairs[:, 0])
            others.append(pairs[:, 1])
        join = lambda x: np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64)
        return pd.DataFrame({"a": join(ones), "b": join(others)}).drop_duplicates()

    return links


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``prints`` (distinct, column
    print) differing in at most ``max_bits`` (up to 4) bits, directly or by
    way of others."""
    byte = lambda place: F.shiftrightunsigned("print", 8 * place).bitwiseAND(F.lit(0xFF))
    keys = [F.lit(k << 24).cast("long") + byte(a) * 65536 + byte(b) * 256 + byte(c)
            for k, (a, b, c) in enumerate(TRIPLES)]
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    # A list of n blocks becomes a list for every two of them.
    long = postings.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    two = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own),
                    lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own)))
    lists = postings.join(long, "key", "left").select("print", "key", F.explode(two).alias("two")).select(
        (F.col("two") * (1 << 30) + F.col("key")).alias("list"), "print")
    return lists.repartition("list").sortWithinPartitions("list").mapInPandas(
        _links_of_lists(max_bits), "a long, b long")


def near_copies(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, root, component_id) for each row of ``documents``
    (doc_id, text): its fingerprint, and the least fingerprint and doc_id that
    links can reach."""
    members = staged(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")),
                     "fingerprints")
    nodes = members.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = components(link_fingerprints(nodes.select("print"), max_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return members.join(rooted.join(least, "root"), "print").select(
        "doc_id", "print", "root", "component_id")


def drop_near_copies(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document of each component: the one with the
    least doc_id, or the least fingerprint where ids are missing. Of repeated
    rows with that id and fingerprint one stays."""
    found = near_copies(documents, shingle, max_bits)
    kept = found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "print")).alias("kept")).select("kept.*")
    own = free_name(documents, "print")
    key = F.struct("doc_id", own)
    marked = documents.withColumn(own, fingerprint(F.col("text"), shingle))
    kept = kept.select(F.struct("doc_id", F.col("print").alias(own)).alias("key"))
    return marked.join(kept, key.eqNullSafe(kept["key"]), "left_semi").dropDuplicates(
        ["doc_id", own]).drop(own)
