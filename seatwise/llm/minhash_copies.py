"""Near-duplicate documents by the overlap of their word shingles.

One pass over a text hashes its distinct shingles once and deals them into bins;
the least hash of each bin is the document's sketch. An empty bin takes the value
of a filled one, chosen in an order of its own that is the same for all
documents, so that sketches of short texts agree as often as their shingles do.
Groups of bins are the keys of buckets. Documents that share ``SHARED`` of their
shingles meet in some bucket with a chance of 0.9999.

A bucket links its members to the least of them, a star, so it costs one link for
each member whatever its size. That loses no similar pair, as links only say
which documents may belong together: within each connected group of them, the
full sets of shingles are compared. A set is taken and compared with what is left
of its group; the similar ones leave it and are compared in turn. Large groups
are cut into blocks, and every two blocks are compared by one task.

Documents with equal sets are merged first.

Defined results for odd rows: a text that is null or has no word has no shingles
and is linked with nothing; a shorter text than a shingle counts as one whole;
texts of any length are compared whole. Rows that repeat an id count as linked.
Rows without id are linked with nothing, have no component and are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.components import components
from seatwise.llm.frames import staged, whole_groups

SHINGLE = 3
SHARED = 85  # per cent of the shingles of two documents that both have
BANDS, ROWS = 24, 7  # buckets of a document, and bins that make one up
BLOCK = 8_000_000  # bytes of text of a group that are compared at once

_RNG = np.random.default_rng(13)
_BINS = BANDS * ROWS
_TURN = _RNG.permuted(np.tile(np.arange(_BINS, dtype=np.uint8), (_BINS, 1)), axis=1)  # whom an empty bin asks first
_MIX = _RNG.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of ``size`` words in a row, in order. A-Z count as a-z;
    words lie between ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    rows = max(1, len(words) - size + 1)
    out = np.full(rows, min(len(words), size), np.uint64)
    for k in range(min(len(words), size)):
        out = _stir(out + hashes[k:k + rows])
    return np.unique(out)


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The keys of the buckets of a document that has some shingles."""
    place = ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))  # hashes are sorted, and so are their bins
    filled, values = place[first], np.zeros(_BINS, np.uint64)
    values[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(_BINS), filled, assume_unique=True)
    values[empty] = values[filled[_TURN[empty][:, filled].argmin(axis=1)]]
    return _stir((_stir(values.reshape(BANDS, ROWS)) * _MIX).sum(axis=1, dtype=np.uint64)).view(np.int64)


def sketches(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, same, keys): equal ``same`` means equal shingles."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, size) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "same": [xxhash.xxh3_128_hexdigest(s) if len(s) else None for s in sets],
                "keys": [buckets(s) if len(s) else None for s in sets]})

    return documents.select("doc_id", "text").mapInPandas(
        of, "doc_id long, n_shingles long, same string, keys array<long>")


def stars(sets: DataFrame) -> DataFrame:
    """Links (a, b) from the least member of each bucket to its others, for
    ``sets`` (doc_id, keys)."""
    members = sets.select("doc_id", F.explode("keys").alias("key"))
    centres = members.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return members.join(centres, "key").select("a", F.col("doc_id").alias("b")).where("a < b").distinct()


def similar(ids: Sequence[int], sets: Sequence[np.ndarray], shared: int = SHARED) -> list[tuple[int, int]]:
    """Links that join all sets of which ``shared`` per cent are in both, directly
    or by way of others."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    seen, left, links = np.zeros(codes.max() + 1, bool), np.arange(len(ids)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        codes, reached = np.concatenate([sets[k] for k in left]), [root]
        while reached and len(left):
            one = reached.pop()
            seen[sets[one]] = True
            both = np.add.reduceat(seen[codes], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            seen[sets[one]] = False
            near = 100 * both >= shared * (sizes[one] + sizes[left] - both)
            if near.any():
                reached += left[near].tolist()
                links += [(ids[root], ids[k]) for k in left[near]]
                codes, left = codes[np.repeat(~near, sizes[left])], left[~near]
    return links


def compared(groups: DataFrame, size: int = SHINGLE, shared: int = SHARED) -> DataFrame:
    """Links (a, b) that join the similar documents of each group, for ``groups``
    (root, doc_id, text)."""
    blocks = groups.groupBy("root").agg(F.ceil(F.sum(F.octet_length("text")) / BLOCK).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    two = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own),
                    lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own)))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["root", "two"]):
            found = []
            for _, group in rows.groupby(["root", "two"], sort=False):
                sets = [(i, s) for i, t in zip(group["doc_id"], group["text"], strict=True) if len(s := shingles(t, size))]
                if len(sets) > 1:
                    found += similar(*zip(*sets, strict=True), shared)
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.join(blocks, "root", "left").select("root", F.explode(two).alias("two"), "doc_id", "text").repartition(
        "root", "two").sortWithinPartitions("root", "two").mapInPandas(links, "a long, b long")


def near_copies(documents: DataFrame, size: int = SHINGLE, shared: int = SHARED) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents``
    (doc_id, text): the number of distinct shingles, the least id that links can
    reach, and whether that is the document itself."""
    found = staged(sketches(documents, size), "sketches")
    linked = F.col("doc_id").isNotNull() & F.col("same").isNotNull()
    sets = staged(found.where(linked).groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "sets")
    maybe = components(stars(sets)).withColumnRenamed("node", "doc_id")
    # a merge join at any size: candidates grow with the documents, so they are never broadcast
    groups = staged(maybe.join(documents.select("doc_id", "text").hint("merge"), "doc_id"), "groups")
    roots = components(compared(groups, size, shared)).withColumnRenamed("node", "doc_id")
    of = staged(sets.join(roots, "doc_id", "left").select("same", F.coalesce("root", "doc_id").alias("component_id")), "of")
    columns = ["doc_id", "n_shingles", "component_id"]
    return found.where(linked).join(of, "same").select(columns).union(
        found.where(~linked).select("doc_id", "n_shingles", "doc_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
