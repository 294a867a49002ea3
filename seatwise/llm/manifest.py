"""A Merkle manifest of a dataset, and proofs that rows still belong to it.

Each row is a leaf: the SHA-256 of its columns. The leaves of a group (of
documents: a language), in the order of their ids, are hashed eight at a time
until one node is left, and the nodes of all groups, in the order of the groups,
likewise up to the root. Whoever knows the root can check any row.

The manifest is a content-addressed graph: records lead from a node's digest to
the digests of its children. To prove rows, requests descend from the root. At
each record the next octal digit of a row's rank selects a child, and the
unselected children are collected as a segment of the path. Requests that take
the same way travel as one. The reversed segments lead from the leaf back to the
root.

Ranks are running counts over ranges of the ids, so no group is gathered in one
task, and a node never has more than eight children.

Defined results for odd rows: a null column has a mark of its own, which no
value has; texts of any length are hashed whole; a null group is a group and
comes first, and null ids come first within it. Rows that share an id are
leaves of their own, ordered by digest; a row received under that id is checked
against the first of them. Rows whose id the manifest doesn't have aren't
verified and have nulls. The root of an empty dataset is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import staged
from seatwise.llm.ordering import laid_out, running

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 8  # children of a node
SEGMENTS = "array<struct<before:string,after:string>>"


@dataclass
class Manifest:
    """``leaves`` (id, leaf, tree, at): the place of each row. ``groups`` and
    ``rows`` hold the nodes over the groups and over the rows of each group."""

    columns: tuple[str, ...]
    key: str
    leaves: DataFrame
    rows: Nodes
    groups: Nodes

    @property
    def root(self) -> str | None:
        top = self.groups.tops.first()
        return top["digest"] if top else None


@dataclass
class Nodes:
    """Trees over leaves: ``levels[k]`` has the nodes k + 1 steps above the leaves,
    ``tops`` (tree, digest, height) the top of each tree."""

    levels: list[DataFrame]
    tops: DataFrame


def row_digest(*columns: str) -> Column:
    """The SHA-256 of columns, each with its length in bytes before it."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def grow(leaves: DataFrame) -> Nodes:
    """The nodes over ``leaves`` (tree, at, last, digest), numbered from 0 to
    ``last`` in each tree."""
    levels, nodes = [], leaves
    tops = leaves.where("last = 0").select("tree", "digest", F.lit(0).alias("height"))
    last = leaves.agg(F.max("last")).first()[0] or 0
    while last:
        nodes = nodes.where("last > 0").groupBy(
            "tree", F.expr(f"at div {FAN}").alias("at"), F.expr(f"last div {FAN}").alias("last")).agg(
            F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("children"))
        nodes = staged(nodes.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        levels.append(nodes)
        tops = tops.union(nodes.where("last = 0").select("tree", "digest", F.lit(len(levels))))
        last //= FAN
    return Nodes(levels, tops)


def build(documents: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id",
          group: str = "lang") -> Manifest:
    """The manifest of ``documents``, in trees by ``group`` and ordered by ``key``."""
    leaves = staged(documents.select(F.col(key).alias("id"), F.col(group).alias("of"),
                                     row_digest(*columns).alias("leaf")), "leaves")
    sizes = laid_out(leaves.groupBy("of").agg((F.count("*") - 1).alias("last")), "of")
    sizes = staged(running(sizes, [], ["of"], {"n": F.lit(1)}).select(
        F.col("of").alias("_of"), "last", (F.col("n") - 1).alias("tree")), "groups")
    placed = leaves.join(sizes, F.col("of").eqNullSafe(F.col("_of"))).select("id", "leaf", "tree", "last")
    placed = running(laid_out(placed, "tree", "id", "leaf"), ["tree"], ["id", "leaf"], {"n": F.lit(1)})
    placed = staged(placed.select("id", "leaf", "tree", "last", (F.col("n") - 1).alias("at")), "leaves")
    rows = grow(placed.select("tree", "at", "last", F.col("leaf").alias("digest")))
    n = sizes.count()
    groups = grow(rows.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                   F.lit(n - 1).cast("long").alias("last"), "digest"))
    return Manifest(columns, key, placed, rows, groups)


def descend(nodes: Nodes, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, at, ...), whose leaves are known by their place, with
    the ``top`` of their tree and the ``path`` from the root down to them.
    ``starts`` (tree, path) leads from the root to each top."""
    wanted = [requests]
    for _ in nodes.levels:
        wanted.append(staged(wanted[-1].select("tree", F.expr(f"at div {FAN}").alias("at")).distinct(), "wanted"))
    tops = nodes.tops.join(starts, "tree").select(
        "tree", F.lit(0).cast("long").alias("at"), "digest", F.col("digest").alias("top"), "path", "height")
    reached = tops.where(F.col("height") == len(nodes.levels)).drop("height")
    for height in range(len(nodes.levels), 0, -1):
        records = nodes.levels[height - 1].select("digest", "children").distinct()
        digit = F.pmod("at", F.lit(FAN)).cast("int")
        segment = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("before"),
                           F.array_join(F.slice("children", digit + 2, FAN), "").alias("after"))
        below = reached.join(records, "digest").withColumnRenamed("at", "above").join(
            wanted[height - 1].withColumn("above", F.expr(f"at div {FAN}")), ["tree", "above"]).select(
            *wanted[height - 1].columns, F.col("children")[digit].alias("digest"), "top",
            F.concat("path", F.array(segment)).alias("path"))
        single = tops.where(F.col("height") == height - 1).select("tree", "at", "digest", "top", "path")
        reached = below.unionByName(wanted[height - 1].join(single, ["tree", "at"]))
    return reached if nodes.levels else requests.join(reached, ["tree", "at"])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the path to it."""
    return F.aggregate(F.reverse(path), leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def verify(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Whether each row of ``received`` is the one that ``manifest`` has under its
    id: (id, leaf, subroot, root, proof_sha256, folded_root, verified), the id
    under its own name. ``leaf`` is the manifest's; ``proof_sha256`` is the hash
    of all siblings on the way up."""
    first = manifest.leaves.groupBy("id").agg(F.min(F.struct("tree", "at", "leaf")).alias("place")).select(
        F.col("id").alias("_id"), "place.*")
    asked = received.select(F.col(manifest.key).alias("id"), row_digest(*manifest.columns).alias("claimed")).join(
        first, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id")
    asked = staged(asked, "requests")
    none = F.array().cast(SEGMENTS)
    ways = descend(manifest.groups, manifest.groups.tops.select("tree", none.alias("path")),
                   manifest.rows.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at")))
    ways = staged(ways.select(F.col("at").alias("tree"), "path"), "ways")
    found = descend(manifest.rows, ways, asked.where("tree is not null"))
    proof = F.array_join(F.transform(F.reverse("path"), lambda s: F.concat(s["before"], s["after"])), "")
    root = F.lit(manifest.root).cast("string")
    known = found.select("id", "leaf", F.col("top").alias("subroot"), root.alias("root"),
                         F.sha2(proof, 256).alias("proof_sha256"),
                         folded(F.col("claimed"), F.col("path")).alias("folded_root"))
    unknown = asked.where("tree is null").select("id", "leaf", *(
        x.cast("string").alias(name) for name, x in (("subroot", F.lit(None)), ("root", root),
                                                     ("proof_sha256", F.lit(None)), ("folded_root", F.lit(None)))))
    return known.union(unknown).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).withColumnRenamed("id", manifest.key)
