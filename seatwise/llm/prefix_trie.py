"""The trie of conversation prefixes, with totals over its subtrees.

A node stands for one sequence of first turns and is named by its depth and the
least id among the conversations that begin with it. Prefixes are compared by
running sums of 128-bit digests of their turns and places, so a conversation
never has to be gathered.

Totals over subtrees come from a centroid decomposition. The centroid of a
component is its deepest node whose subtree holds half of the component's weight
or more; the nodes from there up to the top are those with that much below them.
Without its centroid, a component falls into parts of half its weight at most.
What the centroid's subtree holds is added up once and credited to the nodes
above it, and the parts are split in turn. A long chain thus takes as few turns
as a bushy tree. Components that are small enough for one task are summed there.

Defined results for odd rows: a null role or text is empty; null turns come
first, and turns with the same number are ordered by their digests, so repeated
rows are turns of their own; texts of any length count whole. Turns without a
conversation are left out. Conversations without turns are members of the root
if they are named. No conversations give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import staged, whole_groups
from seatwise.llm.ordering import laid_out, running

SMALL = 4096  # weight of a component that one task sums
IDS = 8192  # range of conversation ids that are joined as one piece of text
SUMS = ["key0", "key1", "key2", "key3"]
VALUES = ["leaves", "saved"]
NODE = ["conv_id", "depth"]
TOP = ["top_id", "top_depth"]


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, bytes) for each turn of ``turns`` (conv_id, turn,
    role, text): equal keys mean equal turns up to that depth. ``bytes`` is the
    size of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
        .alias("content"), F.octet_length(text).cast("long").alias("bytes"))
    laid = laid_out(rows, "conv_id", "turn", "content")
    placed = staged(running(laid, ["conv_id"], ["turn", "content"], {"depth": F.lit(1)}), "placed")
    digest = F.sha2(F.concat_ws(":", "depth", "content"), 256)
    part = {key: F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k, key in enumerate(SUMS)}
    return running(placed, ["conv_id"], ["depth"], part).select("conv_id", "depth", F.struct(*SUMS).alias("key"), "bytes")


def rollup(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``nodes`` (conv_id, depth, parent_conv_id, weight, and ``VALUES``) with each
    value added up over the node's subtree. ``weight`` is known for whole
    subtrees: the node's own, at least 1, and that of all nodes below.
    ``paths`` (conv_id, depth, node, above) names the node of each conversation
    at each depth and the one above it."""
    top = nodes.where("depth = 0").first()
    if top is None:
        return nodes.drop("weight")
    state = nodes.withColumns({"top_id": F.lit(top["conv_id"]), "top_depth": F.lit(0).cast("long"),
                               **{f"more_{v}": F.lit(0).cast("long") for v in VALUES}})
    columns = [*NODE, "parent_conv_id", "weight", *TOP, *VALUES, *(f"more_{v}" for v in VALUES)]
    small, whole = [], []
    while True:
        state = staged(state.select(columns), "components")
        # disjoint components of this weight: at most the total weight / SMALL rows
        large = staged(state.groupBy(TOP).agg(F.max("weight").alias("all")).where(F.col("all") > SMALL), "large")
        small.append(state.join(large, TOP, "left_anti"))
        if large.isEmpty():
            break
        state = state.join(large, TOP).withColumn("over", F.col("weight") * 2 >= F.col("all"))
        centroids = staged(state.where("over").groupBy(TOP).agg(F.max(F.struct("depth", "conv_id")).alias("c")).select(
            *TOP, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_id")), "centroids")
        state = state.join(centroids, TOP).withColumn("next", F.when(F.col("depth") > F.col("c_depth"), F.col("c_depth") + 1))
        branch = paths.select(F.col("conv_id").alias("p_id"), F.col("depth").alias("p_depth"), "node", "above")
        state = state.join(branch, (F.col("conv_id") == F.col("p_id")) & (F.col("next") == F.col("p_depth")), "left")
        state = state.withColumn("is_c", (F.col("conv_id") == F.col("c_id")) & (F.col("depth") == F.col("c_depth")))
        state = staged(state.withColumn("under", F.coalesce(F.col("above") == F.col("c_id"), F.lit(False))), "split")
        below = state.where("is_c or under").groupBy(TOP).agg(
            *(F.sum(v).alias(f"c_{v}") for v in VALUES), F.max(F.when(F.col("is_c"), F.col("weight"))).alias("c_weight"))
        state = state.join(below, TOP)
        credit = {f"more_{v}": F.col(f"more_{v}") + F.when(F.col("over"), F.col(f"c_{v}")).otherwise(0) for v in VALUES}
        whole.append(state.where("is_c").withColumns(credit))
        state = state.where("not is_c").withColumns({
            **credit, "weight": F.col("weight") - F.when(F.col("over"), F.col("c_weight")).otherwise(0),
            "top_id": F.when(F.col("under"), F.col("node")).otherwise(F.col("top_id")),
            "top_depth": F.when(F.col("under"), F.col("next")).otherwise(F.col("top_depth"))})
    rest = small[0]
    for part in small[1:]:
        rest = rest.union(part)
    named = [*NODE, "parent_conv_id", *VALUES]
    out = rest.repartition(*TOP).sortWithinPartitions(*TOP, F.desc("depth")).mapInPandas(
        summed, nodes.select(named).schema)
    for part in whole:
        out = out.union(part.select(*NODE, "parent_conv_id", *(F.col(f"more_{v}").alias(v) for v in VALUES)))
    return out


def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole components, each from its deepest nodes up."""
    for rows in whole_groups(batches, TOP):
        place = {node: k for k, node in enumerate(zip(rows["conv_id"], rows["depth"], strict=True))}
        inner = (rows["conv_id"] != rows["top_id"]) | (rows["depth"] != rows["top_depth"])
        above = [place[p, d - 1] if i else -1
                 for p, d, i in zip(rows["parent_conv_id"], rows["depth"], inner, strict=True)]
        totals = {}
        for value in VALUES:
            total = rows[value].tolist()
            for k, parent in enumerate(above):
                if parent >= 0:
                    total[parent] += total[k]
            totals[value] = total + rows[f"more_{value}"].to_numpy()
        yield rows[[*NODE, "parent_conv_id"]].assign(**totals)


def id_digests(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of the ids of ``members``
    (conv_id, depth, member), joined by commas in ascending order. The ids are
    joined piece by piece and hashed as a stream, however many a node has."""
    pieces = members.groupBy(*NODE, F.floor(F.col("member") / IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            whole = []
            for *at, ids in zip(batch["conv_id"], batch["depth"], batch["ids"], strict=True):
                if at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    whole.append((*node, digest.hexdigest()))
                node, digest = at, sha256(ids.encode())
            yield pd.DataFrame(whole, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([[*node, digest.hexdigest()]])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInPandas(
        hashed, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text):

    - conv_id, depth: the least conversation that begins with these turns, and
      their number; parent_conv_id: the parent's conv_id;
    - n_convs, n_children, n_leaves: conversations that begin with them, nodes
      right below, and nodes without children in the subtree;
    - saved_tokens: bytes of text in the subtree that needn't be read again when
      shared turns are read once;
    - ends_sha256: digest of the ids of the conversations that end here.

    ``conversations`` (conv_id) names conversations that may have no turns."""
    rows = staged(prefixes(turns), "prefixes")
    lengths = rows.groupBy("conv_id").agg(F.max("depth").alias("length"))
    if conversations is not None:
        named = conversations.select("conv_id", F.lit(0).cast("long").alias("length")).where("conv_id is not null")
        lengths = lengths.union(named).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = staged(lengths, "lengths")
    # below a node: all later turns of its members
    found = rows.join(lengths, "conv_id").groupBy("depth", "key").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    found = staged(found, "found")
    root = lengths.agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"),
                       F.sum(F.col("length") + 1).alias("weight")).where("n_convs > 0")
    least = F.lit(root.select("node").first()[0] if not lengths.isEmpty() else None).cast("long")
    steps = rows.join(found.select("depth", "key", "node"), ["depth", "key"]).select("conv_id", "depth", "node")
    steps = staged(steps, "steps")
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("above"))
    paths = staged(steps.join(above, NODE, "left").withColumn("above", F.coalesce("above", least)), "paths")
    nodes = found.select(F.col("node").alias("conv_id"), "depth", "n_convs", "bytes", "weight").join(
        paths.select(*NODE, F.col("above").alias("parent_conv_id")), NODE)
    nodes = nodes.unionByName(root.select(
        F.col("node").alias("conv_id"), F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("bytes"),
        "weight", F.lit(None).cast("long").alias("parent_conv_id")))
    nodes = staged(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, NODE, "left").fillna(0, "n_children"), "nodes")
    totals = rollup(nodes.select(*NODE, "parent_conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"),
                                 ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), paths)
    ends = lengths.join(paths, (lengths["conv_id"] == paths["conv_id"]) & (F.col("length") == F.col("depth")), "left").select(
        F.coalesce("node", least).alias("conv_id"), F.col("length").alias("depth"), lengths["conv_id"].alias("member"))
    return nodes.join(totals.drop("parent_conv_id"), NODE).join(id_digests(ends), NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
