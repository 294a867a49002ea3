"""Approximate nearest neighbours by multi-probe p-stable hashing.

Hash tables cut the space into buckets: a few projections on normally
distributed directions are shifted and divided by the width of a bucket. For a
query and a neighbour of the usual similarity, the chance that the neighbour
lies in a bucket follows from how far the query's projections are from its
borders. A query visits its own and perturbed buckets from the likeliest on,
until they hold the neighbour with the wanted chance and enough vectors to fill
all ranks, or none are left. The candidates of all
tables are merged and ranked by their exact inner product.

For hashing, vectors are scaled by the largest length and get one more
coordinate that brings them to length 1; then the largest inner product belongs
to the closest point.

Buckets are visited in turns: the likeliest of each table, then the next two,
four and so on. From the second turn on only rows come back that reach the least
score among a query's nearest so far, which loses none and keeps results few.

Every row is indexed. Large buckets are cut into blocks, and their visitors into
parts; a task compares one part with one block, so that no bucket meets in one
place and no pair is written out.

Vectors that are null, zero or of another length than most, hold null or
non-finite components, or have no id take no part. Rows that repeat an id count
once if their scores are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log, log2, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.frames import staged

NEAREST = 20
TABLES = 2
WIDTH = 2.5  # of a bucket, in standard deviations of a projection
SUCCESS = 0.95  # estimated chance of visiting a neighbour's bucket in some table
BUCKET_ROWS = 800  # the number of projections grows with the rows to keep buckets near this
MAX_HASHES = 8
BLOCK = 4096  # vectors, and queries, that are compared at once
SAMPLE = 4096  # vectors from which the usual similarity is estimated
BINS = 3  # of a projection: below, within and above the middle bucket


@dataclass
class Tables:
    """Directions and shifts (a column for each projection) of each table."""

    directions: list[np.ndarray]
    shifts: list[np.ndarray]
    longest: float
    similarity: float

    def points(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            return np.hstack([vectors / length, np.zeros_like(length)])
        short = np.clip(1 - (length / self.longest) ** 2, 0, None)
        return np.hstack([vectors / self.longest, np.sqrt(short)])

    def buckets(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each table the bucket of each vector."""
        points = self.points(vectors, False)
        return [(np.clip((points @ d + s) // WIDTH + 1, 0, BINS - 1).astype(np.int64)
                 * BINS ** np.arange(d.shape[1])).sum(axis=1)
                for d, s in zip(self.directions, self.shifts, strict=True)]

    def probes(self, vector: np.ndarray, held: list[np.ndarray], least: int) -> list[np.ndarray]:
        """For each table the buckets to visit, the likeliest first. They hold at
        least ``least`` vectors if there are as many; ``held`` has the number in
        each bucket of each table."""
        wanted = 1 - (1 - SUCCESS) ** (1 / len(self.directions))
        point, out = self.points(vector[None], True)[0], []
        for directions, shifts, counts in zip(self.directions, self.shifts, held, strict=True):
            chance = np.ones(1)
            for centre, shift in zip(self.similarity * (point @ directions), shifts, strict=True):
                below = [(1 + erf((border - shift - centre) / sqrt(2 * (1 - self.similarity ** 2)))) / 2
                         for border in (0, WIDTH)]
                chance = np.outer(np.diff([0, *below, 1]), chance).ravel()
            order = np.argsort(-chance, kind="stable")
            out.append(order[:1 + max(np.searchsorted(np.cumsum(chance[order]), wanted),
                                      np.searchsorted(np.cumsum(counts[order]), least))])
        return out


def hash_tables(vectors: DataFrame, rows: int, nearest: int, seed: int = 1) -> Tables:
    """Tables for ``vectors`` (embedding), of which there are ``rows``."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    longest = vectors.agg(F.max(norm)).first()[0]
    some = vectors.select("embedding").where(F.pmod(F.xxhash64("embedding"), F.lit(rows // SAMPLE + 1)) == 0).limit(SAMPLE)
    sample = np.array([r[0] for r in some.collect()], np.float64)
    rng, similarity = np.random.default_rng(seed), 0.5
    if len(sample) > 1:
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        pairs = (unit[:512] @ (sample / longest).T)[~np.eye(len(sample), dtype=bool)[:512]]
        similarity = float(np.clip(np.quantile(pairs, max(0.0, 1 - nearest / rows)), 0.05, 0.95))
    hashes = min(MAX_HASHES, max(2, round(log(max(rows, 1) / BUCKET_ROWS) / log(BINS))))
    size = sample.shape[1] + 1
    return Tables([rng.standard_normal((size, hashes)) for _ in range(TABLES)],
                  [rng.uniform(0, WIDTH, hashes) for _ in range(TABLES)], longest, similarity)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size["n"] if size else 0))


def best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: int, nearest: int, least: float):
    """(ids, scores) of the largest inner products that reach ``least``, ties to
    the smaller id."""
    near = vectors @ query
    near[ids == own] = -np.inf
    if len(near) > nearest:
        least = max(least, np.partition(near, -nearest)[-nearest])
    kept = np.flatnonzero((near > -np.inf) & (near >= least - 1e-9 * max(1.0, abs(least))))
    # the same sum for the same vector, wherever it stands
    scores = (vectors[kept] * query).sum(axis=1)
    order = np.lexsort((ids[kept], -scores))[:nearest]
    return ids[kept][order], scores[order]


def compared(nearest: int):
    """For some queries and a block of a bucket: the nearest rows of each query
    that can still be among its nearest of all."""
    stack = lambda column: np.array(column.tolist(), np.float64)

    def compare(queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(bucket):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, held = bucket["vec_id"].to_numpy(), stack(bucket["embedding"])
        once = np.unique(np.column_stack([ids.view(np.float64), held]).view(np.int64), axis=0, return_index=True)[1]
        ids, held = ids[once], held[once]
        found = [(q, *best(v, ids, held, q, nearest, least)) for q, v, least in
                 zip(queries["vec_id"], stack(queries["embedding"]), queries["least"].fillna(-np.inf), strict=True)]
        return pd.DataFrame({"query_id": np.repeat([q for q, *_ in found], [len(i) for _, i, _ in found]),
                             "vec_id": np.concatenate([i for _, i, _ in found]),
                             "score": np.concatenate([s for *_, s in found])})

    return compare


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id,
    embedding) that ``is_query`` picks, against all others."""
    rows = usable(vectors)
    n, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    schema = "query_id long, vec_id long, score double"
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tables = hash_tables(rows, n, nearest)
    stack = lambda column: np.array(column.tolist(), np.float64)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for table, buckets in enumerate(tables.buckets(stack(batch["embedding"]))):
                    yield batch.assign(cell=buckets * TABLES + table)

    index = staged(rows.mapInPandas(hashed, "vec_id long, embedding array<double>, cell long"), "index")
    # at most TABLES * BINS ** MAX_HASHES counts, whatever the number of rows
    blocks, held = {}, [np.zeros(BINS ** d.shape[1], np.int64) for d in tables.directions]
    for cell, count, ids in index.groupBy("cell").agg(F.count("*"), F.count_distinct("vec_id")).collect():
        blocks[cell] = ceil(count / BLOCK)
        held[cell % TABLES][cell // TABLES] = ids

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["vec_id"], stack(batch["embedding"]), strict=True):
                found = tables.probes(vector, held, nearest + 1)
                # the likeliest bucket of each table, then the next two, four, ...
                visits = sorted((int(log2(k + 1)), int(b) * TABLES + t) for t, order in enumerate(found)
                                for k, b in enumerate(b for b in order if held[t][b]))
                yield pd.DataFrame(visits, columns=["turn", "cell"]).assign(vec_id=query)

    queries = rows.where(is_query)
    visits = staged(queries.mapInPandas(probing, "turn int, cell long, vec_id long"), "visits")
    size = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))[F.col("cell")]
    last = visits.agg(F.max("turn")).first()[0]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = vectors.sparkSession.createDataFrame([], schema).withColumn("rank", F.lit(0))
    for turn in range(last + 1):
        # a bucket is copied for every BLOCK of its own visitors
        now = visits.where(F.col("turn") == turn)
        crowds = now.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        least = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        asking = now.join(crowds, "cell").join(queries, "vec_id").join(least, "vec_id", "left").select(
            "cell", "vec_id", "embedding", "least", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part"),
            F.explode(F.sequence(F.lit(0).cast("long"), size.cast("long") - 1)).alias("block"))
        asked = index.join(crowds, "cell").select(
            "cell", "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), size).alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        keys = ["cell", "block", "part"]
        more = asking.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compared(nearest), schema)
        found = staged(found.drop("rank").union(more).distinct().withColumn("rank", F.row_number().over(order))
                       .where(F.col("rank") <= nearest), "nearest")
    return found.select("query_id", "rank", "vec_id", "score")
