"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The tokens of each
cell are raked: scaled so that the sources have their target shares, then the
languages, then the topics, again and again until all three hold. A document
is drawn as often as its cell's raked weight asks for: mostly once or not at
all, several times where a cell has to grow.

The cells are a small table beside the documents, yet they stay in Spark: the
number of sources can grow with the corpus. Only the sums over all sources, one
for each language and topic, reach the driver in each turn. There languages and topics
are fitted to each other before the next turn over all cells, so few turns are needed.

Null sources, languages and topics count as the empty text. Documents without
tokens have no weight and go. Rows with the same id and number of tokens share one decision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import free_name, staged

POWER = 0.5  # targets are the present shares to this power: the large shrink
KEPT = 0.5  # share of all tokens to keep
TOPICS = 8
TURNS = 50
INNER_TURNS = 1_000  # between two turns over all cells
STILL = 5  # turns without progress after which targets are taken to contradict each other
CLOSE = 0.001  # by which a share may miss its target


def tokens(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def with_topic(documents: DataFrame, name: str, topics: int = TOPICS, keep: list[str] | None = None) -> DataFrame:
    """``documents``, or the columns of them that ``keep`` names, with a topic
    number in column ``name``: k-means clusters of the word counts of all
    documents. The counts are written once and read for each turn."""
    words, counts, unit = (free_name(documents, x) for x in ("words", "counts", "unit"))
    split = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}_]+")
    counted = staged(HashingTF(inputCol=words, outputCol=counts, numFeatures=512).transform(
        documents.withColumn(words, split)).select(*(keep or documents.columns), counts), "counts")
    if topics < 2 or counted.isEmpty():
        return counted.drop(counts).withColumn(name, F.lit(0))
    ready = Normalizer(inputCol=counts, outputCol=unit).transform(counted)
    # solving by blocks fails where there are fewer different texts than topics
    means = KMeans(k=topics, seed=1, featuresCol=unit, predictionCol=name, maxIter=10, solver="row")
    model = means.fit(ready.select(unit))
    return model.transform(ready).drop(counts, unit)


def rake(cells: DataFrame, margins: list[str], power: float = POWER) -> DataFrame:
    """``cells`` (margins, tokens) with column weight: the tokens scaled until
    the share of each value of each margin is its target, the value's present
    share to ``power``, brought to a sum of 1.

    The first margin may have any number of values, the others few. Targets can
    contradict each other, as when a topic occurs in one language only. Then
    the first margin meets its target after the last turn, the others nearly."""
    first, *rest = margins
    combined = cells.groupBy(*rest).agg(F.sum("tokens").alias("tokens")).collect()
    sums = np.array([r["tokens"] for r in combined], float)
    total = sums.sum()
    if not total:
        return cells.withColumn("weight", F.col("tokens").cast("double"))
    values, targets = [], []
    for m in rest:
        values.append(np.unique([r[m] for r in combined], return_inverse=True)[1])
        held = np.bincount(values[-1], sums) ** power
        targets.append(held * (total / held.sum()))
    numbered = cells.sparkSession.createDataFrame(
        [(*(r[m] for m in rest), i) for i, r in enumerate(combined)],
        cells.select(*rest, F.lit(0).alias("at")).schema)
    held = cells.join(F.broadcast(numbered), rest).groupBy(first).agg(
        F.collect_list(F.struct("at", F.col("tokens").cast("double").alias("tokens"))).alias("held"),
        F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    rows = staged(held.select(first, F.col("held.at").alias("at"), F.col("held.tokens").alias("tokens"), "target"),
                  "cells")
    scale = total / rows.agg(F.sum("target")).first()[0]

    def weights(batch: pd.DataFrame, factors: np.ndarray) -> Iterator[np.ndarray]:
        for at, tokens_, target in zip(batch["at"], batch["tokens"], batch["target"], strict=True):
            scaled = tokens_ * factors[at]
            yield scaled * (target * scale / scaled.sum())

    def summed(factors: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            out = np.zeros(len(factors))
            for batch in batches:
                for at, weight in zip(batch["at"], weights(batch, factors), strict=True):
                    out[at] += weight
            yield pd.DataFrame({"at": np.arange(len(out)), "weight": out})

        out = np.zeros(len(factors))
        for at, weight in rows.mapInPandas(add, "at int, weight double").groupBy("at").agg(F.sum("weight")).collect():
            out[at] = weight
        return out

    def miss(sums: np.ndarray) -> float:
        return max(np.abs(np.bincount(v, sums) / t - 1).max() for v, t in zip(values, targets, strict=True))

    factors, misses = np.ones(len(combined)), []
    for _ in range(TURNS):
        sums = summed(factors)
        misses.append(miss(sums))
        if misses[-1] < CLOSE or len(misses) > STILL and misses[-1] > 0.99 * misses[-1 - STILL]:
            break
        # The sums are all that the other margins need: fit these to each other here.
        for _ in range(INNER_TURNS):
            for v, t in zip(values, targets, strict=True):
                turn = (t / np.bincount(v, sums))[v]
                # cells that shrink without end may still be all that a source has
                factors, sums = np.maximum(factors * turn, 1e-200), sums * turn
            if miss(sums) < CLOSE / 10:
                break

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["at"].map(len)
            if len(batch):
                yield pd.DataFrame({first: np.repeat(batch[first].to_numpy(), sizes), "at": np.concatenate(batch["at"]),
                                    "tokens": np.concatenate(batch["tokens"]).astype(np.int64),
                                    "weight": np.concatenate(list(weights(batch, factors)))})

    kind = cells.schema[first].dataType.simpleString()
    found = rows.mapInPandas(weighed, f"`{first}` {kind}, at int, tokens long, weight double")
    return staged(found.join(F.broadcast(numbered), "at").select(*margins, "tokens", "weight"), "cells")


def with_probability(cells: DataFrame, kept: float = KEPT, repeats: bool = False) -> DataFrame:
    """``cells`` (tokens, weight) with column probability, in proportion to
    weight / tokens, so that a share of ``kept`` of all tokens is expected to
    stay. It is 1 at most, by which small cells can miss their weight, or with
    ``repeats`` the expected number of times, which can be more."""
    sums = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    if not sums[0]:
        return cells.withColumn("probability", F.lit(0.0))
    if repeats:
        return cells.withColumn("probability", F.col("weight") * (kept * sums[0] / sums[1]) / F.col("tokens"))
    wanted, scale = kept * sums[0], 0.0
    while True:  # cells that are kept whole leave the others more
        whole = F.col("weight") * scale >= F.col("tokens")
        full, rest = cells.agg(F.sum(F.when(whole, F.col("tokens"))),
                               F.sum(F.when(~whole, F.col("weight")))).first()
        better = (wanted - (full or 0)) / rest if rest else scale
        if better <= scale * (1 + 1e-9):
            return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")))
        scale = better


def mix(documents: DataFrame, topic: str, size: str, power: float = POWER, kept: float = KEPT, seed: int = 1,
        probability: str | None = None, repeats: bool = True) -> DataFrame:
    """The rows of ``documents`` (doc_id, source, lang, and the columns that
    ``topic`` and ``size`` name: the topic and the number of tokens) that are
    drawn; ``probability`` names a column that tells how likely each was. With
    ``repeats`` rows of cells that have to grow come several times, and the
    column tells how many times were expected."""
    keys = [free_name(documents, k) for k in ("by_source", "by_lang", "by_topic")]
    keyed = documents.withColumns({k: F.coalesce(F.col(c).cast("string"), F.lit(""))
                                   for k, c in zip(keys, ("source", "lang", topic), strict=True)}).where(F.col(size) > 0)
    cells = keyed.groupBy(*keys).agg(F.sum(size).alias("tokens"))
    chance = free_name(keyed, "chance")
    chances = with_probability(rake(cells, keys, power), kept, repeats).select(*keys, F.col("probability").alias(chance))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", size), F.lit(1 << 40)) / float(1 << 40)
    times = F.ceil(F.col(chance) - draw).cast("int")
    drawn = keyed.join(chances, keys).where(draw < F.col(chance)).withColumn(
        free_name(keyed, "time"), F.explode(F.sequence(F.lit(1), times)))
    return drawn.select(*documents.columns, *([F.col(chance).alias(probability)] if probability else []))
