"""Turning counts back into one row per counted item.

A single count may be huge (a city district holds a tenth of all votes), so
expansion runs in two levels: each count first becomes one row per chunk of
at most ``chunk`` items, the chunks are spread over the cluster by a
shuffle, and only then is each chunk exploded into rows. No task ever
explodes more than ``chunk`` rows from one input row, and the number of tasks
follows the sum of the counts: chunks are tiny, so that tasks dealt by their
size would each get a great many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 10_000
TASK_ROWS = 1_000_000  # that a task makes, about


def expand_counts(counts: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK,
                  partitions: int | None = None) -> DataFrame:
    """``count_col`` copies of every row (without the count column); rows
    with a count of 0 or less give none. Unless ``partitions`` is given, the
    counts are added up first, so they should be cheap to read."""
    keep = [c for c in counts.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunks = (counts.filter(n > 0)
              .select(*keep, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           F.floor((n - 1) / chunk).cast("long"))).alias("_c")))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_c") * chunk)
    if not partitions:
        total = counts.filter(n > 0).agg(F.sum(n)).first()[0] or 0
        partitions = total // TASK_ROWS + 1
    spread = chunks.repartition(partitions, "_c", *keep)
    return (spread.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i"))
            .drop("_i"))
