"""Running totals of a stream, as one snapshot for each micro-batch.

A snapshot is made from the one before and the changes of its batch, so the work
for a batch doesn't grow with the number of batches. A replayed batch starts from
the same snapshot again and overwrites its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def advance(changes: DataFrame, path: str, batch_id: int, totals: list[str]) -> DataFrame:
    """Add ``changes`` to the snapshot of the batch before; returns the new one.
    Columns that aren't ``totals`` are the key."""
    spark, rows = changes.sparkSession, changes
    if batch_id > 0:
        rows = rows.unionByName(spark.read.schema(changes.schema).parquet(f"{path}/batch_id={batch_id - 1}"))
    keys = [c for c in changes.columns if c not in totals]
    folder = f"{path}/batch_id={batch_id}"
    (rows.groupBy(*keys).agg(*(F.sum(t).alias(t) for t in totals)).select(*changes.columns)
     .write.mode("overwrite").parquet(folder))
    return spark.read.schema(changes.schema).parquet(folder)


def latest(spark: SparkSession, path: str, schema: str, required: bool = False) -> DataFrame:
    """The last snapshot below ``path``. If no batch has run it is empty, or a
    LookupError if it is ``required``."""
    try:
        last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:
        if required:
            raise LookupError(path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={last}")
