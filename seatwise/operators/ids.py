"""New surrogate ids for loaded rows, dense and without a global sort.

Keys are dealt to buckets by hash. The counts of the buckets say where each
one's numbers begin, and each bucket numbers its keys in order. Ids follow the
largest one in use without gaps, so that repeated loads never run out of them,
and the same keys get the same ids however often a plan is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def assign_ids(keys: DataFrame, key_cols: list[str], base: Column | int, id_col: str,
               id_type: str = "long") -> DataFrame:
    """Add ``id_col`` to distinct ``keys``; ``base`` may be a column of the rows."""
    b = base if isinstance(base, Column) else F.lit(base)
    rows = keys.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(BUCKETS)))
    # one row for each bucket: the window holds BUCKETS rows at most
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols))
    return (rows.withColumn("_number", number).join(F.broadcast(starts), "_bucket")
            .withColumn(id_col, (b + F.col("_start") + F.col("_number")).cast(id_type))
            .drop("_bucket", "_number", "_start"))


def with_max(rows: DataFrame, existing: DataFrame, col: str, alias: str = "_base") -> DataFrame:
    """Attach the largest ``col`` of ``existing`` (0 when empty) to every row;
    the other side is a single aggregated row."""
    top = existing.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias(alias))
    return rows.join(F.broadcast(top), how="inner")
