"""Running totals over rows in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.frames import staged


def laid_out(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` dealt into ranges of ``order`` (nulls first), with the number of
    the range in column part, written to the shared folder."""
    ranges = rows.repartitionByRange(*(F.col(c).asc_nulls_first() for c in order))
    return staged(ranges.withColumn("part", F.spark_partition_id()), "ordered")


def running(laid: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``laid``, as :func:`laid_out` made it by ``group`` and then ``order``, with
    the running total of each of ``totals`` within its group, own row included.

    A group may span many ranges. Each range adds up its own rows; what the
    group had in earlier ranges is joined from a table with one row at most for
    each range."""
    here = Window.partitionBy("part", *group).orderBy(*(F.col(c).asc_nulls_first() for c in order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("part", *group).agg(*(F.sum(x).alias(name) for name, x in totals.items()))
    before = sums.select(F.col("part").alias("_part"), *(F.col(g).alias(f"_{g}") for g in group),
                         *(F.sum(name).over(earlier).alias(f"_{name}") for name in totals)).where(
        " or ".join(f"_{name} is not null" for name in totals))
    same = F.col("part") == F.col("_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return laid.select("*", *(F.sum(x).over(here).alias(name) for name, x in totals.items())).join(
        F.broadcast(before), same, "left").select(
        *laid.columns, *((F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in totals))
