"""Tables that grow by loads, each of which can be repeated.

A table below the target folder has one partition for each load and one for the
rows it started with. Things that have an id of their own (parties, people, lists)
are only added if the table doesn't know them yet, so they keep their ids whatever
is loaded again. Of other rows a load replaces those it wrote before. Running a load
again therefore leaves the tables as they were, also if it broke off, and a further
load gets ids that nobody has. One load runs at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START = "start"


def load_id(extract: DataFrame) -> str:
    """A name for the load of an extract, from its rows in any order."""
    row = F.xxhash64(*extract.columns).cast("decimal(38,0)")
    found = extract.agg(F.count("*").alias("n"), F.coalesce(F.sum(row), F.lit(0)).alias("rows")).first()
    return f"n{found['n']}h{int(found['rows']) % 2 ** 64:016x}"


class LoadTarget:
    """The tables below ``folder`` as seen by the load named ``load``."""

    def __init__(self, spark: SparkSession, folder: str, load: str):
        if load == START:
            raise ValueError(f"a load can't be named {START!r}")
        self.spark, self.folder, self.load = spark, folder.rstrip("/"), load

    def known(self, table: str, start: DataFrame) -> DataFrame:
        """The rows of ``table``; a new table starts with the rows of ``start``."""
        path = f"{self.folder}/{table}"
        read = self.spark.read.schema(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in start.schema))
        try:
            read.parquet(f"{path}/load={START}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            start.write.parquet(f"{path}/load={START}")
        return read.parquet(path).drop("load")

    def add(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` that ``table`` doesn't know yet."""
        rows.write.mode("append").parquet(f"{self.folder}/{table}/load={self.load}")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` in place of those this load wrote before; returns them."""
        path = f"{self.folder}/{table}/load={self.load}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
