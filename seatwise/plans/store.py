"""Stored tallies: counts written once per election and read by every report.

Tables are Parquet partitioned by election. A refresh overwrites only the
election partitions present in its input (dynamic partition overwrite), so
re-running after a failure, or for one election, leaves the other elections
untouched and gives the same stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.tallies import candidate_tally, choice_counts, electorate, party_tally

TALLIES = ("first", "second", "invalid", "electorate")


def _valid(counts: DataFrame, choice: str) -> DataFrame:
    return (counts.filter(~F.col("is_invalid") & F.col(choice).isNotNull())
            .select("election", "district", choice, F.col("n").alias("votes")))


def _invalid(first: DataFrame, second: DataFrame) -> DataFrame:
    inv = lambda counts, name: counts.select(
        "election", "district",
        F.when(F.col("is_invalid"), F.col("n")).otherwise(F.lit(0)).alias(name))
    rows = inv(first, "f").unionByName(inv(second, "s"), allowMissingColumns=True)
    return (rows.groupBy("election", "district")
            .agg(F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("invalid_first"),
                 F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("invalid_second")))


class TallyStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _write(self, df: DataFrame, name: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("election").parquet(f"{self.path}/{name}"))

    def refresh(self, first_votes: DataFrame, second_votes: DataFrame, voters: DataFrame,
                elections: DataFrame, kinds: tuple[str, ...] = TALLIES) -> "TallyStore":
        """Recompute and store the named tallies for the elections in the input.

        With the invalid counts wanted too, each vote table is aggregated
        once into a small staging table (counts per election, district,
        choice and validity), from which the valid tallies and the invalid
        counts are all derived: one scan per vote table.
        """
        if "invalid" not in kinds:
            if "first" in kinds:
                self._write(candidate_tally(first_votes), "first")
            if "second" in kinds:
                self._write(party_tally(second_votes), "second")
        else:
            staging = f"{self.path}/staging/{uuid.uuid4().hex}"
            fc = self._staged(choice_counts(first_votes, "candidate"), f"{staging}/first")
            sc = self._staged(choice_counts(second_votes, "party"), f"{staging}/second")
            if "first" in kinds:
                self._write(_valid(fc, "candidate"), "first")
            if "second" in kinds:
                self._write(_valid(sc, "party"), "second")
            self._write(_invalid(fc, sc), "invalid")
        if "electorate" in kinds:
            self._write(electorate(voters, elections), "electorate")
        return self

    def _staged(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _read(self, name: str, cols: list[str]) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}").select(*cols)

    def candidate_tally(self) -> DataFrame:
        return self._read("first", ["election", "district", "candidate", "votes"])

    def party_tally(self) -> DataFrame:
        return self._read("second", ["election", "district", "party", "votes"])

    def invalid_tally(self) -> DataFrame:
        return self._read("invalid", ["election", "district", "invalid_first", "invalid_second"])

    def electorate(self) -> DataFrame:
        return self._read("electorate", ["election", "district", "eligible"])

    def long_form(self) -> DataFrame:
        """All stored counts as (kind, election, district, choice, votes), zeros left out."""
        null = F.lit(None).cast("long")
        inv = self.invalid_tally()
        parts = [
            self.candidate_tally().select(F.lit("first").alias("kind"), "election", "district",
                                          F.col("candidate").cast("long").alias("choice"), "votes"),
            self.party_tally().select(F.lit("second").alias("kind"), "election", "district",
                                      F.col("party").cast("long").alias("choice"), "votes"),
            inv.select(F.lit("invalid_first").alias("kind"), "election", "district",
                       null.alias("choice"), F.col("invalid_first").alias("votes")),
            inv.select(F.lit("invalid_second").alias("kind"), "election", "district",
                       null.alias("choice"), F.col("invalid_second").alias("votes")),
            self.electorate().select(F.lit("eligible").alias("kind"), "election", "district",
                                     null.alias("choice"), F.col("eligible").alias("votes")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.filter(F.col("votes") > 0)
