"""Changes in parliament's members from one election to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["election", "candidate"]


def member_turnover(elected: DataFrame, standing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Who returned, is new, was defeated or left, for each election whose
    predecessor has members too. ``elected`` is read several times; ``standing``
    (election, candidate) has everybody who stood, in a district or on a list."""
    members = elected.select(*KEY, "party", "seat")
    before = members.select((F.col("election") + 1).alias("election"), "candidate",
                            F.col("party").alias("previous_party"), F.col("seat").alias("previous_seat"))
    compared = members.select("election").distinct().join(before.select("election").distinct(), "election")
    names = candidates.select("candidate", "first_name", "last_name").dropDuplicates(["candidate"])
    rows = (members.join(before, KEY, "full").join(compared, "election", "left_semi")
            .join(standing.select(*KEY, F.lit(True).alias("stands")).distinct(), KEY, "left")
            .join(names, "candidate", "left"))
    status = (F.when(F.col("seat").isNotNull() & F.col("previous_seat").isNotNull(), "returned")
              .when(F.col("seat").isNotNull(), "new").when(F.col("stands"), "defeated").otherwise("left"))
    return rows.select(*KEY, "first_name", "last_name", status.alias("status"),
                       "previous_party", "previous_seat", "party", "seat")
