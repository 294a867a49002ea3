"""Ballot papers of an upcoming election, from its nominations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PEOPLE = "array<struct<last_name:string,first_name:string,birth_year:smallint,party:string>>"


def ballot_papers(rows: DataFrame, districts: DataFrame, elections: DataFrame, tokens: DataFrame,
                  election: int) -> DataFrame:
    """One row per district: who stands there, the parties that are nominated in its
    state, and how many ballot tokens are issued. ``rows`` are loaded nominations."""
    ok = rows.filter((F.col("status") == "ok") & (F.col("election") == election))
    people = (ok.filter("district != ''").select(
        F.col("district").cast("int").alias("district"),
        F.struct("last_name", "first_name", F.col("birth_year").cast("smallint").alias("birth_year"),
                 F.col("party_name").alias("party")).alias("person")).distinct()
        .groupBy("district").agg(F.array_sort(F.collect_list("person")).alias("candidates")))
    parties = (ok.filter("party_name != '' AND state_code != ''").select("state_code", "party_name").distinct()
               .groupBy("state_code").agg(F.array_sort(F.collect_list("party_name")).alias("parties")))
    issued = tokens.groupBy("district").agg(F.count("*").alias("tokens"))
    day = elections.filter(F.col("election") == election).groupBy("election").agg(F.min("date").alias("date"))
    return (districts.dropDuplicates(["district"]).select(F.lit(election).alias("election"), "district", "name", "state_code")
            .join(F.broadcast(day), "election", "left").join(people, "district", "left")
            .join(parties, "state_code", "left").join(issued, "district", "left")
            .select("election", "district", "name", "date",
                    F.coalesce("candidates", F.array().cast(_PEOPLE)).alias("candidates"),
                    F.coalesce("parties", F.array().cast("array<string>")).alias("parties"),
                    F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")))
