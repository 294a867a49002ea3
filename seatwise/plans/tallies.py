"""Vote tallies: the only stage that reads the vote rows.

Every report and the seat allocation read these counts instead of the raw
votes. Each tally is one hash aggregate: Spark counts within every scan task
first (partial aggregation), so a district holding a tenth of all votes costs
no more in the shuffle than any other, and the shuffle carries one row per
group and task instead of one per vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.votes import placed, valid_first, valid_second


def candidate_tally(first_votes: DataFrame) -> DataFrame:
    """Valid first votes per (election, district, candidate)."""
    return (valid_first(first_votes)
            .groupBy("election", "district", "candidate")
            .agg(F.count(F.lit(1)).alias("votes")))


def party_tally(second_votes: DataFrame) -> DataFrame:
    """Valid second votes per (election, district, party)."""
    return (valid_second(second_votes)
            .groupBy("election", "district", "party")
            .agg(F.count(F.lit(1)).alias("votes")))


def choice_counts(votes: DataFrame, choice: str) -> DataFrame:
    """Rows per (election, district, choice, is_invalid) of placed votes: the
    one aggregate from which valid tallies and votes cast both follow."""
    return (placed(votes).groupBy("election", "district", choice, "is_invalid")
            .agg(F.count(F.lit(1)).alias("n")))


def invalid_tally(first_votes: DataFrame, second_votes: DataFrame) -> DataFrame:
    """Invalid first and second votes per (election, district) in one aggregate.

    Both vote tables are scanned once and unioned before a single grouping,
    so there is one shuffle and no join.
    """
    first = placed(first_votes).select(
        "election", "district", F.col("is_invalid").cast("long").alias("f"),
        F.lit(0).cast("long").alias("s"))
    second = placed(second_votes).select(
        "election", "district", F.lit(0).cast("long").alias("f"),
        F.col("is_invalid").cast("long").alias("s"))
    return (first.unionByName(second)
            .groupBy("election", "district")
            .agg(F.sum("f").alias("invalid_first"), F.sum("s").alias("invalid_second")))


def electorate(voters: DataFrame, elections: DataFrame) -> DataFrame:
    """Eligible voters per (election, district).

    The roll is first reduced to counts per (district, validity interval);
    only those few rows meet the elections in a range join, so the join never
    sees individual voters. The elections side is one row per election.
    """
    spans = (voters
             .select("district",
                     F.coalesce("first_valid", F.lit(1)).alias("first_valid"),
                     "last_valid")
             .groupBy("district", "first_valid", "last_valid")
             .agg(F.count(F.lit(1)).alias("n")))
    e = F.broadcast(elections.select("election").distinct())
    cond = (e["election"] >= spans["first_valid"]) & (
        spans["last_valid"].isNull() | (e["election"] <= spans["last_valid"]))
    return (spans.join(e, cond, "inner")
            .groupBy(e["election"], spans["district"])
            .agg(F.sum("n").alias("eligible"))
            .select("election", "district", "eligible"))


def party_votes(party_tally_df: DataFrame) -> DataFrame:
    """National valid second votes per (election, party)."""
    return party_tally_df.groupBy("election", "party").agg(F.sum("votes").alias("votes"))


def total_votes(party_tally_df: DataFrame) -> DataFrame:
    """National valid second votes per election."""
    return party_tally_df.groupBy("election").agg(F.sum("votes").alias("total"))


def listed_only(tally: DataFrame, districts: DataFrame) -> DataFrame:
    """Keep tally rows whose district is in the district table."""
    return tally.join(F.broadcast(districts.select("district").distinct()), "district", "left_semi")


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALID_FIRST_SQL = ("SELECT * FROM first_votes WHERE NOT is_invalid AND election IS NOT NULL "
                   "AND district IS NOT NULL AND candidate IS NOT NULL")
VALID_SECOND_SQL = ("SELECT * FROM second_votes WHERE NOT is_invalid AND election IS NOT NULL "
                    "AND district IS NOT NULL AND party IS NOT NULL")

CANDIDATE_TALLY_SQL = f"""
SELECT election, district, candidate, count(*) AS votes
FROM ({VALID_FIRST_SQL}) GROUP BY election, district, candidate
"""

PARTY_TALLY_SQL = f"""
SELECT election, district, party, count(*) AS votes
FROM ({VALID_SECOND_SQL}) GROUP BY election, district, party
"""

INVALID_TALLY_SQL = """
WITH f AS (SELECT election, district, count(*) FILTER (WHERE is_invalid) AS n FROM first_votes
           WHERE election IS NOT NULL AND district IS NOT NULL GROUP BY election, district),
     s AS (SELECT election, district, count(*) FILTER (WHERE is_invalid) AS n FROM second_votes
           WHERE election IS NOT NULL AND district IS NOT NULL GROUP BY election, district)
SELECT coalesce(f.election, s.election) AS election, coalesce(f.district, s.district) AS district,
       coalesce(f.n, 0) AS invalid_first, coalesce(s.n, 0) AS invalid_second
FROM f FULL JOIN s ON f.election = s.election AND f.district = s.district
"""

ELECTORATE_SQL = """
SELECT e.election, v.district, count(*) AS eligible
FROM voters v JOIN elections e
  ON coalesce(v.first_valid, 1) <= e.election AND (v.last_valid IS NULL OR e.election <= v.last_valid)
GROUP BY e.election, v.district
"""

PARTY_VOTES_SQL = f"""
SELECT election, party, count(*) AS votes FROM ({VALID_SECOND_SQL}) GROUP BY election, party
"""

TOTAL_VOTES_SQL = f"""
SELECT election, count(*) AS total FROM ({VALID_SECOND_SQL}) GROUP BY election
"""
