"""How the count develops on polling day: national second votes by the hour.

The ballot intake decides on each ballot as it arrives; here its second vote is
counted in the hour in which it was submitted. Ballots that arrive late, or take over
a token from a later one, correct hours that are published already. What is stored are
counts per election, hour and party, never a single ballot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.exact import percent, percent_sql
from seatwise.plans.intake import CHECKED_BALLOTS_SQL
from seatwise.streaming.intake import signed_votes

TIMELINE = "election int, as_of timestamp, party int, votes long, share decimal(4,1)"
_HOUR = 3_600_000_000  # microseconds


def hourly_changes(decisions: DataFrame, key: bytes) -> DataFrame:
    """Valid second votes cast and taken back, per election, party and the full hour
    (UTC) that ends the one of their submission."""
    votes = signed_votes(decisions, key, "at").filter("kind = 'second' AND NOT is_invalid AND choice IS NOT NULL")
    ends = F.timestamp_micros(F.col("at") - F.pmod("at", F.lit(_HOUR)) + _HOUR)
    return votes.groupBy("election", ends.alias("as_of"), F.col("choice").cast("int").alias("party")).agg(
        F.sum("won").alias("votes"))


def results_timeline(hourly: DataFrame) -> DataFrame:
    """Each party's votes and share (``TIMELINE``) as they stood at every full hour, from
    the counts per hour. A count stands until the party's next votes or the last hour."""
    of_party = Window.partitionBy("election", "party").orderBy("as_of")
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.max("as_of").over(Window.partitionBy("election"))
    stands = hourly.filter("votes > 0").select(
        "election", "party", F.sum("votes").over(of_party).alias("votes"), "as_of",
        F.coalesce(F.lead("as_of").over(of_party) - hour, last).alias("until"))
    every = stands.select("election", F.explode(F.sequence("as_of", "until", hour)).alias("as_of"), "party", "votes")
    total = F.sum("votes").over(Window.partitionBy("election", "as_of"))
    return every.withColumn("share", percent(F.col("votes"), total))


# Reference SQL (DuckDB)
RESULTS_TIMELINE_SQL = CHECKED_BALLOTS_SQL + f"""
, c AS (SELECT election, party, submitted_at FROM acc WHERE NOT coalesce(second_invalid, false) AND party IS NOT NULL),
h AS (SELECT election, unnest(generate_series(date_trunc('hour', min(submitted_at)) + INTERVAL 1 HOUR,
                                              date_trunc('hour', max(submitted_at)) + INTERVAL 1 HOUR,
                                              INTERVAL 1 HOUR)) AS as_of
      FROM c GROUP BY election),
n AS (SELECT h.election, h.as_of, c.party, count(*) AS votes
      FROM h JOIN c ON c.election = h.election AND c.submitted_at < h.as_of GROUP BY ALL)
SELECT election, as_of, party, votes, {percent_sql("votes", "total")} AS share
FROM (SELECT *, sum(votes) OVER (PARTITION BY election, as_of) AS total FROM n)
"""
