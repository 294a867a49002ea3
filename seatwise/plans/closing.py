"""The final result of every district once polling day is closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.exact import percent, percent_sql
from seatwise.plans.intake import REDEEM_BALLOTS_SQL
from seatwise.plans.store import TallyStore
from seatwise.plans.tallies import ELECTORATE_SQL

TURNOUT_TYPE = "decimal(12,1)"  # the votes of a wrong roll can be many times its voters

RESULT = ("election int, district int, eligible long, valid_first long, invalid_first long, valid_second long, "
          f"invalid_second long, turnout {TURNOUT_TYPE}, winner long, winner_party int")


def final_results(store: TallyStore, elections: list[int], districts: DataFrame,
                  candidacies: DataFrame) -> DataFrame:
    """One row for each of ``elections`` and each district, also without votes, from the
    stored tallies. Ties for a district go to the lowest candidate id."""
    at = ["election", "district"]
    closed = lambda df: df.filter(F.col("election").isin(elections))
    every = districts.select("district").distinct().select(
        F.explode(F.array(*map(F.lit, elections)).cast("array<int>")).alias("election"), "district")
    first = closed(store.candidate_tally()).groupBy(*at).agg(
        F.sum("votes").alias("valid_first"),
        F.max_by("candidate", F.struct("votes", -F.col("candidate"))).alias("winner"))
    second = closed(store.party_tally()).groupBy(*at).agg(F.sum("votes").alias("valid_second"))
    party = candidacies.select(*at, F.col("candidate").alias("winner"), F.col("party").alias("winner_party"))
    rows = (every.join(first, at, "left").join(second, at, "left").join(closed(store.invalid_tally()), at, "left")
            .join(closed(store.electorate()), at, "left").join(party, [*at, "winner"], "left")
            .fillna(0, ["eligible", "valid_first", "invalid_first", "valid_second", "invalid_second"]))
    cast = F.greatest(F.col("valid_first") + F.col("invalid_first"), F.col("valid_second") + F.col("invalid_second"))
    return rows.select(*at, "eligible", "valid_first", "invalid_first", "valid_second", "invalid_second",
                       percent(cast, F.col("eligible"), TURNOUT_TYPE).alias("turnout"), "winner", "winner_party")


# Reference SQL (DuckDB)
ELECTION_CLOSE_SQL = f"""
WITH a AS ({REDEEM_BALLOTS_SQL}),
v AS (SELECT * FROM a
      UNION ALL SELECT 'first', election, district, is_invalid, candidate FROM first_votes
      UNION ALL SELECT 'second', election, district, is_invalid, party FROM second_votes),
n AS (SELECT election, district,
             count(*) FILTER (kind = 'first' AND NOT is_invalid AND choice IS NOT NULL) AS valid_first,
             count(*) FILTER (kind = 'first' AND is_invalid) AS invalid_first,
             count(*) FILTER (kind = 'second' AND NOT is_invalid AND choice IS NOT NULL) AS valid_second,
             count(*) FILTER (kind = 'second' AND is_invalid) AS invalid_second
      FROM v GROUP BY ALL),
w AS (SELECT DISTINCT ON (election, district) election, district, choice AS winner
      FROM (SELECT election, district, choice, count(*) AS votes FROM v
            WHERE kind = 'first' AND NOT is_invalid AND choice IS NOT NULL GROUP BY ALL)
      ORDER BY election, district, votes DESC, choice),
x AS (SELECT g.election, d.district, coalesce(e.eligible, 0) AS eligible, coalesce(valid_first, 0) AS valid_first,
             coalesce(invalid_first, 0) AS invalid_first, coalesce(valid_second, 0) AS valid_second,
             coalesce(invalid_second, 0) AS invalid_second, w.winner
      FROM (SELECT DISTINCT election FROM a) g CROSS JOIN (SELECT DISTINCT district FROM districts) d
      LEFT JOIN n ON n.election = g.election AND n.district = d.district
      LEFT JOIN w ON w.election = g.election AND w.district = d.district
      LEFT JOIN ({ELECTORATE_SQL}) e ON e.election = g.election AND e.district = d.district)
SELECT x.election, x.district, eligible, valid_first, invalid_first, valid_second, invalid_second,
       {percent_sql("greatest(valid_first + invalid_first, valid_second + invalid_second)", "eligible", TURNOUT_TYPE)} AS turnout,
       winner, (SELECT min(c.party) FROM candidacies c WHERE c.election = x.election AND c.district = x.district
                                                         AND c.candidate = x.winner) AS winner_party
FROM x
"""
