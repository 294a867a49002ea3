"""Negative vote weight: whether a party would have won more seats with fewer votes.

Every case takes some second votes in one state from one party and works out all
seats anew. The cases of all elections go through the seat chain together: a case
stands where an election stands otherwise. Their number depends on the parties,
states and losses, not on the number of votes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.seats import Allocation


def losses_by_case(votes: DataFrame, seats: DataFrame, losses: list[int]) -> DataFrame:
    """(case, election, removed): for each party with a row in ``seats``, each state
    where it has ``votes`` (election, state, party, votes), and each loss in percent."""
    return (votes.filter("votes > 0").join(seats.select("election", "party"), ["election", "party"])
            .withColumn("loss", F.explode(F.array(*map(F.lit, losses))))
            .select(F.struct("election", "party", "state", "loss").alias("case"), "election",
                    F.expr("votes * loss div 100").alias("removed")))


def case_allocation(spark: SparkSession, cases: DataFrame, votes: DataFrame, winners: DataFrame,
                    districts: DataFrame, parties: DataFrame,
                    keep: Callable[[DataFrame, str], DataFrame]) -> Allocation:
    """The seat chain with one allocation for each of ``cases``."""
    # seats depend on a state's votes only, so one of its districts can stand for all
    place = districts.groupBy("state").agg(F.min("district").alias("district"))
    hit = (F.col("party") == F.col("case.party")) & (F.col("state") == F.col("case.state"))
    tally = (votes.join(place, "state").join(cases, "election")
             .select(F.col("case").alias("election"), "district", "party",
                     (F.col("votes") - F.when(hit, F.col("removed")).otherwise(0)).alias("votes")))
    chain = Allocation(spark, None, tally, None, districts, parties, materialize=keep)
    chain.winners = (winners.select("election", "state", "party").join(cases, "election")
                     .select(F.col("case").alias("election"), "state", "party"))
    return chain


def vote_weight_audit(cases: DataFrame, seats: DataFrame, after: DataFrame) -> DataFrame:
    """``seats`` as they are (election, party, seats) beside those ``after`` each
    case's loss, where the case is in the column election."""
    house = seats.groupBy("election").agg(F.sum("seats").alias("house"))
    own = F.col("party") == F.col("election.party")
    lost = after.groupBy(F.col("election").alias("case")).agg(
        F.sum(F.when(own, F.col("seats"))).alias("seats_after"), F.sum("seats").alias("house_after"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("int").alias(name)
    return (cases.withColumn("party", F.col("case.party")).join(seats, ["election", "party"])
            .join(house, "election").join(lost, "case", "left")
            .select("election", "party", "case.state", "case.loss", F.col("removed").cast("long").alias("removed"),
                    count("seats"), count("seats_after"), count("house"), count("house_after"))
            .withColumn("paradox", F.col("seats_after") > F.col("seats")))
