"""Highest-quotient (Sainte-Lague) apportionment as one window pass.

Seats of a group (a state's quota, or a party's national seats) go one by one
to the highest quotient ``votes / (k - 1/2)``. Instead of looping seat by seat,
every unit's quotients are generated at once with ``explode(sequence(...))``
and ranked inside the group; the top ``R`` win. With a floor ``m`` per unit
(districts won that a state list must keep), the unit starts at ``m`` seats
and only quotients with ``k > m`` compete for the rest; this is the same as
finding a divisor ``d`` with ``sum(max(round(v/d), m)) = seats``.

A unit can win at most ``R`` of the remaining seats, so ``R + 1`` quotients per
unit suffice (the extra one tells where the cut lies). Quotients are compared
as the double ``2v / (2k - 1)``: one correctly rounded division of exact
integers, which keeps order and equality of the fractions for any vote count
below about 10^12 per unit.

The rows generated are bounded by seats times units of one group (a few
thousand), whatever the number of votes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quotient(votes: Column, k: Column) -> Column:
    """votes / (k - 1/2) as a double, from one division of integers."""
    return (votes.cast("long") * 2).cast("double") / (k.cast("long") * 2 - 1).cast("double")


def apportion(units: DataFrame, group: list[str], unit: str, votes: str = "votes",
              seats: str = "seats", floor: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split each group's seats among its units by highest quotients.

    ``units`` has one row per (group, unit) with the unit's votes and the
    group's seat total repeated on every row (and the unit's floor, if any).
    Equal quotients at the cut go to the lower unit id.

    Returns ``(awarded, cut)``: ``awarded`` has one row per (group, unit) with
    ``seats`` (units with neither floor nor quotient seat are left out);
    ``cut`` has one row per group with ``remaining`` (seats beyond the floors),
    ``last_won`` (lowest winning quotient), ``first_lost`` (highest losing
    quotient), ``tied_won`` and ``tied_lost`` (how many winning and losing
    quotients equal ``last_won``) and ``next_above`` (lowest winning quotient
    above ``last_won``).
    """
    g = Window.partitionBy(*group)
    base = (units
            .withColumn("_floor", F.coalesce(F.col(floor), F.lit(0)).cast("int")
                        if floor else F.lit(0))
            .withColumn("_votes", F.coalesce(F.col(votes), F.lit(0)).cast("long"))
            .withColumn("_remaining",
                        (F.col(seats) - F.sum("_floor").over(g)).cast("int")))
    # Quotients for k = floor + 1 ... floor + remaining + 1; guard sequence(a, b)
    # with b < a, which Spark would count downwards.
    cands = (base
             .filter((F.col("_votes") > 0) & (F.col("_remaining") >= 0))
             .select(*group, unit, "_remaining",
                     F.explode(F.sequence(F.col("_floor") + 1,
                                          F.col("_floor") + F.col("_remaining") + 1)).alias("k"),
                     "_votes")
             .withColumn("q", quotient(F.col("_votes"), F.col("k"))))
    order = Window.partitionBy(*group).orderBy(F.col("q").desc(), F.col(unit).asc(), F.col("k").asc())
    ranked = cands.withColumn("pos", F.row_number().over(order))
    won = ranked.filter(F.col("pos") <= F.col("_remaining"))
    wins = won.groupBy(*group, unit).agg(F.count(F.lit(1)).cast("int").alias("_won"))
    awarded = (base.select(*group, unit, "_floor")
               .join(wins, group + [unit], "left")
               .select(*group, unit,
                       (F.col("_floor") + F.coalesce("_won", F.lit(0))).cast("int").alias("seats"))
               .filter(F.col("seats") > 0))
    last = (ranked.filter(F.col("pos") == F.col("_remaining"))
            .select(*group, F.col("q").alias("last_won")))
    cut = (ranked.join(last, group, "left")
           .groupBy(*group)
           .agg(F.first("_remaining").alias("remaining"),
                F.first("last_won", ignorenulls=True).alias("last_won"),
                F.max(F.when(F.col("pos") > F.col("_remaining"), F.col("q"))).alias("first_lost"),
                F.count(F.when((F.col("pos") <= F.col("_remaining"))
                               & (F.col("q") == F.col("last_won")), 1)).alias("tied_won"),
                F.count(F.when((F.col("pos") > F.col("_remaining"))
                               & (F.col("q") == F.col("last_won")), 1)).alias("tied_lost"),
                F.min(F.when((F.col("pos") <= F.col("_remaining"))
                             & (F.col("q") > F.col("last_won")), F.col("q"))).alias("next_above")))
    return awarded, cut


def quotient_table(units: DataFrame, group: list[str], unit: str, votes: str = "votes",
                   max_k: int = 300) -> DataFrame:
    """Every unit's quotients for k = 1 ... max_k with their competition rank
    inside the group (1 + number of strictly larger quotients)."""
    rows = (units.filter(F.col(votes) > 0)
            .select(*group, unit, F.col(votes).alias("_votes"),
                    F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k"))
            .withColumn("quotient", quotient(F.col("_votes"), F.col("k"))))
    w = Window.partitionBy(*group).orderBy(F.col("quotient").desc())
    return (rows.withColumn("rank", F.rank().over(w))
            .select(*group, unit, F.col("k").cast("int").alias("k"), "quotient",
                    F.col("rank").cast("int").alias("rank")))
