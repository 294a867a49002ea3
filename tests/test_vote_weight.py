"""The vote weight audit against plain recounts with the votes taken away."""

from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.plans import tallies
from seatwise.sources.tables import Tables
from tests.compare import data_dir, multiset


def test_audit_equals_recounts(spark):
    path = data_dir("sf0.001")
    t = Tables(spark, path)
    rows = jobs.vote_weight_audit(spark, path, losses=(0, 50, 100)).collect()
    now = {(r.election, r.party): r.seats for r in jobs.seat_composition(spark, path).collect()}
    assert {(r.election, r.party): r.seats for r in rows}.items() <= now.items()
    for r in rows:
        assert r.paradox == (r.seats_after > r.seats)
        assert r.removed or (r.seats_after, r.house_after) == (r.seats, r.house)

    first, second = tallies.candidate_tally(t.first_votes), tallies.party_tally(t.second_votes)
    placed = second.join(t.districts.select("district", "state"), "district")
    whole = [r for r in rows if r.loss == 100]
    gone = min(whole, key=lambda r: (r.seats_after, -r.seats))
    for case in (gone, max(whole, key=lambda r: r.removed), max(rows, key=lambda r: r.seats_after - r.seats)):
        its = (F.col("party") == case.party) & (F.col("state") == case.state)
        counted = placed.where(F.col("election") == case.election)
        left = counted.where(its).groupBy("election", "party").agg(
            F.min("district").alias("district"), (F.sum("votes") - case.removed).alias("votes"))
        recount = counted.where(~its).select("election", "district", "party", "votes").unionByName(left)
        seats = {s.party: s.seats for s in jobs.allocate(
            spark, t, first.where(F.col("election") == case.election), recount,
            listed_only=True, write_inputs=True).seats.collect()}
        assert (seats.get(case.party, 0), sum(seats.values())) == (case.seats_after, case.house_after)


def test_one_election_equals_the_whole_run(spark):
    path = data_dir("sf0.001")
    whole = jobs.vote_weight_audit(spark, path, losses=(10,)).where("election = 2").collect()
    assert whole and multiset(jobs.vote_weight_audit(spark, path, losses=(10,), election=2).collect()) == multiset(whole)
