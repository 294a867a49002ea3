"""Reports of a selected election and district, from raw votes and from a store."""

import pytest

from seatwise import jobs
from tests.compare import data_dir, diff, multiset

BY_DISTRICT = [jobs.candidate_tally, jobs.party_tally, jobs.electorate, jobs.district_winners,
               jobs.turnout, jobs.winner_margins, jobs.loser_margins, jobs.closest_races,
               jobs.candidate_results, jobs.party_results, jobs.leading_party, jobs.party_share,
               jobs.leading_candidate, jobs.candidate_share, jobs.popularity,
               jobs.district_overview, jobs.district_flips, jobs.district_report]
BY_ELECTION = [jobs.party_votes, jobs.turnout_by_state, jobs.parties_with_votes, jobs.state_results,
               jobs.national_vote_shares, jobs.remaining_list, jobs.seat_composition,
               jobs.member_roster, jobs.member_turnover, jobs.overhang_report]


@pytest.fixture(scope="module")
def store(spark):
    return jobs.stored_tallies(spark, data_dir("sf0.001"))


def check(got, whole, **chosen):
    want = [r for r in whole if all(r[k] == v for k, v in chosen.items())]
    assert want
    assert multiset(got.collect()) == multiset(want), diff(got.collect(), want)


@pytest.mark.parametrize("job", BY_DISTRICT, ids=lambda j: j.__name__)
def test_one_district_equals_the_whole_run(spark, store, job):
    path = data_dir("sf0.001")
    whole = job(spark, path).collect()
    row = next(r for r in whole if r.election == 3)
    chosen = {"election": 3, "district": row.district}
    check(job(spark, path, store=store, **chosen), whole, **chosen)
    check(job(spark, path, **chosen), whole, **chosen)


@pytest.mark.parametrize("job", BY_ELECTION, ids=lambda j: j.__name__)
def test_one_election_equals_the_whole_run(spark, store, job):
    path = data_dir("sf0.001")
    check(job(spark, path, store=store, election=2), job(spark, path).collect(), election=2)


def test_stored_partitions_are_pruned(spark, store):
    plan = jobs.party_results(spark, data_dir("sf0.001"), store=store, election=3, district=7)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [election#" in text and "IN (2,3)" in text
    assert "EqualTo(district,7)" in text
