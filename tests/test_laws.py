"""Laws the results must obey on the real tables."""

import json
import re

import pytest
from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.plans import intake, seats
from seatwise.sources.tables import Tables
from tests.compare import data_dir, duck_rows, multiset


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def alloc(spark, path):
    return jobs._allocation(spark, Tables(spark, path))


def test_initial_seats_fill_each_quota(spark, alloc):
    per_state = {(r.election, r.state): r.s for r in
                 alloc.initial.groupBy("election", "state").agg(F.sum("seats").alias("s")).collect()}
    assert per_state and all(v == seats.STATE_QUOTAS[s - 1] for (e, s), v in per_state.items())


def test_party_seats_reach_the_minimum(spark, alloc):
    rows = alloc.seats.join(alloc.minimum, ["election", "party"]).collect()
    assert rows and all(r.seats >= r.min_seats for r in rows)


def test_state_seats_add_up_and_keep_district_wins(spark, alloc):
    per_party = {(r.election, r.party): r.s for r in alloc.state_seats.groupBy(
        "election", "party").agg(F.sum("seats").alias("s")).collect()}
    national = {(r.election, r.party): r.seats for r in alloc.seats.collect() if r.seats > 0}
    assert per_party == national
    rows = alloc.state_seats.join(alloc.direct_q, ["election", "state", "party"], "left").collect()
    assert all(r.seats >= (r.mandates or 0) for r in rows)


def test_party_divisors_reproduce_the_seats(spark, alloc):
    divs = seats.party_divisors(alloc).collect()
    votes = {}
    for r in alloc.state_votes.collect():
        votes.setdefault((r.election, r.party), {})[r.state] = r.votes
    wins = {}
    for r in alloc.direct_q.collect():
        wins.setdefault((r.election, r.party), {})[r.state] = r.mandates
    for d in divs:
        key = (d.election, d.party)
        states = set(votes.get(key, {})) | set(wins.get(key, {}))
        total = sum(max(int(votes.get(key, {}).get(s, 0) / d.divisor + 0.5),
                        wins.get(key, {}).get(s, 0)) for s in states)
        assert total == d.seats or not d.exact


def test_nobody_is_elected_twice(spark, path):
    rows = jobs.elected_members(spark, path).groupBy("election", "candidate").count()
    assert rows.filter("count > 1").count() == 0


def test_stored_and_raw_district_reports_agree(spark, path):
    stored = jobs.district_report(spark, path)
    raw = jobs.district_report_raw(spark, path)
    assert multiset(stored.collect()) == multiset(raw.collect())
    one = jobs.district_report_raw(spark, path, election=2, district=113).collect()
    assert multiset(one) == multiset(stored.filter("election = 2 AND district = 113").collect())


def test_tally_refresh_long_form(spark, path):
    got = jobs.tally_refresh(spark, path)
    sql = """
    SELECT 'first' AS kind, election, district, candidate AS choice, count(*) AS votes
    FROM first_votes WHERE NOT is_invalid AND election IS NOT NULL AND district IS NOT NULL
      AND candidate IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'second', election, district, party, count(*) FROM second_votes
    WHERE NOT is_invalid AND election IS NOT NULL AND district IS NOT NULL AND party IS NOT NULL
    GROUP BY ALL
    UNION ALL SELECT 'invalid_first', election, district, NULL, count(*) FROM first_votes
    WHERE is_invalid AND election IS NOT NULL AND district IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'invalid_second', election, district, NULL, count(*) FROM second_votes
    WHERE is_invalid AND election IS NOT NULL AND district IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'eligible', e.election, v.district, NULL, count(*) FROM voters v
    JOIN elections e ON coalesce(v.first_valid, 1) <= e.election
     AND (v.last_valid IS NULL OR e.election <= v.last_valid) GROUP BY ALL
    """
    _, expected = duck_rows(sql, path)
    assert multiset(got.collect()) == multiset(expected)


def test_refresh_replaces_only_the_elections_given(spark, path, tmp_path):
    from seatwise.plans.store import TallyStore
    t = Tables(spark, path)
    store = TallyStore(spark, str(tmp_path / "store")).refresh(
        t.first_votes, t.second_votes, t.voters, t.elections)
    before = multiset(store.long_form().collect())
    only2 = lambda df: df.filter(F.col("election") == 2)
    store.refresh(only2(t.first_votes), only2(t.second_votes), t.voters,
                  t.elections.filter("election = 2"))
    assert multiset(store.long_form().collect()) == before


def test_series_json(spark, path):
    rows = {(r.election, r.series): json.loads(r.json)
            for r in jobs.report_series_json(spark, path).collect()}
    comp = jobs.seat_composition(spark, path).collect()
    for (e, series), pairs in rows.items():
        if series == "seats":
            expected = sorted([r for r in comp if r.election == e], key=lambda r: (-r.seats, r.party))
            assert pairs == [[r.name, r.seats] for r in expected]
        else:
            assert len(pairs) == 8
    raw = jobs.report_series_json(spark, path).collect()[0].json
    assert " " not in raw.replace(" ", "") and ": " not in raw and "\\u" not in raw


def test_token_issue(spark, path, tmp_path):
    out = str(tmp_path / "tokens")
    issued = jobs.token_issue(spark, path, election=4, out=out)
    rows = issued.collect()
    t = Tables(spark, path)
    need = {r.district: r["count"] for r in intake.token_demand(t.voters, 4)
            .groupBy("district").count().collect()}
    got = {}
    for r in rows:
        got[r.district] = got.get(r.district, 0) + 1
    assert got == need
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.token) for r in rows)
    assert len({r.token for r in rows}) == len(rows)
    existing = {r.token.rstrip() for r in t.tokens.collect()}
    assert not existing & {r.token for r in rows}
    again = jobs.token_issue(spark, path, election=4, out=out).collect()
    assert sorted(r.token for r in again) == sorted(r.token for r in rows)


def test_live_and_batch_counts_agree(spark, path):
    live = jobs.live_tally(spark, path).collect()
    batch = (jobs.redeem_ballots(spark, path).groupBy(*intake.VOTE_KEY).count()
             .select("election", "district", "kind", "is_invalid", "choice",
                     F.col("count").alias("votes")).collect())
    assert multiset(live) == multiset(batch)


def test_live_turnout_counts_batch_admissions(spark, path):
    t = Tables(spark, path)
    live = {(r.election, r.district): r.admitted for r in jobs.live_turnout_stream(spark, path).collect()}
    decisions = intake.voter_check_in(intake.events_once(t.intake_events, "check_in"), t.voters)
    batch = {(r.election, r.voter_district): r["count"] for r in
             decisions.filter("admitted").groupBy("election", "voter_district").count().collect()}
    assert {k: v for k, v in live.items() if v} == batch


def test_merge_tally_adds_the_accepted_votes(spark, path):
    t = Tables(spark, path)
    merged = jobs.merge_tally(spark, path).agg(F.sum("votes")).collect()[0][0]
    stored = t.first_votes.filter("election IS NOT NULL AND district IS NOT NULL").count() + \
        t.second_votes.filter("election IS NOT NULL AND district IS NOT NULL").count()
    accepted = jobs.redeem_ballots(spark, path).count()
    assert merged == stored + accepted


def test_live_seat_projection_without_intake_equals_composition(spark, path):
    projected = jobs.live_seat_projection(spark, path)
    comp = jobs.seat_composition(spark, path)
    untouched = projected.join(comp.select("election").distinct(), "election")
    assert set(r.election for r in untouched.collect()) >= {1, 2}
    assert multiset(projected.filter("election < 3").collect()) == \
        multiset(comp.filter("election < 3").collect())


def test_all_tied_leaders_win_with_ties_all(spark, path):
    got = jobs.district_winners(spark, path, ties="all").collect()
    sql = """
    WITH t AS (SELECT election, district, candidate, count(*) AS votes FROM first_votes
               WHERE NOT is_invalid AND election IS NOT NULL AND district IS NOT NULL
                 AND candidate IS NOT NULL GROUP BY ALL),
    l AS (SELECT *, max(votes) OVER (PARTITION BY election, district) AS top,
                 count(*) FILTER (WHERE votes = top0) OVER (PARTITION BY election, district) AS n
          FROM (SELECT *, max(votes) OVER (PARTITION BY election, district) AS top0 FROM t))
    SELECT l.election, d.state, l.district, l.candidate, c.party, l.votes, l.n > 1 AS tied
    FROM l LEFT JOIN (SELECT DISTINCT election, candidate, district, party FROM candidacies) c
      ON c.election = l.election AND c.candidate = l.candidate AND c.district = l.district
    LEFT JOIN districts d ON d.district = l.district
    WHERE l.votes = l.top
    """
    _, expected = duck_rows(sql, path)
    assert multiset(got) == multiset(expected)
    assert any(r.tied for r in got)
