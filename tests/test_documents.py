"""JSON documents and the election comparison against the reports they come from."""

import json
from decimal import Decimal

import pytest

from seatwise import jobs
from tests.compare import data_dir, multiset


@pytest.fixture(scope="module")
def store(spark):
    return jobs.stored_tallies(spark, data_dir("odd"))


def exact(text):
    return json.loads(text, parse_float=Decimal)


def plain(value):
    """A row as the dicts and lists that its JSON should give."""
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


def last(value):
    return (value is None, value if value is not None else "")


def test_results_pages(spark, store, tmp_path):
    path = data_dir("odd")
    made = jobs.results_pages(spark, path, str(tmp_path), store=store).collect()
    pages = {(r.election, r.page): r.json for r in made}
    people = {r.candidate: r for r in spark.read.parquet(f"{path}/candidates.parquet").collect()}
    order = {"composition": (jobs.seat_composition, lambda r: (last(r["name"]), r["party"])),
             "shares": (jobs.national_vote_shares, lambda r: r["position"]),
             "members": (jobs.member_roster, lambda r: (last(r["last_name"]), r["candidate"])),
             "districts": (jobs.district_overview, lambda r: r["district"]),
             "parties": (jobs.parties_with_votes, lambda r: (last(r["name"]), r["party"])),
             "closest": (jobs.closest_races, lambda r: (r["party"], r["rank"])),
             "overhang": (jobs.overhang_report, lambda r: (last(r["state_name"]), r["state"], r["party"]))}
    elections = {e for e, _ in pages}
    assert set(pages) == {(e, p) for e in elections for p in order} and len(made) == len(pages)
    for page, (job, key) in order.items():
        rows = [plain(r) for r in job(spark, path, store=store).collect()]
        for e in elections:
            want = sorted(({k: v for k, v in r.items() if k != "election"} for r in rows if r["election"] == e), key=key)
            if page == "closest":
                want = [r | {n: getattr(people.get(r["candidate"]), n, None) for n in ("first_name", "last_name")} for r in want]
            assert exact(pages[e, page]) == want
            assert [list(r) for r in exact(pages[e, page])] == [list(r) for r in want]
    one = jobs.results_pages(spark, path, store=store, election=2).collect()
    assert {(r.election, r.page): r.json for r in one} == {k: v for k, v in pages.items() if k[0] == 2}
    written = {(r.election, r.page): r.value for r in spark.read.text(f"{tmp_path}/json").collect()}
    assert written == pages and not any(": " in v or "\\u" in v for v in written.values())


def test_district_documents(spark, store):
    path = data_dir("odd")
    docs = {(r.election, r.district): exact(r.json) for r in jobs.district_report_json(spark, path, store=store).collect()}
    people = {r.candidate: r for r in spark.read.parquet(f"{path}/candidates.parquet").collect()}
    parties = {r.party: r.name for r in spark.read.parquet(f"{path}/parties.parquet").collect()}
    whole = lambda c: f"{people[c].first_name} {people[c].last_name}" if c in people else None
    reports = jobs.district_report(spark, path, store=store).collect()
    assert len(reports) == len(docs)
    for r in reports:
        who = people.get(r.winner)
        assert docs[r.election, r.district] == {
            "district": r.district, "name": r["name"], "winner_first_name": who and who.first_name,
            "winner_last_name": who and who.last_name, "turnout": r.turnout,
            "candidates": [{"name": whole(c.candidate), "party": parties.get(c.party), "votes": c.votes, "share": c.share,
                            "change": c.change} for c in r.candidates],
            "parties": [{"name": parties.get(p.party), "votes": p.votes, "share": p.share, "change": p.change}
                        for p in r.parties]}


def test_election_comparison(spark, store):
    path = data_dir("odd")
    rows = {(r.election, r.party): r for r in jobs.election_comparison(spark, path, store=store).collect()}
    seats = {(r.election, r.party): r.seats for r in jobs.party_seats(spark, path, store=store).collect()}
    least = {(r.election, r.party): r.min_seats for r in jobs.minimum_seats(spark, path, store=store).collect()}
    votes = {(r.election, r.party): r.votes for r in jobs.party_votes(spark, path, store=store).collect()}
    won, over = {}, {}
    for r in jobs.direct_seats(spark, path, store=store).collect():
        won[r.election, r.party] = won.get((r.election, r.party), 0) + r.mandates
    for r in jobs.overhang_seats(spark, path, store=store).collect():
        over[r.election, r.party] = over.get((r.election, r.party), 0) + r.overhang
    assert set(rows) == set(votes) | set(seats) | set(won)
    total = {e: sum(v for (x, _), v in votes.items() if x == e) for e, _ in rows}
    for (e, p), r in rows.items():
        now = seats.get((e, p), 0)
        assert (r.votes, r.seats, r.districts, r.overhang) == (
            votes.get((e, p), 0), now, won.get((e, p), 0), over.get((e, p), 0))
        assert r.levelling == (now - least.get((e, p), 0) if (e, p) in seats else 0)
        assert r.seats_change == (now - seats.get((e - 1, p), 0) if e - 1 in total else None)
        if (e - 1, p) in votes:
            change = 100 * (Decimal(r.votes) / total[e] - Decimal(votes[e - 1, p]) / total[e - 1])
            assert abs(r.share_change - change) <= Decimal("0.0500001")
        else:
            assert r.share_change is None
    one = jobs.election_comparison(spark, path, store=store, election=3).collect()
    assert multiset(one) == multiset(r for (e, _), r in rows.items() if e == 3)
