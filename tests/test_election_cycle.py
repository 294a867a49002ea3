"""Preparing an election, closing it, and keeping the roll: plain-Python rules and repeated runs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatwise import jobs
from seatwise.plans.roll import update_roll
from seatwise.sources.tables import SCHEMAS, Tables
from seatwise.streaming import timeline
from tests.compare import data_dir, diff, multiset

KEY = b"made up for this test, 32 bytes."


def test_election_setup(spark, tmp_path):
    path, out = data_dir("odd"), str(tmp_path)
    papers = {r.district: r for r in jobs.election_setup(spark, path, out=out).collect()}
    t = Tables(spark, path)
    ok = [r for r in jobs.nomination_load(spark, path).collect() if r.status == "ok" and r.election == 4]
    eligible = Counter(r.district for r in t.voters.collect()
                       if (r.first_valid or 1) <= 4 and (r.last_valid is None or r.last_valid >= 4))
    districts = {r.district: r for r in t.districts.collect()}
    assert set(papers) == set(districts) and any(p.candidates for p in papers.values())
    for district, d in districts.items():
        people = sorted({(r.last_name, r.first_name, int(r.birth_year), r.party_name)
                         for r in ok if r.district and int(r.district) == district})
        parties = sorted({r.party_name for r in ok if r.party_name and r.state_code == d.state_code})
        p = papers[district]
        assert [tuple(c) for c in p.candidates] == people and p.parties == parties
        assert (p.name, p.date, p.tokens) == (d.name, dt.date(2026, 5, 17), eligible[district])
    tables = ("parties", "candidates", "party_lists", "candidacies", "list_entries")
    count = lambda: [spark.read.parquet(f"{out}/tables/{n}").count() for n in tables]
    before, tokens = count(), {r.token for r in jobs.token_issue(spark, path, 4, f"{out}/tokens").collect()}
    again = jobs.election_setup(spark, path, out=out).collect()
    assert multiset(again) == multiset(papers.values()) and count() == before
    assert {r.token for r in jobs.token_issue(spark, path, 4, f"{out}/tokens").collect()} == tokens


def test_election_close_writes_votes_roll_and_tokens(spark, tmp_path):
    path, out = data_dir("odd"), str(tmp_path)
    first = jobs.election_close(spark, path, out).collect()
    accepted = jobs.redeem_ballots(spark, path)
    t = Tables(spark, path)
    for run in range(2):
        for kind, table in (("first", t.first_votes), ("second", t.second_votes)):
            stored = spark.read.parquet(f"{out}/{kind}_votes")
            assert stored.count() == table.filter("election = 3").count() + accepted.filter(f"kind = '{kind}'").count()
            assert not set(stored.columns) & {"token", "event_id", "submitted_at"}
        admitted = {r.voter for r in jobs.voter_check_in(spark, path).filter("admitted").collect()}
        marked = {r.voter for r in spark.read.parquet(f"{out}/voters").filter("last_voted = 3").collect()}
        assert admitted <= marked and admitted
        spent = {r.token.rstrip(" ") for r in t.tokens.collect()} - {
            r.token.rstrip(" ") for r in spark.read.parquet(f"{out}/tokens").collect()}
        assert len(spent) == accepted.filter("kind = 'first'").count()
        if not run:
            again = jobs.election_close(spark, path, out).collect()
            assert multiset(again) == multiset(first)


def test_no_ballots_close_nothing(spark, tmp_path):
    for name in SCHEMAS:
        table = getattr(Tables(spark, data_dir("sf0.001")), name)
        (table.limit(0) if name == "intake_events" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.election_close(spark, str(tmp_path)).collect() == []


def test_hours_are_corrected(spark):
    day = lambda hour: dt.datetime(2022, 5, 15, hour)
    hourly = lambda rows: spark.createDataFrame(rows, "election int, as_of timestamp, party int, votes long")
    rows = [(3, day(9), 1, 2), (3, day(12), 2, 1), (3, day(12), 1, 1), (3, day(10), 4, 0)]
    got = {(r.as_of.hour, r.party): (r.votes, float(r.share)) for r in timeline.results_timeline(hourly(rows)).collect()}
    assert got == {(9, 1): (2, 100.0), (10, 1): (2, 100.0), (11, 1): (2, 100.0), (12, 1): (3, 75.0), (12, 2): (1, 25.0)}
    assert timeline.results_timeline(hourly([])).collect() == []


def test_timeline_ends_with_the_running_result(spark, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path)
    rows = jobs.results_timeline(spark, path, out, KEY).collect()
    end = max(r.as_of for r in rows)
    last = [(r.election, r.party, r.votes, r.share) for r in rows if r.as_of == end]
    running = [(r.election, r.party, r.votes, r.share) for r in jobs.partial_results_stream(spark, path).collect()]
    assert multiset(last) == multiset(running), diff(last, running)
    again = jobs.results_timeline(spark, path, out, KEY).collect()  # nothing new has arrived
    assert multiset(again) == multiset(rows)
    with pytest.raises(ValueError, match="key"):
        jobs.results_timeline(spark, path, out)


def test_roll_update(spark, tmp_path):
    born = dt.date(1980, 1, 1)
    voter = lambda i, name, district, last=None, first=1: (i, name, "Made-up", born, "a street", "f", district, first, last, None)
    roll = spark.createDataFrame([
        voter(1, "Same", 1), voter(2, "Moved", 1), voter(3, "Left", 1), voter(4, "Twice", 1), voter(5, "Twice", 2),
        voter(6, "Back", 1, last=2), voter(7, "Long gone", 1, last=1), voter(8, None, 1)], SCHEMAS["voters"])
    entry = lambda name, district: (name, "Made-up", born, "a street", "f", district)
    extract = spark.createDataFrame([entry("Same", 1), entry("Moved", 2), entry("Twice", 2), entry("Back", 1), entry("New", 3),
                                     entry("New twins", 3), entry("New twins", 3), entry(None, 1)],
                                    "first_name string, last_name string, birth_date date, address string, gender string, district int")
    found = {r.first_name: tuple(r)[3:] for r in update_roll(spark, roll, extract, 3, f"{tmp_path}/1").collect()}
    assert found == {"Same": ("same", 1, 1, 1), "Moved": ("moved", 1, 2, 2), "Left": ("left", 1, None, 3),
                     "Twice": ("unclear", None, None, None), "Back": ("same", 1, 1, 6), "New": ("new", None, 3, 9),
                     "New twins": ("unclear", None, None, None), None: ("same", 1, 1, 8)}
    updated = spark.read.parquet(f"{tmp_path}/1/voters")
    assert {(r.voter, r.district, r.first_valid, r.last_valid) for r in updated.collect()} == {
        (1, 1, 1, None), (2, 2, 1, None), (3, 1, 1, 2), (4, 1, 1, None), (5, 2, 1, None), (6, 1, 1, None), (7, 1, 1, 1),
        (8, 1, 1, None), (9, 3, 3, None)}
    review = Counter((r.side, r.first_name) for r in spark.read.parquet(f"{tmp_path}/1/review").collect())
    assert review == {("roll", "Twice"): 2, ("extract", "Twice"): 1, ("extract", "New twins"): 2}
    update_roll(spark, updated, extract, 3, f"{tmp_path}/2")
    again = spark.read.parquet(f"{tmp_path}/2/voters").collect()
    assert multiset(again) == multiset(updated.collect()), diff(again, updated.collect())


def test_roll_update_writes_unchanged_people_once(spark, tmp_path):
    roll = spark.range(1, 201).select(
        F.col("id").alias("voter"), F.concat(F.lit("Made-up "), "id").alias("first_name"), F.lit("Person").alias("last_name"),
        F.lit(dt.date(1980, 1, 1)).alias("birth_date"), F.lit("a street").alias("address"), F.lit("f").alias("gender"),
        F.lit(1).alias("district"), F.lit(1).alias("first_valid"), F.lit(None).cast("int").alias("last_valid"))
    extract = roll.drop("voter", "first_valid", "last_valid")
    assert update_roll(spark, roll, extract, 3, f"{tmp_path}/out").filter("status = 'same'").count() == 200
    assert spark.read.parquet(f"{tmp_path}/out/voters").count() == 200
    written = {p.name: spark.read.parquet(str(p)) for p in (tmp_path / "out").iterdir()}
    assert sum(rows.count() for name, rows in written.items() if name != "voters") == 200
    assert all(rows.filter("entry is not null").isEmpty() for rows in written.values() if "entry" in rows.columns)
