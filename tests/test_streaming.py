"""The intake and check-in streams: restarts, any order of arrival, and secrecy."""

import glob
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatwise import jobs
from seatwise.plans import intake
from seatwise.sources.tables import Tables
from seatwise.streaming import intake as live
from seatwise.streaming import register
from tests.compare import data_dir, diff, multiset

KEY = b"made up for this test, 32 bytes."


@pytest.fixture(params=["as sent", "latest first", "shuffled"])
def files(request, tmp_path):
    """The events in six files that arrive one by one; exact copies that arrive
    in another file too."""
    table = pq.read_table(f"{data_dir('sf0.001')}/intake_events.parquet")
    if request.param == "latest first":
        table = table.sort_by([("submitted_at", "descending")])
    elif request.param == "shuffled":
        rows = random.Random(4).sample(range(table.num_rows), table.num_rows)
        table = table.take(rows)
    size, out = -(-table.num_rows // 6), []
    for k in range(6):
        out.append(tmp_path / f"part-{k}.parquet")
        pq.write_table(pa.concat_tables([table.slice(k * size, size), table.slice(0, 20)]), out[-1])
    return out


def deliver(files, folder, run):
    """Three files, a run, the others, a restart, and a run with nothing new."""
    folder.mkdir()
    for part in (files[:3], files[3:], []):
        for f in part:
            f.rename(folder / f.name)
        run(str(folder))


def test_intake(spark, files, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path / "out")
    t = Tables(spark, path)
    deliver(files, tmp_path / "source",
            lambda source: live.run_intake(spark, source, t, out, KEY, max_files=1))
    batch = jobs.redeem_ballots(spark, path).groupBy(*intake.VOTE_KEY).count().collect()
    got = live.net_votes(spark, out).collect()
    assert multiset(got) == multiset(batch), diff(got, batch)
    refused = spark.read.parquet(f"{out}/quarantine")
    ballots = intake.events_once(t.intake_events, "ballot").count()
    assert refused.count() == refused.select("event_id").distinct().count() == ballots - sum(r["count"] for r in batch) / 2
    checked = {r.event_id: r.reason or "token_spent" for r in jobs.validate_ballots(spark, path).collect()}
    assert all(checked[r.event_id] == r.reason for r in refused.collect())


def test_nothing_stored_shows_a_choice_beside_a_token_or_event(spark, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path / "out")
    jobs.ballot_intake(spark, path, out, KEY)
    tables = {f.removeprefix(out).split("/")[1] for f in glob.glob(f"{out}/*/batch_id=*")}
    assert tables == {"votes", "counts", "quarantine"}
    for name in tables:
        columns = set(spark.read.parquet(f"{out}/{name}").columns)
        assert not columns & {"event_id", "submitted_at", "token"} or not columns & {"choice", "candidate", "party", "content"}
    # the state store holds choices beside tokens, but none that can be read
    stored = b"".join(open(f, "rb").read() for f in glob.glob(f"{out}/checkpoint/**", recursive=True, include_hidden=True)
                      if os.path.isfile(f))
    assert stored and b"second_invalid" not in stored
    with pytest.raises(ValueError, match="key"):
        jobs.ballot_intake(spark, path, out)


def test_check_in(spark, files, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path / "out")
    t = Tables(spark, path)
    deliver(files, tmp_path / "source",
            lambda source: register.run_check_in(spark, source, t.voters, out, max_files=1))
    batch = intake.voter_check_in(intake.events_once(t.intake_events, "check_in"), t.voters).collect()
    got = register.decisions(spark, out).collect()
    assert multiset(got) == multiset(batch), diff(got, batch)
    whole = jobs.participation_register(spark, path).collect()
    got = register.participation(spark, out, t.voters).collect()
    assert multiset(got) == multiset(whole), diff(got, whole)


def test_turnout_is_published_after_each_batch(spark, tmp_path):
    path, out = data_dir("sf0.001"), str(tmp_path / "out")
    last = jobs.live_turnout_stream(spark, path, out).collect()
    published = spark.read.parquet(f"{out}/turnout").drop("batch_id").collect()
    assert multiset(published) == multiset(last) and sum(r.admitted for r in last) > 0
