"""Runnable jobs: each takes a session and the folder holding the election
tables and returns the result as a DataFrame.

Jobs that store something (tallies, tokens, loaded tables, stream output)
write below the shared folder named by ``spark.checkpoint.dir``, in a fresh
folder per run.

Reports take ``election`` and ``district`` to select part of them, and
``store``, a folder written by :func:`tally_refresh`, to read stored tallies
instead of the votes.
"""

from __future__ import annotations

import secrets
import uuid
from typing import Unpack

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.tokens import random_token
from seatwise.operators.expand import expand_counts
from seatwise.plans import closing, documents, intake, members, papers, reports, seats, tallies, vote_weight
from seatwise.plans.selection import Counts, OfElection, Selected
from seatwise.plans.store import TallyStore
from seatwise.session import run_folder
from seatwise.sources import nominations, published
from seatwise.sources.extracts import store_by_election
from seatwise.sources.loads import LoadTarget, load_id
from seatwise.sources.integrity import integrity_report as _integrity
from seatwise.sources.tables import Tables, table_path
from seatwise.streaming import intake as live
from seatwise.streaming import register, timeline
from seatwise.streaming.snapshots import advance, latest

def written(df: DataFrame, path: str) -> DataFrame:
    """Write a (small) intermediate result as Parquet and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _allocation(spark: SparkSession, t: Tables, listed_only: bool = False,
                scenarios=None, keep: tuple[str, ...] = ("base",), store: str | None = None,
                election: int | None = None, previous: bool = False) -> seats.Allocation:
    """The seat chain over all elections or one (with ``previous``, the one before
    too), from raw votes or a store."""
    only = lambda df: df if election is None else df.filter(
        F.col("election").isin([election - previous, election]))
    if store is None:
        folder = run_folder(spark, "tallies")
        s = TallyStore(spark, folder).refresh(only(t.first_votes), only(t.second_votes), t.voters,
                                              t.elections, ("first", "second"))
    else:
        s = TallyStore(spark, store)
    return allocate(spark, t, only(s.candidate_tally()), only(s.party_tally()), listed_only,
                    scenarios, keep=keep)


def allocate(spark: SparkSession, t: Tables, ct: DataFrame, pt: DataFrame,
             listed_only: bool = False, scenarios=None, write_inputs: bool = False,
             keep: tuple[str, ...] = ("base",)) -> seats.Allocation:
    """The seat chain over given tallies. The steps named in ``keep`` are used
    more than once and written to a fresh folder of the run (and the tallies
    too with ``write_inputs``, when they are derived rather than stored)."""
    steps = run_folder(spark, "allocation")
    if write_inputs:
        ct = written(ct, f"{steps}/first")
        pt = written(pt, f"{steps}/second")
    if listed_only:
        ct = tallies.listed_only(ct, t.districts)
        pt = tallies.listed_only(pt, t.districts)
    return seats.Allocation(spark, ct, pt, t.candidacies_unique, t.districts, t.parties,
                            scenarios=scenarios,
                            materialize=lambda df, name: (written(df, f"{steps}/{name}")
                                                          if name in keep else df))


# ---------------------------------------------------------------- tallies

def candidate_tally(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    return Counts(spark, path, **of).first


def party_tally(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    return Counts(spark, path, **of).second


def invalid_tally(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return tallies.invalid_tally(t.first_votes, t.second_votes)


def electorate(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    return Counts(spark, path, **of).electorate


def party_votes(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return tallies.party_votes(Counts(spark, path, **of).second)


def total_votes(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return tallies.total_votes(Counts(spark, path, **of).second)


def state_party_votes(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).state_votes


def stored_tallies(spark: SparkSession, path: str) -> str:
    """A fresh store of all tallies; returns its folder."""
    t, folder = Tables(spark, path), run_folder(spark, "tallies")
    TallyStore(spark, folder).refresh(t.first_votes, t.second_votes, t.voters, t.elections)
    return folder


def tally_refresh(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Write the stored tallies and return them in long form."""
    t = Tables(spark, path)
    s = TallyStore(spark, store or run_folder(spark, "tallies"))
    s.refresh(t.first_votes, t.second_votes, t.voters, t.elections)
    return s.long_form()


# ---------------------------------------------------------------- seats

def _winners(c: Counts, ties: str = "first") -> DataFrame:
    t = c.tables
    return seats.district_winners(c.first, t.candidacies_unique, t.districts, ties=ties)


def district_winners(spark: SparkSession, path: str, ties: str = "first",
                     **of: Unpack[Selected]) -> DataFrame:
    return _winners(Counts(spark, path, **of), ties)


def direct_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).direct


def qualified_parties(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).qualified


def quotient_ranking(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    a = _allocation(spark, Tables(spark, path), **of)
    return seats.quotient_ranking(a.state_votes, a.by)


def initial_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).initial


def minimum_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).minimum


def national_divisor(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).divisor.select("election", "party", "divisor")


def party_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).seats


def party_divisors(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return seats.party_divisors(_allocation(spark, Tables(spark, path), **of))


def state_party_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return _allocation(spark, Tables(spark, path), **of).state_seats


def list_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    a = _allocation(spark, Tables(spark, path), **of)
    return seats.list_seats(a.state_seats, a.direct)


def remaining_list(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    c = Counts(spark, path, **of)
    return seats.remaining_list(c.only(c.tables.list_entries_unique), _winners(c))


def _elected(t: Tables, a: seats.Allocation) -> DataFrame:
    return seats.elected_members(a.winners, seats.list_seats(a.state_seats, a.direct),
                                 seats.remaining_list(t.list_entries_unique, a.winners))


def elected_members(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    t = Tables(spark, path)
    return _elected(t, _allocation(spark, t, keep=("winners", "base"), **of))


def member_roster(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return reports.member_roster(elected_members(spark, path, **of), Tables(spark, path).candidates)


def member_turnover(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    """Who returned to parliament, is new, was voted out or didn't stand again."""
    t = Tables(spark, path)
    elected = written(_elected(t, _allocation(spark, t, keep=("winners", "base"), previous=True, **of)),
                      f"{run_folder(spark, 'turnover')}/members")
    standing = t.candidacies.select("election", "candidate").union(t.list_entries.select("election", "candidate"))
    return Counts(spark, path, **of).only(members.member_turnover(elected, standing, t.candidates))


def vacant_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    t = Tables(spark, path)
    a = _allocation(spark, t, keep=("winners", "base"), **of)
    return reports.vacant_seats(seats.list_seats(a.state_seats, a.direct),
                                seats.remaining_list(t.list_entries_unique, a.winners))


def overhang_seats(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    a = _allocation(spark, Tables(spark, path), keep=("winners", "base"), **of)
    return seats.overhang_seats(a.direct, a.initial)


def overhang_report(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    t = Tables(spark, path)
    return reports.overhang_report(overhang_seats(spark, path, **of), t.districts, t.parties)


def seat_composition(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    """Seats per party from the votes of listed districts."""
    t = Tables(spark, path)
    return reports.seat_composition(_allocation(spark, t, listed_only=True, **of).seats, t.parties)


def party_seats_majority(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    return seats.majority_clause(_allocation(spark, Tables(spark, path), **of).seats)


DEFAULT_SCENARIOS = [(3, 3), (4, 3), (5, 3), (5, 1), (6, 3), (7, 3)]


def threshold_scenarios(spark: SparkSession, path: str,
                        scenarios: list[tuple[int, int]] | None = None,
                        **of: Unpack[OfElection]) -> DataFrame:
    """Seat compositions under several (pct, min_wins) entry rules, in one plan."""
    a = _allocation(spark, Tables(spark, path), listed_only=True,
                    scenarios=scenarios or DEFAULT_SCENARIOS, **of)
    return a.seats.select("pct", "min_wins", "election", "party", "seats")


def vote_weight_audit(spark: SparkSession, path: str, losses: tuple[int, ...] = (1, 5, 10),
                      **of: Unpack[OfElection]) -> DataFrame:
    """Whether a party would have more seats with so many percent fewer second
    votes in one state."""
    t, folder = Tables(spark, path), run_folder(spark, "vote_weight")
    keep = lambda df, name: written(df, f"{folder}/{name}")
    a = _allocation(spark, t, listed_only=True, keep=("winners", "base"), **of)
    votes = keep(a.party_tally.join(t.districts.select("district", "state"), "district")
                 .groupBy("election", "state", "party").agg(F.sum("votes").alias("votes")), "votes")
    now = keep(a.seats.select("election", "party", "seats"), "now")
    cases = keep(vote_weight.losses_by_case(votes, now, list(losses)), "cases")
    after = vote_weight.case_allocation(spark, cases, votes, a.winners, t.districts, t.parties,
                                        lambda df, name: keep(df, name) if name == "base" else df)
    return vote_weight.vote_weight_audit(cases, now, after.seats)


# ---------------------------------------------------------------- reports

def turnout(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.turnout(c.cast, c.electorate)


def turnout_by_state(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.turnout_by_state(c.cast, c.electorate, c.tables.districts)


def winner_margins(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.winner_margins(c.first, c.tables.candidacies_unique)


def loser_margins(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.loser_margins(c.first, c.tables.candidacies_unique)


def closest_races(spark: SparkSession, path: str, k: int = 10, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of, all_districts=True)
    stands = c.tables.candidacies_unique
    return c.only(reports.closest_races(reports.winner_margins(c.first, stands),
                                        reports.loser_margins(c.first, stands), k))


def parties_with_votes(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.parties_with_votes(c.second, c.tables.parties)


def candidate_results(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of, previous=True)
    return c.only(reports.candidate_results(c.first, c.tables.candidacies_unique))


def party_results(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of, previous=True)
    return c.only(reports.party_results(c.second))


def state_results(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    c = Counts(spark, path, **of, previous=True)
    return c.only(reports.state_results(c.second, c.tables.districts))


def leading_party(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    return reports.leading_party(Counts(spark, path, **of).second)


def party_share(spark: SparkSession, path: str, party: int = 1, **of: Unpack[Selected]) -> DataFrame:
    return reports.party_share(Counts(spark, path, **of).second, party)


def leading_candidate(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.leading_candidate(c.first, c.tables.candidacies_unique)


def candidate_share(spark: SparkSession, path: str, party: int = 1,
                    **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.candidate_share(c.first, c.tables.candidacies_unique, party)


def popularity(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of, all_districts=True)
    return c.only(reports.popularity(_winners(c), c.second))


def national_vote_shares(spark: SparkSession, path: str, order: list[int] | None = None,
                         **of: Unpack[OfElection]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.national_vote_shares(c.second, c.tables.parties, order)


def district_overview(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of)
    return reports.district_overview(c.first, c.second, c.tables.candidacies_unique,
                                     c.tables.districts)


def district_flips(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    c = Counts(spark, path, **of, previous=True)
    return c.only(reports.district_flips(_winners(c)))


def district_report(spark: SparkSession, path: str, **of: Unpack[Selected]) -> DataFrame:
    """District reports from stored tallies; they are stored first when no
    store is given."""
    if of.get("store") is None:
        of["store"] = stored_tallies(spark, path)
    c = Counts(spark, path, **of, previous=True)
    return c.only(reports.district_report(c.first, c.second, c.cast, c.electorate,
                                          c.tables.candidacies_unique, c.tables.districts))


def district_report_raw(spark: SparkSession, path: str, election: int | None = None,
                        district: int | None = None) -> DataFrame:
    """District reports straight from the vote rows.

    A selected election also reads the previous one (for the change columns);
    both filters reach the Parquet scan.
    """
    t = Tables(spark, path)

    def pick(df: DataFrame) -> DataFrame:
        if election is not None:
            df = df.filter(F.col("election").isin(election - 1, election))
        if district is not None:
            df = df.filter(F.col("district") == district)
        return df

    # Each vote table is aggregated once (and the small result written), and
    # valid tallies and votes cast are both read off that aggregate.
    folder = run_folder(spark, "raw_report")
    first = written(tallies.choice_counts(pick(t.first_votes), "candidate"), f"{folder}/first")
    second = written(tallies.choice_counts(pick(t.second_votes), "party"), f"{folder}/second")
    ct = (first.filter(~F.col("is_invalid") & F.col("candidate").isNotNull())
          .select("election", "district", "candidate", F.col("n").alias("votes")))
    pt = (second.filter(~F.col("is_invalid") & F.col("party").isNotNull())
          .select("election", "district", "party", F.col("n").alias("votes")))
    voters = t.voters if district is None else t.voters.filter(F.col("district") == district)
    out = reports.district_report(ct, pt, reports.cast_from_counts(first, second),
                                  tallies.electorate(voters, t.elections),
                                  t.candidacies_unique, t.districts)
    return out if election is None else out.filter(F.col("election") == election)


def district_report_json(spark: SparkSession, path: str, out: str | None = None,
                         **of: Unpack[Selected]) -> DataFrame:
    """District reports as JSON documents, also written as text, one folder per election."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "district_documents")
    made = written(documents.district_documents(district_report(spark, path, **of), t.candidates, t.parties),
                   f"{out}/table")
    made.select("election", "json").write.mode("overwrite").partitionBy("election").text(f"{out}/json")
    return made


def results_pages(spark: SparkSession, path: str, out: str | None = None,
                  **of: Unpack[OfElection]) -> DataFrame:
    """All national results pages, built from one store of tallies and also
    written as one JSON document per election and page."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "results_pages")
    of = {"store": of.get("store") or stored_tallies(spark, path), "election": of.get("election")}
    who = t.candidates.groupBy("candidate").agg(F.min(F.struct("first_name", "last_name")).alias("who"))
    races = closest_races(spark, path, **of).join(who, "candidate", "left").select(
        "election", "party", "rank", "district", "candidate", "margin", "outcome", "who.first_name", "who.last_name")
    a = _allocation(spark, t, keep=("winners", "base", "initial"), **of)
    overhang = reports.overhang_report(seats.overhang_seats(a.direct, a.initial), t.districts, t.parties)
    made = written(documents.results_pages(total_votes(spark, path, **of), {
        "composition": (seat_composition(spark, path, **of), ["name", "party"]),
        "shares": (national_vote_shares(spark, path, **of), ["position"]),
        "members": (reports.member_roster(_elected(t, a), t.candidates), ["last_name", "candidate"]),
        "districts": (district_overview(spark, path, **of), ["district"]),
        "parties": (parties_with_votes(spark, path, **of), ["name", "party"]),
        "closest": (races, ["party", "rank"]),
        "overhang": (overhang, ["state_name", "state", "party"])}), f"{out}/table")
    made.write.mode("overwrite").partitionBy("election", "page").text(f"{out}/json")
    return made


def election_comparison(spark: SparkSession, path: str, **of: Unpack[OfElection]) -> DataFrame:
    """National result of every party against the previous election."""
    t = Tables(spark, path)
    a = _allocation(spark, t, keep=("winners", "base", "initial", "seated"), previous=True, **of)
    now = written(reports.national_results(a.party_votes, a.winners, a.seats, a.minimum,
                                           seats.overhang_seats(a.direct, a.initial)),
                  f"{run_folder(spark, 'comparison')}/results")
    return Counts(spark, path, **of).only(reports.election_comparison(now, t.parties))


def report_series_json(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Chart series as JSON text, also written as files, one folder per election."""
    t = Tables(spark, path)
    comp = reports.seat_composition(_allocation(spark, t, listed_only=True).seats, t.parties)
    shares = reports.national_vote_shares(tallies.party_tally(t.second_votes), t.parties)
    series = reports.report_series(comp, shares)
    out = out or run_folder(spark, "series")
    series.write.mode("overwrite").partitionBy("election").json(out)
    return spark.read.json(out, schema="series string, json string, election int").select(
        "election", "series", "json")


# ---------------------------------------------------------------- intake (batch)



def event_source(path: str) -> str:
    """The intake stream's source: the folder the terminals write to, or a
    single stored file given as a one-file glob (a file stream needs a
    folder or a pattern)."""
    src = table_path(path, "intake_events")
    return src[:-1] + "[" + src[-1] + "]"


def validate_ballots(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    checked = intake.validate_ballots(intake.events_once(t.intake_events, "ballot"), t.tokens,
                                      t.candidacies_unique, t.list_entries, t.districts)
    return checked.select("event_id", "election", "district", "reason")


def redeem_ballots(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Accepted ballots as anonymous vote rows; the unspent tokens are written."""
    t = Tables(spark, path)
    accepted, unspent = intake.redeem_ballots(intake.events_once(t.intake_events, "ballot"),
                                              t.tokens, t.candidacies_unique, t.list_entries,
                                              t.districts)
    out = out or run_folder(spark, "redeem")
    unspent.write.mode("overwrite").parquet(f"{out}/unspent_tokens")
    return intake.vote_rows(accepted)


def token_reuse_audit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    ballots = intake.events_once(t.intake_events, "ballot")
    accepted, _ = intake.redeem_ballots(ballots, t.tokens, t.candidacies_unique, t.list_entries,
                                        t.districts)
    return intake.token_reuse_audit(ballots, accepted, t.tokens)


def voter_check_in(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Check-in decisions; the updated roll is written as a new snapshot."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "check_in")
    decisions = written(intake.voter_check_in(intake.events_once(t.intake_events, "check_in"),
                                              t.voters), f"{out}/decisions")
    intake.updated_roll(t.voters, decisions).write.mode("overwrite").parquet(f"{out}/voters")
    return decisions.select("event_id", "voter", "election", "admitted", "reason")


def ballot_options(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return intake.ballot_options(t.candidacies_unique, t.list_entries, t.districts, t.parties,
                                 t.candidates)


def token_issue(spark: SparkSession, path: str, election: int = 4,
                out: str | None = None) -> DataFrame:
    """One fresh random token per voter eligible in ``election``.

    Tokens are written once below ``out``; a re-run with the same ``out`` reads
    them back instead of issuing new ones. A write that broke off doesn't count:
    only a finished one is entered in the table ``issued``.
    """
    t = Tables(spark, path)
    out = out or run_folder(spark, "tokens")
    try:
        issued = spark.read.schema("folder string").parquet(f"{out}/issued").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        issued = None
    if issued is None:
        existing = t.tokens.select(F.rtrim("token").alias("token"))
        fresh = (intake.token_demand(t.voters, election)
                 .withColumn("token", random_token(F.col("district")))
                 .join(existing, "token", "left_anti"))
        folder = f"tokens-{uuid.uuid4().hex}"
        fresh.select("election", "district", "token").write.parquet(f"{out}/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(
            f"{out}/issued")
        issued = (folder,)
    return spark.read.parquet(f"{out}/{issued[0]}")


def election_setup(spark: SparkSession, path: str, election: int = 4, out: str | None = None) -> DataFrame:
    """Prepare an upcoming election: load its nominations into the tables below
    ``out``/tables, issue its tokens (``out``/tokens) and write the ballot paper of every
    district (``out``/papers), which is returned. Running it again with the same ``out``
    adds nothing."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "setup")
    rows = nomination_load(spark, path, f"{out}/tables")
    tokens = token_issue(spark, path, election, f"{out}/tokens")
    return written(papers.ballot_papers(rows, t.districts, t.elections, tokens, election), f"{out}/papers")


def election_close(spark: SparkSession, path: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Close the elections that have accepted ballots and return the final result of
    every district.

    Written below ``out``: the vote tables of these elections with the accepted votes,
    the roll with admitted voters marked, and the tokens left. The tallies are
    refreshed in ``store``, a folder of stored tallies (by default ``out``/tallies). Accepted
    votes are written as counts first, so no choice ever stands beside its token.
    Everything is made anew from the given tables, so a second run changes nothing."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "close")
    accepted, unspent = intake.redeem_ballots(intake.events_once(t.intake_events, "ballot"), t.tokens,
                                              t.candidacies_unique, t.list_entries, t.districts)
    accepted.persist()  # the plan of unspent reads it too
    counts = written(intake.count_votes(intake.vote_rows(accepted)), f"{out}/accepted")
    unspent.write.mode("overwrite").parquet(f"{out}/tokens")
    accepted.unpersist()
    elections = [r.election for r in counts.select("election").distinct().collect()]
    closed = lambda df: df.filter(F.col("election").isin(elections))
    admitted = intake.voter_check_in(closed(intake.events_once(t.intake_events, "check_in")), t.voters)
    intake.updated_roll(t.voters, admitted).write.mode("overwrite").parquet(f"{out}/voters")
    votes = {}
    for kind, choice, table in (("first", "candidate", t.first_votes), ("second", "party", t.second_votes)):
        added = expand_counts(counts.filter(F.col("kind") == kind), "votes").withColumnRenamed("choice", choice)
        added = added.select(*(F.col(f.name).cast(f.dataType) for f in table.schema))
        store_by_election(closed(table).unionByName(added), f"{out}/{kind}_votes")
        votes[kind] = closed(spark.read.schema(table.schema).parquet(f"{out}/{kind}_votes"))
    if not elections:
        return spark.createDataFrame([], closing.RESULT)
    tallied = TallyStore(spark, store or f"{out}/tallies").refresh(votes["first"], votes["second"], t.voters,
                                                                   closed(t.elections))
    return closing.final_results(tallied, elections, t.districts, t.candidacies_unique)


def _intake(spark: SparkSession, path: str, out: str | None, key: bytes | None, name: str,
            on_batch=None) -> str:
    """Run the ballot intake over the events below ``path``; returns the folder
    it writes to. A run with an ``out`` of its own can be continued later and so
    needs a ``key``; else a key is drawn that nobody keeps."""
    if out and not key:
        raise ValueError("name the key that seals the choices: a later run needs it again")
    out = out or run_folder(spark, name)
    live.run_intake(spark, event_source(path), Tables(spark, path), out,
                    key or secrets.token_bytes(32),
                    on_batch=on_batch and (lambda batch_id: on_batch(out, batch_id)))
    return out


def merge_tally(spark: SparkSession, path: str, out: str | None = None,
                key: bytes | None = None) -> DataFrame:
    """Stored vote counts plus the intake's accepted votes; the merged tally
    replaces the stored one for the affected elections."""
    t = Tables(spark, path)
    out = _intake(spark, path, out, key, "merge")
    delta = live.net_votes(spark, out)
    stored = intake.stored_vote_counts(t.first_votes, t.second_votes)
    merged = intake.merge_tally(stored, delta)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("election").parquet(f"{out}/tally"))
    return spark.read.parquet(f"{out}/tally").select(*intake.VOTE_KEY, "votes")


# ---------------------------------------------------------------- intake (stream)

def ballot_intake(spark: SparkSession, path: str, out: str | None = None,
                  key: bytes | None = None) -> DataFrame:
    """Run the streaming intake to the end of the available events and
    return the stored votes, one row per vote."""
    out = _intake(spark, path, out, key, "intake")
    return expand_counts(live.net_votes(spark, out), "votes").select(
        "kind", "election", "district", "is_invalid", "choice")


def live_tally(spark: SparkSession, path: str, out: str | None = None,
               key: bytes | None = None) -> DataFrame:
    """Running counts of the accepted votes: a snapshot of all counts is
    written after each micro-batch."""
    return live.net_votes(spark, _intake(spark, path, out, key, "live_tally"))


def partial_results_stream(spark: SparkSession, path: str, out: str | None = None,
                           key: bytes | None = None) -> DataFrame:
    """Running national second-vote results from accepted intake ballots."""
    parties = Tables(spark, path).parties

    def publish(out: str, batch_id: int) -> None:
        reports.partial_results(live.net_votes(spark, out, batch_id), parties).write.mode(
            "overwrite").parquet(f"{out}/results/batch_id={batch_id}")

    out = _intake(spark, path, out, key, "partial_results", publish)
    return reports.partial_results(live.net_votes(spark, out), parties)


def results_timeline(spark: SparkSession, path: str, out: str | None = None,
                     key: bytes | None = None) -> DataFrame:
    """National second-vote results as they stood at every full hour of polling day.
    Every micro-batch publishes all hours anew, as late ballots correct earlier ones."""
    if out and not key:
        raise ValueError("name the key that seals the choices: a later run needs it again")
    out, key = out or run_folder(spark, "timeline"), key or secrets.token_bytes(32)

    def publish(decisions: DataFrame, batch_id: int) -> None:
        hourly = advance(timeline.hourly_changes(decisions, key), f"{out}/hourly", batch_id, ["votes"])
        timeline.results_timeline(hourly).write.mode("overwrite").parquet(f"{out}/timeline/batch_id={batch_id}")

    live.run_intake(spark, event_source(path), Tables(spark, path), out, key, on_decisions=publish)
    return latest(spark, f"{out}/timeline", timeline.TIMELINE)


def live_seat_projection(spark: SparkSession, path: str, out: str | None = None,
                         key: bytes | None = None) -> DataFrame:
    """Seat composition on stored votes plus the intake's accepted votes,
    recomputed after every micro-batch; returns the latest projection."""
    t = Tables(spark, path)
    stored = TallyStore(spark, run_folder(spark, "tallies")).refresh(
        t.first_votes, t.second_votes, t.voters, t.elections, ("first", "second"))

    def project(counts: DataFrame) -> DataFrame:
        ct, pt = _merged_tallies(stored, counts)
        return reports.seat_composition(
            allocate(spark, t, ct, pt, listed_only=True, write_inputs=True).seats, t.parties)

    def publish(out: str, batch_id: int) -> None:
        project(live.net_votes(spark, out, batch_id)).write.mode("overwrite").parquet(
            f"{out}/projection/batch_id={batch_id}")

    out = _intake(spark, path, out, key, "projection", publish)
    try:
        return latest(spark, f"{out}/projection", "election int, party int, name string, seats int",
                      required=True)
    except LookupError:  # no batch has run: the stored votes alone
        return project(live.net_votes(spark, out))


def _merged_tallies(stored: TallyStore, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = counts.filter(~F.col("is_invalid") & F.col("choice").isNotNull())
    first = valid.filter(F.col("kind") == "first").select(
        "election", "district", F.col("choice").alias("candidate"), "votes")
    second = valid.filter(F.col("kind") == "second").select(
        "election", "district", F.col("choice").cast("int").alias("party"), "votes")
    ct = (stored.candidate_tally().unionByName(first)
          .groupBy("election", "district", "candidate").agg(F.sum("votes").alias("votes"))
          .filter(F.col("votes") > 0))
    pt = (stored.party_tally().unionByName(second)
          .groupBy("election", "district", "party").agg(F.sum("votes").alias("votes"))
          .filter(F.col("votes") > 0))
    return ct, pt


def live_turnout_stream(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Admitted check-ins against the electorate, per district; published
    after each micro-batch."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "live_turnout")
    open_now = intake.events_once(t.intake_events, "check_in").select("election").distinct()
    eligible = written(tallies.electorate(t.voters, t.elections).join(open_now, "election", "left_semi"),
                       f"{out}/electorate")

    def publish(batch_id: int) -> None:
        reports.live_turnout(register.admitted_counts(spark, out, batch_id), eligible).write.mode(
            "overwrite").parquet(f"{out}/turnout/batch_id={batch_id}")

    register.run_check_in(spark, event_source(path), t.voters, out, on_batch=publish)
    return reports.live_turnout(register.admitted_counts(spark, out), eligible)


def participation_register(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Who has voted, by the roll and by the check-ins streamed so far. The roll
    with the admitted voters marked is written to ``voters``."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "register")
    register.run_check_in(spark, event_source(path), t.voters, out)
    intake.updated_roll(t.voters, register.decisions(spark, out)).write.mode("overwrite").parquet(
        f"{out}/voters")
    return register.participation(spark, out, t.voters)


def turnout_profile(spark: SparkSession, path: str, smallest: int = 30) -> DataFrame:
    """Turnout by state, age and gender for the elections with check-ins,
    without groups of fewer than ``smallest`` eligible voters."""
    t = Tables(spark, path)
    open_now = intake.events_once(t.intake_events, "check_in").select("election").distinct()
    return reports.turnout_profile(t.voters, participation_register(spark, path),
                                   t.elections.join(open_now, "election", "left_semi"), t.districts,
                                   smallest)


def polling_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Tokens, ballots and admitted voters per district, to find more votes than voters."""
    t = Tables(spark, path)
    return intake.polling_reconciliation(t.intake_events, t.tokens, t.voters, t.candidacies_unique,
                                         t.list_entries, t.districts)


# ---------------------------------------------------------------- loading


def _target(spark: SparkSession, extract: DataFrame, out: str | None, load: str | None,
            job: str) -> LoadTarget:
    return LoadTarget(spark, out or run_folder(spark, job), load or load_id(extract))


def nomination_load(spark: SparkSession, path: str, out: str | None = None,
                    load: str | None = None) -> DataFrame:
    """Load the nomination extract into the tables below ``out``: parties,
    candidates, party_lists, candidacies and list_entries, and the rejected rows.

    The resolved rows are computed and written once; every output is derived
    from them. ``load`` names the load, by default after the rows of the
    extract; one that is run again replaces what it wrote.
    """
    t = Tables(spark, path)
    to = _target(spark, t.nominations, out, load, "nominations")
    for table, start in (("candidacies", t.candidacies), ("list_entries", t.list_entries)):
        to.known(table, start)
    rows = to.replace("rows", nominations.nomination_load(
        t.nominations, t.elections, t.districts, to.known("parties", t.parties),
        to.known("candidates", t.candidates), flags=True))
    to.add("parties", rows.filter("new_party").select(
        "party", F.col("party_name").alias("name"), F.lit(None).cast("boolean").alias("is_minority")).distinct())
    to.add("candidates", rows.filter("new_person").select(
        "candidate", "first_name", "last_name", F.col("birth").alias("birth_year")).distinct())
    given = t.list_entries.select("list_id", *nominations.LIST_KEY).distinct()
    to.add("party_lists", nominations.new_lists(rows, to.known("party_lists", given)))
    lists = to.known("party_lists", given).groupBy(*nominations.LIST_KEY).agg(F.min("list_id").alias("list_id"))
    ok = rows.filter(F.col("status") == "ok")
    to.replace("candidacies", ok.filter(F.col("district") != "").select(
        "election", "candidate", F.col("district_id").alias("district"), "party").distinct())
    to.replace("list_entries", ok.filter((F.col("list_position") != "") & (F.col("party_name") != "")
                                         & (F.col("state_code") != ""))
               .join(lists, nominations.LIST_KEY)
               .select("list_id", "election", "state", "party", "candidate",
                       F.col("list_position").try_cast("int").alias("position")).distinct())
    to.replace("rejected", rows.filter(F.col("status") != "ok").select(*nominations.NOMINATION_COLUMNS))
    return rows.select(*nominations.NOMINATION_COLUMNS)


def load_parties(spark: SparkSession, path: str, out: str | None = None,
                 load: str | None = None) -> DataFrame:
    """Add the unknown parties of the nomination extract to the party table
    below ``out``, and return them."""
    t = Tables(spark, path)
    to = _target(spark, t.nominations, out, load, "parties")
    fresh = to.replace("new_parties", nominations.new_parties(t.nominations, to.known("parties", t.parties)))
    to.add("parties", fresh)
    return fresh


def resolve_candidates(spark: SparkSession, path: str, out: str | None = None,
                       load: str | None = None) -> DataFrame:
    """Add the unknown people of the nomination extract to the candidate table below ``out``."""
    t = Tables(spark, path)
    to = _target(spark, t.nominations, out, load, "candidates")
    rows = to.replace("resolved", nominations.resolve_candidates(t.nominations,
                                                                 to.known("candidates", t.candidates)))
    to.add("candidates", rows.filter("is_new").select("candidate", "first_name", "last_name", "birth_year"))
    return rows


def load_party_lists(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    out = out or run_folder(spark, "party_lists")
    lists, unresolved = nominations.party_lists(t.nominations, t.elections, t.districts,
                                                t.list_entries)
    unresolved.write.mode("overwrite").parquet(f"{out}/unresolved")
    return written(lists.select("election", "state", "party_name", "list_id"), f"{out}/lists")


def load_nominations(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    out = out or run_folder(spark, "nomination_rows")
    records, errors = nominations.load_nominations(t.nominations, t.elections, t.districts)
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    return records


def load_geography(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """States from the district table; writes states and districts. A state
    with several names or codes is written with the first of them in order."""
    t = Tables(spark, path)
    out = out or run_folder(spark, "geography")
    states = written(nominations.load_geography(t.districts), f"{out}/report")
    (states.groupBy("state").agg(F.min(F.struct("name", "code")).alias("first"))
     .select("state", "first.name", "first.code")
     .write.mode("overwrite").parquet(f"{out}/states"))
    t.districts.select("district", "name", "state").write.mode("overwrite").parquet(
        f"{out}/districts")
    return states


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return _integrity(Tables(spark, path))


def roll_changes(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return published.roll_changes(t.voters, t.elections)
