"""Reports over the tallies: turnout, margins, shares and their changes,
district reports and chart series.

Shares always use the whole district (or state, or nation) as denominator:
the totals are taken before any filter on a party or a join to candidacies.
Changes compare with the same party in the same district in the previous
election (id - 1): a ``lag`` over (district, party) ordered by election,
used only when the earlier row is exactly election - 1, so a missing
election is never skipped over. Unlike a self-join on ``election - 1`` this
reads the tally once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.exact import change_sql, percent, percent_change, percent_sql
from seatwise.plans.intake import eligible_in
from seatwise.plans.seats import seat_chain_sql
from seatwise.plans.tallies import CANDIDATE_TALLY_SQL, ELECTORATE_SQL, PARTY_TALLY_SQL


def _with_total(tally: DataFrame, by: list[str]) -> DataFrame:
    return tally.withColumn("total", F.sum("votes").over(Window.partitionBy(*by)))


# ---------------------------------------------------------------- turnout

def cast_votes(first_votes: DataFrame, second_votes: DataFrame) -> DataFrame:
    """Votes cast per (election, district): valid plus invalid, per vote kind.

    One union and one aggregate over both vote tables.
    """
    placed = lambda v: v.filter(F.col("election").isNotNull() & F.col("district").isNotNull())
    first = placed(first_votes).select(
        "election", "district",
        (F.col("is_invalid") | F.col("candidate").isNotNull()).cast("long").alias("f"),
        F.lit(0).cast("long").alias("s"))
    second = placed(second_votes).select(
        "election", "district", F.lit(0).cast("long").alias("f"),
        (F.col("is_invalid") | F.col("party").isNotNull()).cast("long").alias("s"))
    return (first.unionByName(second).groupBy("election", "district")
            .agg(F.sum("f").alias("cast_first"), F.sum("s").alias("cast_second")))


def turnout(cast: DataFrame, electorate_df: DataFrame) -> DataFrame:
    """100 * max(first cast, second cast) / eligible, per district."""
    rows = cast.join(electorate_df, ["election", "district"], "left")
    return rows.select("election", "district", "cast_first", "cast_second",
                       F.col("eligible"),
                       percent(F.greatest("cast_first", "cast_second"), F.col("eligible"))
                       .alias("turnout"))


def turnout_by_state(cast: DataFrame, electorate_df: DataFrame,
                     districts: DataFrame) -> DataFrame:
    """Turnout per state: votes cast (the larger of first and second votes
    cast in each district) summed over the state's districts, against the
    state's eligible voters."""
    d = F.broadcast(districts.select("district", "state", "state_name")
                    .dropDuplicates(["district"]))
    rows = (cast.join(electorate_df, ["election", "district"], "left").join(d, "district")
            .groupBy("election", "state")
            .agg(F.min("state_name").alias("state_name"),
                 F.sum(F.greatest("cast_first", "cast_second")).cast("long").alias("cast"),
                 F.sum(F.coalesce("eligible", F.lit(0))).cast("long").alias("eligible")))
    return rows.select("election", "state", "state_name", "cast", "eligible",
                       percent(F.col("cast"), F.col("eligible")).alias("turnout"))


def live_turnout(admitted: DataFrame, electorate_df: DataFrame) -> DataFrame:
    """Admitted voters against the electorate, per district."""
    n = F.coalesce("admitted", F.lit(0)).cast("long")
    return electorate_df.join(admitted, ["election", "district"], "left").select(
        "election", "district", n.alias("admitted"), "eligible",
        percent(n, F.col("eligible")).alias("turnout"))


def turnout_profile(voters: DataFrame, participation: DataFrame, elections: DataFrame,
                    districts: DataFrame, smallest: int = 30) -> DataFrame:
    """Turnout by state, age in tens of years and gender. Groups with fewer than
    ``smallest`` eligible voters are left out, so that no voter can be told from
    the figures."""
    e, d = (F.broadcast(df) for df in (elections.select("election", "date"),
                                       districts.select("district", "state").dropDuplicates(["district"])))
    old = F.year("date") - F.year("birth_date") - (
        F.date_format("date", "MMdd") < F.date_format("birth_date", "MMdd")).cast("int")
    entitled = voters.join(d, "district").join(e, eligible_in(F.col("election"))).select(
        "election", "voter", "state", (F.floor(old / 10) * 10).cast("int").alias("age_from"), "gender")
    voted = participation.select("election", "voter", F.lit(1).alias("_voted"))
    return (entitled.join(voted, ["election", "voter"], "left").groupBy("election", "state", "age_from", "gender")
            .agg(F.count("*").alias("eligible"), F.count("_voted").alias("voted"))
            .filter(F.col("eligible") >= smallest)
            .withColumn("turnout", percent(F.col("voted"), F.col("eligible"))))


def cast_from_tallies(cand_tally: DataFrame, party_tally_df: DataFrame,
                      invalid: DataFrame) -> DataFrame:
    """The same cast counts from stored tallies."""
    f = cand_tally.groupBy("election", "district").agg(F.sum("votes").alias("vf"))
    s = party_tally_df.groupBy("election", "district").agg(F.sum("votes").alias("vs"))
    rows = invalid.join(f, ["election", "district"], "full").join(s, ["election", "district"], "full")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return rows.select("election", "district",
                       (z("vf") + z("invalid_first")).alias("cast_first"),
                       (z("vs") + z("invalid_second")).alias("cast_second"))


def cast_from_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Votes cast per (election, district) from ``choice_counts`` of both kinds."""
    def cast(counts, choice, name):
        counted = F.col("is_invalid") | F.col(choice).isNotNull()
        return counts.groupBy("election", "district").agg(
            F.sum(F.when(counted, F.col("n")).otherwise(F.lit(0))).cast("long").alias(name))
    rows = cast(first, "candidate", "cast_first").join(
        cast(second, "party", "cast_second"), ["election", "district"], "full")
    return rows.fillna(0, ["cast_first", "cast_second"])


# ---------------------------------------------------------------- margins

def winner_margins(cand_tally: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Each winner's lead over the runner-up (ties to the lowest candidate id)."""
    w = Window.partitionBy("election", "district").orderBy(F.col("votes").desc(), "candidate")
    top2 = cand_tally.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    pair = top2.groupBy("election", "district").agg(
        F.max(F.when(F.col("_r") == 1, F.col("candidate"))).alias("candidate"),
        F.max(F.when(F.col("_r") == 1, F.col("votes"))).alias("votes"),
        F.max(F.when(F.col("_r") == 2, F.col("candidate"))).alias("runner_up"),
        F.max(F.when(F.col("_r") == 2, F.col("votes"))).alias("_second"))
    party = candidacies.select("election", "candidate", "district", "party")
    return (pair.join(party, ["election", "candidate", "district"], "left")
            .select("election", "district", "candidate", "party", "votes", "runner_up",
                    (F.col("votes") - F.coalesce("_second", F.lit(0))).alias("margin")))


def loser_margins(cand_tally: DataFrame, candidacies: DataFrame) -> DataFrame:
    """How far each other candidate fell short of the winner (<= 0)."""
    w = Window.partitionBy("election", "district")
    lead = cand_tally.withColumn("_top", F.max("votes").over(w))
    winner = F.min(F.when(F.col("votes") == F.col("_top"), F.col("candidate"))).over(w)
    rows = lead.withColumn("_winner", winner).filter(F.col("candidate") != F.col("_winner"))
    party = candidacies.select("election", "candidate", "district", "party")
    return (rows.join(party, ["election", "candidate", "district"], "left")
            .select("election", "district", "candidate", "party", "votes",
                    (F.col("votes") - F.col("_top")).alias("margin")))


def closest_races(wins: DataFrame, losses: DataFrame, k: int = 10) -> DataFrame:
    """A party's k narrowest wins, or its k narrowest losses if it won nothing."""
    won = wins.filter(F.col("party").isNotNull()).select(
        "election", "party", "district", "candidate", "margin",
        F.lit("win").alias("outcome"), F.col("margin").alias("_key"))
    winners = won.select("election", "party").distinct()
    lost = (losses.filter(F.col("party").isNotNull())
            .join(winners, ["election", "party"], "left_anti")
            .select("election", "party", "district", "candidate", "margin",
                    F.lit("loss").alias("outcome"), (-F.col("margin")).alias("_key")))
    w = Window.partitionBy("election", "party").orderBy("_key", "district", "candidate")
    return (won.unionByName(lost).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("election", "party", F.col("rank").cast("int").alias("rank"),
                    "district", "candidate", "margin", "outcome"))


# ---------------------------------------------------------------- shares

def parties_with_votes(party_tally_df: DataFrame, parties: DataFrame) -> DataFrame:
    got = party_tally_df.select("election", "party").distinct()
    return got.join(F.broadcast(parties.select("party", "name")), "party").select(
        "election", "party", "name")


def _previous(rows: DataFrame, area: list[str], unit: str) -> DataFrame:
    """Add ``_pv`` and ``_pt`` (votes and total of the same unit in the same
    area in election - 1, else null)."""
    w = Window.partitionBy(*area, unit).orderBy("election")
    prev = F.lag(F.struct("election", "votes", "total")).over(w)
    rows = rows.withColumn("_prev", F.when(F.col(unit).isNotNull(), prev))
    hit = F.col("_prev.election") == F.col("election") - 1
    return (rows.withColumn("_pv", F.when(hit, F.col("_prev.votes")))
            .withColumn("_pt", F.when(hit, F.col("_prev.total"))).drop("_prev"))


def candidate_results(cand_tally: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Votes, share and change against the party's previous candidate there."""
    party = candidacies.select("election", "candidate", "district", "party")
    now = _with_total(cand_tally, ["election", "district"]).join(
        party, ["election", "candidate", "district"], "left")
    rows = _previous(now, ["district"], "party")
    return rows.select("election", "district", "candidate", "party", "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"),
                       percent_change(F.col("votes"), F.col("total"), F.col("_pv"), F.col("_pt"))
                       .alias("change"))


def _results_with_change(tally: DataFrame, area: list[str], unit: str) -> DataFrame:
    rows = _previous(_with_total(tally, ["election"] + area), area, unit)
    return rows.select("election", *area, unit, "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"),
                       percent_change(F.col("votes"), F.col("total"), F.col("_pv"), F.col("_pt"))
                       .alias("change"))


def party_results(party_tally_df: DataFrame) -> DataFrame:
    """Second votes per district and party, share and change in points."""
    return _results_with_change(party_tally_df, ["district"], "party")


def partial_results(counts: DataFrame, parties: DataFrame) -> DataFrame:
    """National second votes and shares from live counts per vote group."""
    valid = counts.filter((F.col("kind") == "second") & ~F.col("is_invalid") & F.col("choice").isNotNull())
    rows = _with_total(valid.groupBy("election", F.col("choice").cast("int").alias("party"))
                       .agg(F.sum("votes").alias("votes")), ["election"])
    return rows.join(F.broadcast(parties.select("party", "name")), "party", "left").select(
        "election", "party", "name", "votes", percent(F.col("votes"), F.col("total")).alias("share"))


def state_results(party_tally_df: DataFrame, districts: DataFrame) -> DataFrame:
    """Second votes per state and party, share and change in points."""
    states = F.broadcast(districts.select("district", "state").dropDuplicates(["district"]))
    per_state = (party_tally_df.join(states, "district")
                 .groupBy("election", "state", "party").agg(F.sum("votes").alias("votes")))
    return _results_with_change(per_state, ["state"], "party")


def _leader(tally: DataFrame, unit: str) -> DataFrame:
    w = Window.partitionBy("election", "district")
    o = w.orderBy(F.col("votes").desc(), F.col(unit))
    return (_with_total(tally, ["election", "district"])
            .withColumn("_r", F.row_number().over(o)).filter(F.col("_r") == 1).drop("_r"))


def leading_party(party_tally_df: DataFrame) -> DataFrame:
    rows = _leader(party_tally_df, "party")
    return rows.select("election", "district", "party", "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"))


def party_share(party_tally_df: DataFrame, party: int) -> DataFrame:
    """One party's share per district; the total is taken before the filter."""
    rows = _with_total(party_tally_df, ["election", "district"]).filter(F.col("party") == party)
    return rows.select("election", "district", "party", "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"))


def leading_candidate(cand_tally: DataFrame, candidacies: DataFrame) -> DataFrame:
    rows = _leader(cand_tally, "candidate").join(
        candidacies.select("election", "candidate", "district", "party"),
        ["election", "candidate", "district"], "left")
    return rows.select("election", "district", "candidate", "party", "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"))


def candidate_share(cand_tally: DataFrame, candidacies: DataFrame, party: int) -> DataFrame:
    mine = candidacies.filter(F.col("party") == party).select(
        "election", "candidate", "district", "party")
    rows = _with_total(cand_tally, ["election", "district"]).join(
        mine, ["election", "candidate", "district"], "inner")
    return rows.select("election", "district", "candidate", "party", "votes",
                       percent(F.col("votes"), F.col("total")).alias("share"))


def popularity(winners: DataFrame, party_tally_df: DataFrame) -> DataFrame:
    """Winner's first votes minus the party's second votes, scaled by the mean gap."""
    rows = (winners.filter(F.col("party").isNotNull())
            .join(party_tally_df.withColumnRenamed("votes", "_pv"),
                  ["election", "district", "party"], "left")
            .withColumn("gap", (F.col("votes") - F.coalesce("_pv", F.lit(0))).cast("long"))
            .withColumn("_avg", F.avg("gap").over(Window.partitionBy("election"))))
    score = F.when(F.col("_avg") != 0,
                   F.col("gap").cast("double") / F.col("_avg") / 4 * 100 - 20)
    return rows.select("election", "district", "candidate", "party", "gap",
                       (score > 0).alias("positive"), F.abs(score).alias("magnitude"))


def national_vote_shares(party_tally_df: DataFrame, parties: DataFrame,
                         order: list[int] | None = None) -> DataFrame:
    """Share of each listed party per election, in the given order; 0.0 if none."""
    order = order or [1, 2, 3, 4, 5, 6, 7, 8]
    per_party = party_tally_df.groupBy("election", "party").agg(F.sum("votes").alias("votes"))
    totals = per_party.groupBy("election").agg(F.sum("votes").alias("total"))
    listed = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(p).alias("party"))
                       for i, p in enumerate(order)])
    rows = (totals.select("election", "total", F.explode(listed).alias("_p"))
            .select("election", "total", F.col("_p.position").alias("position"),
                    F.col("_p.party").alias("party"))
            .join(per_party, ["election", "party"], "left")
            .join(F.broadcast(parties.select("party", "name")), "party", "left"))
    return rows.select("election", "position", "party", "name",
                       percent(F.coalesce("votes", F.lit(0)), F.col("total")).alias("share"))


# ---------------------------------------------------------------- districts

def district_overview(cand_tally: DataFrame, party_tally_df: DataFrame,
                      candidacies: DataFrame, districts: DataFrame) -> DataFrame:
    def first_by(t, unit, name):
        return (t.groupBy("election", "district")
                .agg(F.min_by(F.col(unit), F.struct(-F.col("votes"), F.col(unit))).alias(name)))
    win = first_by(cand_tally, "candidate", "winner")
    lead = first_by(party_tally_df, "party", "leading_party")
    party = candidacies.select("election", F.col("candidate").alias("winner"), "district",
                               F.col("party").alias("winner_party"))
    d = F.broadcast(districts.select("district", "name", "state").dropDuplicates(["district"]))
    rows = (win.join(lead, ["election", "district"], "full")
            .join(party, ["election", "winner", "district"], "left")
            .join(d, "district", "left"))
    return rows.select("election", "district", "name", "state", "winner", "winner_party",
                       "leading_party")


def district_flips(winners: DataFrame) -> DataFrame:
    """Districts whose winning party changed since the previous election."""
    w = Window.partitionBy("district").orderBy("election")
    prev = F.lag(F.struct("election", "party", "candidate")).over(w)
    rows = (winners.withColumn("_prev", prev)
            .filter(F.col("_prev.election") == F.col("election") - 1))
    return (rows.filter(~F.col("party").eqNullSafe(F.col("_prev.party")))
            .select("election", "district", F.col("_prev.party").alias("previous_party"), "party",
                    F.col("_prev.candidate").alias("previous_candidate"), "candidate"))


def district_report(cand_tally: DataFrame, party_tally_df: DataFrame, cast: DataFrame,
                    electorate_df: DataFrame, candidacies: DataFrame,
                    districts: DataFrame) -> DataFrame:
    """One nested row per (election, district) with valid first votes.

    Candidate and party results are gathered with ``collect_list`` per
    district (bounded by the candidates and parties standing there) and
    sorted by votes, then id.
    """
    cres = candidate_results(cand_tally, candidacies)
    pres = party_results(party_tally_df)
    cands = cres.groupBy("election", "district").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("votes")).alias("k"), F.col("candidate").alias("id"),
        F.struct("candidate", "party", "votes", "share", "change").alias("v")))).alias("_c"))
    parts = pres.groupBy("election", "district").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("votes")).alias("k"), F.col("party").alias("id"),
        F.struct("party", "votes", "share", "change").alias("v")))).alias("_p"))
    winner = cres.select("election", "district", "candidate", "party", "votes").withColumn(
        "_r", F.row_number().over(Window.partitionBy("election", "district")
                                  .orderBy(F.col("votes").desc(), "candidate"))
    ).filter(F.col("_r") == 1).select("election", "district", F.col("candidate").alias("winner"),
                                      F.col("party").alias("winner_party"))
    tout = turnout(cast, electorate_df).select("election", "district", "turnout")
    names = F.broadcast(districts.select("district", "name").dropDuplicates(["district"]))
    rows = (cands.join(winner, ["election", "district"])
            .join(parts, ["election", "district"], "left")
            .join(tout, ["election", "district"], "left")
            .join(names, "district", "left"))
    return rows.select(
        "election", "district", "name", "winner", "winner_party", "turnout",
        F.transform("_c", lambda x: x["v"]).alias("candidates"),
        F.coalesce(F.transform("_p", lambda x: x["v"]),
                   F.array().cast("array<struct<party:int,votes:bigint,share:decimal(4,1),"
                                  "change:decimal(4,1)>>")).alias("parties"))


# ---------------------------------------------------------------- seats

def seat_composition(seats: DataFrame, parties: DataFrame) -> DataFrame:
    return (seats.join(F.broadcast(parties.select("party", "name")), "party", "left")
            .select("election", "party", "name", "seats"))


def member_roster(elected: DataFrame, candidates: DataFrame) -> DataFrame:
    names = candidates.select("candidate", "first_name", "last_name").dropDuplicates(["candidate"])
    return (elected.join(names, "candidate", "left")
            .select("election", "candidate", "first_name", "last_name", "party", "state",
                    "district"))


def national_results(party_votes_df: DataFrame, winners: DataFrame, seats: DataFrame,
                     minimum: DataFrame, overhang: DataFrame) -> DataFrame:
    """Votes, districts won, overhang, levelling seats and seats of each party."""
    key = ["election", "party"]
    won = winners.filter("party is not null").groupBy(*key).agg(F.count("*").alias("districts"))
    over = overhang.groupBy(*key).agg(F.sum("overhang").alias("overhang"))
    rows = (party_votes_df.join(won, key, "full").join(seats.select(*key, "seats"), key, "full")
            .join(minimum, key, "left").join(over, key, "left")
            .fillna(0, ["votes", "districts", "overhang", "min_seats"]))
    levelling = F.coalesce(F.col("seats") - F.col("min_seats"), F.lit(0))
    return rows.select(*key, "votes", F.sum("votes").over(Window.partitionBy("election")).alias("total"),
                       F.col("districts").cast("int").alias("districts"), F.col("overhang").cast("int").alias("overhang"),
                       levelling.cast("int").alias("levelling"), F.coalesce("seats", F.lit(0)).alias("seats"))


def election_comparison(results: DataFrame, parties: DataFrame) -> DataFrame:
    """``national_results`` with the change since the election before."""
    before = results.select((F.col("election") + 1).alias("election"), "party", F.col("votes").alias("_v"),
                            F.col("total").alias("_t"), F.col("seats").alias("_s"))
    held = before.select("election", F.lit(True).alias("_held")).distinct()
    names = F.broadcast(parties.groupBy("party").agg(F.min("name").alias("name")))
    rows = results.join(before, ["election", "party"], "left").join(held, "election", "left").join(names, "party", "left")
    return rows.select(
        "election", "party", "name", "votes", percent(F.col("votes"), F.col("total")).alias("share"),
        F.when(F.col("_v") > 0, percent_change(F.col("votes"), F.col("total"), F.col("_v"), F.col("_t"))).alias("share_change"),
        "districts", "overhang", "levelling", "seats",
        F.when(F.col("_held"), F.col("seats") - F.coalesce("_s", F.lit(0))).cast("int").alias("seats_change"))


def overhang_report(overhang: DataFrame, districts: DataFrame, parties: DataFrame) -> DataFrame:
    states = F.broadcast(districts.groupBy("state").agg(F.min("state_name").alias("state_name")))
    names = F.broadcast(parties.select("party", F.col("name").alias("party_name")))
    return (overhang.join(states, "state", "left").join(names, "party", "left")
            .select("election", "state", "state_name", "party", "party_name", "mandates",
                    "overhang"))


def vacant_seats(lseats: DataFrame, remaining: DataFrame) -> DataFrame:
    avail = remaining.groupBy("election", "state", "party").agg(
        F.count(F.lit(1)).cast("int").alias("available"))
    rows = lseats.join(avail, ["election", "state", "party"], "left")
    a = F.coalesce("available", F.lit(0))
    return (rows.filter(F.col("seats") > a)
            .select("election", "state", "party", "seats", a.cast("int").alias("available"),
                    (F.col("seats") - a).cast("int").alias("vacant")))


def json_pairs(items: str, name: str, value: str) -> F.Column:
    """'[["name",value],...]' from an array of structs, names JSON-escaped."""
    pair = lambda x: F.concat(F.lit("["), F.regexp_extract(F.to_json(F.array(x[name])), r"^\[(.*)\]$", 1),
                              F.lit(","), x[value].cast("string"), F.lit("]"))
    return F.concat(F.lit("["), F.array_join(F.transform(items, pair), ","), F.lit("]"))


def report_series(composition: DataFrame, shares: DataFrame) -> DataFrame:
    """Chart series per election as JSON text: seats per party and vote shares."""
    seats = composition.groupBy("election").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("seats")).alias("k"), F.col("party").alias("id"),
        F.coalesce("name", F.lit("")).alias("name"), F.col("seats").alias("value")))).alias("_i"))
    share = shares.groupBy("election").agg(F.sort_array(F.collect_list(F.struct(
        F.col("position").alias("k"), F.col("party").alias("id"),
        F.coalesce("name", F.lit("")).alias("name"), F.col("share").alias("value")))).alias("_i"))
    return (seats.select("election", F.lit("seats").alias("series"),
                         json_pairs("_i", "name", "value").alias("json"))
            .unionByName(share.select("election", F.lit("shares").alias("series"),
                                      json_pairs("_i", "name", "value").alias("json"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)


_CAND = "(SELECT DISTINCT election, candidate, district, party FROM candidacies)"

TURNOUT_SQL = f"""
WITH c AS (
  SELECT election, district,
         count(*) FILTER (WHERE k = 1 AND (is_invalid OR choice IS NOT NULL)) AS cast_first,
         count(*) FILTER (WHERE k = 2 AND (is_invalid OR choice IS NOT NULL)) AS cast_second
  FROM (SELECT 1 AS k, is_invalid, candidate AS choice, election, district FROM first_votes
        UNION ALL SELECT 2, is_invalid, party, election, district FROM second_votes)
  WHERE election IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
e AS ({ELECTORATE_SQL})
SELECT c.election, c.district, c.cast_first, c.cast_second, e.eligible,
       {percent_sql("greatest(c.cast_first, c.cast_second)", "e.eligible")} AS turnout
FROM c LEFT JOIN e ON e.election = c.election AND e.district = c.district
"""

TURNOUT_BY_STATE_SQL = f"""
WITH t AS ({TURNOUT_SQL})
SELECT t.election, d.state, min(d.state_name) AS state_name,
       sum(greatest(t.cast_first, t.cast_second)) AS cast,
       sum(coalesce(t.eligible, 0)) AS eligible,
       {percent_sql("sum(greatest(t.cast_first, t.cast_second))", "sum(coalesce(t.eligible, 0))")}
         AS turnout
FROM t JOIN districts d ON d.district = t.district
GROUP BY t.election, d.state
"""

WINNER_MARGINS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY election, district
                                        ORDER BY votes DESC, candidate) AS r
           FROM ({CANDIDATE_TALLY_SQL}))
SELECT a.election, a.district, a.candidate, cd.party, a.votes, b.candidate AS runner_up,
       a.votes - coalesce(b.votes, 0) AS margin
FROM r a LEFT JOIN r b ON b.election = a.election AND b.district = a.district AND b.r = 2
LEFT JOIN {_CAND} cd
  ON cd.election = a.election AND cd.candidate = a.candidate AND cd.district = a.district
WHERE a.r = 1
"""

LOSER_MARGINS_SQL = f"""
WITH t AS ({CANDIDATE_TALLY_SQL}),
w AS (SELECT election, district, max(votes) AS top,
             min(candidate) FILTER (WHERE votes = top0) AS winner
      FROM (SELECT *, max(votes) OVER (PARTITION BY election, district) AS top0 FROM t)
      GROUP BY ALL)
SELECT t.election, t.district, t.candidate, cd.party, t.votes, t.votes - w.top AS margin
FROM t JOIN w ON w.election = t.election AND w.district = t.district
LEFT JOIN {_CAND} cd
  ON cd.election = t.election AND cd.candidate = t.candidate AND cd.district = t.district
WHERE t.candidate <> w.winner
"""

CLOSEST_RACES_SQL = f"""
WITH wm AS ({WINNER_MARGINS_SQL}), lm AS ({LOSER_MARGINS_SQL}),
wins AS (SELECT election, party, district, candidate, margin, 'win' AS outcome, margin AS key
         FROM wm WHERE party IS NOT NULL),
losses AS (SELECT election, party, district, candidate, margin, 'loss' AS outcome, -margin AS key
           FROM lm WHERE party IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM wins WHERE wins.election = lm.election
                                                  AND wins.party = lm.party)),
u AS (SELECT *, row_number() OVER (PARTITION BY election, party
                                   ORDER BY key, district, candidate) AS rank
      FROM (SELECT * FROM wins UNION ALL SELECT * FROM losses))
SELECT election, party, CAST(rank AS INTEGER) AS rank, district, candidate, margin, outcome
FROM u WHERE rank <= 10
"""

PARTIES_WITH_VOTES_SQL = f"""
SELECT DISTINCT t.election, t.party, p.name
FROM ({PARTY_TALLY_SQL}) t JOIN parties p ON p.party = t.party
"""

CANDIDATE_RESULTS_SQL = f"""
WITH t AS (SELECT c.*, cd.party, sum(c.votes) OVER (PARTITION BY c.election, c.district) AS total
           FROM ({CANDIDATE_TALLY_SQL}) c LEFT JOIN {_CAND} cd
             ON cd.election = c.election AND cd.candidate = c.candidate
            AND cd.district = c.district)
SELECT a.election, a.district, a.candidate, a.party, a.votes,
       {percent_sql("a.votes", "a.total")} AS share,
       {change_sql("a.votes", "a.total", "b.votes", "b.total")} AS change
FROM t a LEFT JOIN t b ON b.election = a.election - 1 AND b.district = a.district
                      AND b.party = a.party
"""

PARTY_RESULTS_SQL = f"""
WITH t AS (SELECT *, sum(votes) OVER (PARTITION BY election, district) AS total
           FROM ({PARTY_TALLY_SQL}))
SELECT a.election, a.district, a.party, a.votes, {percent_sql("a.votes", "a.total")} AS share,
       {change_sql("a.votes", "a.total", "b.votes", "b.total")} AS change
FROM t a LEFT JOIN t b ON b.election = a.election - 1 AND b.district = a.district
                      AND b.party = a.party
"""

STATE_RESULTS_SQL = f"""
WITH s AS (SELECT t.election, d.state, t.party, sum(t.votes) AS votes
           FROM ({PARTY_TALLY_SQL}) t JOIN districts d ON d.district = t.district GROUP BY ALL),
t AS (SELECT *, sum(votes) OVER (PARTITION BY election, state) AS total FROM s)
SELECT a.election, a.state, a.party, a.votes, {percent_sql("a.votes", "a.total")} AS share,
       {change_sql("a.votes", "a.total", "b.votes", "b.total")} AS change
FROM t a LEFT JOIN t b ON b.election = a.election - 1 AND b.state = a.state AND b.party = a.party
"""

LEADING_PARTY_SQL = f"""
SELECT election, district, party, votes, {percent_sql("votes", "total")} AS share
FROM (SELECT *, sum(votes) OVER (PARTITION BY election, district) AS total,
             row_number() OVER (PARTITION BY election, district ORDER BY votes DESC, party) AS r
      FROM ({PARTY_TALLY_SQL}))
WHERE r = 1
"""

PARTY_SHARE_SQL = f"""
SELECT election, district, party, votes, {percent_sql("votes", "total")} AS share
FROM (SELECT *, sum(votes) OVER (PARTITION BY election, district) AS total
      FROM ({PARTY_TALLY_SQL}))
WHERE party = 1
"""

LEADING_CANDIDATE_SQL = f"""
SELECT t.election, t.district, t.candidate, cd.party, t.votes,
       {percent_sql("t.votes", "t.total")} AS share
FROM (SELECT *, sum(votes) OVER (PARTITION BY election, district) AS total,
             row_number() OVER (PARTITION BY election, district ORDER BY votes DESC, candidate) AS r
      FROM ({CANDIDATE_TALLY_SQL})) t
LEFT JOIN {_CAND} cd
  ON cd.election = t.election AND cd.candidate = t.candidate AND cd.district = t.district
WHERE t.r = 1
"""

CANDIDATE_SHARE_SQL = f"""
SELECT t.election, t.district, t.candidate, cd.party, t.votes,
       {percent_sql("t.votes", "t.total")} AS share
FROM (SELECT *, sum(votes) OVER (PARTITION BY election, district) AS total
      FROM ({CANDIDATE_TALLY_SQL})) t
JOIN {_CAND} cd ON cd.election = t.election AND cd.candidate = t.candidate
               AND cd.district = t.district
WHERE cd.party = 1
"""

POPULARITY_SQL = f"""
WITH w AS (SELECT t.election, t.district, t.candidate, cd.party, t.votes
           FROM (SELECT *, row_number() OVER (PARTITION BY election, district
                                              ORDER BY votes DESC, candidate) AS r
                 FROM ({CANDIDATE_TALLY_SQL})) t
           JOIN {_CAND} cd ON cd.election = t.election AND cd.candidate = t.candidate
                          AND cd.district = t.district
           WHERE t.r = 1 AND cd.party IS NOT NULL),
g AS (SELECT w.*, w.votes - coalesce(p.votes, 0) AS gap
      FROM w LEFT JOIN ({PARTY_TALLY_SQL}) p
        ON p.election = w.election AND p.district = w.district AND p.party = w.party),
s AS (SELECT *, CASE WHEN avg(gap) OVER (PARTITION BY election) <> 0
                     THEN CAST(gap AS DOUBLE) / avg(gap) OVER (PARTITION BY election) / 4 * 100 - 20
                END AS score FROM g)
SELECT election, district, candidate, party, gap, score > 0 AS positive, abs(score) AS magnitude
FROM s
"""

NATIONAL_VOTE_SHARES_SQL = f"""
WITH pv AS (SELECT election, party, sum(votes) AS votes FROM ({PARTY_TALLY_SQL}) GROUP BY ALL),
tot AS (SELECT election, sum(votes) AS total FROM pv GROUP BY ALL),
chosen AS (SELECT * FROM (VALUES (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8))
           t(position, party))
SELECT t.election, c.position, c.party, p.name,
       {percent_sql("coalesce(pv.votes, 0)", "t.total")} AS share
FROM tot t, chosen c
LEFT JOIN pv ON pv.election = t.election AND pv.party = c.party
LEFT JOIN parties p ON p.party = c.party
"""

DISTRICT_OVERVIEW_SQL = f"""
WITH w AS (SELECT election, district, candidate AS winner FROM (
             SELECT *, row_number() OVER (PARTITION BY election, district
                                          ORDER BY votes DESC, candidate) AS r
             FROM ({CANDIDATE_TALLY_SQL})) WHERE r = 1),
l AS (SELECT election, district, party AS leading_party FROM (
        SELECT *, row_number() OVER (PARTITION BY election, district
                                     ORDER BY votes DESC, party) AS r
        FROM ({PARTY_TALLY_SQL})) WHERE r = 1),
k AS (SELECT election, district FROM w UNION SELECT election, district FROM l)
SELECT k.election, k.district, d.name, d.state, w.winner, cd.party AS winner_party, l.leading_party
FROM k LEFT JOIN w ON w.election = k.election AND w.district = k.district
LEFT JOIN l ON l.election = k.election AND l.district = k.district
LEFT JOIN {_CAND} cd
  ON cd.election = k.election AND cd.candidate = w.winner AND cd.district = k.district
LEFT JOIN districts d ON d.district = k.district
"""

DISTRICT_FLIPS_SQL = seat_chain_sql() + """
SELECT a.election, a.district, b.party AS previous_party, a.party,
       b.candidate AS previous_candidate, a.candidate
FROM w a JOIN w b ON b.election = a.election - 1 AND b.district = a.district
WHERE a.party IS DISTINCT FROM b.party
"""
