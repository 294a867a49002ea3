"""Ballot intake in batch: ballot papers, token issue, voter check-in,
validation and redemption of token-authorised ballots, and tally merging.

The intake stream delivers raw terminal events: check-ins (a voter admitted
at the polling station) and ballots (a token with a first and a second
choice). Events may arrive late and out of time order, and some are sent
twice with the same event id; every event id counts once.

A token is compared with its trailing blanks removed. It fixes the
election and district of the ballot. The first acceptable ballot of a token
by submission time (then event id) spends it; rejected ballots spend nothing.
Stored votes keep neither token nor time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.exact import percent_sql

VOTE_KEY = ["election", "district", "kind", "is_invalid", "choice"]


def events_once(intake_events: DataFrame, kind: str) -> DataFrame:
    """Events of one kind, each event id once (retransmissions are copies)."""
    return intake_events.filter(F.col("kind") == kind).dropDuplicates(["event_id"])


def issued_tokens(tokens: DataFrame) -> DataFrame:
    """One row per trimmed token with the election and district it fixes.

    Grouping by the token also hash-partitions the tokens the way the join
    with ballots needs, so the join adds no shuffle on this side.
    """
    return (tokens.select(F.rtrim("token").alias("token"), "election", "district")
            .groupBy("token")
            .agg(F.min(F.struct("election", "district")).alias("_at"))
            .select("token", F.col("_at.election").alias("election"),
                    F.col("_at.district").alias("district")))


def ballot_lists(list_entries: DataFrame, districts: DataFrame) -> DataFrame:
    """(election, district, party) for every party with a list in the district's state."""
    lists = list_entries.select("election", "state", "party").distinct()
    states = F.broadcast(districts.select("district", "state").dropDuplicates(["district"]))
    return lists.join(states, "state").select("election", "district", "party")


def validate_ballots(ballots: DataFrame, tokens: DataFrame, candidacies: DataFrame,
                     list_entries: DataFrame, districts: DataFrame,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Each ballot with the election and district of its token and the first
    failing check: unknown_token, candidate, party, or null when valid. Columns
    named in ``keep`` stay too."""
    issued = issued_tokens(tokens).withColumnRenamed("election", "t_election") \
        .withColumnRenamed("district", "t_district").withColumn("_known", F.lit(True))
    standing = (candidacies.select(F.col("election").alias("t_election"),
                                   F.col("district").alias("t_district"), "candidate")
                .distinct().withColumn("_stands", F.lit(True)))
    listed = (ballot_lists(list_entries, districts)
              .select(F.col("election").alias("t_election"),
                      F.col("district").alias("t_district"), "party")
              .distinct().withColumn("_listed", F.lit(True)))
    b = ballots.withColumn("token", F.rtrim("token")).drop("election")
    # Ballots without a token cannot match and would all hash to one join
    # partition; they bypass the join.
    no_token = (b.filter(F.col("token").isNull())
                .select(*b.columns, *[F.lit(None).cast(t).alias(c) for c, t in
                                      (("t_election", "int"), ("t_district", "int"),
                                       ("_known", "boolean"))]))
    with_token = b.filter(F.col("token").isNotNull()).join(issued, "token", "left")
    rows = (with_token.unionByName(no_token)
            .join(standing, ["t_election", "t_district", "candidate"], "left")
            .join(listed, ["t_election", "t_district", "party"], "left"))
    first_ok = F.coalesce("first_invalid", F.lit(False)) | F.coalesce("_stands", F.lit(False))
    second_ok = F.coalesce("second_invalid", F.lit(False)) | F.coalesce("_listed", F.lit(False))
    reason = (F.when(F.col("_known").isNull(), "unknown_token")
              .when(~first_ok, "candidate")
              .when(~second_ok, "party"))
    return rows.select("event_id", "submitted_at", "token",
                       F.col("t_election").alias("election"),
                       F.col("t_district").alias("district"),
                       "candidate", "party", "first_invalid", "second_invalid",
                       reason.alias("reason"), *keep)


def first_acceptable(checked: DataFrame) -> DataFrame:
    """Per token, the earliest valid ballot by (submitted_at, event_id).

    A hash aggregate with partial aggregation: each task keeps one candidate
    per token before the shuffle.
    """
    ok = checked.filter(F.col("reason").isNull())
    best = ok.groupBy("token").agg(F.min_by(
        F.struct("event_id", "submitted_at", "election", "district", "candidate", "party",
                 "first_invalid", "second_invalid"),
        F.struct("submitted_at", "event_id")).alias("b"))
    return best.select("token", "b.*")


def vote_rows(accepted: DataFrame) -> DataFrame:
    """Two anonymous vote rows per accepted ballot: the first and the second vote."""
    pair = F.array(
        F.struct(F.lit("first").alias("kind"),
                 F.coalesce("first_invalid", F.lit(False)).alias("is_invalid"),
                 F.col("candidate").cast("long").alias("choice")),
        F.struct(F.lit("second").alias("kind"),
                 F.coalesce("second_invalid", F.lit(False)).alias("is_invalid"),
                 F.col("party").cast("long").alias("choice")))
    return (accepted.select("election", "district", F.explode(pair).alias("v"))
            .select("v.kind", "election", "district", "v.is_invalid", "v.choice"))


def redeem_ballots(ballots: DataFrame, tokens: DataFrame, candidacies: DataFrame,
                   list_entries: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted ballots and the tokens left unspent."""
    checked = validate_ballots(ballots, tokens, candidacies, list_entries, districts)
    accepted = first_acceptable(checked)
    unspent = (tokens.withColumn("_t", F.rtrim("token"))
               .join(accepted.select(F.col("token").alias("_t")), "_t", "left_anti")
               .drop("_t"))
    return accepted, unspent


def token_reuse_audit(ballots: DataFrame, accepted: DataFrame, tokens: DataFrame) -> DataFrame:
    """Tokens submitted on two or more ballots, whether one was accepted and
    whether the token was ever issued."""
    used = (ballots.filter(F.col("token").isNotNull())
            .withColumn("token", F.rtrim("token"))
            .groupBy("token")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min("submitted_at").alias("first_at"),
                 F.max("submitted_at").alias("last_at"))
            .filter(F.col("attempts") >= 2))
    acc = accepted.select("token", F.lit(True).alias("_acc"))
    iss = issued_tokens(tokens).select("token", F.lit(True).alias("_iss"))
    return (used.join(acc, "token", "left").join(iss, "token", "left")
            .select("token", "attempts", F.coalesce("_acc", F.lit(False)).alias("accepted"),
                    F.coalesce("_iss", F.lit(False)).alias("issued"), "first_at", "last_at"))


# ---------------------------------------------------------------- check-in

def eligible_in(election: Column) -> Column:
    """The roll row may vote in ``election``: both interval ends inclusive."""
    return ((F.coalesce(F.col("first_valid"), F.lit(1)) <= election)
            & (F.col("last_valid").isNull() | (election <= F.col("last_valid"))))


def check_static(check_ins: DataFrame, voters: DataFrame) -> DataFrame:
    """Check-ins with the reason from the roll alone (unknown, not eligible,
    already voted) and the voter's district."""
    roll = voters.select("voter", F.col("district").alias("voter_district"), "first_valid",
                         "last_valid", "last_voted", F.lit(True).alias("_on_roll"))
    # Check-ins without a voter cannot match and would all hash to one join
    # partition; they bypass the join.
    no_voter = check_ins.filter(F.col("voter").isNull()).select(
        *check_ins.columns, *[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in roll.schema.fields if f.name != "voter"])
    rows = (check_ins.filter(F.col("voter").isNotNull()).join(roll, "voter", "left")
            .unionByName(no_voter))
    e = F.col("election")
    reason = (F.when(F.col("_on_roll").isNull(), "unknown")
              .when(~eligible_in(e), "not_eligible")
              .when(F.coalesce(F.col("last_voted") >= e, F.lit(False)), "already_voted"))
    return rows.select("event_id", "submitted_at", "voter", "election", "voter_district",
                       reason.alias("reason"))


def voter_check_in(check_ins: DataFrame, voters: DataFrame) -> DataFrame:
    """Admit or refuse each check-in; the first admissible check-in of a voter
    for an election (by time, then event id) admits, later ones are repeats."""
    rows = check_static(check_ins, voters)
    # The first admissible check-in per (voter, election) comes from a hash
    # aggregate, which combines within each task first, so a voter checking
    # in again and again never piles up in one task.
    ok = rows.filter(F.col("reason").isNull())
    first = ok.groupBy("voter", "election").agg(
        F.min(F.struct("submitted_at", "event_id")).alias("_first"))
    ok = (ok.join(first, ["voter", "election"])
          .withColumn("reason", F.when(F.col("event_id") != F.col("_first.event_id"),
                                       F.lit("repeat")))
          .drop("_first"))
    out = ok.unionByName(rows.filter(F.col("reason").isNotNull()))
    return out.select("event_id", "voter", "election", "voter_district",
                      F.col("reason").isNull().alias("admitted"), "reason")


def updated_roll(voters: DataFrame, decisions: DataFrame) -> DataFrame:
    """The roll with last_voted set to the election of each admission."""
    admitted = (decisions.filter("admitted").groupBy("voter")
                .agg(F.max("election").alias("_e")))
    rows = voters.join(admitted, "voter", "left")
    return rows.select(*[F.greatest("last_voted", "_e").alias("last_voted")
                         if c == "last_voted" else F.col(c) for c in voters.columns])


def polling_reconciliation(events: DataFrame, tokens: DataFrame, voters: DataFrame,
                           candidacies: DataFrame, list_entries: DataFrame,
                           districts: DataFrame) -> DataFrame:
    """Tokens issued, ballots accepted and refused, and voters admitted, per
    election and district. A ballot belongs where its token was issued, one with
    an unknown token to its own election and no district.

    A token or voter counts once however many events name it, so accepted ballots
    and admitted voters are counts of distinct claims; no event has to be ranked."""
    once = events.dropDuplicates(["event_id"])
    ballots = once.filter("kind = 'ballot'")
    checked = validate_ballots(ballots.withColumn("cast_for", F.col("election")), tokens, candidacies,
                               list_entries, districts, keep=("cast_for",))
    at = [F.coalesce("election", "cast_for").alias("election"), "district"]
    per_token = checked.groupBy(*at, F.when(F.col("reason").isNull(), F.col("token")).alias("token")).agg(
        F.count("*").alias("ballots"))
    accepted = F.col("token").isNotNull().cast("long")
    admitted = (check_static(once.filter("kind = 'check_in'"), voters).filter("reason is null")
                .select("election", F.col("voter_district").alias("district"), "voter").distinct())
    parts = [issued_tokens(tokens).select("election", "district", F.lit(1).alias("issued")),
             per_token.select("election", "district", accepted.alias("accepted"),
                              (F.col("ballots") - accepted).alias("refused")),
             admitted.select("election", "district", F.lit(1).alias("admitted"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    n = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("issued", "accepted", "refused", "admitted")}
    return rows.groupBy("election", "district").agg(*n.values()).select(
        "election", "district", "issued", "accepted", "refused", (F.col("issued") - F.col("accepted")).alias("unspent"),
        "admitted", (F.col("accepted") - F.col("admitted")).alias("excess"))


# ---------------------------------------------------------------- papers and tokens

def ballot_options(candidacies: DataFrame, list_entries: DataFrame, districts: DataFrame,
                   parties: DataFrame, candidates: DataFrame) -> DataFrame:
    """Ballot paper per district: candidates standing there, then the
    parties with a list in its state."""
    names = candidates.select("candidate", F.concat_ws(" ", "first_name", "last_name")
                              .alias("label")).dropDuplicates(["candidate"])
    cand = (candidacies.select("election", "district", "candidate", "party").distinct()
            .join(names, "candidate", "left")
            .select("election", "district", F.lit("candidate").alias("kind"), "candidate",
                    "party", "label"))
    where = candidacies.select("election", "district").distinct()
    lists = (ballot_lists(list_entries, districts).distinct()
             .join(where, ["election", "district"], "left_semi")
             .join(F.broadcast(parties.select("party", F.col("name").alias("label"))),
                   "party", "left")
             .select("election", "district", F.lit("party").alias("kind"),
                     F.lit(None).cast("long").alias("candidate"), "party", "label"))
    return cand.unionByName(lists)


def token_demand(voters: DataFrame, election: int) -> DataFrame:
    """One row per voter eligible in ``election`` (district only): one token each.

    Tokens are generated from these rows where they lie, so a district with
    a tenth of the roll is spread over as many tasks as the roll itself.
    """
    return voters.filter(eligible_in(F.lit(election))).select(
        F.lit(election).alias("election"), "district")


# ---------------------------------------------------------------- tallies

def stored_vote_counts(first_votes: DataFrame, second_votes: DataFrame) -> DataFrame:
    """Counts per (election, district, kind, is_invalid, choice) of the stored
    vote rows; a null choice is its own group."""
    f = first_votes.select("election", "district", F.lit("first").alias("kind"), "is_invalid",
                           F.col("candidate").cast("long").alias("choice"))
    s = second_votes.select("election", "district", F.lit("second").alias("kind"), "is_invalid",
                            F.col("party").cast("long").alias("choice"))
    return (f.unionByName(s)
            .filter(F.col("election").isNotNull() & F.col("district").isNotNull())
            .groupBy(*VOTE_KEY).agg(F.count(F.lit(1)).alias("votes")))


def count_votes(vote_rows_df: DataFrame) -> DataFrame:
    return vote_rows_df.groupBy(*VOTE_KEY).agg(F.count(F.lit(1)).alias("votes"))


def merge_tally(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored counts plus signed deltas; groups at zero are dropped."""
    return (stored.unionByName(delta.select(*VOTE_KEY, "votes"))
            .groupBy(*VOTE_KEY).agg(F.sum("votes").alias("votes"))
            .filter(F.col("votes") > 0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECKED_BALLOTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM intake_events WHERE kind = 'ballot'),
tk AS (SELECT DISTINCT rtrim(token) AS token, election, district FROM tokens),
v AS (
  SELECT b.event_id, b.submitted_at, rtrim(b.token) AS tok, t.election, t.district, b.candidate,
         b.party, b.first_invalid, b.second_invalid,
         CASE WHEN t.token IS NULL THEN 'unknown_token'
              WHEN NOT coalesce(b.first_invalid, false) AND NOT EXISTS (
                SELECT 1 FROM candidacies c WHERE c.election = t.election
                  AND c.district = t.district AND c.candidate = b.candidate) THEN 'candidate'
              WHEN NOT coalesce(b.second_invalid, false) AND NOT EXISTS (
                SELECT 1 FROM list_entries l JOIN districts d ON d.state = l.state
                WHERE l.election = t.election AND d.district = t.district
                  AND l.party = b.party) THEN 'party'
         END AS reason
  FROM b LEFT JOIN tk t ON t.token = rtrim(b.token)),
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tok
                                                    ORDER BY submitted_at, event_id) AS r
                       FROM v WHERE reason IS NULL) WHERE r = 1)
"""

VALIDATE_BALLOTS_SQL = CHECKED_BALLOTS_SQL + "SELECT event_id, election, district, reason FROM v"

REDEEM_BALLOTS_SQL = CHECKED_BALLOTS_SQL + """
SELECT 'first' AS kind, election, district, coalesce(first_invalid, false) AS is_invalid,
       candidate AS choice FROM acc
UNION ALL
SELECT 'second' AS kind, election, district, coalesce(second_invalid, false) AS is_invalid,
       CAST(party AS BIGINT) AS choice FROM acc
"""

LIVE_TALLY_SQL = f"""
SELECT election, district, kind, is_invalid, choice, count(*) AS votes
FROM ({REDEEM_BALLOTS_SQL}) GROUP BY ALL
"""

MERGE_TALLY_SQL = f"""
SELECT election, district, kind, is_invalid, choice, count(*) AS votes
FROM (SELECT election, district, 'first' AS kind, is_invalid, candidate AS choice FROM first_votes
      UNION ALL SELECT election, district, 'second', is_invalid, party FROM second_votes
      UNION ALL SELECT election, district, kind, is_invalid, choice FROM ({REDEEM_BALLOTS_SQL}))
WHERE election IS NOT NULL AND district IS NOT NULL GROUP BY ALL
"""

PARTIAL_RESULTS_SQL = f"""
SELECT v.election, v.party, p.name, v.votes, {percent_sql("v.votes", "v.total")} AS share
FROM (SELECT election, CAST(choice AS INT) AS party, count(*) AS votes,
             sum(count(*)) OVER (PARTITION BY election) AS total
      FROM ({REDEEM_BALLOTS_SQL})
      WHERE kind = 'second' AND NOT is_invalid AND choice IS NOT NULL GROUP BY election, choice) v
LEFT JOIN parties p ON p.party = v.party
"""

TOKEN_REUSE_AUDIT_SQL = CHECKED_BALLOTS_SQL + """
SELECT u.token, u.attempts, u.token IN (SELECT tok FROM acc) AS accepted,
       u.token IN (SELECT rtrim(token) FROM tokens) AS issued, u.first_at, u.last_at
FROM (SELECT rtrim(token) AS token, count(*) AS attempts, min(submitted_at) AS first_at,
             max(submitted_at) AS last_at
      FROM b WHERE token IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) u
"""

VOTER_CHECK_IN_SQL = """
WITH c AS (SELECT DISTINCT * FROM intake_events WHERE kind = 'check_in'),
s AS (SELECT c.event_id, c.submitted_at, c.voter, c.election,
             CASE WHEN v.voter IS NULL THEN 'unknown'
                  WHEN NOT (coalesce(v.first_valid, 1) <= c.election
                            AND (v.last_valid IS NULL OR c.election <= v.last_valid))
                    THEN 'not_eligible'
                  WHEN v.last_voted >= c.election THEN 'already_voted' END AS reason
      FROM c LEFT JOIN voters v ON v.voter = c.voter),
r AS (SELECT *, CASE WHEN reason IS NULL AND row_number() OVER (
                       PARTITION BY voter, election, reason IS NULL
                       ORDER BY submitted_at, event_id) > 1 THEN 'repeat' ELSE reason END AS why
      FROM s)
SELECT event_id, voter, election, why IS NULL AS admitted, why AS reason FROM r
"""

PARTICIPATION_SQL = f"""
WITH c AS ({VOTER_CHECK_IN_SQL}),
n AS (SELECT election, voter, bool_or(admitted) AS got, count(*) FILTER (NOT admitted) AS refused
      FROM c WHERE voter IS NOT NULL GROUP BY ALL)
SELECT v.last_voted AS election, v.voter, 'roll' AS source, v.district, coalesce(n.refused, 0) AS refused
FROM voters v LEFT JOIN n ON n.election = v.last_voted AND n.voter = v.voter
WHERE v.last_voted IS NOT NULL
UNION ALL
SELECT n.election, n.voter, 'check_in' AS source, v.district, n.refused
FROM n JOIN voters v ON v.voter = n.voter WHERE n.got
"""

TURNOUT_PROFILE_SQL = f"""
WITH g AS (
  SELECT e.election, d.state,
         CAST(date_sub('year', v.birth_date, e.date) // 10 * 10 AS INT) AS age_from, v.gender, p.voter IS NOT NULL AS voted
  FROM voters v JOIN districts d ON d.district = v.district
  JOIN elections e ON coalesce(v.first_valid, 1) <= e.election
                  AND (v.last_valid IS NULL OR e.election <= v.last_valid)
  LEFT JOIN ({PARTICIPATION_SQL}) p ON p.election = e.election AND p.voter = v.voter
  WHERE e.election IN (SELECT election FROM intake_events WHERE kind = 'check_in'))
SELECT election, state, age_from, gender, count(*) AS eligible, count(*) FILTER (voted) AS voted,
       {percent_sql("count(*) FILTER (voted)", "count(*)")} AS turnout
FROM g GROUP BY ALL HAVING count(*) >= 30
"""

POLLING_RECONCILIATION_SQL = CHECKED_BALLOTS_SQL + f"""
, x AS (
  SELECT election, district, 1 AS issued, 0 AS accepted, 0 AS refused, 0 AS admitted FROM tk
  UNION ALL
  SELECT coalesce(v.election, b.election), v.district, 0,
         (v.event_id IN (SELECT event_id FROM acc))::INT, (v.event_id NOT IN (SELECT event_id FROM acc))::INT, 0
  FROM v JOIN b ON b.event_id = v.event_id
  UNION ALL
  SELECT c.election, r.district, 0, 0, 0, 1
  FROM ({VOTER_CHECK_IN_SQL}) c JOIN voters r ON r.voter = c.voter WHERE c.admitted)
SELECT election, district, sum(issued) AS issued, sum(accepted) AS accepted, sum(refused) AS refused,
       sum(issued) - sum(accepted) AS unspent, sum(admitted) AS admitted, sum(accepted) - sum(admitted) AS excess
FROM x GROUP BY ALL
"""

BALLOT_OPTIONS_SQL = """
WITH cd AS (SELECT DISTINCT election, candidate, district, party FROM candidacies)
SELECT cd.election, cd.district, 'candidate' AS kind, cd.candidate, cd.party,
       c.first_name || ' ' || c.last_name AS label
FROM cd LEFT JOIN candidates c ON c.candidate = cd.candidate
UNION ALL
SELECT DISTINCT w.election, w.district, 'party' AS kind, CAST(NULL AS BIGINT) AS candidate,
       l.party, p.name AS label
FROM (SELECT DISTINCT election, district FROM candidacies) w
JOIN districts d ON d.district = w.district
JOIN (SELECT DISTINCT election, state, party FROM list_entries) l
  ON l.election = w.election AND l.state = d.state
LEFT JOIN parties p ON p.party = l.party
"""
