"""Seat allocation of a mixed-member proportional parliament.

The chain, per election (or per allocation, see ``by``):

1. district winners by plurality of first votes;
2. qualified parties: a vote threshold, a number of district wins, or
   minority status;
3. initial seats: each state's quota split among qualified parties by
   Sainte-Lague on their state second votes;
4. minimum seats: per party, the sum over states of the larger of initial
   seats and districts won;
5. national divisor: the largest divisor at which every party reaches its
   minimum; national seats are votes over the divisor, rounded half up, which
   adds the levelling seats;
6. state seats: each party's seats split over its state lists, no list below
   its district wins; list seats are what is left after the district winners.

All inputs are tallies (thousands of rows, whatever the number of votes), so
after the vote scan every step works on small DataFrames. ``by`` names the
columns identifying one allocation: ``("election",)`` normally, and the rule
parameters too for what-if runs, so that all scenarios run in one plan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.exact import half_up_quotient
from seatwise.operators.apportion import apportion, quotient_table
from seatwise.plans.tallies import party_votes

# Seats per state (states 1-16), the same in every election.
STATE_QUOTAS = [76, 92, 24, 19, 5, 13, 43, 13, 59, 128, 30, 7, 32, 18, 22, 17]

DEFAULT_PCT = 5
DEFAULT_MIN_WINS = 3


def state_quotas(spark: SparkSession, quotas: list[int] | None = None) -> DataFrame:
    """Quota table (state, seats) for states numbered from 1."""
    quotas = quotas or STATE_QUOTAS
    return spark.createDataFrame([(i + 1, q) for i, q in enumerate(quotas)],
                                 "state int, seats int")


# ---------------------------------------------------------------- winners

def district_winners(cand_tally: DataFrame, candidacies: DataFrame, districts: DataFrame,
                     ties: str = "first") -> DataFrame:
    """Plurality winner per (election, district).

    ``ties="first"`` keeps the lowest candidate id among tied leaders and flags
    it ``tied``; ``ties="all"`` keeps every leader.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    w = Window.partitionBy("election", "district")
    leaders = (cand_tally.withColumn("_top", F.max("votes").over(w))
               .filter(F.col("votes") == F.col("_top"))
               .withColumn("_n", F.count(F.lit(1)).over(w))
               .withColumn("tied", F.col("_n") > 1))
    if ties == "first":
        leaders = leaders.withColumn("_first", F.min("candidate").over(w)).filter(
            F.col("candidate") == F.col("_first"))
    return _with_party_state(leaders, candidacies, districts).select(
        "election", "state", "district", "candidate", "party", "votes", "tied")


def _with_party_state(rows: DataFrame, candidacies: DataFrame, districts: DataFrame) -> DataFrame:
    party = candidacies.select("election", "candidate", "district", "party")
    states = F.broadcast(districts.select("district", "state").dropDuplicates(["district"]))
    return (rows.join(party, ["election", "candidate", "district"], "left")
            .join(states, "district", "left"))


def direct_seats(winners: DataFrame) -> DataFrame:
    """Districts won per (election, state, party); independents left out."""
    return (winners.filter(F.col("party").isNotNull() & F.col("state").isNotNull())
            .groupBy("election", "state", "party")
            .agg(F.count(F.lit(1)).cast("int").alias("mandates")))


# ---------------------------------------------------------------- allocation

NO_STATE = -1  # votes and wins of districts missing from the district table


class Allocation:
    """The whole seat chain over one set of tallies, as one line of plans.

    A single table with one row per (allocation, state, party) carries the
    state votes, the district wins and, through windows, the party's national
    votes and wins and the election's total; qualification, minimum seats,
    the national divisor and the party's seats are further window columns of
    that table, and the two apportionments (state quotas, then each party's
    seats over its states) are joined back to it. Every step therefore reads
    the one before it instead of re-deriving it, which keeps the plans small
    and each tally read once. Each step is a lazy DataFrame built on first
    use.
    """

    def __init__(self, spark: SparkSession, cand_tally: DataFrame, party_tally_df: DataFrame,
                 candidacies: DataFrame, districts: DataFrame, parties: DataFrame,
                 quotas: DataFrame | None = None, pct=DEFAULT_PCT, min_wins=DEFAULT_MIN_WINS,
                 scenarios: list[tuple[int, int]] | None = None,
                 materialize: Callable[[DataFrame, str], DataFrame] | None = None):
        self.spark = spark
        # Steps read by several jobs may be handed to ``materialize`` (written
        # and read back); by default they stay lazy.
        self._keep = materialize or (lambda df, name: df)
        self.cand_tally = cand_tally
        self.party_tally = party_tally_df
        self.candidacies = candidacies
        self.districts = districts
        self.parties = parties
        self.pct, self.min_wins, self.scenarios = pct, min_wins, scenarios
        self.by = (["pct", "min_wins"] if scenarios else []) + ["election"]
        self.quotas = quotas if quotas is not None else state_quotas(spark)

    @cached_property
    def winners(self) -> DataFrame:
        return self._keep(district_winners(self.cand_tally, self.candidacies, self.districts,
                                           ties="first"), "winners")

    @cached_property
    def direct(self) -> DataFrame:
        return direct_seats(self.winners)

    @cached_property
    def party_votes(self) -> DataFrame:
        return party_votes(self.party_tally)

    @cached_property
    def _base(self) -> DataFrame:
        """Rows of qualified parties per (allocation, state, party): votes,
        mandates, national votes V and wins W, reason."""
        states = F.broadcast(self.districts.select("district", "state")
                             .dropDuplicates(["district"]))
        state = F.coalesce(F.col("state"), F.lit(NO_STATE)).alias("state")
        sv = (self.party_tally.join(states, "district", "left")
              .groupBy("election", state, "party").agg(F.sum("votes").alias("votes")))
        dw = (self.winners.filter(F.col("party").isNotNull())
              .groupBy("election", state, "party")
              .agg(F.count(F.lit(1)).cast("long").alias("mandates")))
        # Every election with votes paired with every minority party; the
        # party side is one aggregated row listing the flagged ids.
        minority_ids = (self.parties.filter(F.coalesce("is_minority", F.lit(False)))
                        .agg(F.collect_set("party").alias("ids")))
        minority = (sv.select("election").distinct()
                    .join(F.broadcast(minority_ids), how="inner")
                    .select("election", F.lit(NO_STATE).alias("state"),
                            F.explode("ids").alias("party")))
        rows = (sv.join(dw, ["election", "state", "party"], "full")
                .unionByName(minority, allowMissingColumns=True)
                .fillna(0, ["votes", "mandates"]))
        by_party = Window.partitionBy("election", "party")
        rows = (rows.withColumn("V", F.sum("votes").over(by_party))
                .withColumn("W", F.sum("mandates").over(by_party))
                .withColumn("T", F.sum("votes").over(Window.partitionBy("election")))
                .join(F.broadcast(self.parties.select(
                    "party", F.coalesce("is_minority", F.lit(False)).alias("minority"))),
                    "party", "left"))
        pct, min_wins = F.lit(self.pct), F.lit(self.min_wins)
        if self.scenarios:
            rules = F.array(*[F.struct(F.lit(int(p)).alias("pct"), F.lit(int(w)).alias("min_wins"))
                              for p, w in self.scenarios])
            rows = (rows.withColumn("_rule", F.explode(rules))
                    .withColumn("pct", F.col("_rule.pct"))
                    .withColumn("min_wins", F.col("_rule.min_wins")).drop("_rule"))
            pct, min_wins = F.col("pct"), F.col("min_wins")
        reason = (F.when((F.col("T") > 0) & (F.col("V") * 100 >= F.col("T") * pct), "votes")
                  .when(F.col("W") >= min_wins, "districts")
                  .when(F.coalesce("minority", F.lit(False)), "minority"))
        # Party 0 (the dummy) counts in the total but never qualifies, nor does
        # anyone in an election without valid second votes.
        rows = rows.filter((F.col("party") != 0) & (F.col("T") > 0))
        return self._keep(rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                          .select(*self.by, "state", "party", "votes", "mandates", "V", "reason"),
                          "base")

    @cached_property
    def qualified(self) -> DataFrame:
        return self._base.select(*self.by, "party", "reason").dropDuplicates(self.by + ["party"])

    @cached_property
    def state_votes(self) -> DataFrame:
        return (self._base.filter((F.col("state") != NO_STATE) & (F.col("votes") > 0))
                .select(*self.by, "state", "party", "votes"))

    @cached_property
    def direct_q(self) -> DataFrame:
        """District wins of qualified parties, per allocation."""
        return (self._base.filter((F.col("state") != NO_STATE) & (F.col("mandates") > 0))
                .select(*self.by, "state", "party", F.col("mandates").cast("int").alias("mandates")))

    @cached_property
    def initial(self) -> DataFrame:
        return self._keep(initial_seats(self.state_votes, self.quotas, self.by), "initial")

    @cached_property
    def _seated(self) -> DataFrame:
        """The base rows with initial seats, minimum seats, the divisor and the
        party's national seats."""
        by = self.by
        rows = self._base.join(self.initial.withColumnRenamed("seats", "initial"),
                               by + ["state", "party"], "left")
        floor = F.when(F.col("state") != NO_STATE,
                       F.greatest(F.coalesce("initial", F.lit(0)).cast("long"), F.col("mandates"))
                       ).otherwise(F.lit(0).cast("long"))
        rows = rows.withColumn("min_seats", F.sum(floor).over(Window.partitionBy(*by, "party"))
                               .cast("int"))
        cand = F.when((F.col("min_seats") >= 1) & (F.col("V") > 0), F.struct(
            (F.col("V").cast("double") * 2 / (F.col("min_seats") * 2 - 1).cast("double")).alias("q"),
            F.col("party").alias("p"), F.col("V").alias("bv"), F.col("min_seats").alias("bm")))
        rows = rows.withColumn("_b", F.min(cand).over(Window.partitionBy(*by)))
        seats = half_up_quotient(F.col("V"), F.col("_b.bv") * 2, F.col("_b.bm") * 2 - 1)
        return self._keep(rows.filter(F.col("_b").isNotNull())
                          .withColumn("seats", seats.cast("int"))
                          .withColumn("divisor",
                                      F.col("_b.bv").cast("double") / (F.col("_b.bm") - 0.5)),
                          "seated")

    @cached_property
    def minimum(self) -> DataFrame:
        return (self._seated.filter(F.col("min_seats") >= 1)
                .select(*self.by, "party", "min_seats").dropDuplicates(self.by + ["party"]))

    @cached_property
    def divisor(self) -> DataFrame:
        return (self._seated.select(*self.by, F.col("_b.p").alias("party"), "divisor",
                                    F.col("_b.bv").alias("bv"), F.col("_b.bm").alias("bm"))
                .dropDuplicates(self.by))

    @cached_property
    def seats(self) -> DataFrame:
        return self._keep(self._seated.select(*self.by, "party", F.col("V").alias("votes"),
                                              "seats", "divisor")
                          .dropDuplicates(self.by + ["party"]), "seats")

    @cached_property
    def _state(self) -> tuple[DataFrame, DataFrame]:
        by = self.by
        units = (self._seated.filter((F.col("state") != NO_STATE) & (F.col("seats") >= 1)
                                     & ((F.col("votes") > 0) | (F.col("mandates") > 0)))
                 .select(*by, "state", "party", "votes", "mandates",
                         F.col("seats").alias("_total")))
        awarded, cut = apportion(units, by + ["party"], "state", "votes", "_total",
                                 floor="mandates")
        return awarded.select(*by, "state", "party", "seats"), cut

    @property
    def state_seats(self) -> DataFrame:
        return self._state[0]

    @property
    def state_cut(self) -> DataFrame:
        return self._state[1]


def initial_seats(state_votes: DataFrame, quotas: DataFrame, by: list[str]) -> DataFrame:
    """Each state's quota split among qualified parties by Sainte-Lague."""
    on = ["state"] + (["election"] if "election" in quotas.columns else [])
    units = state_votes.join(F.broadcast(quotas.withColumnRenamed("seats", "_quota")), on, "inner")
    awarded, _ = apportion(units, by + ["state"], "party", "votes", "_quota")
    return awarded.select(*by, "state", "party", "seats")


def quotient_ranking(state_votes: DataFrame, by: list[str], max_k: int = 300) -> DataFrame:
    return quotient_table(state_votes, by + ["state"], "party", "votes", max_k)


def party_divisors(alloc: Allocation) -> DataFrame:
    """A divisor per party at which its state lists get exactly its seats.

    Any divisor between the lowest winning and the highest losing quotient
    works; the midpoint is reported. With equal quotients at the cut no
    divisor is exact and the nearer side is taken.
    """
    by = alloc.by
    c = alloc.state_cut
    tie = F.col("last_won") == F.col("first_lost")
    mid = (F.col("last_won") + F.col("first_lost")) / 2
    above = F.coalesce((F.col("last_won") + F.col("next_above")) / 2, F.col("last_won") * 1.5)
    d = (F.when(F.col("remaining") == 0, F.col("first_lost") * 2)
         .when(F.col("first_lost").isNull(), F.col("last_won") / 2)
         .when(~tie, mid)
         .when(F.col("tied_lost") <= F.col("tied_won"), F.col("last_won"))
         .otherwise(above))
    rows = (alloc.seats.filter(F.col("seats") >= 1).select(*by, "party", "seats", "divisor")
            .join(c, by + ["party"], "left"))
    return rows.select(*by, "party", "seats",
                       F.coalesce(d, F.col("divisor")).alias("divisor"),
                       F.coalesce((F.col("remaining") == 0) | F.col("first_lost").isNull() | ~tie,
                                  F.lit(True)).alias("exact"))


def list_seats(state_seats: DataFrame, direct: DataFrame) -> DataFrame:
    """Seats each state list fills from the list after its district winners."""
    rows = state_seats.join(direct, ["election", "state", "party"], "left")
    m = F.coalesce("mandates", F.lit(0))
    return rows.select("election", "state", "party", m.cast("int").alias("mandates"),
                       F.greatest(F.col("seats") - m, F.lit(0)).cast("int").alias("seats"))


def remaining_list(list_entries: DataFrame, winners: DataFrame) -> DataFrame:
    """Party lists without their election's district winners, re-ranked by position."""
    won = winners.select("election", "candidate").distinct()
    rest = list_entries.join(won, ["election", "candidate"], "left_anti")
    w = Window.partitionBy("list_id").orderBy("position", "candidate")
    return rest.select("list_id", "election", "state", "party", "candidate", "position",
                       F.row_number().over(w).cast("int").alias("rank"))


def elected_members(winners: DataFrame, lseats: DataFrame, remaining: DataFrame) -> DataFrame:
    """District winners plus list candidates up to each list's free seats."""
    district = winners.select("election", "candidate", F.lit("district").alias("seat"),
                              "party", "state", "district")
    listed = (remaining.join(lseats.select("election", "state", "party",
                                           F.col("seats").alias("_n")),
                             ["election", "state", "party"], "inner")
              .filter(F.col("rank") <= F.col("_n"))
              .select("election", "candidate", F.lit("list").alias("seat"), "party", "state",
                      F.lit(None).cast("int").alias("district")))
    both = district.unionByName(listed)
    # A person on lists of two states is seated once, from the lowest state.
    w = Window.partitionBy("election", "candidate").orderBy(
        F.when(F.col("seat") == "district", 0).otherwise(1), "state", "party", "district")
    return (both.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r"))


def overhang_seats(direct: DataFrame, initial: DataFrame) -> DataFrame:
    """District wins above a party's initial seats in a state."""
    rows = direct.join(initial.select("election", "state", "party", F.col("seats").alias("initial")),
                       ["election", "state", "party"], "left")
    init = F.coalesce("initial", F.lit(0)).cast("int")
    return (rows.select("election", "state", "party", "mandates", init.alias("initial"),
                        (F.col("mandates") - init).cast("int").alias("overhang"))
            .filter(F.col("overhang") > 0))


def majority_clause(seats: DataFrame) -> DataFrame:
    """Give a party holding more than half of the qualified votes a seat majority."""
    w = Window.partitionBy("election")
    rows = (seats.withColumn("_q", F.sum("votes").over(w))
            .withColumn("_s", F.sum("seats").over(w)))
    extra = F.when((F.col("votes") * 2 > F.col("_q")) & (F.col("seats") * 2 <= F.col("_s")),
                   F.col("_s") - F.col("seats") * 2 + 1).otherwise(F.lit(0))
    return rows.select("election", "party", (F.col("seats") + extra).cast("int").alias("seats"),
                       extra.cast("int").alias("extra"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def seat_chain_sql(pct: int = DEFAULT_PCT, min_wins: int = DEFAULT_MIN_WINS,
                   listed_only: bool = False) -> str:
    """The seat rules as one chain of common table expressions, stated
    directly from the rules: seats go one by one to the highest quotients."""
    listed = "AND district IN (SELECT district FROM districts)" if listed_only else ""
    quotas = ", ".join(f"({i + 1}, {q})" for i, q in enumerate(STATE_QUOTAS))
    return f"""
WITH ct AS (SELECT election, district, candidate, count(*) AS votes FROM first_votes
            WHERE NOT is_invalid AND election IS NOT NULL AND district IS NOT NULL
              AND candidate IS NOT NULL {listed} GROUP BY ALL),
pt AS (SELECT election, district, party, count(*) AS votes FROM second_votes
       WHERE NOT is_invalid AND election IS NOT NULL AND district IS NOT NULL
         AND party IS NOT NULL {listed} GROUP BY ALL),
lead AS (SELECT election, district, max(votes) AS top FROM ct GROUP BY ALL),
win0 AS (SELECT c.election, c.district, min(c.candidate) AS candidate, max(c.votes) AS votes,
                count(*) > 1 AS tied
         FROM ct c JOIN lead l ON c.election = l.election AND c.district = l.district
                               AND c.votes = l.top
         GROUP BY c.election, c.district),
w AS (SELECT w.election, d.state, w.district, w.candidate, cd.party, w.votes, w.tied
      FROM win0 w
      LEFT JOIN (SELECT DISTINCT election, candidate, district, party FROM candidacies) cd
        ON cd.election = w.election AND cd.candidate = w.candidate AND cd.district = w.district
      LEFT JOIN districts d ON d.district = w.district),
direct AS (SELECT election, state, party, CAST(count(*) AS INTEGER) AS mandates FROM w
           WHERE party IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
pv AS (SELECT election, party, sum(votes) AS votes FROM pt GROUP BY ALL),
tot AS (SELECT election, sum(votes) AS total FROM pv GROUP BY ALL),
wins AS (SELECT election, party, count(*) AS n FROM w WHERE party IS NOT NULL GROUP BY ALL),
cand AS (SELECT election, party FROM pv UNION SELECT election, party FROM wins
         UNION SELECT t.election, p.party FROM tot t, parties p
         WHERE coalesce(p.is_minority, false)),
qualified AS (
  SELECT c.election, c.party,
         CASE WHEN coalesce(pv.votes, 0) * 100 >= t.total * {pct} THEN 'votes'
              WHEN coalesce(wins.n, 0) >= {min_wins} THEN 'districts' ELSE 'minority' END AS reason
  FROM cand c JOIN tot t ON t.election = c.election
  LEFT JOIN pv ON pv.election = c.election AND pv.party = c.party
  LEFT JOIN wins ON wins.election = c.election AND wins.party = c.party
  LEFT JOIN parties p ON p.party = c.party
  WHERE c.party <> 0 AND (coalesce(pv.votes, 0) * 100 >= t.total * {pct}
        OR coalesce(wins.n, 0) >= {min_wins} OR coalesce(p.is_minority, false))),
spv AS (SELECT pt.election, d.state, pt.party, sum(pt.votes) AS votes
        FROM pt JOIN districts d ON d.district = pt.district
        JOIN qualified q ON q.election = pt.election AND q.party = pt.party GROUP BY ALL),
quota AS (SELECT * FROM (VALUES {quotas}) t(state, seats)),
quot AS (SELECT election, state, party, votes, quota, unnest(generate_series(1, quota)) AS k
         FROM (SELECT s.*, q.seats AS quota FROM spv s JOIN quota q ON q.state = s.state
               WHERE s.votes > 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY election, state
                 ORDER BY CAST(votes AS DOUBLE) * 2 / (2 * k - 1) DESC, party) AS pos FROM quot),
initial AS (SELECT election, state, party, CAST(count(*) AS INTEGER) AS seats FROM ranked
            WHERE pos <= quota GROUP BY ALL),
dq AS (SELECT d.* FROM direct d JOIN qualified q ON q.election = d.election AND q.party = d.party),
minimum AS (SELECT coalesce(i.election, d.election) AS election, coalesce(i.party, d.party) AS party,
                   CAST(sum(greatest(coalesce(i.seats, 0), coalesce(d.mandates, 0))) AS INTEGER)
                     AS min_seats
            FROM initial i FULL JOIN dq d
              ON i.election = d.election AND i.state = d.state AND i.party = d.party
            GROUP BY ALL HAVING sum(greatest(coalesce(i.seats, 0), coalesce(d.mandates, 0))) >= 1),
dv AS (SELECT m.election, m.party, pv.votes AS bv, m.min_seats AS bm,
              row_number() OVER (PARTITION BY m.election ORDER BY
                CAST(pv.votes AS DOUBLE) * 2 / (2 * m.min_seats - 1), m.party) AS r
       FROM minimum m JOIN pv ON pv.election = m.election AND pv.party = m.party
       WHERE pv.votes > 0),
divisor AS (SELECT election, party, bv, bm, CAST(bv AS DOUBLE) / (bm - 0.5) AS divisor
            FROM dv WHERE r = 1),
seats AS (SELECT q.election, q.party, coalesce(pv.votes, 0) AS votes,
                 CAST((coalesce(pv.votes, 0) * (2 * d.bm - 1) + d.bv) // (2 * d.bv) AS INTEGER)
                   AS seats, d.divisor
          FROM qualified q JOIN divisor d ON d.election = q.election
          LEFT JOIN pv ON pv.election = q.election AND pv.party = q.party),
units AS (SELECT coalesce(s.election, d.election) AS election, coalesce(s.state, d.state) AS state,
                 coalesce(s.party, d.party) AS party, coalesce(s.votes, 0) AS votes,
                 CAST(coalesce(d.mandates, 0) AS BIGINT) AS m
          FROM spv s FULL JOIN dq d
            ON s.election = d.election AND s.state = d.state AND s.party = d.party),
u2 AS (SELECT u.*, CAST(st.seats - sum(u.m) OVER (PARTITION BY u.election, u.party)
                   AS BIGINT) AS rem
       FROM units u JOIN seats st ON st.election = u.election AND st.party = u.party
       WHERE st.seats >= 1),
uq AS (SELECT election, state, party, votes, m, rem, unnest(generate_series(m + 1, m + rem)) AS k
       FROM u2 WHERE votes > 0 AND rem > 0),
ur AS (SELECT *, row_number() OVER (PARTITION BY election, party
             ORDER BY CAST(votes AS DOUBLE) * 2 / (2 * k - 1) DESC, state) AS pos FROM uq),
extra AS (SELECT election, state, party, count(*) AS n FROM ur WHERE pos <= rem GROUP BY ALL),
state_seats AS (SELECT u.election, u.state, u.party, CAST(u.m + coalesce(x.n, 0) AS INTEGER) AS seats
                FROM u2 u LEFT JOIN extra x
                  ON x.election = u.election AND x.state = u.state AND x.party = u.party
                WHERE u.m + coalesce(x.n, 0) >= 1),
lseats AS (SELECT s.election, s.state, s.party, CAST(coalesce(d.mandates, 0) AS INTEGER) AS mandates,
                  CAST(greatest(s.seats - coalesce(d.mandates, 0), 0) AS INTEGER) AS seats
           FROM state_seats s LEFT JOIN direct d
             ON d.election = s.election AND d.state = s.state AND d.party = s.party),
le AS (SELECT DISTINCT list_id, election, state, party, candidate, position FROM list_entries),
rl AS (SELECT le.*, CAST(row_number() OVER (PARTITION BY list_id ORDER BY position, candidate)
                         AS INTEGER) AS rank
       FROM le WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.election = le.election
                                                  AND w.candidate = le.candidate)),
elected AS (SELECT election, candidate, 'district' AS seat, party, state, district FROM w
            UNION ALL
            SELECT r.election, r.candidate, 'list' AS seat, r.party, r.state,
                   CAST(NULL AS INTEGER) AS district
            FROM rl r JOIN lseats l
              ON l.election = r.election AND l.state = r.state AND l.party = r.party
            WHERE r.rank <= l.seats)
"""


_CHAIN = seat_chain_sql()

DISTRICT_WINNERS_SQL = _CHAIN + "SELECT election, state, district, candidate, party, votes, tied FROM w"
DIRECT_SEATS_SQL = _CHAIN + "SELECT election, state, party, mandates FROM direct"
QUALIFIED_PARTIES_SQL = _CHAIN + "SELECT election, party, reason FROM qualified"
STATE_PARTY_VOTES_SQL = _CHAIN + "SELECT election, state, party, votes FROM spv"
QUOTIENT_RANKING_SQL = _CHAIN + """
SELECT election, state, party, CAST(k AS INTEGER) AS k, CAST(votes AS DOUBLE) / (k - 0.5) AS quotient,
       CAST(rank() OVER (PARTITION BY election, state
                         ORDER BY CAST(votes AS DOUBLE) * 2 / (2 * k - 1) DESC) AS INTEGER) AS rank
FROM (SELECT election, state, party, votes, unnest(generate_series(1, 300)) AS k FROM spv
      WHERE votes > 0)
"""
INITIAL_SEATS_SQL = _CHAIN + "SELECT election, state, party, seats FROM initial"
MINIMUM_SEATS_SQL = _CHAIN + "SELECT election, party, min_seats FROM minimum"
NATIONAL_DIVISOR_SQL = _CHAIN + "SELECT election, party, divisor FROM divisor"
PARTY_SEATS_SQL = _CHAIN + "SELECT election, party, votes, seats, divisor FROM seats"
STATE_PARTY_SEATS_SQL = _CHAIN + "SELECT election, state, party, seats FROM state_seats"
LIST_SEATS_SQL = _CHAIN + "SELECT election, state, party, mandates, seats FROM lseats"
REMAINING_LIST_SQL = _CHAIN + """
SELECT list_id, election, state, party, candidate, position, rank FROM rl
"""
ELECTED_MEMBERS_SQL = _CHAIN + "SELECT election, candidate, seat, party, state, district FROM elected"
MEMBER_ROSTER_SQL = _CHAIN + """
SELECT e.election, e.candidate, c.first_name, c.last_name, e.party, e.state, e.district
FROM elected e LEFT JOIN candidates c ON c.candidate = e.candidate
"""
MEMBER_TURNOVER_SQL = _CHAIN + """, standing AS (
    SELECT election, candidate FROM candidacies UNION SELECT election, candidate FROM list_entries)
SELECT coalesce(n.election, b.election + 1) AS election, coalesce(n.candidate, b.candidate) AS candidate,
       c.first_name, c.last_name,
       CASE WHEN n.seat IS NOT NULL AND b.seat IS NOT NULL THEN 'returned' WHEN n.seat IS NOT NULL THEN 'new'
            WHEN s.candidate IS NOT NULL THEN 'defeated' ELSE 'left' END AS status,
       b.party AS previous_party, b.seat AS previous_seat, n.party, n.seat
FROM elected n FULL JOIN elected b ON n.election = b.election + 1 AND n.candidate = b.candidate
LEFT JOIN standing s ON s.election = b.election + 1 AND s.candidate = b.candidate
LEFT JOIN candidates c ON c.candidate = coalesce(n.candidate, b.candidate)
WHERE coalesce(n.election, b.election + 1) IN (SELECT election FROM elected)
  AND coalesce(n.election - 1, b.election) IN (SELECT election FROM elected)
"""
VACANT_SEATS_SQL = _CHAIN + """
SELECT l.election, l.state, l.party, l.seats, CAST(coalesce(a.n, 0) AS INTEGER) AS available,
       CAST(l.seats - coalesce(a.n, 0) AS INTEGER) AS vacant
FROM lseats l LEFT JOIN (SELECT election, state, party, count(*) AS n FROM rl GROUP BY ALL) a
  ON a.election = l.election AND a.state = l.state AND a.party = l.party
WHERE l.seats > coalesce(a.n, 0)
"""
OVERHANG_SEATS_SQL = _CHAIN + """
SELECT d.election, d.state, d.party, d.mandates, CAST(coalesce(i.seats, 0) AS INTEGER) AS initial,
       CAST(d.mandates - coalesce(i.seats, 0) AS INTEGER) AS overhang
FROM direct d LEFT JOIN initial i
  ON i.election = d.election AND i.state = d.state AND i.party = d.party
WHERE d.mandates > coalesce(i.seats, 0)
"""
OVERHANG_REPORT_SQL = _CHAIN + """
SELECT d.election, d.state, s.state_name, d.party, p.name AS party_name, d.mandates,
       CAST(d.mandates - coalesce(i.seats, 0) AS INTEGER) AS overhang
FROM direct d LEFT JOIN initial i
  ON i.election = d.election AND i.state = d.state AND i.party = d.party
LEFT JOIN (SELECT state, min(state_name) AS state_name FROM districts GROUP BY state) s
  ON s.state = d.state
LEFT JOIN parties p ON p.party = d.party
WHERE d.mandates > coalesce(i.seats, 0)
"""
PARTY_SEATS_MAJORITY_SQL = _CHAIN + """
SELECT election, party, CAST(seats + x AS INTEGER) AS seats, CAST(x AS INTEGER) AS extra
FROM (SELECT *, CASE WHEN votes * 2 > sum(votes) OVER (PARTITION BY election)
                      AND seats * 2 <= sum(seats) OVER (PARTITION BY election)
                     THEN sum(seats) OVER (PARTITION BY election) - 2 * seats + 1 ELSE 0 END AS x
      FROM seats)
"""
SEAT_COMPOSITION_SQL = seat_chain_sql(listed_only=True) + """
SELECT s.election, s.party, p.name, s.seats FROM seats s LEFT JOIN parties p ON p.party = s.party
"""
THRESHOLD_SCENARIOS_SQL = "\nUNION ALL\n".join(
    f"SELECT {p} AS pct, {m} AS min_wins, election, party, seats FROM ("
    + seat_chain_sql(p, m, listed_only=True) + " SELECT election, party, seats FROM seats)"
    for p, m in [(3, 3), (4, 3), (5, 3), (5, 1), (6, 3), (7, 3)])
