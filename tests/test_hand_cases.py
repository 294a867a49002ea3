"""Small hand-made inputs for the edges of the seat rules and the rounding."""

from decimal import Decimal

from pyspark.sql import functions as F

from seatwise.functions.exact import percent, percent_change
from seatwise.operators.apportion import apportion
from seatwise.operators.expand import expand_counts
from seatwise.plans import intake, reports, seats
from seatwise.sources.published import split_residual


def test_sainte_lague_split(spark):
    votes = spark.createDataFrame([(1, 1, 1, 53000), (1, 1, 2, 24000), (1, 1, 3, 23000)],
                                  "election int, state int, party int, votes long")
    quotas = spark.createDataFrame([(1, 7)], "state int, seats int")
    got = {r.party: r.seats for r in seats.initial_seats(votes, quotas, ["election"]).collect()}
    assert got == {1: 3, 2: 2, 3: 2}


def test_floors_are_kept(spark):
    units = spark.createDataFrame([(1, 1, 6000, 10, 0), (1, 2, 3000, 10, 0), (1, 3, 1000, 10, 3)],
                                  "g int, u int, votes long, seats int, floor int")
    awarded, _ = apportion(units, ["g"], "u", "votes", "seats", floor="floor")
    assert {r.u: r.seats for r in awarded.collect()} == {1: 5, 2: 2, 3: 3}


def test_equal_quotients_at_the_cut_go_to_the_lower_id(spark):
    units = spark.createDataFrame([(1, 2, 100, 1), (1, 1, 100, 1)],
                                  "g int, u int, votes long, seats int")
    awarded, cut = apportion(units, ["g"], "u", "votes", "seats")
    assert {r.u: r.seats for r in awarded.collect()} == {1: 1}
    c = cut.collect()[0]
    assert c.last_won == c.first_lost


def _allocation(spark, votes, wins, minority=(), quota=10):
    """The seat chain for second votes in district 1 and districts won, all in one state."""
    second = spark.createDataFrame([(e, 1, p, v) for e, p, v in votes],
                                   "election int, district int, party int, votes long")
    first = spark.createDataFrame([(e, d, d, 1) for e, _, d in wins],
                                  "election int, district int, candidate long, votes long")
    stands = spark.createDataFrame([(e, d, d, p) for e, p, d in wins],
                                   "election int, candidate long, district int, party int")
    districts = spark.createDataFrame([(d, 1) for d in range(1, 10)], "district int, state int")
    parties = spark.createDataFrame([(p, str(p), p in minority) for p in range(1, 6)],
                                    "party int, name string, is_minority boolean")
    return seats.Allocation(spark, first, second, stands, districts, parties,
                            quotas=spark.createDataFrame([(1, quota)], "state int, seats int"))


def _qualified(*given, **more):
    return {r.party: r.reason for r in _allocation(*given, **more).qualified.collect()}


def test_threshold_is_inclusive(spark):
    got = _qualified(spark, [(1, 1, 50), (1, 2, 49), (1, 3, 901)], [])
    assert got == {1: "votes", 3: "votes"}


def test_district_rule_needs_three_wins(spark):
    votes = [(1, 1, 10), (1, 2, 10), (1, 3, 980)]
    wins = [(1, 1, d) for d in (1, 2, 3)] + [(1, 2, d) for d in (4, 5)]
    got = _qualified(spark, votes, wins)
    assert got == {1: "districts", 3: "votes"}


def test_minority_party_without_votes_qualifies(spark):
    got = _qualified(spark, [(1, 1, 100)], [], minority=(4,))
    assert got == {1: "votes", 4: "minority"}


def test_nobody_qualifies_without_second_votes(spark):
    wins = [(e, 1, d) for e in (1, 2) for d in (1, 2, 3)]
    found = _allocation(spark, [(1, 2, 10)], wins, minority=(4,)).qualified.collect()
    assert {(r.election, r.party) for r in found} == {(1, 1), (1, 2), (1, 4)}


def test_divisor_is_exact(spark):
    got = _allocation(spark, [(1, 1, 1000)], [], quota=2).seats.collect()[0]
    assert got.seats == 2
    assert abs(got.divisor - 1000 / 1.5) < 1e-9


def test_percent_rounds_half_up_on_the_exact_value(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r.p for r in df.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [Decimal("28.8"), Decimal("33.3"), Decimal("0.0"), None]


def test_change_rounds_half_away_from_zero(spark):
    # 1/8 = 12.5 %, 1/5 = 20 %: change -7.5 points; 1/2000 vs 0: 0.05 points.
    df = spark.createDataFrame([(1, 8, 1, 5), (1, 5, 1, 8), (1, 2000, 0, 7)],
                               "n long, d long, pn long, pd long")
    got = [r.c for r in df.select(percent_change(F.col("n"), F.col("d"), F.col("pn"),
                                                 F.col("pd")).alias("c")).collect()]
    assert got == [Decimal("-7.5"), Decimal("7.5"), Decimal("0.1")]


def test_tied_leaders(spark):
    tally = spark.createDataFrame([(1, 1, 7, 10), (1, 1, 3, 10), (1, 1, 9, 4)],
                                  "election int, district int, candidate long, votes long")
    cands = spark.createDataFrame([(1, 7, 1, 2), (1, 3, 1, 1), (1, 9, 1, None)],
                                  "election int, candidate long, district int, party int")
    dists = spark.createDataFrame([(1, "a", 1, "s", "SS")],
                                  "district int, name string, state int, state_name string, "
                                  "state_code string")
    first = seats.district_winners(tally, cands, dists).collect()
    assert [(r.candidate, r.tied) for r in first] == [(3, True)]
    both = seats.district_winners(tally, cands, dists, ties="all").collect()
    assert sorted((r.candidate, r.tied) for r in both) == [(3, True), (7, True)]
    m = reports.winner_margins(tally, cands).collect()[0]
    assert (m.candidate, m.runner_up, m.margin) == (3, 7, 0)


def test_overhang_without_proportional_seats(spark):
    direct = spark.createDataFrame([(1, 1, 5, 1)], "election int, state int, party int, mandates int")
    initial = spark.createDataFrame([], "election int, state int, party int, seats int")
    row = seats.overhang_seats(direct, initial).collect()[0]
    assert (row.initial, row.overhang) == (0, 1)


def test_turnout(spark):
    cast = spark.createDataFrame([(1, 1, 8, 8)], "election int, district int, cast_first long, "
                                                 "cast_second long")
    elig = spark.createDataFrame([(1, 1, 10)], "election int, district int, eligible long")
    assert reports.turnout(cast, elig).collect()[0].turnout == Decimal("80.0")


def test_last_valid_is_inclusive_at_check_in(spark):
    voters = spark.createDataFrame([(1, 1, 1, 2, None)], "voter long, district int, "
                                   "first_valid int, last_valid int, last_voted int")
    check_ins = spark.createDataFrame([(10, "2020-01-01 10:00:00", 1, 2)],
                                      "event_id long, submitted_at string, voter long, election int"
                                      ).withColumn("submitted_at", F.to_timestamp("submitted_at"))
    row = intake.voter_check_in(check_ins, voters).collect()[0]
    assert row.admitted and row.reason is None


def test_residual_split(spark):
    others = spark.createDataFrame([(1, 1, 10), (1, 2, 5)], "election int, district int, others long")
    cands = spark.createDataFrame([(1, 30, 1, None), (1, 10, 1, None), (1, 20, 1, None),
                                   (1, 40, 1, 3)],
                                  "election int, candidate long, district int, party int")
    got = sorted((r.district, r.candidate, r.votes)
                 for r in split_residual(others, cands).collect())
    assert got == [(1, 10, 4), (1, 20, 3), (1, 30, 3), (2, 0, 5)]


def test_first_valid_ballot_spends_the_token(spark):
    # Made-up ballots: one rejected, then two valid ones for the same token.
    tokens = spark.createDataFrame([(3, 1, "tok   ")], "election int, district int, token string")
    cands = spark.createDataFrame([(3, 5, 1, 1)], "election int, candidate long, district int, party int")
    lists = spark.createDataFrame([(1, 3, 1, 1, 5, 1)], "list_id long, election int, state int, "
                                  "party int, candidate long, position int")
    dists = spark.createDataFrame([(1, "a", 1, "s", "SS")],
                                  "district int, name string, state int, state_name string, "
                                  "state_code string")
    ballots = spark.createDataFrame([
        (1, "2020-01-01 09:00:00", "tok", 99, 1, False, False),
        (2, "2020-01-01 09:05:00", "tok", 5, 1, False, False),
        (3, "2020-01-01 09:10:00", "tok  ", 5, 1, True, False),
    ], "event_id long, submitted_at string, token string, candidate long, party int, "
       "first_invalid boolean, second_invalid boolean").withColumn(
        "submitted_at", F.to_timestamp("submitted_at")).withColumn("election", F.lit(3))
    accepted, unspent = intake.redeem_ballots(ballots, tokens, cands, lists, dists)
    assert [r.event_id for r in accepted.collect()] == [2]
    assert unspent.count() == 0


def test_zero_count_gives_no_rows(spark):
    counts = spark.createDataFrame([(1, 0), (2, 3), (3, 25001)], "k int, n long")
    rows = expand_counts(counts, "n", chunk=10000).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in rows) == [(2, 3), (3, 25001)]


def test_expansion_deals_rows_over_tasks(spark):
    counts = spark.createDataFrame([(1, 3_500_000), (2, 10), (3, 0)], "k int, n long")
    tasks = [r["count"] for r in expand_counts(counts, "n").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 3_500_010 and max(tasks) < 1_500_000
