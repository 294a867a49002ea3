"""Published results: wide result sheets, "others" counts and roll changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.exact import idiv
from seatwise.operators.expand import expand_counts
from seatwise.sources.extracts import store_by_election


def unpivot_results(wide: DataFrame, parties: DataFrame, id_cols: list[str] | None = None,
                    others: str = "Others") -> DataFrame:
    """A sheet with one column per party and vote kind (``<name>_S1`` for
    first, ``<name>_S2`` for second votes, ``Invalid_S1``/``Invalid_S2``)
    as long counts per district.

    Blank cells are skipped, as are ``*Prev`` (previous election) and
    ``Valid_*`` (sum) columns. Party names map to party ids; unknown names go
    to 0. ``<others>_S1`` holds first votes of independents (party null).
    """
    id_cols = id_cols or ["district"]
    value_cols = [c for c in wide.columns if c not in id_cols
                  and not c.endswith("Prev") and not c.startswith("Valid_")
                  and (c.endswith("_S1") or c.endswith("_S2"))]
    cells = wide.select(*id_cols, *[F.col(f"`{c}`").cast("string").alias(c) for c in value_cols])
    long = cells.unpivot(id_cols, value_cols, "column", "cell")
    votes = F.trim("cell").try_cast("long")
    name = F.regexp_extract("column", r"^(.*)_S[12]$", 1)
    rows = (long.filter(votes.isNotNull())
            .select(*id_cols, name.alias("name"),
                    F.when(F.col("column").endswith("_S1"), "first").otherwise("second")
                    .alias("kind"), votes.alias("votes")))
    known = F.broadcast(parties.groupBy("name").agg(F.min("party").alias("_party")))
    rows = rows.join(known, "name", "left")
    is_invalid = F.col("name") == "Invalid"
    party = (F.when(is_invalid | (F.col("name") == others), F.lit(None).cast("int"))
             .otherwise(F.coalesce("_party", F.lit(0))))
    return rows.select(*id_cols, "kind", is_invalid.alias("is_invalid"), "name",
                       party.alias("party"), "votes")


def read_sheets(spark: SparkSession, sheets: dict[int, str], parties: DataFrame) -> DataFrame:
    """Published result sheets, one path of comma-separated text for each election,
    as the long counts of :func:`unpivot_results` with their election.

    The columns may differ from sheet to sheet: each one's header says what they
    hold. A cell that is neither blank nor a count stops the load."""
    rows = None
    for election, path in sheets.items():
        sheet = spark.read.csv(path, header=True, quote='"', escape='"', encoding="UTF-8")
        cells = [F.col(f"`{c}`") for c in sheet.columns]
        wrong = sum(((F.trim(c) != "") & F.trim(c).try_cast("long").isNull()).cast("int") for c in map(
            lambda c: F.coalesce(c, F.lit("")), cells))
        sheet = sheet.filter(F.when(wrong == 0, True).otherwise(F.raise_error(F.concat(
            F.lit(f"election {election}: a cell is no count, district "), F.coalesce("district", F.lit("?"))))))
        long = unpivot_results(sheet, parties).select(
            F.lit(election).alias("election"), F.col("district").cast("int").alias("district"), "kind",
            "is_invalid", "name", "party", "votes")
        rows = long if rows is None else rows.unionByName(long)
    return rows


def assign_votes(counts: DataFrame, candidacies: DataFrame, parties: DataFrame,
                 others: str = "Others") -> DataFrame:
    """Votes per (election, district, kind, is_invalid, choice) from the counts of
    :func:`read_sheets`. A party's first votes go to its candidate in the district
    and 'others' evenly to the independents there; votes that belong to nobody go
    to choice 0, so none is lost."""
    key = ["election", "district"]
    named = F.broadcast(parties.select("party", "name"))
    standing = candidacies.join(named, "party").groupBy(*key, "name").agg(F.min("candidate").alias("_candidate"))
    first = (F.col("kind") == "first") & ~F.col("is_invalid")
    rest = counts.filter(first & (F.col("name") == others)).groupBy(*key).agg(F.sum("votes").alias("others"))
    shared = split_residual(rest, candidacies).select(
        *key, F.lit("first").alias("kind"), F.lit(False).alias("is_invalid"), F.col("candidate").alias("choice"), "votes")
    choice = F.when(F.col("is_invalid"), 0).when(first, F.col("_candidate")).otherwise(F.col("party"))
    direct = counts.filter(~(first & (F.col("name") == others))).join(standing, [*key, "name"], "left").select(
        *key, "kind", "is_invalid", F.coalesce(choice, F.lit(0)).cast("long").alias("choice"), "votes")
    return direct.unionByName(shared).groupBy(*key, "kind", "is_invalid", "choice").agg(
        F.sum("votes").alias("votes")).filter("votes > 0")


def store_votes(counts: DataFrame, out: str) -> None:
    """The counts as the tables first_votes and second_votes, one row per vote."""
    for kind, choice in (("first", "candidate"), ("second", "party")):
        rows = expand_counts(counts.filter(F.col("kind") == kind), "votes")
        store_by_election(rows.select("is_invalid", F.col("choice").cast("long" if kind == "first" else "int").alias(choice),
                                      "district", "election"), f"{out}/{kind}_votes")


def split_residual(others: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Share each (election, district)'s 'others' count evenly among its
    independent candidates: floor(others / k) each, and one more for the
    (others mod k) lowest ids; with no independent, all to candidate 0."""
    ind = candidacies.filter(F.col("party").isNull()).select(
        "election", "district", "candidate").distinct()
    w = Window.partitionBy("election", "district")
    ranked = ind.withColumn("_k", F.count(F.lit(1)).over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy("candidate")))
    o = others.filter(F.col("others") > 0)
    shared = o.join(ranked, ["election", "district"], "inner").select(
        "election", "district", "candidate",
        (idiv(F.col("others"), F.col("_k"))
         + F.when(F.col("_r") <= F.pmod(F.col("others"), F.col("_k")), 1).otherwise(0))
        .cast("long").alias("votes"))
    dummy = o.join(ranked.select("election", "district").distinct(),
                   ["election", "district"], "left_anti").select(
        "election", "district", F.lit(0).cast("long").alias("candidate"),
        F.col("others").cast("long").alias("votes"))
    return shared.unionByName(dummy).filter(F.col("votes") > 0)


def roll_changes(voters: DataFrame, elections: DataFrame) -> DataFrame:
    """Voters added to (first valid in e) and removed from (last valid in
    e - 1) each district's roll, for every election after the first."""
    events = voters.select("district", F.explode(F.array(
        F.struct(F.col("first_valid").alias("election"), F.lit(1).alias("a"),
                 F.lit(0).alias("r")),
        F.struct((F.col("last_valid") + 1).alias("election"), F.lit(0).alias("a"),
                 F.lit(1).alias("r")))).alias("e")).select("district", "e.*")
    counts = (events.filter(F.col("election").isNotNull())
              .groupBy("election", "district")
              .agg(F.sum("a").cast("long").alias("added"), F.sum("r").cast("long").alias("removed")))
    later = F.broadcast(elections.select("election").filter(F.col("election") >= 2).distinct())
    return (counts.join(later, "election", "left_semi")
            .filter((F.col("added") != 0) | (F.col("removed") != 0))
            .select("election", "district", "added", "removed",
                    (F.col("added") - F.col("removed")).alias("net")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROLL_CHANGES_SQL = """
WITH a AS (SELECT first_valid AS election, district, count(*) AS added FROM voters
           WHERE first_valid IS NOT NULL GROUP BY ALL),
r AS (SELECT last_valid + 1 AS election, district, count(*) AS removed FROM voters
      WHERE last_valid IS NOT NULL GROUP BY ALL),
u AS (SELECT coalesce(a.election, r.election) AS election, coalesce(a.district, r.district) AS district,
             coalesce(a.added, 0) AS added, coalesce(r.removed, 0) AS removed
      FROM a FULL JOIN r ON a.election = r.election AND a.district = r.district)
SELECT election, district, added, removed, added - removed AS net FROM u
WHERE election IN (SELECT election FROM elections WHERE election >= 2)
  AND (added <> 0 OR removed <> 0)
"""

SPLIT_RESIDUAL_SQL = """
WITH ind AS (SELECT DISTINCT election, district, candidate FROM candidacies WHERE party IS NULL),
o AS (SELECT f.election, f.district, count(*) AS others FROM first_votes f
      WHERE NOT f.is_invalid AND f.candidate IS NOT NULL AND f.election IS NOT NULL
        AND f.district IS NOT NULL AND EXISTS (SELECT 1 FROM ind i WHERE i.election = f.election
            AND i.district = f.district AND i.candidate = f.candidate)
      GROUP BY ALL),
r AS (SELECT *, count(*) OVER (PARTITION BY election, district) AS k,
             row_number() OVER (PARTITION BY election, district ORDER BY candidate) AS n FROM ind)
SELECT o.election, o.district, r.candidate,
       o.others // r.k + CASE WHEN r.n <= o.others % r.k THEN 1 ELSE 0 END AS votes
FROM o JOIN r ON r.election = o.election AND r.district = o.district
WHERE o.others // r.k + CASE WHEN r.n <= o.others % r.k THEN 1 ELSE 0 END > 0
UNION ALL
SELECT o.election, o.district, 0 AS candidate, o.others AS votes FROM o
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.election = o.election AND r.district = o.district)
"""
