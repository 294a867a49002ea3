"""Loading a raw nomination extract for an upcoming election.

The extract is text as read from a delimited file: every field is trimmed,
and an empty field means absent. A row with a district is a district
candidacy; a row with party, state code and list position is a place on a
state party list; a row may be both. Each row gets a status, the first
failing check or 'ok':

- 'date': election_date is not a real yyyy-MM-dd date of a known election;
- 'birth_year': not 1-4 digits;
- 'district': given but not a district id;
- 'state': state code given but unknown;
- 'list': list position given but not digits or too large for an int, or party or state code missing;
- 'empty': neither a district nor a list place.

Party names match exactly (case included); unknown names become new parties.
People match known candidates on (first name, last name, birth year);
others become new candidates, one per triple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ids import assign_ids, with_max

FIELDS = ["last_name", "first_name", "birth_year", "district", "party", "election_date",
          "list_position", "state_code"]


def strip(col: str) -> Column:
    """The text without surrounding white space of any kind."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")


def trimmed(nominations: DataFrame) -> DataFrame:
    """Fields trimmed of surrounding white space (absent as ''), each row once."""
    return nominations.select(*[F.coalesce(strip(c), F.lit("")).alias(c)
                                for c in FIELDS]).distinct()


def _digits(col: str, lo: int = 1, hi: int | None = None) -> Column:
    rep = f"{{{lo},{hi}}}" if hi else f"{{{lo},}}"
    return F.col(col).rlike(f"^[0-9]{rep}$")


def _election_of(rows: DataFrame, elections: DataFrame) -> DataFrame:
    by_date = F.broadcast(elections.select(F.col("date").alias("_date"), "election")
                          .dropDuplicates(["_date"]))
    day = F.when(F.col("election_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(F.col("election_date"), "yyyy-MM-dd"))
    return rows.withColumn("_date", day).join(by_date, "_date", "left").drop("_date")


def _state_of(rows: DataFrame, districts: DataFrame) -> DataFrame:
    codes = F.broadcast(districts.groupBy(F.col("state_code").alias("_code"))
                        .agg(F.min("state").alias("state")))
    return rows.join(codes, F.col("state_code") == F.col("_code"), "left").drop("_code")


def _district_of(rows: DataFrame, districts: DataFrame) -> DataFrame:
    ids = F.broadcast(districts.select(F.col("district").alias("_d"),
                                       F.lit(True).alias("_d_known")).distinct())
    num = F.when(_digits("district", 1, 9), F.col("district").cast("int"))
    return rows.withColumn("_dnum", num).join(ids, F.col("_dnum") == F.col("_d"), "left") \
        .drop("_d")


def checked(nominations: DataFrame, elections: DataFrame, districts: DataFrame) -> DataFrame:
    """Trimmed distinct rows with status, election id, state id and district id."""
    rows = _district_of(_state_of(_election_of(trimmed(nominations), elections), districts),
                        districts)
    given = lambda c: F.col(c) != ""
    status = (F.when(F.col("election").isNull(), "date")
              .when(~_digits("birth_year", 1, 4), "birth_year")
              .when(given("district") & F.col("_d_known").isNull(), "district")
              .when(given("state_code") & F.col("state").isNull(), "state")
              .when(given("list_position")
                    & (~_digits("list_position") | F.col("list_position").try_cast("int").isNull()
                       | ~given("party") | ~given("state_code")),
                    "list")
              .when(~given("district") & ~given("list_position"), "empty")
              .otherwise("ok"))
    return rows.withColumn("status", status).withColumn(
        "birth", F.when(_digits("birth_year", 1, 4), F.col("birth_year").cast("smallint")))


def new_parties(nominations: DataFrame, parties: DataFrame) -> DataFrame:
    """Party names of the extract not yet known, with new ids above the known ones."""
    names = (nominations.select(strip("party").alias("name")).filter(F.col("name") != "")
             .distinct()
             .join(parties.select("name"), "name", "left_anti"))
    rows = with_max(names, parties, "party")
    out = assign_ids(rows, ["name"], F.col("_base"), "party", id_type="int")
    return out.select("name", "party", F.lit(None).cast("boolean").alias("is_minority"))


def resolve_candidates(nominations: DataFrame, candidates: DataFrame) -> DataFrame:
    """One identity per (first name, last name, birth year): known ids kept,
    new people numbered above every known id."""
    t = trimmed(nominations).filter(_digits("birth_year", 1, 4))
    triples = t.select("first_name", "last_name",
                       F.col("birth_year").cast("smallint").alias("birth_year")).distinct()
    known = candidates.groupBy("first_name", "last_name", "birth_year").agg(
        F.min("candidate").alias("candidate"))
    rows = triples.join(known, ["first_name", "last_name", "birth_year"], "left")
    old = rows.filter(F.col("candidate").isNotNull()).withColumn("is_new", F.lit(False))
    fresh = assign_ids(with_max(rows.filter(F.col("candidate").isNull()).drop("candidate"),
                                candidates, "candidate"),
                       ["first_name", "last_name", "birth_year"], F.col("_base"), "candidate")
    fresh = fresh.drop("_base").withColumn("is_new", F.lit(True))
    return old.unionByName(fresh).select("first_name", "last_name", "birth_year", "candidate",
                                         "is_new")


LIST_KEY = ["election", "state", "party"]


def new_lists(rows: DataFrame, party_lists: DataFrame) -> DataFrame:
    """Party lists that resolved nomination rows name and ``party_lists`` doesn't
    know, with new ids above the known ones."""
    named = rows.filter((F.col("state_code") != "") & F.col("election").isNotNull()
                        & F.col("state").isNotNull() & F.col("party").isNotNull()).select(*LIST_KEY).distinct()
    fresh = with_max(named.join(party_lists, LIST_KEY, "left_anti"), party_lists, "list_id")
    return assign_ids(fresh, LIST_KEY, F.col("_base"), "list_id").select(*party_lists.columns)


NOMINATION_COLUMNS = ["last_name", "first_name", "birth_year", "district", "party_name",
                      "election_date", "list_position", "state_code", "status", "election",
                      "state", "candidate", "party"]


def nomination_load(nominations: DataFrame, elections: DataFrame, districts: DataFrame,
                    parties: DataFrame, candidates: DataFrame, flags: bool = False) -> DataFrame:
    """Every distinct trimmed row with its status and resolved ids.

    With ``flags`` the rows also carry ``new_party`` and ``new_person`` (the
    id was issued by this load), ``birth`` (the year as a number) and
    ``district_id``, from which a loader derives all its outputs.
    """
    rows = checked(nominations, elections, districts)
    fresh = new_parties(nominations, parties)
    named = lambda df, new: df.select(F.col("name").alias("_pname"), F.col("party").alias("_party"),
                                      F.lit(new).alias("new_party"))
    once = parties.groupBy("name").agg(F.min("party").alias("party"))
    party_ids = named(once, False).unionByName(named(fresh, True))
    people = resolve_candidates(nominations, candidates).select(
        "first_name", "last_name", F.col("birth_year").alias("birth"), "candidate",
        F.col("is_new").alias("new_person"))
    out = (rows.join(party_ids, F.col("party") == F.col("_pname"), "left")
           .join(people, ["first_name", "last_name", "birth"], "left")
           .withColumnRenamed("party", "party_name")
           .withColumnRenamed("_party", "party"))
    extra = ([F.coalesce("new_party", F.lit(False)).alias("new_party"),
              F.coalesce("new_person", F.lit(False)).alias("new_person"),
              "birth", F.col("_dnum").alias("district_id")] if flags else [])
    return out.select(*NOMINATION_COLUMNS, *extra)


def party_lists(nominations: DataFrame, elections: DataFrame, districts: DataFrame,
                list_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lists (election, state, party name) named by rows with a state code,
    with new list ids above the known ones, and the rows with a state code that do not resolve."""
    rows = _state_of(_election_of(trimmed(nominations), elections), districts).filter(
        F.col("state_code") != "")
    ok = F.col("election").isNotNull() & F.col("state").isNotNull() & (F.col("party") != "")
    lists = (rows.filter(ok).select("election", "state", F.col("party").alias("party_name"))
             .distinct())
    lists = assign_ids(with_max(lists, list_entries, "list_id"), ["election", "state", "party_name"],
                       F.col("_base"), "list_id").drop("_base")
    unresolved = rows.filter(~ok).select(*FIELDS)
    return lists, unresolved


def load_nominations(nominations: DataFrame, elections: DataFrame, districts: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """Accepted rows split into district candidacies and list places, and the
    rows that were rejected (with their status)."""
    rows = checked(nominations, elections, districts)
    ok = rows.filter(F.col("status") == "ok")
    null_int = F.lit(None).cast("int")
    cand = ok.filter(F.col("district") != "").select(
        F.lit("candidacy").alias("kind"), "election", "first_name", "last_name",
        F.col("birth").alias("birth_year"), F.col("party").alias("party_name"),
        F.col("_dnum").alias("district"), null_int.alias("state"), null_int.alias("position"))
    place = ok.filter((F.col("list_position") != "") & (F.col("party") != "")
                      & (F.col("state_code") != "")).select(
        F.lit("list_place").alias("kind"), "election", "first_name", "last_name",
        F.col("birth").alias("birth_year"), F.col("party").alias("party_name"),
        null_int.alias("district"), "state", F.col("list_position").try_cast("int").alias("position"))
    errors = rows.filter(F.col("status") != "ok").select(*FIELDS, "status")
    return cand.unionByName(place).distinct(), errors


def load_geography(districts: DataFrame) -> DataFrame:
    """States from the district extract; a state with several names or codes
    is reported once per combination, flagged as a conflict."""
    from pyspark.sql import Window
    combos = districts.groupBy("state", F.col("state_name").alias("name"),
                               F.col("state_code").alias("code")).agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("state")
    return combos.select("state", "name", "code",
                         F.sum("_n").over(w).cast("int").alias("districts"),
                         (F.count(F.lit(1)).over(w) > 1).alias("conflict"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_GEOGRAPHY_SQL = """
WITH c AS (SELECT state, state_name AS name, state_code AS code, count(*) AS n FROM districts
           GROUP BY ALL)
SELECT state, name, code, CAST(sum(n) OVER (PARTITION BY state) AS INTEGER) AS districts,
       count(*) OVER (PARTITION BY state) > 1 AS conflict
FROM c
"""
