"""Reports as JSON documents for a results site.

Values keep their type: a missing one is null, never left out, and percentages are
numbers with one decimal. Text is sorted by code point, nulls last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _nulls_last(columns: list[str]) -> list[Column]:
    return [x for k, c in enumerate(columns) for x in (F.col(c).isNull().alias(f"n{k}"), F.col(c).alias(f"k{k}"))]


def page(report: DataFrame, order: list[str]) -> DataFrame:
    """One JSON array per election with the rows of ``report`` in ``order``. A page
    lists parties, districts or members, a few hundred rows at most."""
    row = F.struct(*(c for c in report.columns if c != "election")).alias("row")
    rows = F.sort_array(F.collect_list(F.struct(*_nulls_last(order), row)))
    return report.groupBy("election").agg(as_json(rows["row"]).alias("json"))


def results_pages(elections: DataFrame, pages: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(election, page, json) for every election and named (report, order); a page
    without rows is an empty array."""
    made = [page(report, order).withColumn("page", F.lit(name)) for name, (report, order) in pages.items()]
    wanted = elections.select("election", F.explode(F.array(*map(F.lit, pages))).alias("page"))
    return wanted.join(reduce(DataFrame.unionByName, made), ["election", "page"], "left").select(
        "election", "page", F.coalesce("json", F.lit("[]")).alias("json"))


def district_documents(report: DataFrame, candidates: DataFrame, parties: DataFrame) -> DataFrame:
    """(election, district, json) from nested district reports, with the names of
    people and parties in place of their ids."""
    people = candidates.groupBy("candidate").agg(F.min(F.struct("first_name", "last_name")).alias("who"))
    names = F.broadcast(parties.groupBy("party").agg(F.min("name").alias("party_name")))
    full = F.concat("who.first_name", F.lit(" "), "who.last_name")
    key = ["election", "district"]

    def named(results: str, joined, **fields: Column) -> DataFrame:
        rows = joined(report.select(*key, F.posexplode(results).alias("place", "r")).select(*key, "place", "r.*"))
        item = F.struct(*(x.alias(name) for name, x in fields.items()), "votes", "share", "change")
        return rows.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", item.alias("item"))))
                                      ["item"].alias(f"_{results}"))

    stood = named("candidates", lambda r: r.join(people, "candidate", "left").join(names, "party", "left"),
                  name=full, party=F.col("party_name"))
    lists = named("parties", lambda r: r.join(names, "party", "left"), name=F.col("party_name"))
    winners = people.select(F.col("candidate").alias("winner"), "who")
    rows = report.join(winners, "winner", "left").join(stood, key, "left").join(lists, key, "left")
    empty = F.array().cast(lists.schema["_parties"].dataType)
    return rows.select(*key, as_json(F.struct(
        "district", "name", F.col("who.first_name").alias("winner_first_name"),
        F.col("who.last_name").alias("winner_last_name"), "turnout", F.col("_candidates").alias("candidates"),
        F.coalesce("_parties", empty).alias("parties"))).alias("json"))
