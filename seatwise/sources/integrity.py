"""Integrity report over the election tables.

The tables arrive as files, so nothing enforced keys, references, required
values or text lengths on write. This report counts, per table, rule and
columns, the rows that break them:

- duplicate_key: rows beyond the first per key;
- missing_reference: non-null ids absent from the table they refer to;
- null: missing values in required columns;
- too_long: text longer than its column allows.

Each table is read once: the reference lookups are broadcast joins against
the small dimension tables, and all counts of a table come from one
aggregate. Only the key checks need a shuffle (by key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.sources.tables import KEYS, NOT_NULL, Tables

# (table, column) -> (referenced table, referenced column)
REFERENCES = {
    "districts": [],
    "candidacies": [("election", "elections", "election"), ("candidate", "candidates", "candidate"),
                    ("district", "districts", "district"), ("party", "parties", "party")],
    "list_entries": [("election", "elections", "election"), ("state", "districts", "state"),
                     ("party", "parties", "party"), ("candidate", "candidates", "candidate")],
    "first_votes": [("candidate", "candidates", "candidate"), ("district", "districts", "district"),
                    ("election", "elections", "election")],
    "second_votes": [("party", "parties", "party"), ("district", "districts", "district"),
                     ("election", "elections", "election")],
    "voters": [("district", "districts", "district"), ("first_valid", "elections", "election"),
               ("last_valid", "elections", "election"), ("last_voted", "elections", "election")],
    "tokens": [("election", "elections", "election"), ("district", "districts", "district")],
}

# Longest text each column may hold.
MAX_LENGTH = {
    ("candidates", "first_name"): 60, ("candidates", "last_name"): 60,
    ("voters", "first_name"): 60, ("voters", "last_name"): 60,
    ("voters", "address"): 100, ("voters", "gender"): 1,
    ("districts", "name"): 150, ("districts", "state_name"): 30,
    ("parties", "name"): 30, ("tokens", "token"): 128,
}

TABLES = ["elections", "districts", "parties", "candidates", "candidacies", "list_entries",
          "first_votes", "second_votes", "voters", "tokens"]


def _table_checks(t: Tables, name: str) -> DataFrame:
    df = getattr(t, name)
    order = df.columns
    checks = []
    for i, (col, ref_table, ref_col) in enumerate(REFERENCES.get(name, [])):
        ids = F.broadcast(getattr(t, ref_table).select(F.col(ref_col).alias(f"_ref{i}"))
                          .distinct().withColumn(f"_hit{i}", F.lit(True)))
        df = df.join(ids, df[col] == ids[f"_ref{i}"], "left")
        checks.append(("missing_reference", col,
                       F.count_if(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())))
    for col in NOT_NULL.get(name, []):
        checks.append(("null", col, F.count_if(F.col(col).isNull())))
    for col in order:
        limit = MAX_LENGTH.get((name, col))
        if limit:
            checks.append(("too_long", col, F.count_if(F.length(col) > limit)))
    if not checks:
        return None
    counts = df.agg(*[c.alias(f"_c{i}") for i, (_, _, c) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("columns"),
                              F.col(f"_c{i}").cast("long").alias("violations"))
                     for i, (rule, col, _) in enumerate(checks)])
    return counts.select(F.lit(name).alias("table"), F.explode(rows).alias("r")).select(
        "table", "r.*")


def _key_check(t: Tables, name: str) -> DataFrame:
    df = getattr(t, name)
    key = [c for c in df.columns if c in KEYS[name]]
    extra = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")))
    return extra.select(F.lit(name).alias("table"), F.lit("duplicate_key").alias("rule"),
                        F.lit(",".join(key)).alias("columns"), "violations")


def integrity_report(t: Tables) -> DataFrame:
    parts = [p for p in (_table_checks(t, n) for n in TABLES) if p is not None]
    parts += [_key_check(t, n) for n in TABLES if n in KEYS]
    return (reduce(DataFrame.unionByName, parts)
            .filter(F.col("violations") > 0)
            .select("table", "rule", "columns", "violations"))
