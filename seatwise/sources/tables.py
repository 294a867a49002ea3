"""Typed election tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "elections": T.StructType([
        T.StructField("election", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]),
    "districts": T.StructType([
        T.StructField("district", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("state_code", T.StringType()),
    ]),
    "parties": T.StructType([
        T.StructField("party", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_minority", T.BooleanType()),
    ]),
    "candidates": T.StructType([
        T.StructField("candidate", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_year", T.ShortType()),
    ]),
    "candidacies": T.StructType([
        T.StructField("election", T.IntegerType()),
        T.StructField("candidate", T.LongType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("party", T.IntegerType()),
    ]),
    "list_entries": T.StructType([
        T.StructField("list_id", T.LongType()),
        T.StructField("election", T.IntegerType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("party", T.IntegerType()),
        T.StructField("candidate", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]),
    "nominations": T.StructType([
        T.StructField(name, T.StringType()) for name in (
            "last_name", "first_name", "birth_year", "district", "party",
            "election_date", "list_position", "state_code")
    ]),
    "first_votes": T.StructType([
        T.StructField("is_invalid", T.BooleanType()),
        T.StructField("candidate", T.LongType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("election", T.IntegerType()),
    ]),
    "second_votes": T.StructType([
        T.StructField("is_invalid", T.BooleanType()),
        T.StructField("party", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("election", T.IntegerType()),
    ]),
    "voters": T.StructType([
        T.StructField("voter", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("address", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("first_valid", T.IntegerType()),
        T.StructField("last_valid", T.IntegerType()),
        T.StructField("last_voted", T.IntegerType()),
    ]),
    "tokens": T.StructType([
        T.StructField("election", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("token", T.StringType()),
    ]),
    "intake_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("election", T.IntegerType()),
        T.StructField("voter", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("candidate", T.LongType()),
        T.StructField("party", T.IntegerType()),
        T.StructField("first_invalid", T.BooleanType()),
        T.StructField("second_invalid", T.BooleanType()),
    ]),
}

# Columns each table must fill, and its key; checked by the integrity report.
NOT_NULL: dict[str, list[str]] = {
    "elections": ["election", "date"],
    "districts": ["district", "name", "state", "state_name", "state_code"],
    "parties": ["party", "name"],
    "candidates": ["candidate", "first_name", "last_name", "birth_year"],
    "candidacies": ["election", "candidate", "district"],
    "list_entries": ["list_id", "election", "state", "party", "candidate", "position"],
    "first_votes": ["is_invalid"],
    "second_votes": ["is_invalid"],
    "voters": ["voter", "first_name", "last_name", "birth_date", "address", "gender",
               "district", "first_valid"],
    "tokens": ["election", "district", "token"],
}

KEYS: dict[str, list[str]] = {
    "elections": ["election"],
    "districts": ["district"],
    "parties": ["party"],
    "candidates": ["candidate"],
    "voters": ["voter"],
    "candidacies": ["election", "candidate", "district"],
    "list_entries": ["list_id", "candidate"],
    "tokens": ["election", "district", "token"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One election table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the election tables below one folder: ``Tables(spark, root).first_votes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    # Small dimensions carry natural keys; drop repeated copies so that joins
    # on them never multiply fact rows.
    @property
    def candidacies_unique(self) -> DataFrame:
        return self.candidacies.dropDuplicates(KEYS["candidacies"])

    @property
    def list_entries_unique(self) -> DataFrame:
        return self.list_entries.dropDuplicates(KEYS["list_entries"])
