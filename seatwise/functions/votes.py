"""Which vote rows count.

A valid vote is a row that is not marked invalid and names its election,
district and choice. Repeated rows are separate votes: the vote tables have no
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_first(first_votes: DataFrame) -> DataFrame:
    return first_votes.filter(_valid("candidate"))


def valid_second(second_votes: DataFrame) -> DataFrame:
    return second_votes.filter(_valid("party"))


def _valid(choice: str) -> Column:
    return (~F.col("is_invalid") & F.col("election").isNotNull()
            & F.col("district").isNotNull() & F.col(choice).isNotNull())


def placed(votes: DataFrame) -> DataFrame:
    """Rows that name an election and a district, valid or not."""
    return votes.filter(F.col("election").isNotNull() & F.col("district").isNotNull())
