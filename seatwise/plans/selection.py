"""Tallies of a selected election and district, from a store or from raw votes.

A selection is applied where the data is read: in a store it leaves out the
partitions of other elections, in the vote tables it is pushed to the scan.
Reports that compare with the previous election read that one too and leave it
out of their result. Figures over a whole election (averages, ranks over all
districts) read all districts and select the district at the end. A selected run
therefore gives the rows that a run over everything has for the selection.
"""

from __future__ import annotations

from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans import tallies
from seatwise.plans.reports import cast_from_tallies, cast_votes
from seatwise.plans.store import TallyStore
from seatwise.sources.tables import Tables


class OfElection(TypedDict, total=False):
    """``store``: folder of stored tallies to read instead of the raw votes;
    ``election``: the only election wanted."""

    store: str | None
    election: int | None


class Selected(OfElection, total=False):
    """``district``: the only district wanted."""

    district: int | None


class Counts:
    """The tallies that a report over a selection needs.

    ``previous`` adds the election before; ``all_districts`` reads every district
    although one is selected."""

    def __init__(self, spark: SparkSession, path: str, store: str | None = None,
                 election: int | None = None, district: int | None = None,
                 previous: bool = False, all_districts: bool = False):
        self.tables = Tables(spark, path)
        self._store = TallyStore(spark, store) if store else None
        self._election, self._district = election, district
        self._previous, self._all = previous, all_districts

    def _read(self, df: DataFrame) -> DataFrame:
        if self._election is not None:
            df = df.filter(F.col("election").isin([self._election - self._previous, self._election]))
        return df if self._all else self._here(df)

    def _here(self, df: DataFrame) -> DataFrame:
        return df if self._district is None else df.filter(F.col("district") == self._district)

    def only(self, report: DataFrame) -> DataFrame:
        """The rows of ``report`` that belong to the selection."""
        if self._election is not None:
            report = report.filter(F.col("election") == self._election)
        return self._here(report)

    @property
    def first(self) -> DataFrame:
        if self._store:
            return self._read(self._store.candidate_tally())
        return tallies.candidate_tally(self._read(self.tables.first_votes))

    @property
    def second(self) -> DataFrame:
        if self._store:
            return self._read(self._store.party_tally())
        return tallies.party_tally(self._read(self.tables.second_votes))

    @property
    def cast(self) -> DataFrame:
        """Votes cast per (election, district), invalid ones included."""
        if self._store:
            return cast_from_tallies(self.first, self.second, self._read(self._store.invalid_tally()))
        return cast_votes(self._read(self.tables.first_votes), self._read(self.tables.second_votes))

    @property
    def electorate(self) -> DataFrame:
        if self._store:
            return self._read(self._store.electorate())
        return self._read(tallies.electorate(self.tables.voters, self.tables.elections))
