"""Ballot intake as a Structured Streaming query.

Terminal events are read with a declared schema, each event id once. Ballots are
checked against tokens, candidacies and lists; of the acceptable ballots with the
same token the earliest one is accepted (:mod:`seatwise.streaming.claims`). If it
arrives late, the votes of the ballot accepted before are taken back. Stored counts
are therefore signed, and their sums don't depend on the order of arrival.

Secrecy: a ballot's choices are encrypted (AES-GCM) with a key from outside before
they reach the state store, where they stay beside their token in case they have to
be taken back. Nothing that is stored shows a choice beside a token, time or event
id; votes are stored as counts. Spark shows the key in query plans, so keep event
logs as safe as the key.

Every micro-batch writes into ``batch_id=N`` folders, overwritten when the batch is
replayed after a failure, so a restart from the checkpoint neither loses nor
repeats votes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.intake import VOTE_KEY, validate_ballots
from seatwise.sources.tables import SCHEMAS
from seatwise.streaming.claims import first_claims
from seatwise.streaming.snapshots import advance, latest

COUNTS = "kind string, election int, district int, is_invalid boolean, choice long, votes long"
CHOICES = "candidate long, party int, first_invalid boolean, second_invalid boolean"
_PADDED = 112  # characters of the longest choices as JSON, so that no length tells them
_SEALED = _PADDED + 12 + 16  # with the nonce before and the tag behind


def read_events(spark: SparkSession, source: str, kind: str, max_files: int | None = None) -> DataFrame:
    """The terminal events of one kind from Parquet files, each event id once."""
    reader = spark.readStream.schema(SCHEMAS["intake_events"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).filter(F.col("kind") == kind).dropDuplicates(["event_id"])


def sealed(key: bytes) -> Column:
    """The choices of a ballot, encrypted."""
    choices = F.to_json(F.struct("candidate", "party", "first_invalid", "second_invalid"))
    return F.aes_encrypt(F.rpad(choices, _PADDED, " "), F.lit(key), F.lit("GCM"))


def signed_votes(decisions: DataFrame, key: bytes, *keep: str) -> DataFrame:
    """The first and the second vote of every ballot that ``decisions`` cast (won 1) or
    take back (won -1), with the columns named in ``keep``."""
    choices = F.from_json(F.aes_decrypt("content", F.lit(key), F.lit("GCM")).cast("string"), CHOICES)
    ballots = decisions.filter("won != 0").select("election", "district", "won", *keep, choices.alias("b"))
    pair = F.array(
        F.struct(F.lit("first").alias("kind"), F.coalesce("b.first_invalid", F.lit(False)).alias("is_invalid"),
                 F.col("b.candidate").alias("choice")),
        F.struct(F.lit("second").alias("kind"), F.coalesce("b.second_invalid", F.lit(False)).alias("is_invalid"),
                 F.col("b.party").cast("long").alias("choice")))
    return (ballots.select("election", "district", "won", *keep, F.explode(pair).alias("v"))
            .select("v.kind", "election", "district", "v.is_invalid", "v.choice", "won", *keep))


def vote_changes(decisions: DataFrame, key: bytes) -> DataFrame:
    """Votes cast and taken back by ``decisions``, as signed counts (``COUNTS``): the
    two votes of one ballot never stand together."""
    return (signed_votes(decisions, key)
            .groupBy("kind", "election", "district", "is_invalid", "choice").agg(F.sum("won").alias("votes")))


def run_intake(spark: SparkSession, source: str, tables, out: str, key: bytes,
               max_files: int | None = None,
               on_batch: Callable[[int], None] | None = None,
               on_decisions: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run the intake over everything available in ``source`` and stop.

    ``key`` (16, 24 or 32 bytes) seals the choices; a run that continues an earlier
    one with the same ``out`` needs the same key. ``out`` receives ``votes`` (the
    changes of each batch), ``counts`` (all votes after each batch), ``quarantine``
    (every refused ballot with its reason) and ``checkpoint``.
    ``on_decisions(decisions, batch_id)`` sees what a batch decides, with the choices
    still sealed; ``on_batch(batch_id)`` runs after each batch is stored."""
    checked = validate_ballots(read_events(spark, source, "ballot", max_files), tables.tokens,
                               tables.candidacies_unique, tables.list_entries, tables.districts)
    # Ballots that fail a check claim nothing; those without a token are dealt by event.
    token = F.md5(F.coalesce("token", F.col("event_id").cast("string")))
    half = lambda start: F.conv(F.substring(token, start, 15), 16, 10).cast("long")
    events = checked.select(
        half(1).alias("key1"), half(16).alias("key2"), F.unix_micros("submitted_at").alias("at"), "event_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("election", "district")),
        F.when(F.col("reason").isNull(), sealed(key)).alias("content"), "reason")
    decisions = first_claims(events, "token_spent", _SEALED)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = F.col("reason") != "unknown_token"
        (batch.filter("refused = 1").select(
            "event_id", F.timestamp_micros("at").alias("submitted_at"),
            *(F.when(known, F.col(c)).alias(c) for c in ("election", "district")), "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        votes = f"{out}/votes/batch_id={batch_id}"
        vote_changes(batch, key).write.mode("overwrite").parquet(votes)
        if on_decisions is not None:
            on_decisions(batch, batch_id)
        batch.unpersist()
        advance(spark.read.schema(COUNTS).parquet(votes), f"{out}/counts", batch_id, ["votes"])
        if on_batch is not None:
            on_batch(batch_id)

    (decisions.writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def net_votes(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """Accepted votes per group after a batch, or after the last one."""
    counts = (latest(spark, f"{out}/counts", COUNTS) if batch_id is None else
              spark.read.schema(COUNTS).parquet(f"{out}/counts/batch_id={batch_id}"))
    return counts.filter("votes > 0").select(*VOTE_KEY, "votes")
