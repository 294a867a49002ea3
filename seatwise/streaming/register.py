"""Check-in at the polling stations as a stream, and the register of who has voted.

The first admissible check-in of a voter for an election admits; the others are
repeats (:mod:`seatwise.streaming.claims`). Each micro-batch writes into folders
named by its number, which a replay overwrites:

- ``decisions``: every check-in of the batch with its reason (null: admitted), and
  the corrected decision on a check-in that an earlier one has replaced;
- ``changes``: per (election, voter) the change in admissions and refusals, without
  event or time;
- ``admitted``: admitted voters per (election, district) so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.intake import check_static
from seatwise.streaming.claims import first_claims
from seatwise.streaming.intake import read_events
from seatwise.streaming.snapshots import advance, latest

DECISIONS = "event_id long, voter long, election int, district int, reason string, batch_id long"
CHANGES = "election int, voter long, district int, admitted long, refused long"
ADMITTED = "election int, district int, admitted long"


def run_check_in(spark: SparkSession, source: str, voters: DataFrame, out: str,
                 max_files: int | None = None,
                 on_batch: Callable[[int], None] | None = None) -> None:
    """Decide on all check-ins available in ``source``, from where the last run
    with this ``out`` ended. ``on_batch(batch_id)`` runs after each batch is stored."""
    checked = check_static(read_events(spark, source, "check_in", max_files), voters)
    events = checked.select(
        F.coalesce("voter", "event_id").alias("key1"), F.col("election").cast("long").alias("key2"),
        F.unix_micros("submitted_at").alias("at"), "event_id", "election",
        F.coalesce("voter_district", F.lit(0)).alias("district"), F.lit(None).cast("binary").alias("content"),
        F.when(F.col("voter").isNull(), "nobody").otherwise(F.col("reason")).alias("reason"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/decisions/batch_id={batch_id}"
        named = F.coalesce(F.col("reason") != "nobody", F.lit(True))
        known = F.coalesce(~F.col("reason").isin("nobody", "unknown"), F.lit(True))
        batch.select("event_id", F.when(named, F.col("key1")).alias("voter"), "election",
                     F.when(known, F.col("district")).alias("district"),
                     F.when(named, F.col("reason")).otherwise("unknown").alias("reason"),
                     "won", "refused").write.mode("overwrite").parquet(folder)
        told = spark.read.schema(DECISIONS.replace("batch_id long", "won long, refused long")).parquet(folder)
        changes = f"{out}/changes/batch_id={batch_id}"
        (told.filter("district is not null").groupBy("election", "voter", "district")
         .agg(F.sum("won").alias("admitted"), F.sum("refused").alias("refused"))
         .write.mode("overwrite").parquet(changes))
        advance(spark.read.schema(CHANGES).parquet(changes).groupBy("election", "district")
                .agg(F.sum("admitted").alias("admitted")), f"{out}/admitted", batch_id, ["admitted"])
        if on_batch is not None:
            on_batch(batch_id)

    (first_claims(events, "repeat").writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def decisions(spark: SparkSession, out: str) -> DataFrame:
    """The final decision on each check-in: a correction is always a refusal."""
    told = spark.read.schema(DECISIONS).parquet(f"{out}/decisions")
    last = told.groupBy("event_id", "voter", "election", F.col("district").alias("voter_district")).agg(
        F.max("reason").alias("reason"))
    return last.select("event_id", "voter", "election", "voter_district",
                       F.col("reason").isNull().alias("admitted"), "reason")


def admitted_counts(spark: SparkSession, out: str, batch_id: int | None = None) -> DataFrame:
    """Admitted voters per (election, district) after a batch, or after the last one."""
    if batch_id is None:
        return latest(spark, f"{out}/admitted", ADMITTED)
    return spark.read.schema(ADMITTED).parquet(f"{out}/admitted/batch_id={batch_id}")


def participation(spark: SparkSession, out: str, voters: DataFrame) -> DataFrame:
    """Who has voted in which election, as the roll recorded it or by check-in, and
    how often the voter was refused there."""
    changes = (spark.read.schema(CHANGES).parquet(f"{out}/changes").groupBy("election", "voter")
               .agg(F.max("district").alias("_district"), F.sum("admitted").alias("admitted"),
                    F.sum("refused").alias("refused")))
    roll = voters.filter("last_voted is not null").select(
        F.col("last_voted").alias("election"), "voter", "district", F.lit("roll").alias("source"))
    rows = roll.join(changes, ["election", "voter"], "full").filter("source is not null or admitted > 0")
    return rows.select("election", "voter", F.coalesce("source", F.lit("check_in")).alias("source"),
                       F.coalesce("district", "_district").alias("district"),
                       F.coalesce("refused", F.lit(0)).cast("long").alias("refused"))
