"""Bringing the voter roll up to date from the registration offices' extract.

The extract has no voter ids: a person is a first name, last name and birth date,
compared exactly. People who stand more than once on either side can't be told apart;
they stay on the roll as they are and are written out for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.ids import assign_ids, with_max
from seatwise.plans.intake import eligible_in

PERSON = ["first_name", "last_name", "birth_date"]
REPORT = [*PERSON, "status", "previous_district", "district", "voter"]


def compared(roll: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per person of either side with status, both districts, the roll's voter id
    and last_valid, and ``entry``, the address and gender of new people. One aggregate over
    both sides; a person repeated very often is combined before the shuffle."""
    side = lambda df, old: df.select(
        *PERSON, F.lit(old).alias("old"), "district", *((F.col(c) if old else F.lit(None)).cast(t).alias(c) for c, t in (
            ("voter", "long"), ("last_valid", "int"))),
        F.when(F.lit(not old), F.struct("address", "gender")).alias("entry"))
    old = F.col("old")
    people = side(roll, True).unionByName(side(extract, False)).groupBy(*PERSON).agg(
        F.count_if(old).alias("n_old"), F.count_if(~old).alias("n_new"),
        F.max(F.when(old, F.col("district"))).alias("was"), F.max(F.when(~old, F.col("district"))).alias("is"),
        F.max("voter").alias("voter"), F.max("last_valid").alias("last_valid"), F.max("entry").alias("entry"))
    status = (F.when((F.col("n_old") > 1) | (F.col("n_new") > 1), "unclear").when(F.col("n_old") == 0, "new")
              .when(F.col("n_new") == 0, "left").when(~F.col("was").eqNullSafe(F.col("is")), "moved").otherwise("same"))
    clear = lambda c: F.when(F.col("status") != "unclear", F.col(c)).alias
    return people.withColumn("status", status).select(
        *PERSON, "status", clear("was")("previous_district"), clear("is")("district"), clear("voter")("voter"),
        "last_valid", F.when(F.col("status") == "new", F.col("entry")).alias("entry"))


def update_roll(spark: SparkSession, roll: DataFrame, extract: DataFrame, election: int, out: str,
                known: DataFrame | None = None) -> DataFrame:
    """Compare the roll with the ``extract`` (first_name, last_name, birth_date, address,
    gender, district) for ``election`` and return the status of each person.

    The new roll is written to ``out``/voters: new people valid from ``election``, those who
    left valid until the one before, moved people in their new district. ``out``/review
    has the entries of unclear people on both sides. New ids follow the largest one of
    ``known`` (by default the roll). Updating the new roll with the same extract again
    changes nothing."""
    def kept_in(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    current = roll.filter(eligible_in(F.lit(election - 1)) | (F.col("first_valid") == election))
    people = kept_in("compared", compared(current, extract))
    fresh = assign_ids(with_max(people.filter("status = 'new'").drop("voter"), known or roll, "voter"),
                       PERSON, F.col("_base"), "voter")
    new = kept_in("new", fresh.select(*people.columns))

    # Most entries stay as they are. The few others are written by themselves, and so are
    # unclear people: where they are small, the joins don't have to shuffle the whole roll.
    status, until = F.col("status"), F.col("last_valid")
    differs = (F.when(status == "left", ~until.eqNullSafe(F.lit(election - 1)))
               .when(status == "same", until < election).otherwise(status == "moved"))
    changes = kept_in("changes", people.filter(differs).select("voter", "status", F.col("district").alias("_district")))
    left = status == "left"
    back = status.isNotNull() & (until < election)  # valid again, as the extract has them
    changed = {"district": F.coalesce("_district", "district"),
               "last_valid": F.when(left, F.lit(election - 1)).when(back, F.lit(None)).otherwise(until)}
    kept = roll.join(changes, "voter", "left").select(*(changed.get(c, F.col(c)).alias(c) for c in roll.columns))
    added = new.select(
        "voter", *PERSON, "entry.address", "entry.gender", "district", F.lit(election).alias("first_valid"))
    kept.unionByName(added, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out}/voters")

    entry = [*PERSON, "address", "gender", "district"]
    sides = current.select(F.lit("roll").alias("side"), "voter", *entry).unionByName(
        extract.select(F.lit("extract").alias("side"), *entry), allowMissingColumns=True)
    unclear = kept_in("unclear", people.filter("status = 'unclear'").select(*(F.col(c).alias(f"_{c}") for c in PERSON)))
    same_person = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSON]
    sides.join(unclear, same_person, "left_semi").write.mode("overwrite").parquet(f"{out}/review")
    return people.filter("status != 'new'").unionByName(new).select(*REPORT)
