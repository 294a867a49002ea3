"""Reading delimited extracts and table dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Never present in the data: empty fields stay empty text instead of null.
_NO_NULL = "\u0000"


def read_extract(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                 quote: str = '"') -> DataFrame:
    """A UTF-8 text extract with a header: the named columns as written
    (no trimming, empty text and quoted line breaks kept), each distinct row once."""
    raw = spark.read.csv(path, header=True, sep=sep, quote=quote, escape=quote,
                         encoding="UTF-8", nullValue=_NO_NULL, emptyValue="",
                         inferSchema=False, mode="PERMISSIVE", multiLine=True, ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]).distinct()


def _parse(raw, dtype: T.DataType):
    text = F.when(raw != "\\N", raw)
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return (F.when(low.isin("t", "true", "1"), F.lit(True))
                .when(low.isin("f", "false", "0"), F.lit(False)))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def bulk_load(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """A headerless tab-separated dump (nulls as \\N) read into ``schema``.

    Returns the typed rows (one per line, repeated lines kept) and the lines
    that do not parse, with the reason.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    parts = lines.withColumn("_f", F.split("line", "\t", -1))
    n = len(schema.fields)
    typed = parts.select("line", "_f", *[
        _parse(F.get(F.col("_f"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    bad_field = F.lit(False)
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        bad_field = bad_field | (raw.isNotNull() & (raw != "\\N") & F.col(f.name).isNull())
    wrong_width = F.size("_f") != n
    checked = typed.withColumn("_reason", F.when(wrong_width, "field_count")
                               .when(bad_field, "type"))
    good = checked.filter(F.col("_reason").isNull()).select(*[f.name for f in schema.fields])
    rejects = checked.filter(F.col("_reason").isNotNull()).select(
        "line", F.col("_reason").alias("reason"))
    return good, rejects


def store_by_election(df: DataFrame, path: str) -> None:
    """Write a typed table partitioned by election; re-runs replace only the
    elections present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("election").parquet(path))
