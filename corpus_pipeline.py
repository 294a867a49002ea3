"""The corpus pipeline: documents pass through five stages, each written as
Parquet and read again as the next one's input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import decontamination, jobs, mixing, near_copies, quality, secret_scan
from seatwise.llm.frames import free_name, staged
from seatwise.sources.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    score = quality.quality(spark, jobs.quality_model(spark, sf_dir, docs))
    return docs.where(score(F.col("text")) >= jobs.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontamination.remove_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret in their text."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target weights of sources, languages and topics."""
    topic, size = free_name(docs, "topic"), free_name(docs, "n_tokens")
    measured = mixing.with_topic(docs.withColumn(size, mixing.tokens(F.col("text"))), topic)
    return mixing.mix(measured, topic, size).drop(topic, size)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_text),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents below ``sf_dir`` after all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
