"""One job per query over a folder of corpus tables: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import (decontamination, language, minhash_copies, mixing, near_copies, neighbours, passages,
                          quality, secret_scan, toxicity, url_rules)
from seatwise.llm.frames import staged
from seatwise.llm.training import in_fold, labelled_sample
from seatwise.sources.tables import table_path

PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
GOOD = 0.7  # least quality score of a document worth keeping


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats test items word by word, and which."""
    found = decontamination.with_leaks(_read(spark, folder, "documents").select("doc_id", "text"),
                                       _read(spark, folder, "benchmark"), "found").select("doc_id", "found.*")
    items = F.array_sort(F.array_distinct(F.filter(
        F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    hit = decontamination.matched_words(F.col("matches"))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "matches")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    found = near_copies.near_copies(_read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents with nearly the same word shingles."""
    return minhash_copies.near_copies(_read(spark, folder, "documents"))


def _labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return _read(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic. A fifth of the labelled documents,
    by the CRC-32 of their ids, is held out from learning."""
    documents = _read(spark, folder, "documents")
    rows = labelled_sample(documents, _labels(spark, folder, "toxic"), lambda i: ~in_fold(i, 5, 0),
                           toxicity.MAX_ROWS)
    score = toxicity.toxicity(spark, toxicity.fit(rows))
    return documents.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                            score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> quality.QualityModel:
    """Quality as labelled, learned without a quarter of the documents."""
    return quality.fit(labelled_sample(documents, _labels(spark, folder, "quality"),
                                       lambda i: ~in_fold(i, 4, 2), quality.MAX_ROWS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, and whether to keep it."""
    documents = _read(spark, folder, "documents")
    score = quality.quality(spark, quality_model(spark, folder, documents))
    return documents.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"),
                            score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    documents = _read(spark, folder, "documents")
    rows = labelled_sample(documents, documents.select("doc_id", F.col("lang").alias("label")),
                           lambda i: ~in_fold(i, 3, 1), language.MAX_ROWS)
    of = language.language(spark, language.fit(rows))
    found = documents.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), of(F.col("text")).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.certain")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random-looking strings in each document."""
    documents = _read(spark, folder, "documents")
    common = secret_scan.corpus_letters(documents)
    find = secret_scan.secrets(secret_scan.fit(documents, common=common), common)
    found = documents.select("doc_id", find(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(line(known), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their target
    shares of the tokens."""
    documents = _read(spark, folder, "documents").withColumn("n_tokens", mixing.tokens(F.col("text")))
    sizes = staged(mixing.with_topic(documents, "topic", keep=["doc_id", "source", "lang", "n_tokens"]).select(
        "doc_id", "source", "lang", "topic", "n_tokens"), "sizes")
    return mixing.mix(sizes, "topic", "n_tokens", probability="probability")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule. Labels
    name a page by the id of the document that comes from it."""
    labels = _read(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judge(_read(spark, folder, "pages"), PAGE_RULES, labels)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of each document that stand in others too, exactly or nearly."""
    return passages.shared_passages(_read(spark, folder, "documents"))
