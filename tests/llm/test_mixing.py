"""Shares after raking, and expected amounts after drawing."""

import pytest
from pyspark.sql import functions as F

from seatwise.llm import mixing


def test_raked_shares_meet_all_targets(spark):
    cells = spark.createDataFrame([(a, b, t) for a, b, t in [("x", "p", 900), ("x", "q", 50), ("y", "p", 30),
                                                              ("y", "q", 20)]], "a string, b string, tokens long")
    raked = mixing.rake(cells, ["a", "b"], 0.5)
    total = raked.agg(F.sum("weight")).first()[0]
    for m in "ab":
        now = {r[0]: r[1] / total for r in raked.groupBy(m).agg(F.sum("weight")).collect()}
        old = {r[0]: r[1] ** 0.5 for r in cells.groupBy(m).agg(F.sum("tokens")).collect()}
        assert now == pytest.approx({k: v / sum(old.values()) for k, v in old.items()}, rel=0.01)
    drawn = mixing.with_probability(raked, 0.5)
    assert drawn.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0] == pytest.approx(500)
    assert drawn.agg(F.max("probability")).first()[0] <= 1


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, "word " * (i % 5), None if i % 3 else "s", "en", 1) for i in range(60)] + [(None, None, None, None, 2)] * 2,
        "doc_id long, text string, source string, lang string, chance int")
    sized = mixing.with_topic(docs, "topic").withColumn("n", mixing.tokens(F.col("text")))
    drawn = mixing.mix(sized, "topic", "n")
    assert drawn.columns == sized.columns and 0 < drawn.count() < 60 and drawn.where("n = 0").isEmpty()
    assert mixing.mix(sized.limit(0), "topic", "n").count() == 0
    assert mixing.with_topic(docs.limit(0), "topic").count() == 0


def test_topics_that_mostly_follow_languages_meet_all_targets(spark):
    sizes = [100, 4000, 100, 20000, 20000, 2000, 1000, 100]
    cells = spark.createDataFrame([(s, f"l{i}", f"t{t}", (97 if t % 4 == i else 1) * n)
                                   for s in "xy" for i in range(4) for t, n in enumerate(sizes)],
                                  "s string, l string, t string, tokens long")
    raked = mixing.rake(cells, ["s", "l", "t"], 0.5)
    total = raked.agg(F.sum("weight")).first()[0]
    for m in "slt":
        now = {r[0]: r[1] / total for r in raked.groupBy(m).agg(F.sum("weight")).collect()}
        old = {r[0]: r[1] ** 0.5 for r in cells.groupBy(m).agg(F.sum("tokens")).collect()}
        assert now == pytest.approx({k: v / sum(old.values()) for k, v in old.items()}, rel=0.005)


def test_small_sources_reach_their_share(spark):
    docs = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.expr("case when id < 6000 then 'a' when id < 9000 then 'b' when id < 9900 then 'c' "
                                            "else 'd' end").alias("source"),
        F.lit("en").alias("lang"), F.lit(0).alias("topic"), F.lit(10).cast("long").alias("n"))
    drawn = {r[0]: r[1] for r in mixing.mix(docs, "topic", "n").groupBy("source").count().collect()}
    wanted = {"a": 0.6 ** 0.5, "b": 0.3 ** 0.5, "c": 0.09 ** 0.5, "d": 0.01 ** 0.5}
    for source, share in wanted.items():
        assert drawn[source] / sum(drawn.values()) == pytest.approx(share / sum(wanted.values()), rel=0.1)


def test_topics_of_other_scripts(spark):
    kinds = ["выборы партия голос мандат", "музыка песня оркестр скрипка"]
    docs = spark.createDataFrame([(i, f"{kinds[i % 2]} {kinds[i % 2].split()[i % 4]}") for i in range(40)],
                                 "doc_id long, text string")
    found = {(r.doc_id % 2, r.topic) for r in mixing.with_topic(docs, "topic", topics=2).collect()}
    assert len(found) == 2 and len({topic for _, topic in found}) == 2


def test_topics_are_learned_from_all_documents(spark):
    """Half of the texts, by their hash, are about music; no text of the other half is."""
    texts = spark.range(12_000).select("id", F.explode(F.array(*(F.concat(F.lit(f"{kind} "), "id") for kind in (
        "party vote seat", "song violin orchestra")))).alias("text"))
    music, odd = F.col("text").startswith("song"), F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    docs = texts.where(music == odd).select(F.col("id").alias("doc_id"), "text")
    found = mixing.with_topic(docs, "topic", topics=2).select(music.alias("music"), "topic").distinct().collect()
    assert len(found) == 2 and len({r.topic for r in found}) == 2


def test_topics_that_contradict_languages(spark):
    """Topic x stands in language a only and can't get its share beside y."""
    rows = [("one", "a", "x", 900), ("one", "a", "y", 90), ("one", "b", "y", 10), ("two", "a", "y", 50), ("three", "b", "y", 1)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    found = mixing.rake(cells, ["source", "lang", "topic"]).toPandas()
    assert len(found) == len(rows) and found["weight"].notna().all() and (found["weight"] >= 0).all()
    shares = found.groupby("source")["weight"].sum() / found["weight"].sum()
    target = found.groupby("source")["tokens"].sum() ** 0.5
    assert abs(shares - target / target.sum()).max() < 1e-6
