"""Each stage of the corpus pipeline on ordinary documents and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import data_dir

WORDS = "the council meets here on monday and talks about roads schools water and parks in town".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Documents, and made-up rows: without text, empty, very long, repeated, a copy of a
    test item and one with a made-up key; with columns that stages use inside."""
    path = data_dir("sf0.001")
    some = spark.read.parquet(f"{path}/documents.parquet")
    item = spark.read.parquet(f"{path}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first().text
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(-1, None), (-2, ""), (-3, prose(60_000)), (-4, prose(90)), (-4, None), (-5, prose(50) + " " + item),
            (-6, prose(60) + " api_key = abcd1234efgh5678")]
    rows += [(-7, prose(80))] * 3 + [(None, prose(70))]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    return some.unionByName(odd, allowMissingColumns=True).withColumns(
        {c: F.lit(1) for c in ("leaks", "topic", "n_tokens", "words", "print", "component_id")}).cache()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, data_dir("sf0.001"))
    assert kept.columns == docs.columns
    rows = kept.collect()
    made = {r.doc_id: r.text for r in rows if r.doc_id is None or r.doc_id < 0}
    assert len(rows) > docs.count() / 10
    if name == "near-copy removal":
        assert sum(r.doc_id == -7 for r in rows) <= 1 and {-3, -5, -6} <= set(made)
    elif name == "benchmark decontamination":
        assert -5 not in made and {-1, -2, -3, -4, -6, -7, None} <= set(made)
    elif name == "secret masking":
        assert len(rows) == docs.count() and "abcd1234efgh5678" not in made[-6] and made[-2] == ""
    elif name == "source mixing":
        assert -1 not in made and -2 not in made  # without tokens there is nothing to draw
    assert stage(spark, docs.limit(0), data_dir("sf0.001")).count() == 0
