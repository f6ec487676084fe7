"""Each stage of the corpus pipeline on documents with odd rows and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velocast.llm.frames import read_table

STAGES = dict(corpus_pipeline.STAGES)
ODD = {-1: None, -2: "", -3: " \n ", -4: " " * 20_000 + "x"}


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Real documents, each also as an exact copy, with odd texts and columns named like the stages' own."""
    documents = read_table(spark, sf001, "documents")
    copies = documents.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 10**6)
    odd = spark.createDataFrame(list(ODD.items()), "doc_id long, text string").withColumns(
        {"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast(documents.schema["n_chars"].dataType)}
    )
    every = documents.unionByName(copies).unionByName(odd)
    clashing = {name: F.col("doc_id") for name in ("_quality", "_toxicity", "_copies", "_copy", "component_id", "copies")}
    return every.withColumns(clashing).cache()


def _ids(df):
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_one_of_each_group_of_copies_stays(spark, sf001, docs):
    kept = STAGES["near_duplicates"](spark, docs, sf001)
    assert kept.columns == docs.columns
    ids = _ids(kept)
    assert len(ids) == len(set(ids)) and set(ODD) <= set(ids)
    words = docs.where(F.size(F.split(F.trim("text"), r"\s+")) > 4)
    assert not {i for i in _ids(words) if i >= 10**6} & set(ids)


def test_mix_repeats_documents_and_keeps_columns(spark, sf001, docs):
    mixed = STAGES["mix"](spark, docs, sf001)
    assert mixed.columns == docs.columns
    assert mixed.where("_copies <> doc_id OR copies <> doc_id").count() == 0
    assert set(_ids(mixed)) <= set(_ids(docs))
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_pack_takes_every_document(spark, sf001, docs):
    assert set(_ids(STAGES["pack"](spark, docs, sf001))) == set(_ids(docs))


def test_stages_take_an_empty_table(spark, sf001, docs):
    for stage in ("near_duplicates", "mix", "pack"):
        assert STAGES[stage](spark, docs.limit(0), sf001).count() == 0
