"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept. All but the last return the columns of docs. Rows with a null id are
not kept by stages that decide per document id; ids must be unique. Null and empty
texts are scored like others and are near duplicates of nothing. Columns that the
stages don't use stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.frames import free_name, read_table, semi_sized
from velocast.llm.mixing import mix_sources
from velocast.llm.packing import pack_documents
from velocast.llm.quality import learn_quality, with_quality
from velocast.llm.shingle_join import near_duplicate_components
from velocast.llm.toxicity import learn_toxicity, with_toxicity
from velocast.sources.store import cut_lineage

#: Below this probability of good quality, and from this one of toxicity on, a document goes.
LEAST_QUALITY = 0.3
TOXIC = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the quality labels rejects."""
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    score = free_name(docs, "_quality")
    return with_quality(docs, model, score_col=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier learnt from the toxicity labels finds toxic."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    score = free_name(docs, "_toxicity")
    return with_toxicity(docs, model, score_col=score).where(F.col(score) < TOXIC).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicate_components(docs)
    copies = cut_lineage(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(semi_sized(copies, copies.count()), "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    mixed = mix_sources(docs, cut=False)
    number, copy = free_name(docs, "_copies"), free_name(docs, "_copy")
    copies = cut_lineage(mixed.where("copies > 0").select("doc_id", F.col("copies").alias(number)))
    repeated = docs.join(semi_sized(copies, copies.count()), "doc_id")
    each = F.explode(F.sequence(F.lit(1), F.col(number).cast("int"))).alias(copy)
    return repeated.select(*docs.columns, each).drop(copy)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("mix", mix_by_source),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
