"""Jobs over the folder of training-text tables: job(spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.clustering import cluster_vectors, vector_sha256
from velocast.llm.fill_middle import fill_in_middle, restored_text
from velocast.llm.frames import fold_of, read_table
from velocast.llm.language import learn_languages, with_language
from velocast.llm.licenses import scan_licenses
from velocast.llm.mixing import mix_sources
from velocast.llm.packing import pack_documents
from velocast.llm.quality import learn_quality, with_quality
from velocast.llm.repeated_passages import remove_repeated_passages
from velocast.llm.shingle_join import near_duplicate_components
from velocast.llm.text_rules import apply_quality_rules
from velocast.llm.toxicity import learn_toxicity, with_toxicity
from velocast.llm.urls import filter_urls
from velocast.llm.vector_search import top_inner_products


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose sets of 3-word shingles overlap by at least 90 percent."""
    documents = read_table(spark, tables_dir, "documents")
    return near_duplicate_components(documents, shingle_words=3, percent=90)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five best matches among all embeddings for every fiftieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(embeddings, embeddings.where("vec_id % 50 = 0"), 5)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from four fifths of the labelled ones."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = learn_quality(documents, labels, fold_of("doc_id", 5) != 0)
    scored = with_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (fold_of("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model learnt from two thirds of the labelled ones."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = learn_toxicity(documents, labels, fold_of("doc_id", 3) != 1)
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (fold_of("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language with trees learnt from three quarters of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_languages(documents, fold_of("doc_id", 4) != 2)
    found = with_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


#: Which hosts and paths to crawl: (verdict, host/path).
CRAWL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, with sources weighing 3, 1 and 2 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("spans")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the passages of 50 words or more that an earlier one holds."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def middle_filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrange every document for filling in its middle, and restore it from the result."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    arranged = fill_in_middle(documents, percent=100, spm_percent=50, seed=7)
    restored = restored_text(F.col("arranged.output"), F.col("arranged.form"))
    return arranged.select(
        "doc_id", "arranged.n", "arranged.form", "arranged.prefix_chars", "arranged.middle_chars", "arranged.output_sha256",
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids, in whole 1024ths."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=8, rounds=10, seed=3)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", vector_sha256(F.col("centroid")).alias("centroid_sha256")
    )
