"""The text operators over the tables of a data folder, with production parameters.

Every query is a function of (spark, data_dir) that works on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltide.llm import (
    byte_network, language_model, packing, pieces, quality, sharding, shingle_join, vector_links, warc,
)
from paneltide.session import read_table, scratch_path


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    path = scratch_path(spark, "archives")
    return warc.archive_pages(read_table(spark, data_dir, "pages"), path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, alike in source, language and size."""
    docs = read_table(spark, data_dir, "documents")
    dimensions = {
        "source": F.col("source"), "language": F.col("lang"),
        "size": F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1),
    }
    return sharding.shard_by_kd_tree(docs, dimensions, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and the keep or drop verdict of every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.quality_report(docs, quality.train_quality_model(docs, read_table(spark, data_dir, "labels")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: five-word shingles, Jaccard similarity of 0.8 or more."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them; a hash of the id leaves out the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.interpolated_scores(read_table(spark, data_dir, "documents"), held_out)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def byte_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its bytes alone; labels of a quarter of the ids stay unseen for a fair test."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = byte_network.train_byte_network(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return byte_network.score_documents(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
