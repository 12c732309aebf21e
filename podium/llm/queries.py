"""One ``(spark, data_dir) -> DataFrame`` function for each corpus query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import byte_bpe, decontamination, fertility, licenses, line_dedup, ngram_join, packing, pii, placement, repeated_text, toxicity
from podium.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Shards of the training set.
TRAINING_SHARDS = [f"train-{i:03d}" for i in range(128)]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, as read back from the training shards they were written to."""
    path = os.path.join(checkpoint_dir(spark), "podium-tables", f"shards-{uuid.uuid4().hex}")
    placed = placement.place_rows(_table(spark, data_dir, "documents"), TRAINING_SHARDS)
    placement.write_shards(placed, path)
    # an empty table leaves no file to take the columns from
    return spark.read.schema(placed.schema).parquet(path)


def token_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and token figures of every document, and whether it is kept."""
    return fertility.judge(_table(spark, data_dir, "documents"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is marked held_out."""
    scores = toxicity.score_texts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~_held_out(F.col("doc_id")))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    found = decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document, as labels with the places of the plain phrases."""
    return licenses.label_documents(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has nearly alike."""
    found = line_dedup.cut_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_cut", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = pii.list_personal_data(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the hash of what is left."""
    return repeated_text.remove_repeats(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and hash of every document's byte-level token ids, and the hash of what they decode to."""
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, data_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
