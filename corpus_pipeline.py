"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before has kept, from Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from podium.operators.lookup import materialize, materialize_last


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity score, learned from all labels, lets through."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxic = toxicity.score_texts(docs, labels, F.lit(True)).where("predicted = 1").select("doc_id")
    return docs.join(materialize(toxic, "toxic"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has nearly alike; those with nothing left go."""
    found = line_dedup.cut_lines(docs).where((F.col("n_cut") == 0) | (F.col("n_cut") < F.col("n_lines")))
    return found.withColumn("n_chars", F.when(F.col("n_cut") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = ngram_join.similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(materialize(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_last(spark, lambda: stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
