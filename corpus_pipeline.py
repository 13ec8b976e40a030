"""The corpus pipeline: from raw documents to token ids of a mixed, deduplicated corpus.

Each stage takes what the one before it kept, as a table, and returns its own result. All
but the last return the columns of ``documents``. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm import bpe, exact_dedup, mixing, quality, simhash
from bookingflow.plans.workspace import written


def _chosen(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in the column ``id`` of ``found``."""
    ids = found.select(F.col("id").alias("_chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_chosen_id"]), "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null texts don't."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest id; one of repeated rows."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Rows without an
    id can't be told apart and share the fate of the first of them."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return _chosen(docs, groups.filter(F.col("id").eqNullSafe(F.col("component"))))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, or up to
    three times. Every row is drawn by itself, whatever its id."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), most=3.0)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the tokenizer that the folder in
    TOKENIZER_DIR holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each one's result written and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "corpus")
    return docs
