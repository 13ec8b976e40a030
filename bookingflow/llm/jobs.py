"""Corpus jobs over a folder of tables: each applies one operator to its whole table and
returns the operator's result, or a digest of it, for every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm import bpe, decontamination, exact_dedup, language, main_text, mixing, quality, shards, simhash, token_files, warc, whitening
from bookingflow.plans.workspace import new_run_dir

SHARDS = 24

# What exact_duplicate_groups returns, in DuckDB's SQL over a view named documents.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles differ in 2 bits or fewer."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, in uniformly random order."""
    placed = shards.shuffle_into_shards(_table(spark, tables_dir, "documents"), SHARDS)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return placed.select(
        "doc_id",
        (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(raw).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict of the rules for every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts, up to white space, and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most=3.0)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to files and reads them back by key."""
    docs = _table(spark, tables_dir, "documents")
    layout = token_files.write_token_files(docs, new_run_dir(spark, "token-files"), _tokenizer(), end_id=0)
    found = token_files.read_token_files(docs.select("doc_id"), layout)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return found.select(F.col("key").alias("doc_id"), "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.main_text(_table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents, decodes them again and returns digests of both."""
    coded = bpe.encode_documents(_table(spark, tables_dir, "documents"), _tokenizer(), decode=True)
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to web archives and reads their records back."""
    folder = new_run_dir(spark, "archives")
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), folder, least_bytes=1000)
    records = warc.read_archives(spark, archives, folder).filter("last")
    return records.select(F.col("id").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document; a quarter is held out from training."""
    docs = _table(spark, tables_dir, "documents")

    def held_out(doc_id):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2

    model = language.train_model(docs.filter(~held_out("doc_id")))
    found = language.predict_languages(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of 10 words of a benchmark item, and the
    items that the document holds passages of."""
    found = decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 8 main components of all of them, each with variance 1."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings"), components=8).withColumnRenamed("id", "vec_id")
