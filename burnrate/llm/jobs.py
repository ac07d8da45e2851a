"""Jobs over landed text tables; each takes a session and the tables' folder.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text), ``conversations``
(conv_id, turn, role, text), ``embeddings`` (vec_id, embedding) and ``labels``
(doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.llm.decontamination import benchmark_passages
from burnrate.llm.exact_duplicates import exact_duplicates
from burnrate.llm.filter_interactions import audit_filters
from burnrate.llm.kd_shards import kd_shards
from burnrate.llm.near_duplicates import near_duplicates
from burnrate.llm.repeated_passages import remove_repeated_passages
from burnrate.llm.secret_scan import scan_secrets
from burnrate.llm.similar_vectors import similar_vectors
from burnrate.llm.source_mixing import mix_sources
from burnrate.llm.token_alignment import align_tokens
from burnrate.llm.toxicity import ToxicityModel, held_out, score_toxicity, train_toxicity
from burnrate.llm.web_archive import read_packages, write_packages
from burnrate.session import ensure_checkpoint_dir, work_dir
from burnrate.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, tables_dir, name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by an overlap of 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, min_percent=85)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by equal text, whatever the white space between words."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and digest of each document once passages of earlier documents are cut out."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept_text")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of 150 % of all words, with sources weighted 3, 1, 2 in turn."""
    return mix_sources(_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in eight shards of equal bytes, grouped by language and length."""
    shards = kd_shards(_table(spark, tables_dir, "documents"), ["lang", "n_chars"], shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to packaged archives, as the archives' records list them."""
    pages = _table(spark, tables_dir, "pages")
    records = read_packages(write_packages(pages, work_dir(spark, "archives")))
    return records.select(F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, access keys and long hexadecimal strings, encoded ones included."""
    return scan_secrets(_table(spark, tables_dir, "documents"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Trained on the labels of four fifths of the documents."""
    labels = _table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return train_toxicity(_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, and whether its label was held out of training."""
    scores = score_toxicity(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per language in each of their 120 orders."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align in each document."""
    return align_tokens(_table(spark, tables_dir, "documents"), with_groups=False).drop("groups")
