"""Turns raw documents into the shards of a training corpus, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.llm import jobs
from burnrate.llm.decontamination import benchmark_passages
from burnrate.llm.kd_shards import kd_shards
from burnrate.llm.near_duplicates import near_duplicates
from burnrate.llm.source_mixing import mix_sources
from burnrate.llm.toxicity import score_toxicity
from burnrate.session import ensure_checkpoint_dir, work_dir
from burnrate.sources.tables import read_table

SHARD_BYTES = 128 << 20


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents that ``find`` does not return, given rows of (key, text).

    It must judge by text alone. The key holds the id and a digest of the
    text, so documents that lack an id or share one are still told apart.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    found = find(docs.select(F.struct("doc_id", digest.alias("digest")).alias("key"), "text"))
    found = found.select(F.col("key.doc_id").alias("found_id"), F.col("key.digest").alias("found_digest"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (digest == F.col("found_digest")), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, sf_dir)
    return _without(docs, lambda rows: score_toxicity(rows, model, id_col="key").where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    ensure_checkpoint_dir(spark)
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _without(docs, lambda rows: benchmark_passages(rows, benchmark, id_col="key"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    ensure_checkpoint_dir(spark)
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and place of each document."""
    ensure_checkpoint_dir(spark)
    return kd_shards(docs, ["lang", "n_chars"], target_bytes=SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
