"""Exact duplicates by composable polynomial fingerprints.

A text is hashed in chunks of fixed size; the hash of a longer text follows
from its chunks' hashes, each shifted by the length of what comes after it.
So a huge document needs no more memory than a chunk at a time and its
parts could be hashed anywhere. Texts with equal fingerprints are then
compared chunk by chunk, which makes the groups exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnrate.llm.hashing import SPACES, slices

CHUNK = 4096
#: Two primes below 2**31: sums over a chunk stay exact in double precision.
PRIMES = (2147483629, 2147483587)
BASE = 1000003


def chunk_weights(primes: tuple[int, ...] = PRIMES) -> np.ndarray:
    """For each place in a chunk, the power of the base that shifts it to the chunk's end."""
    return np.array([[pow(BASE, CHUNK - 1 - i, p) for p in primes] for i in range(CHUNK)], dtype=np.float64)


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """The hash of two texts joined, from their hashes and the second one's length."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: np.ndarray, weights: np.ndarray, primes: tuple[int, ...] = PRIMES) -> list[int]:
    """One hash for each prime. The first chunk is filled with zeros on the left, which add nothing."""
    chunks = -(-len(data) // CHUNK)
    padded = np.zeros(chunks * CHUNK)
    padded[chunks * CHUNK - len(data):] = data
    parts = np.mod(padded.reshape(chunks, CHUNK) @ weights, primes).astype(np.int64)
    out = [0] * len(primes)
    for part in parts.tolist():
        out = [combine(h, x, CHUNK, p) for h, x, p in zip(out, part, primes)]
    return out


def _fingerprints(docs: DataFrame, primes: tuple[int, ...]) -> DataFrame:
    """Per document: length and fingerprint of the text with each run of white space as one space, and its SHA-256."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = chunk_weights(primes)
        for batch in batches:
            for at, to, data, bounds in slices(batch.column("text")):
                space = SPACES[data]
                again = space.copy()
                again[1:] &= space[:-1]
                again[bounds[:-1][bounds[:-1] < len(data)]] = False
                kept = np.concatenate([[0], np.cumsum(~again)])[bounds]
                plain = np.where(space, np.uint8(0x20), data)[~again]
                texts = [plain[a:b] for a, b in zip(kept[:-1], kept[1:])]
                marks = [fingerprint(t, weights, primes) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, to - at), batch.column("row_hash").slice(at, to - at),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([sum(h << 31 * i for i, h in enumerate(m)) for m in marks], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                    names=["id", "row_hash", "n_bytes", "fingerprint", "text_sha256"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, row_hash long, n_bytes long, fingerprint long, text_sha256 string")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     compare_chars: int = 1 << 20, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Group texts that are identical once each run of white space is one space.

    Returns one row per input row: ``id_col``, keep_id (smallest id of the
    group, whose row stays), group_size, kept and text_sha256 (of the text
    so normalised). Null counts as an empty text. Rows that repeat an id are
    judged one by one, and all copies of the smallest id are kept; a missing
    id is kept only in a group without any. Other columns are ignored.

    Texts whose fingerprints agree are compared with the group's first one
    in chunks of ``compare_chars`` characters. Those that differ form groups
    of their own in the next round, so a collision never merges texts.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("row_hash", F.xxhash64("text"))
    key = ["n_bytes", "fingerprint", "part"]
    rows = _fingerprints(docs, primes).withColumn("part", F.lit(0)).checkpoint()
    part = 0
    while True:
        groups = rows.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                        F.min(F.struct("id", "row_hash"))["row_hash"].alias("keep_hash"))
        grouped = rows.join(groups, key)
        copies = (grouped.where((F.col("group_size") > 1) & (F.col("part") == part))
                  .select(F.col("id").alias("copy_id"), F.col("row_hash").alias("copy_hash"), "keep_id", "keep_hash", *key)
                  .distinct())
        chunks = (docs.join(copies, docs["id"].eqNullSafe(copies["copy_id"]) & (docs["row_hash"] == copies["copy_hash"]))
                  .select("id", "row_hash", "keep_id", "keep_hash", *key,
                          F.regexp_replace("text", r"[ \t-\r]+", " ").alias("plain"))
                  .select("*", F.explode(F.sequence(F.lit(0), F.floor(F.length("plain") / compare_chars).cast("int"))).alias("chunk_no"))
                  .withColumn("chunk", F.substring("plain", F.col("chunk_no") * compare_chars + 1, F.lit(compare_chars)))
                  .drop("plain"))
        first = (chunks.where(F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row_hash") == F.col("keep_hash")))
                 .select(*key, "chunk_no", F.col("chunk").alias("first_chunk")).dropDuplicates([*key, "chunk_no"]))
        other = (chunks.join(first, [*key, "chunk_no"], "left").where(~F.col("chunk").eqNullSafe(F.col("first_chunk")))
                 .select(F.col("id").alias("other_id"), F.col("row_hash").alias("other_hash")).distinct().checkpoint())
        if other.isEmpty():
            return grouped.select(F.col("id").alias(id_col), "keep_id", "group_size",
                                  F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
        part += 1
        rows = (rows.join(other, rows["id"].eqNullSafe(other["other_id"]) & (rows["row_hash"] == other["other_hash"]), "left")
                .withColumn("part", F.when(F.col("other_hash").isNotNull(), part).otherwise(F.col("part")))
                .drop("other_id", "other_hash").checkpoint())
