"""Removal of passages that an earlier document already has.

A passage is a run of words of a given length. Sending every run of a large
corpus through a shuffle would cost several times the corpus, so the runs
are found in two steps. Each run is represented by the smallest hash among
its short word groups, its anchor; equal runs have equal anchors, and
neighbouring runs mostly share theirs. Only runs whose anchor occurs in
several documents are then compared as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnrate.llm.hashing import Words, run_hashes, slices, words_of

ANCHOR_WORDS = 5
#: Runs with an anchor of more occurrences than this are dealt over several tasks.
BUSY = 100_000
SALTS = 64


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``length`` words begins, and its anchor."""
    at = np.flatnonzero(words.run_ends(length))
    if not len(at):
        return at, np.zeros(0, dtype=np.uint64)
    group = min(ANCHOR_WORDS, length)
    begin = np.arange(len(words.starts) - group + 1)
    return at, _sliding_min(run_hashes(words.hashes, begin, begin + group), length - group + 1)[at]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column("text")):
                words = words_of(data, bounds)
                begin, anchor = _runs(words, length)
                text = np.searchsorted(words.first, begin, side="right") - 1
                new = np.ones(len(begin), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, to - at).take(pa.array(text[new])), _signed(anchor[new])],
                    names=["id", "anchor"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, anchor long")


def _members(lists: pa.Array, i: int) -> np.ndarray:
    """Entry i of a list column; null counts as empty."""
    return lists[i].values.to_numpy().view(np.uint64) if lists[i].is_valid else np.zeros(0, dtype=np.uint64)


def _suspects(docs: DataFrame, length: int) -> DataFrame:
    """The runs whose anchor is in the document's list ``shared``.

    Gives their hash, against collisions also part of the anchor, and
    whether the anchor is in the list ``busy``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("shared").is_valid())
            for at, to, data, bounds in slices(batch.column("text")):
                words = words_of(data, bounds)
                begin, anchor = _runs(words, length)
                cut = np.searchsorted(begin, words.first)
                hit = np.concatenate([np.isin(anchor[cut[i]:cut[i + 1]], _members(batch.column("shared"), at + i))
                                      for i in range(to - at)])
                begin, anchor = begin[hit], anchor[hit]
                busy = batch.column("busy").slice(at, to - at).flatten().to_numpy().view(np.uint64)
                text = np.searchsorted(words.first, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, to - at).take(pa.array(text)),
                     _signed(run_hashes(words.hashes, begin, begin + length)),
                     pa.array((anchor >> np.uint64(48)).astype(np.uint16).view(np.int16)),
                     pa.array(np.isin(anchor, busy))],
                    names=["id", "run", "check", "busy"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, run long, check smallint, busy boolean")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Drop the words covered by runs in the document's list ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column("text")):
                words = words_of(data, bounds)
                begin = np.flatnonzero(words.run_ends(length))
                cut = np.searchsorted(begin, words.first)
                raw, removed, kept = data.tobytes(), [], []
                for i in range(to - at):
                    first, last = words.first[i], words.first[i + 1]
                    gone = np.zeros(last - first, dtype=bool)
                    listed = _members(batch.column("repeated"), at + i)
                    if len(listed):
                        own = begin[cut[i]:cut[i + 1]]
                        own = own[np.isin(run_hashes(words.hashes[first:last], own - first, own - first + length), listed)]
                        edges = np.zeros(last - first + 1, dtype=np.int64)
                        np.add.at(edges, own - first, 1)
                        np.add.at(edges, own - first + length, -1)
                        gone = np.cumsum(edges)[:-1] > 0
                    removed.append(int(gone.sum()))
                    stay = np.flatnonzero(~gone) + first
                    kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, to - at), pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(removed, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
                    pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, "
                                "kept_sha256 string, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             run_words: int = 13, busy: int = BUSY) -> DataFrame:
    """Remove every word in a run of ``run_words`` words that also starts in a document with a smaller id.

    Runs are judged on the input, not on what is left of it. Returns one row
    per input row: ``id_col``, n_words, n_removed, kept_sha256 and kept_text
    (the words that stay, joined by one space). Null, empty and short texts
    lose nothing. Rows that repeat an id count as one document; rows without
    an id neither lose words nor make others lose any. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    anchors = _anchors(docs, run_words)
    several = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = (anchors.join(several, "anchor").groupBy("id")
              .agg(F.collect_set("anchor").alias("shared"),
                   F.collect_set(F.when(F.col("n") > busy, F.col("anchor"))).alias("busy")))
    suspects = (_suspects(docs.join(shared, "id", "left").select("id", "text", "shared", "busy"), run_words)
                .withColumn("salt", F.when(F.col("busy"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).otherwise(-1)))
    # Each salt's documents are compared with the first of them, then these first ones with each other.
    dealt = suspects.withColumn("first_id", F.min("id").over(Window.partitionBy("run", "check", "salt")))
    firsts = (dealt.where(F.when(F.col("salt") >= 0, F.col("id") == F.col("first_id"))).select("id", "run", "check").distinct()
              .withColumn("first_id", F.min("id").over(Window.partitionBy("run", "check"))))
    repeated = (dealt.select("id", "run", "first_id").union(firsts.select("id", "run", "first_id"))
                .where("id > first_id").groupBy("id").agg(F.collect_set("run").alias("repeated")))
    return (_cut(docs.join(repeated, "id", "left").select("id", "text", "repeated"), run_words)
            .withColumnRenamed("id", id_col))
