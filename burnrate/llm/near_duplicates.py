"""Near-duplicate documents by min-max hashing of word shingles.

Each random permutation of the shingles gives two signature values, the
smallest and the largest, so a signature costs half the hash evaluations of
plain min-hashing and estimates similarity with less variance. Signatures
are cut into bands; documents that agree on a band share a bucket and are
candidates, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnrate.llm.components import connected_components
from burnrate.llm.hashing import Words, mix, run_hashes, slices, words_of

PERMUTATIONS = 64
BAND_ROWS = 5
BANDS = 2 * PERMUTATIONS // BAND_ROWS

_FACTORS = (mix(np.arange(1, PERMUTATIONS + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (mix(np.arange(1001, PERMUTATIONS + 1001)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has its whole sequence as its only
    shingle; one without words has none.
    """
    at = np.flatnonzero(words.run_ends(length))
    runs = run_hashes(words.hashes, at, at + length)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = dict(zip(short.tolist(), run_hashes(words.hashes, words.first[short], words.first[short + 1])))
    bounds = np.searchsorted(at, words.first)
    for i in range(len(counts)):
        yield np.array([whole[i]], dtype=np.uint64) if i in whole else np.unique(runs[bounds[i]:bounds[i + 1]])


def signature(shingles: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """Smallest and largest value of each permutation, in blocks so that long texts need no more memory."""
    low = np.full(PERMUTATIONS, 2 ** 32 - 1, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), block):
        table = _FACTORS[:, None] * values[None, at:at + block] + _TERMS[:, None]
        np.minimum(low, table.min(axis=1), out=low)
        np.maximum(high, table.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def _list_column(values: np.ndarray, width: int) -> pa.Array:
    rows = len(values) // width
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values))


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """Per document: size and two sums of its shingle set, which tell sets apart, and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column("text")):
                sets = [(len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64), signature(s))
                        for s in shingle_sets(words_of(data, bounds, lower=True), length)]
                table = np.stack([s[3] for s in sets])
                bands = table[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(-1, BAND_ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), len(sets))
                for column in bands.T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, to - at), pa.array([s[0] for s in sets], pa.int64()),
                    pa.array(np.array([s[1] for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([s[2] for s in sets], dtype=np.uint64).view(np.int64)),
                    _list_column(keys.view(np.int64), BANDS),
                ], names=["id", "n_shingles", "sum1", "sum2", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_shingles long, sum1 long, sum2 long, bands array<long>")


def _full_sets(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column("text")):
                sets = list(shingle_sets(words_of(data, bounds, lower=True), length))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, to - at),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                    names=["id", "shingles"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def _overlap_needed(a: str, b: str, min_percent: int) -> Column:
    """The smallest intersection that makes sets of these sizes similar enough."""
    return F.ceil((F.col(a) + F.col(b)) * F.lit(min_percent) / F.lit(100.0 + min_percent) - F.lit(1e-9))


def _compared(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """``pairs`` (a, b) with both full shingle sets and whether they are similar enough."""
    for x in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")), x)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.withColumn("linked", 100 * both >= min_percent * (F.size("set_a") + F.size("set_b") - both))


def _links(buckets: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents which share a bucket.

    Comparing all pairs of a large bucket would be quadratic. So its members
    are first compared with its smallest document, which connects most of
    them. Members left apart can still be similar to each other: two sets
    with a large overlap must share one of their first few shingles, in any
    order that is the same for both. With rare shingles first, and those of
    the group's first document last, only members that share an unusual
    shingle are compared.
    """
    pairs = buckets.where("id != smallest").select(F.col("smallest").alias("a"), F.col("id").alias("b")).distinct()
    links = _compared(pairs, texts, min_percent).where("linked").select("a", "b").checkpoint()
    labels = connected_components(links)
    of = lambda x: labels.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
    members = (buckets.select("id", "smallest").distinct().join(of("id"), "id", "left").join(of("smallest"), "smallest", "left")
               .select(F.coalesce("of_smallest", "smallest").alias("a"), F.col("id").alias("b"), F.coalesce("of_id", "id").alias("component"))
               .distinct().checkpoint())
    split = members.where("component != a").select("a").distinct()
    first = (F.size("set_b") - F.ceil(F.size("set_b") * F.lit(min_percent / 100) - F.lit(1e-9)) + 1).cast("int")
    members = (_compared(members.where("a != b").join(split, "a", "left_semi"), texts, min_percent)
               .select("a", "b", "component", "linked", F.size("set_b").alias("n"), first.alias("first"),
                       F.array_except("set_b", "set_a").alias("own"),
                       F.slice(F.array_intersect("set_b", "set_a"), F.lit(1), first).alias("common")).checkpoint())
    own = members.select("a", "b", F.explode("own").alias("shingle"))
    ranked = (own.join(own.groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("uses")), ["a", "shingle"]).groupBy("a", "b")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "shingle")))["shingle"].alias("rare")))
    leading = F.slice(F.concat(F.coalesce("rare", F.array().cast("array<bigint>")), "common"), F.lit(1), F.col("first"))
    members = members.join(ranked, ["a", "b"], "left").withColumn("leading", leading)
    side = lambda rows, x: rows.select("a", F.col("b").alias(f"id_{x}"), F.col("n").alias(f"n_{x}"),
                                       F.col("component").alias(f"component_{x}"), F.posexplode("leading").alias(f"at_{x}", "shingle"))
    needed = _overlap_needed("n_x", "n_y", min_percent)
    rest = (side(members.where("component != a and not linked"), "x").join(side(members, "y"), ["a", "shingle"])
            .where((F.col("component_x") != F.col("component_y"))
                   & (F.col("at_x") <= F.col("n_x") - needed) & (F.col("at_y") <= F.col("n_y") - needed))
            .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct())
    return (links.union(members.where("linked").select("a", "b"))
            .union(_compared(rest, texts, min_percent).where("linked").select("a", "b")).distinct().checkpoint())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``min_percent`` of their union or more.

    Words are lower-cased in A-Z. Returns one row per input row: ``id_col``,
    n_shingles, component_id (the smallest id that links lead to, itself
    included) and kept (whether it is that one).

    Equal sets are grouped first, so copies cost nothing later. Texts that
    are null, empty or blank have no shingles and stay alone. Rows that
    repeat an id count as one document with the links of all its texts; a
    row without an id takes the component of its copies, if any has an id.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = _signatures(docs, shingle_words).checkpoint()
    sets = (rows.where("n_shingles > 0").groupBy("n_shingles", "sum1", "sum2")
            .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"))
            .where("first_id is not null").checkpoint())
    banded = sets.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = (banded.groupBy("bucket").agg(F.count("id").alias("members"), F.min("id").alias("smallest"))
              .where("members > 1"))
    buckets = banded.join(shared, "bucket").checkpoint()
    wanted = buckets.select("id").distinct()
    texts = _full_sets(docs.join(wanted, "id", "left_semi"), shingle_words).checkpoint()
    labels = connected_components(_links(buckets, texts, min_percent))
    named = (sets.join(labels, F.col("first_id") == F.col("node"), "left")
             .select("n_shingles", "sum1", "sum2", F.coalesce("component", "first_id").alias("component")))
    return (rows.select("id", "n_shingles", "sum1", "sum2").join(named, ["n_shingles", "sum1", "sum2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
