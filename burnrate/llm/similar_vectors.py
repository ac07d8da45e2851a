"""Near-duplicate embeddings by an index of pivot permutations.

A few vectors, spread as far apart as possible, serve as reference points.
Every vector is described by the reference points nearest to it, in order.
Similar vectors have similar descriptions: they meet in the list of a point
that is among the nearest of both, and share several more. Such pairs are
then verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from burnrate.llm.components import connected_components

#: Reference points that describe a vector, how many of them a pair must share, and in how many lists a vector stands.
NEAREST, SHARED, LISTED = 8, 3, 4
#: Most reference points; they are chosen from four times as many vectors.
MAX_REFERENCES = 2048
#: Vectors that one task compares with as many others.
BLOCK = 2000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision; very large and very small ones too."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def nearest(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Numbers of the reference points nearest to each vector, the nearest first."""
    return np.argsort(-(vectors @ references.T), axis=1, kind="stable")[:, :NEAREST]


def spread_references(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of the sample, each the farthest from those before it.

    So a large group of copies holds few of them, however much of the sample
    it makes up; many would tell its members apart by chance. Those that are
    near to the fewest vectors come first.
    """
    closest, at, chosen = np.full(len(sample), -2.0), 0, []
    for _ in range(count):
        chosen.append(at)
        closest = np.maximum(closest, sample @ sample[at])
        at = int(closest.argmin())
    references = sample[chosen]
    return references[np.argsort(np.bincount(nearest(sample, references).ravel(), minlength=count), kind="stable")]


def _described(vectors: DataFrame, references: np.ndarray) -> DataFrame:
    """``vectors`` with the reference points nearest to each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = nearest(unit(_matrix(batch.column("vector"))), references).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "near"])

    return vectors.mapInArrow(run, T.StructType([*vectors.schema.fields, T.StructField("near", T.ArrayType(T.IntegerType()))]))


def _candidates(left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
    """Which pairs share enough reference points and don't meet in an earlier list as well.

    Counts shared points through one list of members for each point.
    """
    shared = np.zeros((len(left), len(right)), dtype=np.int16)
    for point in np.intersect1d(left, right):
        shared[np.ix_((left == point).any(axis=1), (right == point).any(axis=1))] += 1
        if point < pivot:
            shared[np.ix_((left[:, :LISTED] == point).any(axis=1), (right[:, :LISTED] == point).any(axis=1))] = -NEAREST
    return shared >= min(SHARED, left.shape[1])


def _components(linked: np.ndarray) -> np.ndarray:
    """For each of the vectors, the smallest place among those that links lead to."""
    places = np.arange(len(linked), dtype=np.int32)
    lowest = places
    while True:
        reached = np.minimum(lowest, np.where(linked, lowest[None, :], len(linked)).min(axis=1).astype(np.int32))
        reached = reached[reached]
        if (reached == lowest).all():
            return lowest
        lowest = reached


def _links(listed: DataFrame, min_cosine: float) -> DataFrame:
    """Per vector and block of a list: how many rows it is linked with there, and one it is connected to."""
    kind = listed.schema["id"].dataType.simpleString()

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pivot, first, second = (k.as_py() for k in key)
        table = table.sort_by("id")
        blocks, near, vectors = table["block"].to_numpy(), _matrix(table["near"]), unit(_matrix(table["vector"]))
        a, b = np.flatnonzero(blocks == first), np.flatnonzero(blocks == second)
        found = _candidates(near[a], near[b], pivot)
        if found.any():
            found &= vectors[a] @ vectors[b].T >= min_cosine
        linked = np.zeros((len(table), len(table)), dtype=bool)
        linked[np.ix_(a, b)] = found
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(axis=1))
        ids = table["id"].combine_chunks()
        return pa.table({"id": ids.take(pa.array(some)), "n": pa.array((linked @ table["copies"].to_numpy())[some], pa.int64()),
                         "other": ids.take(pa.array(_components(linked)[some]))})

    return listed.groupBy("pivot", "first", "second").applyInArrow(compare, f"id {kind}, n long, other {kind}")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
                    block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is ``min_cosine`` or more.

    Returns one row per input row: ``id_col``, n_links (other rows linked
    directly), component_id (the smallest id that links lead to, itself
    included) and kept (whether it is that one). No pair below the limit is
    linked. A pair above it is missed if the two share too few of their
    nearest reference points, which is rare (the tests measure it).

    Equal vectors are compared once, for all their rows. Vectors that are
    null, empty or zero or hold null or non-finite components link with
    nothing, and neither do rows without an id or vectors of another length
    than most. Rows that repeat an id with different vectors have the links
    of all of these. Other columns are ignored.

    Reference points come from a sample of at most ``4 * MAX_REFERENCES``
    vectors. Each vector stands in ``LISTED`` lists; a list is compared in
    blocks of about ``block`` vectors, so none is ever gathered in one task.
    Counting the links of a large group of similar vectors takes comparing
    all of them, and so grows with the square of that group.
    """
    vector = F.col(vector_col)
    if not isinstance(vectors.schema[vector_col].dataType.elementType, (T.FloatType, T.DoubleType)):
        vector = vector.cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"))
    rows = rows.select("*", F.when(usable, F.xxhash64("vector")).alias("hash1"), F.when(usable, F.xxhash64(F.lit(1), "vector")).alias("hash2"))
    classes = (rows.where("hash1 is not null").groupBy("hash1", "hash2")
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint())
    total = classes.count()
    count = min(max(NEAREST, int(2 * total ** 0.5)), MAX_REFERENCES, max(total, 1))
    sample = [r["vector"] for r in classes.orderBy(F.xxhash64("id"), "id", "hash1").limit(4 * count).select("vector").collect()]
    lengths = [len(v) for v in sample]
    length = max(set(lengths), key=lengths.count) if sample else 0
    sample = unit(np.array([v for v in sample if len(v) == length]).reshape(-1, length)) if sample else np.zeros((0, 1))
    references = spread_references(sample, min(count, len(sample))) if len(sample) else sample
    described = _described(classes.where(F.size("vector") == length).select("id", "copies", "vector"), references).checkpoint()
    listed = described.select("*", F.explode(F.slice("near", 1, LISTED)).alias("pivot"))
    sizes = listed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    listed = listed.join(F.broadcast(sizes), "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    listed = listed.select("*", other).select("id", "copies", "vector", "near", "pivot", "block", F.least("block", "other").alias("first"),
                                              F.greatest("block", "other").alias("second"))
    links = _links(listed, min_cosine).checkpoint()
    labels = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy(F.col("id").alias("linked")).agg(F.sum("n").alias("n"))
    found = (classes.select("hash1", "hash2", "id", "copies").join(labels, F.col("id") == F.col("node"), "left")
             .join(counts, F.col("id") == F.col("linked"), "left")
             .select("hash1", "hash2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    return (rows.select("id", "hash1", "hash2").join(found, ["hash1", "hash2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
