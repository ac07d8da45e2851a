"""Top-N per group with the remainder folded into one tail row.

A plain window over every item of a group would sort a hot group in one
task. Instead the top N come from a ``row_number() <= N`` filter, which
Spark plans as a group limit applied before and after the shuffle, and
the tail is the group's total (a partial aggregation) minus the top N's
sum. Both sides are one row per group, so their join is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnrate.session import ensure_checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def top_n_with_tail(df: DataFrame, keys: Sequence[str], item: str, order_by: str,
                    n: int, sums: Sequence[str], tail_item: str = "Other") -> DataFrame:
    """Rank ``item`` within ``keys`` by ``order_by`` desc, ``item`` asc.

    Returns the ranked rows 1..n (``is_tail`` false) and, per group with
    more than n items, one row ``tail_item`` at rank n+1 holding the
    remainder's ``sums`` and ``tail_count`` (items folded). With n <= 0
    every item is kept and no tail is made. Rows carry ``keys``, ``item``,
    ``rank``, ``is_tail``, ``tail_count`` and ``sums``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc(), F.col(item).asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    if n <= 0:
        return (ranked.select(*keys, item, "rank", F.lit(False).alias("is_tail"),
                              F.lit(None).cast("long").alias("tail_count"), *sums))
    top = ranked.filter(F.col("rank") <= n)
    rows = top.select(*keys, item, "rank", F.lit(False).alias("is_tail"),
                      F.lit(None).cast("long").alias("tail_count"), *sums)
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in sums])
    top_sums = top.groupBy(*keys).agg(*[F.sum(c).alias(f"_top_{c}") for c in sums])
    joined = (totals.filter(F.col("_n") > n)
              .join(top_sums, _null_safe_on(totals, top_sums, keys), "inner"))
    tail = joined.select(*[totals[k] for k in keys], F.lit(tail_item).alias(item),
                         F.lit(n + 1).cast("int").alias("rank"), F.lit(True).alias("is_tail"),
                         (totals["_n"] - n).cast("long").alias("tail_count"),
                         *[(totals[c] - top_sums[f"_top_{c}"]).cast(totals.schema[c].dataType).alias(c)
                           for c in sums])
    return rows.unionByName(tail)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """A 1-based row number over the whole DataFrame without a single-task window.

    Rows are range-partitioned on ``order`` so partition i holds the i-th
    slice of the order. They are written once with their partition's number,
    because Spark may choose other slices when it computes them again.
    Each partition numbers its rows locally, and a
    running sum of the per-partition counts (one row per partition, so the
    broadcast is bounded by the partition count) supplies the offsets.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.row_number().over(local)).cast("int"))
            .drop("_pid", "_off"))
