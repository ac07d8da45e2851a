"""CSV files of any size whose quoted fields may hold line breaks.

A line break belongs to a field when an odd number of quotes stands before
it. A first pass counts lines and quotes per split of the file, so that each
split learns whether it begins inside a quoted field and at which line. The
second pass then puts the lines of each record together. Many tasks read one
file, and where it is split changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLIT = ["file_id", "split"]
_LINE_SCHEMA = "file_id long, split long, value string, line long, quotes long, start_outside long, start_inside long"


def _count_within_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, count quotes up to each line's end, and find the line where its record starts.

    That line is given for a split that begins outside a quoted field and for
    one that begins inside; -1 means that the record starts in an earlier split.
    """
    split, lines, quotes, starts = None, 0, 0, (-1, -1)
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in _SPLIT], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if split != tuple(keys[begin]):
                split, lines, quotes, starts = tuple(keys[begin]), 0, 0, (-1, -1)
            part = batch.slice(begin, end - begin)
            own = pc.count_substring(part.column("value"), '"').to_numpy().astype(np.int64)
            upto, line = quotes + np.cumsum(own), lines + np.arange(end - begin)
            found = [np.maximum.accumulate(np.where((upto - own) % 2 == parity, line, starts[parity])) for parity in (0, 1)]
            lines, quotes, starts = int(line[-1]) + 1, int(upto[-1]), tuple(int(f[-1]) for f in found)
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (line, upto, *found))],
                                             names=[*_SPLIT, "value", "line", "quotes", "start_outside", "start_inside"])


def _split_positions(lines: DataFrame) -> DataFrame:
    """Per split: its first line, whether it begins inside a quoted field, and where the record open at its start began."""
    totals = lines.groupBy(*_SPLIT).agg(F.count(F.lit(1)).alias("lines"), *[F.max(c).alias(c) for c in ("quotes", "start_outside", "start_inside")])
    earlier = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    placed = totals.select("*", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("first_line"),
                           (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    last = F.when(F.col("inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    placed = placed.withColumn("last_start", F.when(last >= 0, F.col("first_line") + last))
    return placed.select(*_SPLIT, "first_line", "inside", F.last("last_start", ignorenulls=True).over(earlier).alias("open_start"))


def read_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The records of the CSV files at ``path`` as ``file_id, folder, line_no, line``.

    ``line_no`` is the line on which a record starts, from 1 on; ``folder``
    names the import profile. Line breaks inside fields become ``\\n``. A
    record must fit in memory, and after a quote that is never closed the
    rest of the file is one record.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    text = text.select(F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias("file_id"),
                       F.col("_metadata.file_block_start").alias("split"), F.regexp_replace("value", r"\r$", "").alias("value"))
    lines = text.mapInArrow(_count_within_splits, _LINE_SCHEMA)
    start = F.when(F.col("inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    placed = lines.join(F.broadcast(_split_positions(lines)), _SPLIT).select(
        "file_id", F.when(start >= 0, F.col("first_line") + start).otherwise(F.col("open_start")).alias("start"),
        F.struct((F.col("first_line") + F.col("line")).alias("line"), "value").alias("part"))
    parts = F.array_sort(F.collect_list("part"))
    return placed.groupBy("file_id", "start").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("line")).select(
        "file_id", F.lit(folder).alias("folder"), (F.col("start") + 1).alias("line_no"), "line")
