"""Shards of equal size by a k-d tree over document metadata.

A node holds some documents. It is split along the metadata dimension in
which they spread widest, at the median weighted by text size, until its
parts have the target size. Similar documents thus share a shard.

Documents are counted into the cells of a grid once. The whole tree is built
on these counts, whatever its depth. Each cut goes through one cell, and only
the texts of such cells are looked at again; then all documents are placed in
one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A cut moves to the next text if that changes a shard by at most this part of its size; only larger groups of copies are split.
TIE_SHARE = 0.01
#: The grid has at most 2 to the power of this many cells.
GRID_BITS = 20
SLOT_ROWS = 100_000


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A dimension as a number; strings are placed by their checksum, null counts as 0."""
    if isinstance(docs.schema[name].dataType, T.NumericType):
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return F.coalesce(F.crc32(F.col(name).cast("string")), F.lit(0)).cast("double")


def build_tree(places: np.ndarray, sizes: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split cells into ``leaves`` parts of equal size.

    ``places`` has one row of coordinates per cell. Returns the parts of cells
    that leaves hold, as (cell, start, leaf) by cell and start. A part reaches
    from ``start``, in bytes of its cell, to the next part.
    """
    cells = np.arange(len(sizes))
    nodes, found = [(cells, np.zeros(len(sizes), dtype=np.int64), sizes.astype(np.int64), 0, leaves)], []
    while nodes:
        cells, start, end, first, leaves = nodes.pop()
        if leaves == 1 or not len(cells):
            found.append((cells, start, np.full(len(cells), first)))
            continue
        here = places[cells]
        axis = int((here.max(axis=0) - here.min(axis=0)).argmax())
        order = np.lexsort([*np.delete(here, axis, axis=1).T, here[:, axis]])
        cells, start, end = cells[order], start[order], end[order]
        below = np.cumsum(end - start)
        wanted = int(below[-1]) * (leaves // 2) // leaves
        at = int(np.searchsorted(below, wanted, side="right"))
        cut = start[at] + wanted - (below[at - 1] if at else 0)
        left, right = slice(0, at + int(cut > start[at])), slice(at, None)
        left_end, right_start = end[left].copy(), start[right].copy()
        left_end[at:], right_start[0] = cut, cut
        nodes += [(cells[left], start[left], left_end, first, leaves // 2), (cells[right], right_start, end[right], first + leaves // 2, leaves - leaves // 2)]
    cells, start, leaf = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort([start, cells])
    return cells[order], start[order], leaf[order]


def _cut_texts(points: DataFrame, cells: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> pa.Table:
    """The texts that cuts go through: cell, text_crc32, at (bytes before it in all cut cells) and size.

    The texts of a cell stand by checksum. Their running sizes come from sums
    of 65,536 ranges of checksums, so no cell is sorted in one task.
    """
    spark = points.sparkSession
    table = spark.createDataFrame(pa.table({"cell": cells, "offset": offsets}))
    texts = (points.join(F.broadcast(table), "cell").groupBy("cell", "offset", "text_crc32").agg(F.sum("size").alias("size"))
             .withColumn("range", F.shiftright("text_crc32", 16)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (texts.groupBy("cell", "range").agg(F.sum("size").alias("size"))
              .select("cell", "range", before(Window.partitionBy("cell").orderBy("range")).alias("earlier")))
    inside = before(Window.partitionBy("cell", "range").orderBy("text_crc32"))
    texts = texts.withColumn("inside", inside).join(ranges, ["cell", "range"]).select(
        "cell", "text_crc32", (F.col("offset") + F.col("earlier") + F.col("inside")).alias("at"), "size")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, size = batch.column("at").to_numpy(), batch.column("size").to_numpy()
            yield batch.filter(pa.array(np.searchsorted(cuts, at) < np.searchsorted(cuts, at + size)))

    return texts.mapInArrow(run, texts.schema).orderBy("at").toArrow()


def _placed(points: DataFrame, keys: np.ndarray, cuts: np.ndarray, leaf: np.ndarray, texts: dict[int, tuple[int, int]]) -> DataFrame:
    """``points`` with their shards: that of the last part whose key is not above theirs.

    Where cuts go through a text (``texts``: key to place and size), its
    copies are dealt to the sides by chance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = 2 * (batch.column("cell").to_numpy() << 32 | batch.column("text_crc32").to_numpy()) + 1
            part = np.searchsorted(keys, key)
            shared = np.searchsorted(keys, key, side="right") > part
            for text in np.unique(key[shared]).tolist():
                mine, (at, size) = key == text, texts[text]
                inner = cuts[slice(*np.searchsorted(keys, [text, text + 1]))]
                part[mine] += np.searchsorted(inner, at + batch.column("chance").to_numpy()[mine] * size, side="right")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "size", "text_crc32")), pa.array(leaf[part - 1].astype(np.int32))],
                                             names=["id", "size", "text_crc32", "shard"])

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(run, f"id {kind}, size long, text_crc32 long, shard int")


def kd_shards(docs: DataFrame, dimensions: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
              shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Deal documents into ``shards`` shards, or as many as ``target_bytes`` asks for.

    Returns one row per input row: ``id_col``, size (UTF-8 bytes of the text
    plus 1), text_crc32, shard and slot (place in its shard, gapless from 0).
    Shards differ in bytes by about one document, or a hundredth where that
    keeps copies of a text together; a larger group of copies is split where
    equal sizes demand it. Null texts count as empty. Repeated rows count each
    time. Other columns are ignored; an empty table gives no rows.

    The driver and each task hold one entry per cell of the grid (at most
    2 ** ``GRID_BITS``) and shard.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    points = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         *[_coordinate(docs, d).alias(f"axis{i}") for i, d in enumerate(dimensions)]).checkpoint()
    axes = [f"axis{i}" for i in range(len(dimensions))]
    total = points.agg(F.sum("size"), F.count(F.lit(1)), *[f(a) for a in axes for f in (F.min, F.max)]).first()
    shards = shards or max(1, -(-(total[0] or 0) // target_bytes))
    bits, cell = GRID_BITS // len(axes), F.lit(0).cast("long")
    for i, axis in enumerate(axes):
        low, high = total[2 + 2 * i] or 0.0, total[3 + 2 * i] or 0.0
        cell = cell * 2 ** bits + F.floor((F.col(axis) - low) / ((high - low) or 1.0) * (2 ** bits - 1))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    points = points.select("id", "size", "text_crc32", cell.alias("cell"), chance.alias("chance"))
    counted = points.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").toArrow()
    names, sizes = counted["cell"].to_numpy(), counted["size"].to_numpy()
    places = np.stack([names >> bits * i & 2 ** bits - 1 for i in reversed(range(len(axes)))], axis=1)
    part, start, leaf = build_tree(places, sizes, shards)
    keys, cuts, texts = 2 * (names[part] << 32), np.zeros(len(part)), {}
    inner = np.flatnonzero(start > 0)
    if len(inner):
        split = np.unique(part[inner])
        offsets = np.cumsum(sizes[split]) - sizes[split]
        cuts[inner] = offsets[np.searchsorted(split, part[inner])] + start[inner]
        for row in _cut_texts(points, names[split], offsets, cuts[inner]).to_pylist():
            at, size, key = row["at"], row["size"], 2 * (row["cell"] << 32 | row["text_crc32"]) + 1
            through = inner[slice(*np.searchsorted(cuts[inner], [at, at + size]))]
            keys[through], texts[key] = key, (at, size)
            if size <= TIE_SHARE * total[0] / shards:
                cuts[through] = np.where(cuts[through] - at < size / 2, at, at + size)
    points = _placed(points, keys, cuts, leaf, texts).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(-(-total[1] // SLOT_ROWS) or 1))).checkpoint()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (points.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32"))
    return (points.join(blocks, ["shard", "block"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + inside - 1).alias("slot")))
