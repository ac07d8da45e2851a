"""Mixing sources to target weights by pivotal dependent rounding.

Each document should enter the mix a fractional number of times. Rounding
every document by itself would let a source miss its target. Instead two
documents at a time exchange mass at random until one of them has a whole
number of copies; the exchange keeps their expected copies and their joint
number of words. The other one goes on to the next exchange. Groups of
documents do this side by side, and their remaining documents meet in
further groups, so a source of any size ends with one open document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = 64
#: Repeated rows are dealt to tasks in blocks of this many.
BLOCK = 1 << 12


def word_count(text: str) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Give each source its part of ``share`` times all words, by weight but at most ``most`` times its size.

    ``sizes`` has one row per source (source, source_size). Weights repeat
    over the sources in order, null last. What a source cannot take goes to
    the others by weight: sources fill up in order of size per weight, and
    the common level is the highest one that the next source can still hold.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("limit", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.col("full") + F.col("source_size") * most)
             / (F.sum("weight").over(everything) - F.col("used") + F.col("weight")))
    return (sizes.withColumn("place", F.row_number().over(place) - 1).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * most / F.col("weight"))
            .withColumn("full", F.sum(F.col("source_size") * most).over(fill)).withColumn("used", F.sum("weight").over(fill))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") * (1 + 1e-12), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(F.col("source_size") * most, F.col("level") * F.col("weight")).alias("target")))


def _exchange(state: Column, new: Column, seed: int) -> Column:
    """One exchange between the open document and a new one: who stays open, and all that are settled."""
    a, b = state["open"], new
    a_has, b_has = a["size"] * a["part"], b["size"] * b["part"]
    a_room, b_room = a["size"] - a_has, b["size"] - b_has
    to_a, to_b = F.least(a_room, b_has), F.least(a_has, b_room)
    chance = F.pmod(F.xxhash64(F.lit(seed), a["key"], b["key"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    still = lambda x, mass: F.struct(x["key"].alias("key"), x["id"].alias("id"), x["size"].alias("size"), (mass / x["size"]).alias("part"))
    done = lambda x, extra: F.struct(x["id"].alias("id"), x["size"].alias("size"), F.lit(extra).alias("extra"))
    after = lambda x, mass, y, extra: F.struct(still(x, mass).alias("open"), F.array_append(state["settled"], done(y, extra)).alias("settled"))
    return (F.when(chance * (to_a + to_b) < to_b,
                   F.when(a_room <= b_has, after(b, b_has - a_room, a, 1)).otherwise(after(a, a_has + b_has, b, 0)))
            .otherwise(F.when(a_has <= b_room, after(b, a_has + b_has, a, 0)).otherwise(after(a, a_has - b_room, b, 1))))


def keyed_rows(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each row's id, source, size and a key that also tells repeated rows apart.

    Repeated rows are counted and then numbered, so that any number of them
    spreads over groups like other rows.
    """
    last = F.least("rows", (F.col("block") + 1) * BLOCK) - 1
    return (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"))
            .groupBy("id", "source", "size", "key").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("rows") - 1) / BLOCK))))
            .repartition("key", "block")
            .withColumn("number", F.explode(F.sequence(F.col("block") * BLOCK, last)))
            .select("id", "source", "size", F.when(F.col("number") == 0, F.col("key")).otherwise(F.xxhash64("key", "number")).alias("key")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 7) -> DataFrame:
    """Decide how many copies of each document enter the mix.

    The mix has ``share`` times as many words as the documents; see
    ``source_targets`` for each source's part. Returns one row per input
    row: ``id_col``, size (words), source_size, target (of its source),
    taken (words, with repeats) and copies. No document is taken more than
    ``most`` times, and a source's taken words differ from its target by less
    than one document. The choice depends only on ids, texts and ``seed``.
    Documents without words are never taken. Missing ids and sources count
    as values of their own; repeated rows are decided one by one. Other
    columns are ignored.
    """
    rows = keyed_rows(docs, id_col, text_col, source_col).checkpoint()
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
                             .select("source", "source_size"), weights, share, most)
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("source", "name")
    sources = (sources.join(counts, F.col("source").eqNullSafe(F.col("name")))
               .select(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("source_key"),
                       "source_size", "target", "n",
                       F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most))).alias("rate"))
               .checkpoint())
    rows = (rows.withColumn("source_key", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
            .join(sources, "source_key"))
    part = F.col("rate") - F.floor("rate")
    item = F.struct("key", "id", "size", part.alias("part"))
    group = F.pmod("key", F.ceil(F.col("n") / GROUP)).alias("group")
    moving = (F.col("size") > 0) & (part > 0)
    level = rows.where(moving).select("source_key", group, item.alias("item"))
    kind = f"array<struct<id:{rows.schema['id'].dataType.simpleString()},size:bigint,extra:int>>"
    groups = -(-(sources.agg(F.max("n")).first()[0] or 0) // GROUP)
    settled = []
    while True:
        items = F.array_sort(F.collect_list("item"))
        start = F.struct(F.element_at("items", 1).alias("open"), F.array().cast(kind).alias("settled"))
        level = (level.groupBy("source_key", "group").agg(items.alias("items"))
                 .select("source_key", "group", F.aggregate(F.slice("items", F.lit(2), F.greatest(F.size("items") - 1, F.lit(0))),
                                                            start, lambda s, x: _exchange(s, x, seed)).alias("state"))
                 .checkpoint())
        settled.append(level.select("source_key", F.inline("state.settled")))
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
        level = level.select("source_key", F.floor(F.col("group") / GROUP).alias("group"), F.col("state.open").alias("item"))
    last = F.col("state.open")
    chance = F.pmod(F.xxhash64(F.lit(seed), last["key"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    settled.append(level.select("source_key", last["id"].alias("id"), last["size"].alias("size"), (chance < last["part"]).cast("int").alias("extra")))
    chosen = settled[0]
    for more in settled[1:]:
        chosen = chosen.union(more)
    chosen = chosen.join(sources, "source_key")
    whole = rows.where(~moving).withColumn("extra", F.lit(0))
    columns = ["id", "size", "source_size", "target", "rate", "extra"]
    copies = (F.floor("rate") + F.col("extra")).cast("int")
    return (chosen.select(columns).union(whole.select(columns))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                    F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")))
