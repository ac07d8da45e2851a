"""How text filters overlap, and what the order in which they run changes.

Each document is reduced to a bit mask of the filters that it fails. Counts
per mask then answer every question about every order, so all orders cost
one pass over the texts. A recursive query walks through the orders: it
extends each prefix by the filters not used yet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Extends filter prefixes letter by letter; each level computes its step from the part's counts by mask.
PREFIXES = """
WITH RECURSIVE letters(letter, bit) AS (VALUES {letters}),
walk(part, cells, prefix, applied, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, cells, '', 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT part, cells, concat(prefix, l.letter), applied | bit, l.letter,
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & (applied | bit) = 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & bit != 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied != 0 AND c.mask & bit != 0, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask = bit, c.docs, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & bit != 0, c.good, 0L)),
    aggregate(cells, 0L, (n, c) -> n + if(c.mask & applied = 0 AND c.mask & bit != 0, c.toxic, 0L))
  FROM walk JOIN letters l ON applied & bit = 0
)
SELECT * EXCEPT (cells) FROM walk WHERE prefix != '' LIMIT ALL
"""


def text_filters(text: Column, min_words: int = 200, min_distinct: int = 50, max_capitals: int = 3,
                 signs: str = "#$%&*|") -> dict[str, Column]:
    """Failure conditions that depend on a text alone: A short, B repetitive, C many capitals, D holds signs.

    ``min_distinct`` is a percentage of the words and ``max_capitals`` one of
    the characters. An empty text fails only A.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < min_words,
            "B": 100 * F.size(F.array_distinct(words)) < min_distinct * F.size(words),
            "C": 100 * capitals > max_capitals * F.length(text),
            "D": text.rlike("[" + signs + "]")}


def failure_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], copy_bit: int, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents counted by part and by the filters they fail.

    Bit i of ``mask`` stands for the i-th of ``filters``, which must depend on
    the column ``body`` (the text, empty for null) alone; ``copy_bit`` marks
    copies of a text that a smaller id has. Columns: part, mask, docs, good,
    toxic.

    Copies share all their bits, so it is enough to count all documents and
    to take out the first one of each text; no row looks up its copies. A
    row without an id comes after all others; of rows with the same id and
    text, one counts as the first.
    """
    marks = labels.groupBy(F.col(id_col).alias("marked")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    bodies = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = bodies.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("body", 256)).alias("digest"))
    rows = (rows.join(marks, F.col("id") == F.col("marked"), "left")
            .select("id", "part", "mask", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
            .checkpoint())
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "part", "mask", "good", "toxic")).alias("x")).select("x.*")
    as_copy = F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask")
    changes = (rows.select("part", as_copy, F.lit(1).alias("docs"), "good", "toxic")
               .union(first.select("part", as_copy, F.lit(-1), -F.col("good"), -F.col("toxic")))
               .union(first.select("part", "mask", F.lit(1), "good", "toxic")))
    return changes.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]).where("docs > 0")


def order_effects(cells: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of each order, from counts by mask.

    One row per part, filter_order (all orders of ``letters``) and step, with
    the documents kept after the step and removed by it, those that fail its
    filter but were gone already (redundant), those that fail no other filter
    (unique_fails), the removed ones marked good and toxic, and the filter's
    removals summed over all orders (shapley). Without documents there are
    no parts and no rows. The rows grow with the factorial of the number of
    letters, not with the documents.
    """
    spark = cells.sparkSession
    packed = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")).checkpoint()
    values = ", ".join(f"('{letter}', {1 << i})" for i, letter in enumerate(letters))
    steps = spark.sql(PREFIXES.replace("{letters}", values), cells=packed).checkpoint()
    orders = steps.where(F.length("prefix") == len(letters)).select(F.col("part").alias("whole"), F.col("prefix").alias("filter_order"))
    rows = orders.join(steps, (F.col("whole") == F.col("part")) & F.col("filter_order").startswith(F.col("prefix")))
    rows = rows.drop("whole", "applied").withColumn("step", F.length("prefix"))
    shapley = rows.groupBy(F.col("part").alias("whole"), F.col("letter").alias("filter")).agg(F.sum("removed").alias("shapley"))
    return (rows.join(shapley, (F.col("whole") == F.col("part")) & (F.col("filter") == F.col("letter")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Effects of the text filters A to D and of E, the removal of exact copies, in all their orders.

    ``labels`` (``id_col``, quality, toxic) may cover some documents only and
    repeat ids. Null texts count as empty and a null part as ''. Other
    columns are ignored. See ``order_effects`` for the result.
    """
    filters = text_filters(F.col("body"))
    cells = failure_cells(docs, labels, filters, 1 << len(filters), id_col, text_col, part_col)
    return order_effects(cells, "".join(filters) + "E")
