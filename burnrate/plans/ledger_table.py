"""The stored spend ledger: Parquet partitioned by provider and month.

A complete write goes to a version folder of its own, which counts only once
it is named in the small list ``versions``; readers take the last one named.
So a write that breaks off leaves the ledger as it was. Versions that were
replaced stay until somebody removes them.

Refreshes touch only the (provider, month) partitions a change covers. The
new contents of those partitions are computed from the current version and
the incoming rows, staged completely under the shared work folder, and
then swapped in by a dynamic partition overwrite. A partition whose new
contents are empty, which a dynamic overwrite would leave in place, is
cleared by a static ``INSERT OVERWRITE ... PARTITION`` with no rows. The
table is assumed to have a single writer; every step is replay-safe
because the staged contents are absolute, not deltas.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.functions.columns import SUM_MONEY
from burnrate.operators.ledger import as_ledger

PARTITION_COLUMNS = ["provider", "month"]

_TABLE_SCHEMA = "date date, service string, amount decimal(38,9), currency string, provider string, month string"


def _with_month(df: DataFrame) -> DataFrame:
    return as_ledger(df).withColumn("month", F.date_format("date", "yyyy-MM"))


def _by_partition(df: DataFrame) -> DataFrame:
    """Rows dealt by table partition for a write; large partitions are split over several tasks."""
    return _with_month(df).hint("rebalance", *PARTITION_COLUMNS)


def _latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the last complete version, or None where there is no ledger."""
    try:
        versions = spark.read.schema("number long, folder string").json(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = versions.agg(F.max("number").alias("number"), F.max_by("folder", "number").alias("folder")).first()
    return None if last["number"] is None else (last["number"], f"{path}/{last['folder']}")


def _current(spark: SparkSession, path: str) -> str:
    latest = _latest(spark, path)
    if latest is None:
        raise FileNotFoundError(f"there is no ledger in {path}")
    return latest[1]


def write_ledger(df: DataFrame, path: str) -> None:
    """Make these rows the whole ledger, once they are completely written."""
    spark, folder = df.sparkSession, f"ledger-{uuid.uuid4().hex[:12]}"
    latest = _latest(spark, path)
    _by_partition(df).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(f"{path}/{folder}")
    number = 1 if latest is None else latest[0] + 1
    (spark.range(1).select(F.lit(number).alias("number"), F.lit(folder).alias("folder"))
     .write.mode("append").json(f"{path}/versions"))


def create_ledger(df: DataFrame, path: str) -> None:
    """Write a new ledger table; one that exists stays as it is."""
    if _latest(df.sparkSession, path) is None:
        write_ledger(df, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger rows; filters on provider and date prune partitions."""
    return spark.read.schema(_TABLE_SCHEMA).parquet(_current(spark, path)).select(
        "provider", "date", "service", F.col("amount").cast(SUM_MONEY).alias("amount"), "currency")


def months_between(start: str, end: str) -> list[str]:
    """``yyyy-MM`` of every month that ``[start, end)`` touches."""
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    out, y, m = [], s.year, s.month
    while date(y, m, 1) < e:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def window_partitions(providers: Sequence[str], start: str, end: str) -> list[tuple[str, str]]:
    return [(p, m) for p in providers for m in months_between(start, end)]


def touched_partitions(rows: DataFrame) -> list[tuple[str, str]]:
    """The distinct (provider, month) pairs of a batch: a short list, not the rows."""
    return [(r["provider"], r["month"]) for r in
            _with_month(rows).select(*PARTITION_COLUMNS).distinct().collect()]


def partition_rows(spark: SparkSession, path: str, partitions: Iterable[tuple[str, str]]) -> DataFrame:
    """Current rows of the given partitions, read with partition pruning."""
    parts = sorted(set(partitions))
    if not parts:
        return read_ledger(spark, path).limit(0)
    table = spark.read.schema(_TABLE_SCHEMA).parquet(_current(spark, path))
    cond = F.lit(False)
    for p, m in parts:
        cond = cond | ((F.col("provider") == p) & (F.col("month") == m))
    return table.filter(cond).select(
        "provider", "date", "service", F.col("amount").cast(SUM_MONEY).alias("amount"), "currency")


def rewrite_partitions(spark: SparkSession, path: str, new_rows: DataFrame,
                       partitions: Iterable[tuple[str, str]], staging: str) -> None:
    """Replace the given partitions with ``new_rows`` (their complete new contents).

    Rows of ``new_rows`` outside the listed partitions are not written. The
    new contents are staged completely first; partitions that keep rows are
    then swapped in by one dynamic partition overwrite, and partitions left
    empty are cleared by a static partition overwrite each.
    """
    parts = sorted(set(partitions))
    if not parts:
        return
    current = _current(spark, path)
    wanted = F.lit(False)
    for p, m in parts:
        wanted = wanted | ((F.col("provider") == p) & (F.col("month") == m))
    (_by_partition(new_rows).filter(wanted)
     .write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(staging))
    staged = spark.read.schema(_TABLE_SCHEMA).parquet(staging)
    filled = {(r["provider"], r["month"]) for r in staged.select(*PARTITION_COLUMNS).distinct().collect()}
    (staged.select("date", "service", "amount", "currency", "provider", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(current))
    emptied = [pm for pm in parts if pm not in filled]
    if emptied:
        _clear_partitions(spark, current, emptied)


def _clear_partitions(spark: SparkSession, path: str, partitions: list[tuple[str, str]]) -> None:
    """Empty partitions through static partition overwrites with no rows."""
    table = f"burnrate_ledger_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} (date DATE, service STRING, amount DECIMAL(38,9), currency STRING, "
              f"provider STRING, month STRING) USING parquet PARTITIONED BY (provider, month) "
              f"LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        for p, m in partitions:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (provider = '{_quote(p)}', month = '{m}') "
                      f"SELECT CAST(NULL AS DATE), CAST(NULL AS STRING), CAST(NULL AS DECIMAL(38,9)), "
                      f"CAST(NULL AS STRING) FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
