"""Ledger merges: upserts, range replacements and covering windows.

These are the DataFrame semantics of every ledger write; ``plans.ledger_table``
applies them to a stored table partition by partition. Keys are
(provider, date, service) with a null service equal to ''. All merges are
anti-joins plus unions, so they shuffle once on the key and never collect
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnrate.functions.columns import SUM_MONEY
from burnrate.operators.workloads import compact_workload_rows

LEDGER_COLUMNS = ["provider", "date", "service", "amount", "currency"]


def as_ledger(df: DataFrame) -> DataFrame:
    """Ledger columns with the amount as an exact ``decimal(38,9)``."""
    return df.select("provider", "date", "service", F.col("amount").cast(SUM_MONEY).alias("amount"), "currency")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_service_key", F.coalesce(F.col("service"), F.lit("")))


_KEY = ["provider", "date", "_service_key"]


def last_per_key(batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per key: the one ordered last by ``order`` (a generic batch's last row wins)."""
    w = Window.partitionBy(*_KEY).orderBy(*[F.col(c).desc() for c in order])
    return (_keyed(batch).withColumn("_pos", F.row_number().over(w))
            .filter(F.col("_pos") == 1).drop("_pos", "_service_key"))


def upsert_spend(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows replace every stored copy of their key; other rows stay.

    ``incoming`` must hold one row per key (see ``last_per_key``).
    """
    kept = _keyed(existing).join(_keyed(incoming).select(*_KEY), _KEY, "left_anti").drop("_service_key")
    return as_ledger(kept).unionByName(as_ledger(incoming))


def upsert_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row: incoming rows, added (distinct keys new to the ledger), updated (incoming - added)."""
    stored = _keyed(existing).select(*_KEY).distinct().withColumn("_stored", F.lit(True))
    x = _keyed(incoming).join(stored, _KEY, "left")
    new_key = F.when(F.col("_stored").isNull(), F.struct(*_KEY))
    counts = x.agg(F.count(F.lit(1)).alias("incoming"), F.count_distinct(new_key).alias("added"))
    return counts.select("incoming", "added", (F.col("incoming") - F.col("added")).alias("updated"))


def in_window(date: Column, start: str | None, end: str | None) -> Column:
    cond = F.lit(True)
    if start:
        cond = cond & (date >= F.lit(start).cast("date"))
    if end:
        cond = cond & (date < F.lit(end).cast("date"))
    return cond


def replace_spend_range(existing: DataFrame, incoming: DataFrame, providers: str | Sequence[str],
                        start: str, end: str) -> DataFrame:
    """Drop the providers' rows in ``[start, end)`` (every copy) and add the incoming ones.

    Incoming rows outside the window or of other providers are rejected, so
    a rerun can never duplicate them. An empty incoming set clears the window.
    """
    provs = [providers] if isinstance(providers, str) else list(providers)
    window = in_window(F.col("date"), start, end)
    kept = existing.filter(~(F.col("provider").isin(provs) & window))
    fresh = incoming.filter(F.col("provider").isin(provs) & window)
    return as_ledger(kept).unionByName(as_ledger(fresh))


def covering_month_range(batch: DataFrame) -> DataFrame:
    """The whole-month window ``[start, end)`` covering a batch; no row for an empty batch."""
    r = batch.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).filter(F.col("lo").isNotNull())
    return r.select(F.trunc("lo", "MM").alias("start"), F.add_months(F.trunc("hi", "MM"), 1).alias("end"))


def widen_to_months(start: str, end: str) -> tuple[str, str]:
    """Start moves to the 1st of its month; end to the next 1st unless already a 1st."""
    s, e = date.fromisoformat(start), date.fromisoformat(end)
    s = s.replace(day=1)
    if e.day != 1:
        e = date(e.year + (e.month == 12), 1 if e.month == 12 else e.month + 1, 1)
    return s.isoformat(), e.isoformat()


def refresh_workload_window(stored: DataFrame, fresh: DataFrame, view: str, start: str, end: str,
                            n: int = 8) -> DataFrame:
    """Replace ``[start, end)`` of one view with fresh rows compacted to the top n items.

    Stored rows of other views, and of this view outside the window, are
    kept unchanged; fresh rows outside the window are rejected.
    """
    window = in_window(F.col("date"), start, end)
    fresh = fresh.filter(window).withColumn("view", F.lit(view))
    compacted = compact_workload_rows(fresh, n).select(
        "view", "date", "group_name", "item", F.col("cost").cast(SUM_MONEY).alias("cost"),
        F.col("gross").cast(SUM_MONEY).alias("gross"))
    kept = stored.filter(~((F.col("view") == view) & window)).select(
        "view", "date", "group_name", "item", F.col("cost").cast(SUM_MONEY).alias("cost"),
        F.col("gross").cast(SUM_MONEY).alias("gross"))
    return kept.unionByName(compacted)
