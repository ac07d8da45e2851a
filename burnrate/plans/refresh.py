"""Ledger and workload-store refresh pipelines.

Late and restated charges are absorbed by recomputing a recent window
from each provider's feed and replacing that window in the stored table,
touching only the affected (provider, month) partitions. Fresh rows are
staged to the shared work folder once and reused for counting and
merging, so no feed is computed twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.operators import ledger as led
from burnrate.operators.ledger import as_ledger
from burnrate.plans import ledger_table as lt


def run_dir(out_dir: str) -> str:
    """A new folder for one run's output; in name order the latest run comes last."""
    return f"{out_dir.rstrip('/')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def stage(spark: SparkSession, rows: DataFrame, work: str, name: str) -> DataFrame:
    """Write rows once under the work folder and read them back (cuts lineage)."""
    path = f"{work}/{name}-{uuid.uuid4().hex[:8]}"
    as_ledger(rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stage_any(spark: SparkSession, rows: DataFrame, work: str, name: str) -> DataFrame:
    """Write any result once under the work folder and read it back."""
    path = f"{work}/{name}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_window(spark: SparkSession, ledger_path: str, incoming: DataFrame, providers: Sequence[str],
                   start: str, end: str, work: str) -> dict[str, int]:
    """Replace the providers' ledger rows in ``[start, end)`` with ``incoming``.

    Returns the number of rows removed and added. Incoming rows outside the
    window are rejected.
    """
    fresh = stage(spark, incoming.filter(F.col("provider").isin(list(providers))
                                          & led.in_window(F.col("date"), start, end)), work, "fresh")
    parts = lt.window_partitions(providers, start, end)
    current = lt.partition_rows(spark, ledger_path, parts)
    removed = current.filter(F.col("provider").isin(list(providers))
                             & led.in_window(F.col("date"), start, end)).count()
    added = fresh.count()
    new = led.replace_spend_range(current, fresh, list(providers), start, end)
    lt.rewrite_partitions(spark, ledger_path, new, parts, f"{work}/stage-{uuid.uuid4().hex[:8]}")
    return {"removed": removed, "added": added}


def upsert_rows(spark: SparkSession, ledger_path: str, incoming: DataFrame, work: str) -> dict[str, int]:
    """Upsert a batch (one row per key) into the ledger; returns incoming, added, updated."""
    fresh = stage(spark, incoming, work, "incoming")
    parts = lt.touched_partitions(fresh)
    current = lt.partition_rows(spark, ledger_path, parts)
    counts = led.upsert_counts(current, fresh).first()
    new = led.upsert_spend(current, fresh)
    lt.rewrite_partitions(spark, ledger_path, new, parts, f"{work}/stage-{uuid.uuid4().hex[:8]}")
    return {"incoming": counts["incoming"], "added": counts["added"], "updated": counts["updated"]}


def covering_window(rows: DataFrame) -> tuple[str, str] | None:
    """The whole-month window of a batch as two dates, or None for an empty batch."""
    r = led.covering_month_range(rows).first()
    return None if r is None else (r["start"].isoformat(), r["end"].isoformat())


def refresh_window(today: str) -> tuple[str, str]:
    """From the 1st of the previous month to tomorrow, half-open."""
    t = date.fromisoformat(today)
    first = t.replace(day=1)
    prev = (first - timedelta(days=1)).replace(day=1)
    return prev.isoformat(), (t + timedelta(days=1)).isoformat()


def union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """The ledger rows of all feeds."""
    rows = as_ledger(feeds[0])
    for f in feeds[1:]:
        rows = rows.unionByName(as_ledger(f))
    return rows


def backfill_ledger(ledger_path: str, feeds: Sequence[DataFrame]) -> None:
    """Rebuild the whole ledger from the provider feeds; it counts once it is completely written."""
    lt.write_ledger(union_feeds(feeds), ledger_path)
