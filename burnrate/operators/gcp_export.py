"""Operators over the detailed GCP billing export.

Scalar filters (time window, project id, cost type) reach the Parquet scan
as pushed filters; label predicates are higher-order functions evaluated
right after the scan, so no row is exploded unless a result counts
(row, label) pairs. Only the struct fields a query names are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnrate.functions.columns import local_date, month_start, next_month_start

# Billing days are US/Pacific calendar days.
BILLING_ZONE = "America/Los_Angeles"

# Credit types that reduce net cost: committed-use credits, then other savings.
NET_CREDIT_TYPES = [
    "FEE_UTILIZATION_OFFSET",
    "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE",
    "COMMITTED_USAGE_DISCOUNT",
    "SUSTAINED_USAGE_DISCOUNT",
    "DISCOUNT",
    "SUBSCRIPTION_BENEFIT",
]

# Cost types left out of net spend (null is left out too).
EXCLUDED_COST_TYPES = ["tax", "adjustment"]

# Label key holding the CI job name; 'job' is short for it.
JOB_LABEL = "prow_k8s_io_job"

# Label list of each label source name.
LABEL_SOURCES = {
    "labels": "labels",
    "resource": "labels",
    "system": "system_labels",
    "project": "project.labels",
    "project_labels": "project.labels",
}

# Breakdown key names and the export field each reads.
KEY_FIELDS = {
    "project": "project.id",
    "service": "service.description",
    "sku": "sku.description",
    "region": "location.region",
}


def label_list(source: str = "labels") -> Column:
    try:
        return F.col(LABEL_SOURCES[source])
    except KeyError:
        raise ValueError(f"unknown label source {source!r}") from None


def usage_day(zone: str = BILLING_ZONE) -> Column:
    return local_date(F.col("usage_start_time"), zone)


def net_cost() -> Column:
    """Cost plus the listed credit types' amounts (null credits add nothing)."""
    credits = F.filter(F.coalesce(F.col("credits"), F.array()), lambda c: c["type"].isin(NET_CREDIT_TYPES))
    credit_sum = F.aggregate(credits, F.lit(0.0), lambda acc, c: acc + F.coalesce(c["amount"], F.lit(0.0)))
    return F.col("cost") + credit_sum


def resolve_window(start: str | None = None, end: str | None = None,
                   period: str | None = None) -> tuple[str | None, str | None]:
    """A ``YYYY-MM`` period overrides start and end with its month."""
    if period:
        return month_start(period), next_month_start(period)
    return start, end


def filter_period(export: DataFrame, start: str | None = None, end: str | None = None,
                  period: str | None = None, zone: str = BILLING_ZONE) -> DataFrame:
    """Rows whose local usage day lies in ``[start, end)``.

    A UTC bound widened by a day on each side is added as well, so the
    Parquet scan can skip row groups while the local-day test stays exact.
    """
    start, end = resolve_window(start, end, period)
    day = usage_day(zone)
    cond = F.lit(True)
    if start:
        cond = cond & (day >= F.lit(start).cast("date")) & (
            F.col("usage_start_time") >= F.lit(start).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
    if end:
        cond = cond & (day < F.lit(end).cast("date")) & (
            F.col("usage_start_time") < F.lit(end).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    return export.filter(cond)


def filter_by_label(export: DataFrame, key: str, value: str | None = None, source: str = "labels") -> DataFrame:
    """Rows whose chosen label list has ``key`` (with ``value``, if given); exact match."""
    def match(x: Column) -> Column:
        m = x["key"] == F.lit(key)
        return m & (x["value"] == F.lit(value)) if value is not None else m
    return export.filter(F.coalesce(F.exists(label_list(source), match), F.lit(False)))


def filter_by_project(export: DataFrame, projects: Sequence[str] | None = None,
                      like: str | None = None) -> DataFrame:
    """Rows of listed project ids and/or ids matching a LIKE pattern (both ANDed)."""
    pid = F.col("project.id")
    if projects is not None:
        export = export.filter(pid.isin(list(projects)))
    if like is not None:
        export = export.filter(pid.like(like))
    return export


def label_value(key: str, labels: Column | None = None) -> Column:
    """Value of the first element with exactly this key; '' when none or null."""
    lst = labels if labels is not None else F.col("labels")
    first = F.get(F.filter(lst, lambda x: x["key"] == F.lit(key)), 0)
    return F.coalesce(first["value"], F.lit(""))


def attribute_by_label(export: DataFrame, key: str) -> DataFrame:
    """Each row with the value of a label key (from ``labels``) as a dimension."""
    k = JOB_LABEL if key == "job" else key
    return export.select("usage_start_time", F.col("project.id").alias("project_id"), "cost",
                         label_value(k).alias("label_value"))


def with_net(export: DataFrame) -> DataFrame:
    """Rows that count toward net spend, with ``gross`` (= cost) and ``net``."""
    kept = export.filter(F.col("cost_type").isNotNull() & ~F.col("cost_type").isin(EXCLUDED_COST_TYPES))
    return kept.withColumn("gross", F.col("cost")).withColumn("net", net_cost())


def net_of_credits(export: DataFrame) -> DataFrame:
    return with_net(export).select("usage_start_time", F.col("project.id").alias("project_id"),
                                   F.col("service.description").alias("service"), "cost_type", "gross", "net")


def key_column(name: str) -> Column:
    """Breakdown key: project, service, sku, region, job or label:<key>; null becomes ''."""
    if name in KEY_FIELDS:
        return F.coalesce(F.col(KEY_FIELDS[name]), F.lit(""))
    if name == "job":
        return label_value(JOB_LABEL)
    if name.startswith("label:"):
        return label_value(name[len("label:"):])
    raise ValueError(f"unknown group-by key {name!r}")


def gcp_breakdown(export: DataFrame, group_by: Sequence[str] = ("service",), start: str | None = None,
                  end: str | None = None, period: str | None = None, label_key: str | None = None,
                  label_val: str | None = None, label_source: str = "labels",
                  projects: Sequence[str] | None = None, project_like: str | None = None,
                  zone: str = BILLING_ZONE) -> DataFrame:
    """Net and gross per local day and 1-3 keys, under optional filters.

    Columns: date, key1, key2, key3 (null when not chosen), net, gross.
    """
    if not 1 <= len(group_by) <= 3:
        raise ValueError("group_by takes 1 to 3 keys")
    rows = filter_period(export, start, end, period, zone) if (start or end or period) else export
    if label_key is not None:
        rows = filter_by_label(rows, label_key, label_val, label_source)
    rows = filter_by_project(rows, projects, project_like)
    rows = with_net(rows)
    keys = [key_column(k).alias(f"key{i}") for i, k in enumerate(group_by, start=1)]
    keys += [F.lit(None).cast("string").alias(f"key{i}") for i in range(len(group_by) + 1, 4)]
    return (rows.groupBy(usage_day(zone).alias("date"), *keys)
            .agg(F.sum("net").alias("net"), F.sum("gross").alias("gross")))


def gcp_daily_spend(export: DataFrame, start: str | None = None, end: str | None = None,
                    zone: str = BILLING_ZONE) -> DataFrame:
    """Ledger rows: net cost per local day and service, provider gcp, USD."""
    b = gcp_breakdown(export, ["service"], start=start, end=end, zone=zone)
    return b.select(F.lit("gcp").alias("provider"), "date", F.col("key1").alias("service"),
                    F.col("net").alias("amount"), F.lit("USD").alias("currency"))


# Most label names or values a discovery listing returns.
LABEL_LISTING_LIMIT = 500


def _top_by_cost(pairs: DataFrame, limit: int) -> DataFrame:
    """Per name: cost sum and pair count; the ``limit`` largest by cost, ranked.

    The limit is a distributed top-k (``TakeOrderedAndProject``); ranking
    then runs over at most ``limit`` rows.
    """
    agg = pairs.groupBy("name").agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("row_count"))
    top = agg.orderBy(F.col("cost").desc(), F.col("name").asc()).limit(limit)
    w = Window.orderBy(F.col("cost").desc(), F.col("name").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def list_label_keys(export: DataFrame, source: str = "labels", start: str | None = None,
                    end: str | None = None, limit: int = LABEL_LISTING_LIMIT) -> DataFrame:
    """Label keys with the gross cost and row count behind them (each element counts)."""
    rows = filter_period(export, start, end) if (start or end) else export
    pairs = rows.select("cost", F.explode(label_list(source)).alias("l")).select(
        F.col("l.key").alias("name"), "cost")
    return _top_by_cost(pairs, limit)


def list_label_values(export: DataFrame, key: str, source: str = "labels", start: str | None = None,
                      end: str | None = None, limit: int = LABEL_LISTING_LIMIT) -> DataFrame:
    """Values of one label key with the gross cost and row count behind them."""
    rows = filter_period(export, start, end) if (start or end) else export
    rows = rows.filter(F.exists(label_list(source), lambda x: x["key"] == F.lit(key)))
    pairs = rows.select("cost", F.explode(F.filter(label_list(source), lambda x: x["key"] == F.lit(key)))
                        .alias("l")).select(F.col("l.value").alias("name"), "cost")
    return _top_by_cost(pairs, limit)


# Job-name fragments that mark scale and performance CI jobs.
WORKLOAD_JOB_KEYWORDS = ["scale", "performance"]

# Project-id pattern of the dedicated scale-test projects.
WORKLOAD_PROJECT_PATTERN = "%scale%"


def workload_by_job(export: DataFrame, keywords: Sequence[str] = tuple(WORKLOAD_JOB_KEYWORDS),
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """View 'gcp': cost per day, job and SKU for jobs whose name holds a keyword."""
    b = gcp_breakdown(export, ["job", "sku"], start=start, end=end)
    job = F.lower(F.col("key1"))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | job.contains(k.lower())
    return b.filter(hit).select(F.lit("gcp").alias("view"), "date", F.col("key1").alias("group_name"),
                                F.col("key2").alias("item"), F.col("net").alias("cost"), "gross")


def workload_by_project(export: DataFrame, pattern: str = WORKLOAD_PROJECT_PATTERN,
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """View 'gcp-projects': cost per day, project and service for matching project ids."""
    b = gcp_breakdown(export, ["project", "service"], start=start, end=end, project_like=pattern)
    return b.select(F.lit("gcp-projects").alias("view"), "date", F.col("key1").alias("group_name"),
                    F.col("key2").alias("item"), F.col("net").alias("cost"), "gross")
