"""The spend report run and the nested report documents.

Every table of a run is keyed by ``as_of`` and written with dynamic
partition overwrite, so rerunning a date replaces only that date. The
nested documents gather per-provider (or per-view) lists whose sizes are
bounded by the calendar (12 months, 53 weeks, 12 snapshots, days) and by
the provider's services -- the same content the report publishes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from burnrate.functions.providers import provider_order
from burnrate.operators import metrics as met
from burnrate.operators import workloads as wl


def _listed(df: DataFrame, key: str, name: str, *fields: str) -> DataFrame:
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def dashboard_documents(metrics: DataFrame, forecast: DataFrame, weekly: DataFrame, services: DataFrame,
                        totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One JSON document per provider in report order, plus the totals document (seq 0)."""
    series = _listed(forecast, "provider", "series", "month", "amount", "forecast", "cumulative")
    weeks = _listed(weekly, "provider", "weekly", "week_end", "amount", "cumulative", "derived")
    svcs = _listed(services, "provider", "services", "rank", "service", "ytd", "month")
    snaps = _listed(snapshots.filter(F.col("provider") != "(total)"), "provider", "snapshots",
                    "snapshot", "snap_as_of", "mtd", "ytd", "burn", "utilization", "alert")
    doc = (metrics.join(series, "provider", "left").join(weeks, "provider", "left")
           .join(svcs, "provider", "left").join(snaps, "provider", "left"))
    metric_cols = [c for c in met.PROVIDER_METRIC_COLUMNS]
    per_provider = doc.select(
        provider_order(F.col("provider")).alias("seq"), "provider",
        F.to_json(F.struct(F.struct(*metric_cols).alias("metrics"), "series", "weekly", "services",
                           "snapshots")).alias("document"))
    total_snaps = snapshots.filter(F.col("provider") == "(total)").groupBy().agg(
        F.array_sort(F.collect_list(F.struct("snapshot", "snap_as_of", "mtd", "ytd", "burn"))).alias("snapshots"))
    total_doc = totals.withColumn("_k", F.lit(1)).join(total_snaps.withColumn("_k", F.lit(1)), "_k", "left").select(
        F.lit(0).alias("seq"), F.lit("(total)").alias("provider"),
        F.to_json(F.struct(F.struct("as_of", "month_total", "ytd_total", "burn_total", "projected_total",
                                    "budget_total", "alert_count").alias("totals"), "snapshots")).alias("document"))
    return per_provider.unionByName(total_doc)


def deliver_alerts(spark: SparkSession, alerts: DataFrame, outbox: str) -> bool:
    """Write the digest to the alert outbox only when some provider alerts."""
    digest = alerts.filter(F.col("kind") == "digest").select(F.col("message").alias("value"))
    if digest.limit(1).count() == 0:
        return False
    digest.coalesce(1).write.mode("errorifexists").text(f"{outbox}/digest-{uuid.uuid4().hex[:12]}")
    return True


def write_report_lines(lines: DataFrame, as_of: str, path: str) -> None:
    """Write the workbook lines as one CSV file per report date; a rerun replaces its own date."""
    (lines.withColumn("as_of", F.lit(as_of).cast("date")).coalesce(1).sortWithinPartitions("as_of", "provider", "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").option("header", True).csv(path))


def _write_keyed(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(path))


def spend_report_run(spark: SparkSession, ledger: DataFrame, budgets: DataFrame, as_of: str,
                     out_dir: str) -> DataFrame:
    """Compute and publish every report table as of a date; return one summary row per provider.

    Publishes metric, series, service, totals and snapshot tables keyed by
    as_of, the dashboard document, the workbook lines as CSV, and the alert
    digest. The summary carries ytd, burn, alert and the row counts of each
    provider's weekly series and service list.
    """
    a = F.lit(as_of).cast("date")
    # The ledger is reduced to daily totals once; every table below reads that.
    daily_path = f"{out_dir}/staged/daily-{uuid.uuid4().hex[:8]}"
    met.daily_totals(ledger).write.mode("errorifexists").parquet(daily_path)
    daily = spark.read.parquet(daily_path)
    wide = met.metrics_table(ledger, budgets, [as_of], daily)
    metrics = met.provider_metrics(ledger, budgets, as_of, daily)
    forecast = met.monthly_forecast_series(ledger, as_of, daily)
    weekly = met.weekly_series(ledger, as_of, daily).unionByName(met.amortized_weekly_series(ledger, as_of, daily))
    services = met.service_breakdown(ledger, as_of)
    totals = met.portfolio_totals(wide)
    snapshots = met.monthly_snapshots(ledger, budgets, as_of, daily)
    for name, df in [("provider_metrics", metrics), ("monthly_forecast_series", forecast),
                     ("weekly_series", weekly), ("service_breakdown", services), ("portfolio_totals", totals),
                     ("monthly_snapshots", snapshots)]:
        keyed = df if "as_of" in df.columns else df.withColumn("as_of", a)
        _write_keyed(keyed, f"{out_dir}/tables/{name}")
    tables = f"{out_dir}/tables"
    metrics = spark.read.parquet(f"{tables}/provider_metrics").filter(F.col("as_of") == a)
    docs = dashboard_documents(metrics, spark.read.parquet(f"{tables}/monthly_forecast_series").filter(F.col("as_of") == a),
                               spark.read.parquet(f"{tables}/weekly_series").filter(F.col("as_of") == a),
                               spark.read.parquet(f"{tables}/service_breakdown").filter(F.col("as_of") == a),
                               spark.read.parquet(f"{tables}/portfolio_totals").filter(F.col("as_of") == a),
                               spark.read.parquet(f"{tables}/monthly_snapshots").filter(F.col("as_of") == a))
    docs.withColumn("as_of", a).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("as_of").json(f"{out_dir}/dashboard")
    write_report_lines(met.report_lines(metrics), as_of, f"{out_dir}/report_lines")
    deliver_alerts(spark, met.budget_alerts(metrics.withColumn("projected_total", F.col("burn"))),
                   f"{out_dir}/alerts")
    n_weeks = spark.read.parquet(f"{tables}/weekly_series").filter(F.col("as_of") == a) \
        .groupBy("provider").agg(F.count(F.lit(1)).cast("int").alias("n_weeks"))
    n_services = spark.read.parquet(f"{tables}/service_breakdown").filter(F.col("as_of") == a) \
        .groupBy("provider").agg(F.count(F.lit(1)).cast("int").alias("n_services"))
    summary = (metrics.join(n_weeks, "provider", "left").join(n_services, "provider", "left")
               .select("provider", provider_order(F.col("provider")).alias("order"), "ytd", "burn", "alert",
                       F.coalesce(F.col("n_weeks"), F.lit(0)).alias("n_weeks"),
                       F.coalesce(F.col("n_services"), F.lit(0)).alias("n_services")))
    seq = F.dense_rank().over(_report_order())
    return summary.select("provider", seq.cast("int").alias("seq"), "ytd", "burn", "alert", "n_weeks", "n_services")


def _report_order() -> WindowSpec:
    # At most one row per known provider: an unpartitioned window over seven rows.
    return Window.orderBy("order")


def workload_documents(rows: DataFrame, n: int = wl.REPORT_TOP_ITEMS) -> DataFrame:
    """One nested JSON document per view: groups with their items and days, months, totals.

    A view with no rows has no document.
    """
    groups = wl.workload_group_totals(rows)
    active = wl.cost_per_active_day(rows)
    items = wl.top_items_with_other(rows, n)
    daily = wl.workload_daily_series(rows)
    gi = items.filter(F.col("scope") == "group").groupBy("view", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item", "is_tail", "cost", "gross"))).alias("items"))
    gd = daily.filter(F.col("scope") == "group").groupBy("view", "group_name").agg(
        F.array_sort(F.collect_list(F.struct("date", "cost"))).alias("daily"))
    g = (groups.join(active.select("view", "group_name", "active_days", "cost_per_active_day"),
                     ["view", "group_name"], "left")
         .join(gi, ["view", "group_name"], "left").join(gd, ["view", "group_name"], "left"))
    per_view_groups = g.groupBy("view").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "group_name", "cost", "gross", "active_days", "cost_per_active_day", "items", "daily"))).alias("groups"))
    vi = items.filter(F.col("scope") == "view").groupBy("view").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item", "is_tail", "cost", "gross"))).alias("items"))
    vd = daily.filter(F.col("scope") == "view").groupBy("view").agg(
        F.array_sort(F.collect_list(F.struct("date", "cost"))).alias("daily"))
    vm = wl.workload_monthly(rows).groupBy("view").agg(
        F.array_sort(F.collect_list(F.struct("month", "cost", "gross"))).alias("monthly"))
    vt = wl.workload_totals(rows).filter(F.col("view") != "(all)")
    doc = (vt.join(per_view_groups, "view", "left").join(vi, "view", "left").join(vd, "view", "left")
           .join(vm, "view", "left"))
    return doc.select("view", F.to_json(F.struct(
        F.struct("cost", "gross", "first_date", "last_date").alias("total"), "groups", "items", "daily",
        "monthly")).alias("document"))
