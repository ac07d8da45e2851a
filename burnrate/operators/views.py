"""Views the dashboard shows on top of the metrics: shares, status, trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnrate.operators.metrics import service_totals
from burnrate.operators.ranking import top_n_with_tail

# Services listed individually per provider before the rest is folded.
TOP_SPENDERS = 8


def top_spenders(ledger: DataFrame, as_of: str, metric: str = "ytd", n: int = TOP_SPENDERS) -> DataFrame:
    """Top n positive services by YTD or month spend, the rest as 'Other (k)'.

    Zero and negative services are dropped, so the shares' total can exceed
    the headline (``service_breakdown`` is the view that reconciles).
    """
    if metric not in ("ytd", "month"):
        raise ValueError("metric must be 'ytd' or 'month'")
    pos = service_totals(ledger, as_of).select("provider", "service", F.col(metric).alias("value")) \
        .filter(F.col("value") > 0)
    ranked = top_n_with_tail(pos, ["provider"], "service", "value", n, ["value"])
    ranked = ranked.withColumn("service", F.when(
        F.col("is_tail"), F.format_string("Other (%d)", F.col("tail_count"))).otherwise(F.col("service")))
    w = Window.partitionBy("provider")
    return ranked.select("provider", "rank", "service", F.col("value").cast("double").alias("value"),
                         (F.col("value").cast("double") / F.sum(F.col("value").cast("double")).over(w)).alias("share"))


def budget_status(metrics: DataFrame) -> DataFrame:
    """Spent, at-risk, no-burn and partial-month flags for budgeted providers."""
    m = metrics.filter(F.col("annual_budget").isNotNull())
    no_burn = F.col("rate") <= 0
    spent = (F.col("days_until_exhausted") <= 0) & ~no_burn
    at_risk = spent | (~no_burn & (F.col("days_until_exhausted") < F.col("rem")))
    partial = F.col("data_days") < F.dayofmonth(F.last_day("as_of"))
    return m.select("provider", no_burn.alias("no_burn"), spent.alias("already_spent"), at_risk.alias("at_risk"),
                    partial.alias("partial_month"))


def budget_trajectory(series: DataFrame, metrics: DataFrame) -> DataFrame:
    """Running spend as a percent of budget and in dollars, per provider and month.

    ``series`` is ``monthly_forecast_series``; ``metrics`` holds one row per
    provider, so the join is one-to-twelve.
    """
    m = metrics.select("provider", "annual_budget", "unit")
    x = series.join(m, "provider", "left")
    w = Window.partitionBy("provider")
    december = F.max(F.when(F.col("month") == 12, F.col("cumulative"))).over(w)
    return x.select(
        "provider", "month",
        F.when(F.col("annual_budget").isNotNull(), F.col("cumulative") / F.col("annual_budget") * 100)
        .alias("pct_of_budget"),
        F.when(F.col("unit").isin("USD", ""), F.col("cumulative")).alias("cumulative_usd"),
        (F.col("annual_budget") / 12).alias("monthly_budget"),
        december.alias("december"))


def series_averages(weekly: DataFrame, amortized: DataFrame, workload_daily: DataFrame) -> DataFrame:
    """Mean and count of present points per weekly spend series and daily workload series."""
    weeks = weekly.unionByName(amortized).select(
        F.lit("weekly").alias("kind"), F.col("provider").alias("owner"), F.col("amount").cast("double").alias("v"))
    days = workload_daily.select(
        F.lit("daily").alias("kind"),
        F.when(F.col("scope") == "group", F.concat_ws(" / ", "view", "group_name")).otherwise(F.col("view"))
        .alias("owner"),
        F.col("cost").cast("double").alias("v"))
    return (weeks.unionByName(days).groupBy("kind", "owner")
            .agg(F.count(F.lit(1)).cast("int").alias("points"), F.avg("v").alias("mean")))
