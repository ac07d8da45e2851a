"""Budget settings: applying saves in order to get the current budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnrate.functions.columns import utc_date
from burnrate.functions.providers import PROVIDERS

BUDGET_COLUMNS = ["provider", "year", "annual_budget", "currency", "alert_threshold"]


def budget_saves(records: DataFrame) -> DataFrame:
    """Normalise raw budget saves (``annualBudget``/``alertThreshold`` keys)."""
    return records.select(
        F.col("provider"), F.col("year").cast("int").alias("year"),
        F.col("annualBudget").cast("double").alias("annual_budget"),
        F.col("currency"), F.col("alertThreshold").cast("double").alias("alert_threshold"),
        F.col("updated_at"))


def valid_saves(records: DataFrame) -> DataFrame:
    """Saves that count: a known provider id (exact text) and a positive amount, with missing settings filled in.

    A missing threshold means 0.9 and a missing currency USD.
    """
    saves = budget_saves(records).filter(F.col("provider").isin(PROVIDERS) & (F.col("annual_budget") > 0))
    return saves.select("provider", "year", "annual_budget", F.coalesce("currency", F.lit("USD")).alias("currency"),
                        F.coalesce("alert_threshold", F.lit(0.9)).alias("alert_threshold"), "updated_at")


def upsert_budgets(records: DataFrame) -> DataFrame:
    """Current budget per (provider, year): the latest valid save wins, invalid ones change nothing.

    One aggregation, no window: the table is small, but ``max_by`` also keeps
    it a single partial-aggregate pass if it is not.
    """
    latest = valid_saves(records).groupBy("provider", "year").agg(
        F.max_by(F.struct("annual_budget", "currency", "alert_threshold"), "updated_at").alias("b"))
    return latest.select("provider", "year", "b.*")


def budget_history(records: DataFrame, daily: DataFrame, year: int) -> DataFrame:
    """The budget in force per provider on each day of a year, and its utilization as of that day.

    ``daily`` holds each provider's spend by day (provider, date, amount). A
    save counts from its own day on, so later saves change no earlier day. A
    provider has rows if it has a valid save for the year; before the first
    one, its budget is null. Spend to date is a running sum, so all days cost
    one pass over the ledger.
    """
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date")
    saves = (valid_saves(records).where(F.col("year") == year)
             .groupBy("provider", F.greatest(utc_date(F.col("updated_at")), first).alias("date"))
             .agg(F.max_by(F.struct("annual_budget", "currency", "alert_threshold"), "updated_at").alias("save")))
    days = saves.select("provider").distinct().select("provider", F.explode(F.sequence(first, last)).alias("date"))
    spend = daily.where(F.year("date") == year).groupBy("provider", "date").agg(F.sum("amount").alias("amount"))
    upto = Window.partitionBy("provider").orderBy("date")
    day, length = F.dayofyear("date"), F.dayofyear(last)
    ytd = F.coalesce(F.sum("amount").over(upto), F.lit(0)).cast("double")
    rows = (days.join(saves, ["provider", "date"], "left").join(spend, ["provider", "date"], "left")
            .select("provider", "date", F.last("save", ignorenulls=True).over(upto).alias("save"), ytd.alias("ytd")))
    rows = rows.select("provider", "date", "save.*", (F.col("ytd") + F.col("ytd") / day * (length - day)).alias("projected_total"))
    rows = rows.withColumn("utilization", F.col("projected_total") / F.col("annual_budget"))
    return rows.withColumn("alert", (F.col("alert_threshold") > 0) & (F.col("utilization") >= F.col("alert_threshold")))
