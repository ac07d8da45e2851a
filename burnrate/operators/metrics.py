"""Spend metrics, forecasts and budget position per provider.

The ledger is first reduced to one row per (provider, date) -- a partial
aggregation whose output is bounded by providers x calendar days, not by
the ledger's size. Every metric is then a conditional sum over that small
table with ``as_of`` as a column, so one plan serves a single report date
and a whole set of month-end snapshots alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnrate.functions.columns import SUM_MONEY, week_end_friday
from burnrate.functions.providers import (
    DAILY_BILLED, MONTHLY_BILLED, PROVIDERS, display_name, provider_order)

# Average month length in days, used by the budget runway in months.
AVG_MONTH_DAYS = 30.4375


def known_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows of the known providers; every stored copy counts."""
    return ledger.filter(F.col("provider").isin(PROVIDERS))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """One row per (provider, date): the exact day total, and on each provider's
    earliest date its first row (service null first, then service, currency).

    The day totals are a hash aggregation over the ledger. The earliest row
    needs an ordering over strings, which would force a sort-based
    aggregation over every row; instead only the rows of each provider's
    earliest date (at most one date per known provider, a bounded
    broadcast) are ordered.
    """
    rows = known_rows(ledger)
    day = rows.groupBy("provider", "date").agg(F.sum(F.col("amount").cast(SUM_MONEY)).alias("amount"))
    first_date = day.groupBy("provider").agg(F.min("date").alias("date"))
    first = (rows.join(F.broadcast(first_date), ["provider", "date"])
             .groupBy("provider", "date")
             .agg(F.min(F.struct(F.col("service").isNotNull().alias("has_service"),
                                 F.coalesce(F.col("service"), F.lit("")).alias("service"),
                                 F.col("currency"))).alias("first")))
    return day.join(first, ["provider", "date"], "left")


def _as_of_column(as_of_dates: Sequence[str | date]) -> Column:
    return F.explode(F.array(*[F.lit(str(d)).cast("date") for d in as_of_dates]))


def _in_month(d: Column, as_of: Column) -> Column:
    return (d >= F.trunc(as_of, "MM")) & (d <= as_of)


def _in_prev_month(d: Column, as_of: Column) -> Column:
    start = F.add_months(F.trunc(as_of, "MM"), -1)
    return (d >= start) & (d < F.trunc(as_of, "MM"))


def _in_ytd(d: Column, as_of: Column) -> Column:
    return (F.year(d) == F.year(as_of)) & (d <= as_of)


def period_totals(daily: DataFrame, as_of_dates: Sequence[str | date]) -> DataFrame:
    """Month to date, previous calendar month, year to date and data days.

    Every provider with any ledger row gets a row for every as-of date,
    with zeros when all its rows are old or in the future.
    """
    x = daily.select("*", _as_of_column(as_of_dates).alias("as_of"))
    d, a = F.col("date"), F.col("as_of")
    zero = F.lit(0).cast(SUM_MONEY)
    return x.groupBy("as_of", "provider").agg(
        F.coalesce(F.sum(F.when(_in_month(d, a), F.col("amount"))), zero).alias("mtd"),
        F.coalesce(F.sum(F.when(_in_prev_month(d, a), F.col("amount"))), zero).alias("prev_month_total"),
        F.coalesce(F.sum(F.when(_in_ytd(d, a), F.col("amount"))), zero).alias("ytd"),
        F.count(F.when(_in_month(d, a), F.lit(1))).cast("int").alias("days_with_data"),
        F.min(F.struct(F.col("date"), F.col("first"))).alias("earliest"))


def run_rates(totals: DataFrame) -> DataFrame:
    """Add month run rate and year-end burn columns to ``period_totals``."""
    a = F.col("as_of")
    dim = F.dayofmonth(F.last_day(a))
    prev_dim = F.dayofmonth(F.date_sub(F.trunc(a, "MM"), 1))
    monthly = F.col("provider").isin(MONTHLY_BILLED)
    data_days = (F.when(monthly, dim)
                 .when(F.col("days_with_data") > 0, F.col("days_with_data"))
                 .otherwise(F.dayofmonth(a)))
    mtd, ytd = F.col("mtd").cast("double"), F.col("ytd").cast("double")
    doy = F.dayofyear(a).cast("int")
    rem = F.datediff(F.make_date(F.year(a), F.lit(12), F.lit(31)), a).cast("int")
    avg_daily = mtd / data_days.cast("int")
    projected = avg_daily * dim
    rate = ytd / doy
    # One projection instead of a chain of withColumn calls: each call would
    # re-analyse the plan from Python.
    return totals.select(
        "*", monthly.alias("monthly_billed"), dim.cast("int").alias("days_in_month"),
        data_days.cast("int").alias("data_days"), avg_daily.alias("avg_daily"), projected.alias("projected"),
        (projected * 12).alias("yearly"), (F.col("prev_month_total").cast("double") / prev_dim).alias("last_month_avg"),
        (mtd / dim * 12 / 365).alias("daily_avg_over_year"), doy.alias("doy"), rem.alias("rem"), rate.alias("rate"),
        (ytd + rate * rem).alias("burn"))


def attach_budget(rates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Join each provider's budget for the as-of year and pick its unit.

    Both sides hold one row per provider (and as-of date); the budget table
    is bounded by the provider catalogue times years, so the join is cheap
    and AQE broadcasts it.
    """
    b = budgets.select(
        F.col("provider").alias("b_provider"), F.col("year").alias("b_year"),
        "annual_budget", F.col("currency").alias("b_currency"), "alert_threshold")
    joined = rates.withColumn("year", F.year("as_of").cast("int")).join(
        b, (F.col("provider") == F.col("b_provider")) & (F.col("year") == F.col("b_year")), "left")
    has_budget_unit = F.col("annual_budget").isNotNull() & F.coalesce(F.col("b_currency") != "", F.lit(False))
    return (joined.drop("b_provider", "b_year")
            .withColumn("unit", F.when(has_budget_unit, F.col("b_currency"))
                        .otherwise(F.col("earliest.first.currency")))
            .drop("b_currency"))


def budget_position(m: DataFrame) -> DataFrame:
    """Utilization, remaining budget, alert flag and runway (null without budget)."""
    has = F.col("annual_budget").isNotNull()
    b, burn, rate = F.col("annual_budget"), F.col("burn"), F.col("rate")
    ytd = F.col("ytd").cast("double")
    days = F.when(rate > 0, (b - ytd) / rate).otherwise(F.lit(0.0))
    months = F.when(rate > 0, b / (rate * AVG_MONTH_DAYS) - F.col("doy") / AVG_MONTH_DAYS).otherwise(F.lit(0.0))
    max_days = F.datediff(F.lit("9999-12-31").cast("date"), F.col("as_of"))
    whole_days = F.when(F.abs(days) < 4.0e6, days.cast("long"))
    exhausted = F.when((rate > 0) & whole_days.isNotNull() & (whole_days <= max_days),
                       F.date_add(F.col("as_of"), whole_days.cast("int")))
    util = burn / b
    return m.select(
        "*", F.when(has, burn).alias("projected_total"), F.when(has, util).alias("utilization"),
        F.when(has, b - burn).alias("remaining"),
        F.when(has, (F.col("alert_threshold") > 0) & (util >= F.col("alert_threshold"))).alias("alert"),
        F.when(has, months).alias("months_until_exhausted"), F.when(has, days).alias("days_until_exhausted"),
        F.when(has, exhausted).alias("exhausted_date"))


def metrics_table(ledger: DataFrame, budgets: DataFrame, as_of_dates: Sequence[str | date],
                  daily: DataFrame | None = None) -> DataFrame:
    """Every headline figure per (as_of, provider), wide.

    ``budgets`` is the output of ``upsert_budgets``; ``daily`` may pass in
    ``daily_totals(ledger)`` computed once for several reports.
    """
    totals = period_totals(daily if daily is not None else daily_totals(ledger), as_of_dates)
    return budget_position(attach_budget(run_rates(totals), budgets))


PROVIDER_METRIC_COLUMNS = [
    "provider", "as_of", "unit", "monthly_billed", "mtd", "prev_month_total", "ytd", "data_days",
    "avg_daily", "projected", "yearly", "last_month_avg", "daily_avg_over_year", "rem", "rate", "burn",
    "annual_budget", "alert_threshold", "utilization", "remaining", "alert", "months_until_exhausted",
    "days_until_exhausted", "exhausted_date"]


def provider_metrics(ledger: DataFrame, budgets: DataFrame, as_of: str | date,
                     daily: DataFrame | None = None) -> DataFrame:
    """The headline report row per provider as of one date."""
    m = metrics_table(ledger, budgets, [as_of], daily)
    money = ["mtd", "prev_month_total", "ytd"]
    return m.select(*[F.col(c).cast("double").alias(c) if c in money else F.col(c)
                      for c in PROVIDER_METRIC_COLUMNS])


def monthly_forecast_series(ledger: DataFrame, as_of: str | date, daily: DataFrame | None = None) -> DataFrame:
    """Twelve monthly points per provider: actuals, then forecasts at the YTD rate.

    The current month is its actual plus the rate times the days left; the
    running total therefore ends at the year-end burn.
    """
    daily = daily if daily is not None else daily_totals(ledger)
    rates = run_rates(period_totals(daily, [as_of])).select("provider", "as_of", "rate")
    a = F.lit(str(as_of)).cast("date")
    actual = (daily.filter(_in_ytd(F.col("date"), a))
              .groupBy("provider", F.month("date").alias("month"))
              .agg(F.sum("amount").cast("double").alias("actual")))
    months = rates.select("provider", "as_of", "rate", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    x = months.join(actual, ["provider", "month"], "left")
    m0 = F.month("as_of")
    first = F.make_date(F.year("as_of"), F.col("month"), F.lit(1))
    dim = F.dayofmonth(F.last_day(first))
    left = dim - F.dayofmonth("as_of")
    act = F.coalesce(F.col("actual"), F.lit(0.0))
    amount = (F.when(F.col("month") < m0, act)
              .when(F.col("month") == m0, act + F.col("rate") * left)
              .otherwise(F.col("rate") * dim))
    forecast = (F.when(F.col("month") < m0, F.lit(False))
                .when(F.col("month") == m0, left > 0).otherwise(F.lit(True)))
    w = Window.partitionBy("provider").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (x.select("provider", F.col("month").cast("int").alias("month"), amount.alias("amount"),
                     forecast.alias("forecast"))
            .withColumn("cumulative", F.sum("amount").over(w)))


def _weekly(points: DataFrame, derived: bool) -> DataFrame:
    w = Window.partitionBy("provider").orderBy("week_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (points.groupBy("provider", week_end_friday(F.col("date")).alias("week_end"))
            .agg(F.sum("amount").cast("double").alias("amount"))
            .withColumn("cumulative", F.sum("amount").over(w))
            .withColumn("derived", F.lit(derived)))


def weekly_series(ledger: DataFrame, as_of: str | date, daily: DataFrame | None = None) -> DataFrame:
    """Saturday-to-Friday totals for daily-billed providers, keyed by the Friday."""
    a = F.lit(str(as_of)).cast("date")
    daily = (daily if daily is not None else daily_totals(ledger)).filter(
        F.col("provider").isin(DAILY_BILLED) & _in_ytd(F.col("date"), a))
    return _weekly(daily.select("provider", "date", "amount"), derived=False)


def amortized_weekly_series(ledger: DataFrame, as_of: str | date, daily: DataFrame | None = None) -> DataFrame:
    """Weekly series for monthly-billed providers, each invoice spread over its month.

    Each non-zero month of the as-of year up to as-of is spread evenly over
    its days, stopping at as-of; the days are then bucketed like
    ``weekly_series``. The fan-out is at most 31 rows per provider-month.
    """
    a = F.lit(str(as_of)).cast("date")
    daily = (daily if daily is not None else daily_totals(ledger)).filter(
        F.col("provider").isin(MONTHLY_BILLED) & _in_ytd(F.col("date"), a))
    months = (daily.groupBy("provider", F.trunc("date", "MM").alias("month_start"))
              .agg(F.sum("amount").alias("total"))
              .filter(F.col("total") != 0))
    days = months.select(
        "provider",
        F.explode(F.sequence(F.col("month_start"), F.least(F.last_day("month_start"), a))).alias("date"),
        (F.col("total").cast("double") / F.dayofmonth(F.last_day("month_start"))).alias("amount"))
    return _weekly(days, derived=True)


def service_label(col: Column) -> Column:
    return F.when(col.isNull() | (col == ""), F.lit("(unspecified)")).otherwise(col)


def service_totals(ledger: DataFrame, as_of: str | date) -> DataFrame:
    """Exact YTD and month sums per (provider, service) for the as-of year."""
    a = F.lit(str(as_of)).cast("date")
    rows = known_rows(ledger).filter(_in_ytd(F.col("date"), a))
    zero = F.lit(0).cast(SUM_MONEY)
    return rows.groupBy("provider", service_label(F.col("service")).alias("service")).agg(
        F.sum(F.col("amount").cast(SUM_MONEY)).alias("ytd"),
        F.coalesce(F.sum(F.when(_in_month(F.col("date"), a), F.col("amount").cast(SUM_MONEY))), zero).alias("month"))


def service_breakdown(ledger: DataFrame, as_of: str | date) -> DataFrame:
    """YTD and month spend per service, ranked by YTD then name; sums reconcile."""
    w = Window.partitionBy("provider").orderBy(F.col("ytd").desc(), F.col("service").asc())
    return (service_totals(ledger, as_of)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("provider", "service", F.col("ytd").cast("double").alias("ytd"),
                    F.col("month").cast("double").alias("month"), "rank"))


def _is_money_unit(col: Column) -> Column:
    return col.isin("USD", "")


def portfolio_totals(metrics: DataFrame) -> DataFrame:
    """Totals over providers reported in money, per as-of date.

    ``metrics`` is the wide ``metrics_table`` (or ``provider_metrics``).
    Units other than USD or empty (such as GB) are left out of every sum;
    the alert count covers all units.
    """
    usd = _is_money_unit(F.col("unit"))
    budgeted = usd & F.col("annual_budget").isNotNull()

    def total(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col).cast("double"))), F.lit(0.0))

    return metrics.groupBy("as_of").agg(
        total(usd, "mtd").alias("month_total"),
        total(usd, "ytd").alias("ytd_total"),
        total(usd, "burn").alias("burn_total"),
        total(budgeted, "burn").alias("projected_total"),
        total(budgeted, "annual_budget").alias("budget_total"),
        F.count(F.when(F.col("alert"), F.lit(1))).cast("int").alias("alert_count"))


def snapshot_dates(report_date: str | date) -> list[tuple[str, str]]:
    """(label, as_of) for each month of the year up to the report date.

    Elapsed months use their last day; the report month uses the report date.
    """
    rd = date.fromisoformat(str(report_date))
    out = []
    for m in range(1, rd.month + 1):
        if m == rd.month:
            as_of = rd
        else:
            nxt = date(rd.year + (m == 12), 1 if m == 12 else m + 1, 1)
            as_of = nxt - timedelta(days=1)
        out.append((f"{rd.year:04d}-{m:02d}", as_of.isoformat()))
    return out


def monthly_snapshots(ledger: DataFrame, budgets: DataFrame, report_date: str | date,
                      daily: DataFrame | None = None) -> DataFrame:
    """Headline metrics as of each month end of the year, plus a total row each.

    All snapshots come from one plan: the as-of dates are a column, so the
    ledger is scanned and aggregated once (the total rows reuse that exchange).
    """
    dates = [d for _, d in snapshot_dates(report_date)]
    m = metrics_table(ledger, budgets, dates, daily)
    label = F.date_format("as_of", "yyyy-MM")
    per_provider = m.select(
        label.alias("snapshot"), "provider", F.col("as_of").alias("snap_as_of"),
        F.col("mtd").cast("double").alias("mtd"), F.col("ytd").cast("double").alias("ytd"),
        "burn", "utilization", "alert")
    totals = portfolio_totals(m).select(
        label.alias("snapshot"), F.lit("(total)").alias("provider"), F.col("as_of").alias("snap_as_of"),
        F.col("month_total").alias("mtd"), F.col("ytd_total").alias("ytd"), F.col("burn_total").alias("burn"),
        F.lit(None).cast("double").alias("utilization"), F.lit(None).cast("boolean").alias("alert"))
    return per_provider.unionByName(totals)


ALERT_HEADER = ":rotating_light: *Cloud budget alerts*"


def budget_alerts(metrics: DataFrame) -> DataFrame:
    """One message line per alerting provider plus one digest; none without alerts.

    The digest gathers at most one line per known provider, so collecting
    the lines into one row is bounded by the provider catalogue.
    """
    alerting = metrics.filter(F.col("alert"))
    line = F.format_string(
        "• *%s*: projected %s / budget %s (%s%% utilization)",
        display_name(F.col("provider")),
        F.format_string("%.0f", F.bround("projected_total", 0)),
        F.format_string("%.0f", F.bround("annual_budget", 0)),
        F.format_string("%.1f", F.bround(F.col("utilization") * 100, 1)))
    lines = alerting.select(F.lit("line").alias("kind"), "provider", line.alias("message"),
                            provider_order(F.col("provider")).alias("ord"))
    digest = (lines.groupBy().agg(F.array_sort(F.collect_list(F.struct("ord", "message"))).alias("ls"),
                                  F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 0)
              .select(F.lit("digest").alias("kind"), F.lit(None).cast("string").alias("provider"),
                      F.concat(F.lit(ALERT_HEADER + "\n"),
                               F.array_join(F.transform("ls", lambda x: F.concat(x["message"], F.lit("\n"))), ""))
                      .alias("message")))
    return lines.drop("ord").unionByName(digest)


# Workbook figures per provider, in sheet order: (label, metric column).
REPORT_FIGURES = [
    ("Last month's average daily spend", "last_month_avg"),
    ("Monthly spend (month-to-date)", "mtd"),
    ("This month projected (full month)", "projected"),
    ("Yearly spend based on this month", "yearly"),
    ("YTD", "ytd"),
    ("(burn rate) Total spend on 31 Dec", "burn"),
    ("This month's daily average over one year", "daily_avg_over_year"),
]

# Extra workbook figures for providers with a budget.
BUDGET_FIGURES = [
    ("Annual budget", "annual_budget"),
    ("Projected year total", "burn"),
    ("Budget utilization", "utilization"),
    ("Budget alert", "alert"),
    ("Months until budget exhausted", "months_until_exhausted"),
]


def report_lines(metrics: DataFrame) -> DataFrame:
    """The workbook content as a long table: 7 figures, 5 more with a budget."""
    entries = []
    for seq, (label, col) in enumerate(REPORT_FIGURES + BUDGET_FIGURES, start=1):
        if col == "alert":
            value = F.lit(None).cast("double")
            text = F.when(F.col("alert"), F.lit("YES")).otherwise(F.lit("no"))
        else:
            value, text = F.col(col).cast("double"), F.lit(None).cast("string")
        entries.append(F.struct(F.lit(seq).alias("seq"), F.lit(label).alias("label"),
                                value.alias("value"), text.alias("text")))
    return (metrics.select("provider", display_name(F.col("provider")).alias("display_name"),
                           F.col("annual_budget").isNotNull().alias("has_budget"),
                           F.inline(F.array(*entries)))
            .filter((F.col("seq") <= len(REPORT_FIGURES)) | F.col("has_budget"))
            .select("provider", "display_name", F.col("seq").cast("int").alias("seq"), "label", "value", "text"))
