"""Jobs over a folder of landed billing tables.

Each job takes a session and the folder that holds the landed Parquet
tables (``spend_ledger``, ``budget_records``, ``gcp_billing_export``, ...),
runs one operator or pipeline over the whole tables and returns its result
as a DataFrame. Keyword arguments carry the job's parameters; their
defaults reproduce the standard report (as of 2026-05-10, refresh day
2026-06-20).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.operators import audits
from burnrate.operators import aws_items as aws
from burnrate.operators import breakdown as bd
from burnrate.operators import budgets as bud
from burnrate.operators import feeds
from burnrate.operators import ledger as led
from burnrate.operators import gcp_export as gcp
from burnrate.operators import metrics as met
from burnrate.operators import views
from burnrate.operators import workloads as wl
from burnrate.plans import ledger_table as lt
from burnrate.plans import manual_import as mi
from burnrate.plans import refresh as rf
from burnrate.plans import reports as rep
from burnrate.session import work_dir
from burnrate.sources import billing_csv as csv
from burnrate.sources import json_io as js
from burnrate.streaming import drop_folder as drop
from burnrate.streaming import gcp_export_stream as gstream
from burnrate.sources import workload_store as ws
from burnrate.sources.tables import read_ledger_table, read_table

REPORT_AS_OF = "2026-05-10"
REFRESH_TODAY = "2026-06-20"
WORKLOAD_VIEWS = ("gcp", "gcp-projects", "aws")

_log = logging.getLogger(__name__)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger_table(spark, tables_dir)


def _run_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """A new folder for this run's output, below ``out_dir`` if one is given."""
    return rf.run_dir(out_dir) if out_dir else work_dir(spark, purpose)


def _budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bud.upsert_budgets(read_table(spark, tables_dir, "budget_records"))


def _metrics(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return met.provider_metrics(_ledger(spark, tables_dir), _budgets(spark, tables_dir), as_of)


# --- budgets -----------------------------------------------------------------

def upsert_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current budget per provider and year from the saved settings."""
    return _budgets(spark, tables_dir)


def budget_history(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """The budget in force per provider and day of a year, with the utilization on that day."""
    return bud.budget_history(read_table(spark, tables_dir, "budget_records"), met.daily_totals(_ledger(spark, tables_dir)), year)


# --- headline metrics --------------------------------------------------------

def period_totals(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Month to date, previous month, year to date and data days per provider."""
    t = met.period_totals(met.daily_totals(_ledger(spark, tables_dir)), [as_of])
    return t.select("provider", "as_of", *[t[c].cast("double").alias(c) for c in ("mtd", "prev_month_total", "ytd")],
                    "days_with_data")


def month_run_rate(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Current-month daily average, projection, yearly run rate, last month's average."""
    r = met.run_rates(met.period_totals(met.daily_totals(_ledger(spark, tables_dir)), [as_of]))
    return r.select("provider", "data_days", "days_in_month", "avg_daily", "projected", "yearly",
                    "last_month_avg", "daily_avg_over_year")


def year_end_burn(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Projected spend by 31 December at the year-to-date daily rate."""
    r = met.run_rates(met.period_totals(met.daily_totals(_ledger(spark, tables_dir)), [as_of]))
    return r.select("provider", r["ytd"].cast("double").alias("ytd"), "doy", "rem", "rate", "burn")


def attach_budget(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Each provider's budget for the as-of year, billing cadence and unit."""
    m = met.metrics_table(_ledger(spark, tables_dir), _budgets(spark, tables_dir), [as_of])
    return m.select("provider", "year", "annual_budget", "alert_threshold", "monthly_billed", "unit")


def budget_utilization(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Projected year total against budget: utilization, remaining, alert."""
    m = _metrics(spark, tables_dir, as_of).filter("annual_budget is not null")
    return m.select("provider", "annual_budget", "alert_threshold", m["burn"].alias("projected_total"),
                    "utilization", "remaining", "alert")


def budget_runway(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Months and days until each budget runs out, and the date it does."""
    m = _metrics(spark, tables_dir, as_of).filter("annual_budget is not null")
    return m.select("provider", "months_until_exhausted", "days_until_exhausted", "exhausted_date")


def provider_metrics(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The headline report row per provider."""
    return _metrics(spark, tables_dir, as_of)


def monthly_forecast_series(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Twelve monthly points per provider with a running total."""
    return met.monthly_forecast_series(_ledger(spark, tables_dir), as_of)


def weekly_series(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Saturday-to-Friday weekly spend of daily-billed providers."""
    return met.weekly_series(_ledger(spark, tables_dir), as_of)


def amortized_weekly_series(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Weekly spend of monthly-billed providers, invoices spread over their days."""
    return met.amortized_weekly_series(_ledger(spark, tables_dir), as_of)


def service_breakdown(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Year-to-date and month spend per service, ranked."""
    return met.service_breakdown(_ledger(spark, tables_dir), as_of)


def portfolio_totals(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Money totals across providers and the alert count."""
    return met.portfolio_totals(_metrics(spark, tables_dir, as_of))


def monthly_snapshots(spark: SparkSession, tables_dir: str, report_date: str = REPORT_AS_OF) -> DataFrame:
    """Headline metrics at each month end of the year and at the report date."""
    return met.monthly_snapshots(_ledger(spark, tables_dir), _budgets(spark, tables_dir), report_date)


def budget_alerts(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Alert lines and the digest for providers over threshold; the digest goes to the folder ``alerts``."""
    out = out_dir or work_dir(spark, "budget-alerts")
    m = met.metrics_table(_ledger(spark, tables_dir), _budgets(spark, tables_dir), [as_of])
    alerts = rf.stage_any(spark, met.budget_alerts(m), out, "messages")
    rep.deliver_alerts(spark, alerts, f"{out}/alerts")
    return alerts


def report_lines(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Workbook figures per provider as a long table, also written as CSV to the folder ``report_lines``."""
    out = out_dir or work_dir(spark, "report-lines")
    lines = rf.stage_any(spark, met.report_lines(_metrics(spark, tables_dir, as_of)), out, "lines")
    rep.write_report_lines(lines, as_of, f"{out}/report_lines")
    return lines


# --- workload cost store and report -------------------------------------------

def _workload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = ws.load_workload_rows(read_table(spark, tables_dir, "workload_store_lines"))
    return rows


def workload_jsonl_io(spark: SparkSession, tables_dir: str, strict: bool = False,
                      out_dir: str | None = None) -> DataFrame:
    """Load the store, quarantine invalid lines and write it back per view, sorted and rounded."""
    rows, quarantine = ws.load_workload_rows(read_table(spark, tables_dir, "workload_store_lines"), strict=strict)
    out = _run_dir(spark, out_dir, "workload-store")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    ws.write_workload_store(rows, f"{out}/store")
    return rows


def compact_workload_rows(spark: SparkSession, tables_dir: str, n: int = wl.COMPACT_ITEMS_PER_DAY) -> DataFrame:
    """Stored rows summed per day, group and item, top n kept and the rest folded."""
    return wl.compact_workload_rows(_workload_rows(spark, tables_dir), n)


def workload_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and gross per workload group, ranked within each view."""
    return wl.workload_group_totals(_workload_rows(spark, tables_dir))


def cost_per_active_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days and cost per active day per workload group."""
    return wl.cost_per_active_day(_workload_rows(spark, tables_dir))


def top_items_with_other(spark: SparkSession, tables_dir: str, n: int = wl.REPORT_TOP_ITEMS) -> DataFrame:
    """Top items per group and per view with the remainder as Other."""
    return wl.top_items_with_other(_workload_rows(spark, tables_dir), n)


def workload_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cost per group and per view, zero days left out."""
    return wl.workload_daily_series(_workload_rows(spark, tables_dir))


def workload_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and gross per view and calendar month."""
    return wl.workload_monthly(_workload_rows(spark, tables_dir))


def workload_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and gross per view with date range, plus the overall row."""
    return wl.workload_totals(_workload_rows(spark, tables_dir))


def discount_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month x view grid of net, gross and saving for the latest 12 months, plus totals."""
    return wl.discount_savings(wl.workload_monthly(_workload_rows(spark, tables_dir)))


def workload_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload cost across views without the overlapping project view."""
    return wl.workload_headline(wl.workload_totals(_workload_rows(spark, tables_dir)))


def resource_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each positive top item in its scope's positive cost."""
    return wl.resource_shares(wl.top_items_with_other(_workload_rows(spark, tables_dir)))


def series_averages(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Mean and count of the points of each weekly spend and daily workload series."""
    ledger = _ledger(spark, tables_dir)
    return views.series_averages(met.weekly_series(ledger, as_of), met.amortized_weekly_series(ledger, as_of),
                                 wl.workload_daily_series(_workload_rows(spark, tables_dir)))


# --- dashboard views -----------------------------------------------------------

def top_spenders(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF, metric: str = "ytd") -> DataFrame:
    """Top eight services by YTD (or month) per provider, the rest folded."""
    return views.top_spenders(_ledger(spark, tables_dir), as_of, metric)


def budget_status(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Spent / at-risk / no-burn / partial-month flags per budgeted provider."""
    return views.budget_status(_metrics(spark, tables_dir, as_of))


def budget_trajectory(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Monthly running spend against budget per provider."""
    ledger = _ledger(spark, tables_dir)
    return views.budget_trajectory(met.monthly_forecast_series(ledger, as_of),
                                   met.provider_metrics(ledger, _budgets(spark, tables_dir), as_of))


# --- GCP billing export ----------------------------------------------------------

def _gcp_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gcp_billing_export")


_EXPORT_ROW_COLUMNS = ["usage_start_time", "project_id", "service", "sku", "cost_type", "cost"]


def _export_rows(df: DataFrame) -> DataFrame:
    return df.select("usage_start_time", df["project.id"].alias("project_id"),
                     df["service.description"].alias("service"), df["sku.description"].alias("sku"),
                     "cost_type", "cost")


def filter_period(spark: SparkSession, tables_dir: str, period: str | None = "2026-03",
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Export rows whose Pacific usage day falls in a window or month."""
    return _export_rows(gcp.filter_period(_gcp_export(spark, tables_dir), start, end, period))


def net_of_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net cost of each export row after committed-use and savings credits."""
    return gcp.net_of_credits(_gcp_export(spark, tables_dir))


def filter_by_label(spark: SparkSession, tables_dir: str, key: str = "team", value: str | None = "infra",
                    source: str = "labels") -> DataFrame:
    """Export rows carrying a label key (and value)."""
    return _export_rows(gcp.filter_by_label(_gcp_export(spark, tables_dir), key, value, source))


def filter_by_project(spark: SparkSession, tables_dir: str, projects: list[str] | None = None,
                      like: str | None = "%scale%") -> DataFrame:
    """Export rows of listed projects and/or matching project ids."""
    return _export_rows(gcp.filter_by_project(_gcp_export(spark, tables_dir), projects, like))


def attribute_by_label(spark: SparkSession, tables_dir: str, key: str = "job") -> DataFrame:
    """Each export row with a label's value as a grouping dimension."""
    return gcp.attribute_by_label(_gcp_export(spark, tables_dir), key)


def gcp_breakdown(spark: SparkSession, tables_dir: str, group_by: tuple[str, ...] = ("project", "job"),
                  **filters) -> DataFrame:
    """Net and gross per Pacific day and chosen keys."""
    return gcp.gcp_breakdown(_gcp_export(spark, tables_dir), group_by, **filters)


def gcp_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of GCP net spend per Pacific day and service."""
    return gcp.gcp_daily_spend(_gcp_export(spark, tables_dir))


def list_label_keys(spark: SparkSession, tables_dir: str, source: str = "labels") -> DataFrame:
    """Label keys in use with their gross cost and row count, top 500."""
    return gcp.list_label_keys(_gcp_export(spark, tables_dir), source)


def list_label_values(spark: SparkSession, tables_dir: str, key: str = gcp.JOB_LABEL,
                      source: str = "labels") -> DataFrame:
    """Values of one label key with their gross cost and row count, top 500."""
    return gcp.list_label_values(_gcp_export(spark, tables_dir), key, source)


def workload_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload rows of scale and performance CI jobs (view gcp)."""
    return gcp.workload_by_job(_gcp_export(spark, tables_dir))


def workload_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload rows of the scale-test projects (view gcp-projects)."""
    return gcp.workload_by_project(_gcp_export(spark, tables_dir))


# --- AWS line items ----------------------------------------------------------------

def _aws_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aws_line_items")


def filter_line_items(spark: SparkSession, tables_dir: str, include_refunds_credits: bool = False,
                      tags: dict | None = None, dimensions: dict | None = None) -> DataFrame:
    """Line items passing record-type, tag and dimension filters."""
    if tags is None:
        tags = {"team": ["infra", "release"]}
    if dimensions is None:
        dimensions = {"LINKED_ACCOUNT": ["730415926001", "730415926002"]}
    rows = aws.filter_line_items(_aws_items(spark, tables_dir), include_refunds_credits, tags, dimensions)
    return rows.select("line_item_id", "usage_start", "linked_account", "service", "record_type",
                       aws.metric_value("UnblendedCost").alias("unblended"))


def aws_breakdown(spark: SparkSession, tables_dir: str, metric: str = aws.DEFAULT_METRIC,
                  granularity: str = "DAILY", group_by: tuple[str, ...] = ("LINKED_ACCOUNT", "TAG:team"),
                  include_refunds_credits: bool = False, start: str | None = None, end: str | None = None) -> DataFrame:
    """One AWS metric per period and up to two keys, for usage days in ``[start, end)``."""
    return aws.aws_breakdown(_aws_items(spark, tables_dir), metric, granularity, group_by, include_refunds_credits,
                             start=start, end=end)


def aws_daily_spend(spark: SparkSession, tables_dir: str, metric: str = aws.DEFAULT_METRIC,
                    include_refunds_credits: bool = False) -> DataFrame:
    """Ledger rows of AWS spend per UTC day and service."""
    return aws.aws_daily_spend(_aws_items(spark, tables_dir), metric, include_refunds_credits)


def list_tag_values(spark: SparkSession, tables_dir: str, key: str | None = "team",
                    search: str | None = None) -> DataFrame:
    """Sorted distinct values of a tag (or the tag keys)."""
    return aws.list_tag_values(_aws_items(spark, tables_dir), key, search)


def workload_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload rows of the scale-test AWS accounts (view aws)."""
    accounts = read_table(spark, tables_dir, "aws_accounts")
    return aws.workload_by_account(_aws_items(spark, tables_dir), accounts, aws.scale_accounts(accounts))


# --- provider feeds -------------------------------------------------------------------

def _gcp_feed(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return gcp.gcp_daily_spend(_gcp_export(spark, tables_dir), start, end)


def _aws_feed(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return aws.aws_daily_spend(_aws_items(spark, tables_dir), start=start, end=end)


def _do_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.digitalocean_monthly_spend(read_table(spark, tables_dir, "do_invoices"),
                                            read_table(spark, tables_dir, "do_invoice_summaries"))


def _ibm_feed(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return feeds.ibm_monthly_spend(read_table(spark, tables_dir, "ibm_usage_reports"), start, end)


def _fastly_feed(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return feeds.fastly_daily_usage(read_table(spark, tables_dir, "fastly_stats"), start, end)


def flatten_aws_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed cost-query responses as one row per period and group."""
    return feeds.flatten_aws_results(read_table(spark, tables_dir, "aws_cost_responses"))


def invoice_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice summary's gross split by product, overages and remainder."""
    return feeds.invoice_product_lines(read_table(spark, tables_dir, "do_invoice_summaries"))


def digitalocean_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DigitalOcean invoices as monthly ledger rows."""
    return _do_feed(spark, tables_dir)


def ibm_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IBM billable cost per month and resource."""
    return _ibm_feed(spark, tables_dir)


def fastly_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily CDN bandwidth in GB."""
    return _fastly_feed(spark, tables_dir)


# --- ledger merges and refreshes ---------------------------------------------------------

def upsert_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with daily CDN usage upserted (every stored copy of a key replaced)."""
    return led.upsert_spend(_ledger(spark, tables_dir), _fastly_feed(spark, tables_dir))


def replace_spend_range(spark: SparkSession, tables_dir: str, provider: str = "gcp",
                        start: str = "2026-04-01", end: str = "2026-07-01") -> DataFrame:
    """The ledger with one provider's window replaced by freshly computed rows."""
    return led.replace_spend_range(_ledger(spark, tables_dir), _gcp_feed(spark, tables_dir, start, end),
                                   provider, start, end)


def covering_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-month window covering the DigitalOcean monthly rows."""
    return led.covering_month_range(_do_feed(spark, tables_dir))


def _ledger_table(spark: SparkSession, tables_dir: str, work: str) -> str:
    """The ledger table of a work folder, begun from the stored snapshot if the folder has none yet."""
    path = f"{work}/ledger"
    lt.create_ledger(_ledger(spark, tables_dir), path)
    return path


def _report_counts(spark: SparkSession, counts: dict[str, int], work: str) -> None:
    """Add one line with a refresh's row counts to the folder ``refresh_counts``."""
    (_count_row(spark, **counts).withColumn("refreshed_at", F.current_timestamp())
     .write.mode("append").json(f"{work}/refresh_counts"))


def _count_row(spark: SparkSession, **counts: int) -> DataFrame:
    return spark.range(1).select(*[F.lit(int(v)).cast("bigint").alias(n) for n, v in counts.items()])


def gcp_spend_refresh(spark: SparkSession, tables_dir: str, start: str = "2026-04-01",
                      end: str = "2026-07-01") -> DataFrame:
    """Refresh the GCP window of the ledger table; report removed, added, rows after."""
    work = work_dir(spark, "gcp-refresh")
    path = _ledger_table(spark, tables_dir, work)
    c = rf.replace_window(spark, path, _gcp_feed(spark, tables_dir, start, end), ["gcp"], start, end, work)
    return _count_row(spark, removed=c["removed"], added=c["added"], rows_after=lt.read_ledger(spark, path).count())


def aws_spend_refresh(spark: SparkSession, tables_dir: str, start: str = "2026-04-01",
                      end: str = "2026-07-01", out_dir: str | None = None) -> DataFrame:
    """Refresh the AWS window of the ledger table and report the row counts; returns the new ledger."""
    work = out_dir or work_dir(spark, "aws-refresh")
    path = _ledger_table(spark, tables_dir, work)
    counts = rf.replace_window(spark, path, _aws_feed(spark, tables_dir, start, end), ["aws"], start, end, work)
    _report_counts(spark, counts, work)
    return lt.read_ledger(spark, path)


def digitalocean_spend_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the DigitalOcean months covered by the current invoices and report the row counts; returns the new ledger."""
    work = out_dir or work_dir(spark, "do-refresh")
    path = _ledger_table(spark, tables_dir, work)
    fresh = rf.stage(spark, _do_feed(spark, tables_dir), work, "do")
    window, counts = rf.covering_window(fresh), {"removed": 0, "added": 0}
    if window is not None:
        counts = rf.replace_window(spark, path, fresh, ["digitalocean"], window[0], window[1], work)
    _report_counts(spark, counts, work)
    return lt.read_ledger(spark, path)


def ibm_spend_refresh(spark: SparkSession, tables_dir: str, start: str = "2026-01-15",
                      end: str = "2026-07-01") -> DataFrame:
    """Replace whole months of IBM rows in the widened window; returns the new ledger."""
    work = work_dir(spark, "ibm-refresh")
    path = _ledger_table(spark, tables_dir, work)
    s, e = led.widen_to_months(start, end)
    rf.replace_window(spark, path, _ibm_feed(spark, tables_dir, s, e), feeds.IBM_PROVIDERS, s, e, work)
    return lt.read_ledger(spark, path)


def fastly_usage_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert daily CDN usage into the ledger table; report the counts."""
    work = work_dir(spark, "fastly-refresh")
    path = _ledger_table(spark, tables_dir, work)
    c = rf.upsert_rows(spark, path, _fastly_feed(spark, tables_dir), work)
    return _count_row(spark, incoming=c["incoming"], added=c["added"], updated=c["updated"],
                      rows_after=lt.read_ledger(spark, path).count())


def _feeds(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [feed(spark, tables_dir) for feed in (_gcp_feed, _aws_feed, _do_feed, _ibm_feed, _fastly_feed)]


def ledger_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the whole ledger from every provider feed."""
    path = f"{work_dir(spark, 'backfill')}/ledger"
    rf.backfill_ledger(path, _feeds(spark, tables_dir))
    led_rows = lt.read_ledger(spark, path)
    return led_rows.withColumn("amount", led_rows["amount"].cast("double"))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored ledger differs from all provider feeds, by month and service."""
    stored = _ledger(spark, tables_dir).where(F.col("provider").isin("gcp", "aws", "digitalocean", "fastly", *feeds.IBM_PROVIDERS))
    return audits.reconcile_ledger(stored, rf.union_feeds(_feeds(spark, tables_dir)))


def late_charge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's cloud cost was known at its end, a month later, and in the end."""
    return audits.late_charges(_gcp_export(spark, tables_dir), _aws_items(spark, tables_dir))


def cost_change_drivers(spark: SparkSession, tables_dir: str, old_month: str = "2026-04", new_month: str = "2026-05") -> DataFrame:
    """How far usage and price explain the change of cost between two months, per project and SKU."""
    return audits.cost_change_drivers(_gcp_export(spark, tables_dir), old_month, new_month)


def label_value_breakdown(spark: SparkSession, tables_dir: str, labels: str = "team", system: str = "team",
                          project: str = "owner-team") -> DataFrame:
    """Daily cost per value of a label key, as each label source attributes it; the key may differ by source."""
    return audits.label_value_breakdown(_gcp_export(spark, tables_dir), {"labels": labels, "system": system, "project": project})


def refresh_ledger(spark: SparkSession, tables_dir: str, ledger_path: str, today: str, work: str) -> None:
    """Recompute every provider's recent window from its feed and merge it into the ledger."""
    start, end = rf.refresh_window(today)
    rf.replace_window(spark, ledger_path, _gcp_feed(spark, tables_dir, start, end), ["gcp"], start, end, work)
    rf.replace_window(spark, ledger_path, _aws_feed(spark, tables_dir, start, end), ["aws"], start, end, work)
    s, e = led.widen_to_months(start, end)
    rf.replace_window(spark, ledger_path, _ibm_feed(spark, tables_dir, s, e), feeds.IBM_PROVIDERS, s, e, work)
    do_rows = rf.stage(spark, _do_feed(spark, tables_dir), work, "do")
    window = rf.covering_window(do_rows)
    if window is not None:
        rf.replace_window(spark, ledger_path, do_rows, ["digitalocean"], window[0], window[1], work)
    rf.upsert_rows(spark, ledger_path, _fastly_feed(spark, tables_dir, start, end), work)


# --- ad-hoc breakdowns -----------------------------------------------------------------

def breakdown_shares(spark: SparkSession, tables_dir: str,
                     group_by: tuple[str, ...] = ("project", "service")) -> DataFrame:
    """Net GCP cost per key combination with percent shares and a TOTAL row."""
    rows = gcp.gcp_breakdown(_gcp_export(spark, tables_dir), group_by)
    return bd.breakdown_shares(rows, [f"key{i}" for i in range(1, len(group_by) + 1)], "net")


def export_breakdown_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly AWS cost per service written as CSV and read back as text."""
    rows = aws.aws_breakdown(_aws_items(spark, tables_dir), granularity="MONTHLY", group_by=["SERVICE"])
    path = f"{_run_dir(spark, out_dir, 'breakdown-csv')}/breakdown.csv"
    bd.export_breakdown_csv(rows, "period_start", [("service", "key1")], "amount", rows["unit"], path)
    return bd.read_breakdown_csv(spark, path)


def gcp_cost_query(spark: SparkSession, tables_dir: str, period: str | None = "2026-05",
                   project_like: str | None = "%scale%", group_by: tuple[str, ...] = ("project", "sku"),
                   out_dir: str | None = None, **filters) -> DataFrame:
    """Ad-hoc GCP question: filter, break down per day, export CSV, rank key totals by share.

    ``filters`` are those of ``gcp_breakdown``: start and end (with period
    None), projects, label_key, label_val and label_source.
    """
    rows = gcp.gcp_breakdown(_gcp_export(spark, tables_dir), group_by, period=period, project_like=project_like, **filters)
    out = _run_dir(spark, out_dir, "gcp-query")
    rows = rf.stage_any(spark, rows, out, "breakdown")
    keys = [(k, f"key{i}") for i, k in enumerate(group_by, start=1)]
    bd.export_breakdown_csv(rows, "date", keys, "net", F.lit("USD"), f"{out}/breakdown.csv")
    return bd.breakdown_shares(rows, [k for _, k in keys], "net")


def aws_cost_query(spark: SparkSession, tables_dir: str, metric: str = aws.DEFAULT_METRIC,
                   granularity: str = "MONTHLY", group_by: tuple[str, ...] = ("SERVICE", "TAG:team"),
                   include_refunds_credits: bool = True, out_dir: str | None = None,
                   start: str | None = None, end: str | None = None, tags: dict[str, list[str]] | None = None,
                   dimensions: dict[str, list[str]] | None = None) -> DataFrame:
    """Ad-hoc AWS question: filter, break down per month, export CSV, rank totals by share."""
    rows = aws.aws_breakdown(_aws_items(spark, tables_dir), metric, granularity, group_by, include_refunds_credits,
                             tags, dimensions, start, end)
    out = _run_dir(spark, out_dir, "aws-query")
    rows = rf.stage_any(spark, rows, out, "breakdown")
    keys = [(k, f"key{i}") for i, k in enumerate(group_by, start=1)]
    bd.export_breakdown_csv(rows, "period_start", keys, "amount", rows["unit"], f"{out}/breakdown.csv")
    return bd.breakdown_shares(rows, [k for _, k in keys], "amount")


# --- scheduled jobs and documents ----------------------------------------------------------

def spend_report_run(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """The scheduled report: publish every table, document and alert; one summary row per provider."""
    out = out_dir or work_dir(spark, "report")
    return rep.spend_report_run(spark, _ledger(spark, tables_dir), _budgets(spark, tables_dir), as_of, out)


def dashboard_document(spark: SparkSession, tables_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The nested dashboard JSON: one document per provider plus the totals document."""
    ledger, budgets = _ledger(spark, tables_dir), _budgets(spark, tables_dir)
    daily = rf.stage_any(spark, met.daily_totals(ledger), work_dir(spark, "dashboard"), "daily")
    metrics = met.provider_metrics(ledger, budgets, as_of, daily)
    weekly = met.weekly_series(ledger, as_of, daily).unionByName(met.amortized_weekly_series(ledger, as_of, daily))
    return rep.dashboard_documents(metrics, met.monthly_forecast_series(ledger, as_of, daily), weekly,
                                   met.service_breakdown(ledger, as_of), met.portfolio_totals(metrics),
                                   met.monthly_snapshots(ledger, budgets, as_of, daily))


def scheduled_refresh(spark: SparkSession, tables_dir: str, today: str = REFRESH_TODAY,
                      out_dir: str | None = None) -> DataFrame:
    """The daily job: refresh every provider's recent window, then run the report as of today."""
    work = out_dir or work_dir(spark, "scheduled")
    path = _ledger_table(spark, tables_dir, work)
    refresh_ledger(spark, tables_dir, path, today, work)
    ledger = lt.read_ledger(spark, path)
    rep.spend_report_run(spark, ledger, _budgets(spark, tables_dir), today, f"{work}/report")
    return ledger.withColumn("amount", ledger["amount"].cast("double"))


def workload_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested workload report: one JSON document per view."""
    rows = rf.stage_any(spark, _workload_rows(spark, tables_dir), work_dir(spark, "workload-document"), "rows")
    return rep.workload_documents(rows)


def _fresh_view(spark: SparkSession, tables_dir: str, view: str, start: str, end: str) -> DataFrame:
    if view == "gcp":
        return gcp.workload_by_job(_gcp_export(spark, tables_dir), start=start, end=end)
    if view == "gcp-projects":
        return gcp.workload_by_project(_gcp_export(spark, tables_dir), start=start, end=end)
    if view == "aws":
        accounts = read_table(spark, tables_dir, "aws_accounts")
        return aws.workload_by_account(_aws_items(spark, tables_dir), accounts, aws.scale_accounts(accounts),
                                       start=start, end=end)
    raise ValueError(f"unknown workload view {view!r}")


def refresh_workload_window(spark: SparkSession, tables_dir: str, view: str = "gcp", start: str = "2026-05-01",
                            end: str = "2026-07-01") -> DataFrame:
    """The stored workload rows with one view's window replaced by fresh compacted rows."""
    stored = _workload_rows(spark, tables_dir)
    return led.refresh_workload_window(stored, _fresh_view(spark, tables_dir, view, start, end), view, start, end)


def workload_collect_refresh(spark: SparkSession, tables_dir: str, today: str = REFRESH_TODAY,
                             out_dir: str | None = None, collect: Sequence[str] = WORKLOAD_VIEWS) -> DataFrame:
    """Daily workload refresh: collect views for the recent window, merge, store, report.

    Views left out of ``collect`` keep their stored rows; with none, only the
    report is built again. Each run writes a folder of its own below ``out_dir``.
    """
    work = _run_dir(spark, out_dir, "workload-refresh")
    start, end = rf.refresh_window(today)
    merged = _workload_rows(spark, tables_dir).select(*ws.WORKLOAD_COLUMNS)
    for view in collect:
        merged = led.refresh_workload_window(merged, _fresh_view(spark, tables_dir, view, start, end),
                                             view, start, end)
    merged = rf.stage_any(spark, merged, work, "merged")
    ws.write_workload_store(merged, f"{work}/store")
    rep.workload_documents(merged).write.mode("errorifexists").json(f"{work}/report")
    return merged


# --- CSV drop folder ------------------------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_drop_lines")


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed CSV amount cell as an exact number or rejected."""
    return csv.clean_amounts(_landed(spark, tables_dir))


def clean_dates(spark: SparkSession, tables_dir: str, period: str | None = None) -> DataFrame:
    """Each kept landed CSV date cell as a date, or failed."""
    return csv.clean_dates(_landed(spark, tables_dir), period)


def import_billing_csv(spark: SparkSession, tables_dir: str, period: str | None = None, currency: str = "USD") -> DataFrame:
    """Every landed billing CSV file as spend rows under its folder's profile."""
    return csv.import_billing_csv(_landed(spark, tables_dir), period, currency=currency)


def rollup_daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file sums by day and service of every importable landed file."""
    r = csv.rollup_daily_service(csv.spend_lines(_landed(spark, tables_dir)))
    return r.select("file_id", "date", "service", "amount", "currency", "line_count")


def ingest_drop_folder(spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str | None = None, by_landing: bool = False,
                       max_files: int | None = None) -> DataFrame:
    """Stream the CSV files below ``landing_root`` into the ledger table, in landing order; returns the ledger.

    A file that cannot be imported stops the import. It is logged and listed
    in the folder ``failed``; the files before it stay merged. Run again on
    the same ``out_dir``, the job takes only files that are new.
    """
    work = out_dir or work_dir(spark, "ingest")
    path = _ledger_table(spark, tables_dir, work)
    drop.start_drop_folder_stream(spark, landing_root, work, f"{work}/checkpoint", by_landing=by_landing, max_files=max_files).awaitTermination()
    try:
        drop.merge_files(spark, path, work)
    except drop.ImportFailed as stopped:
        _log.warning("%s", stopped)
    return lt.read_ledger(spark, path)


def manual_csv_import(spark: SparkSession, tables_dir: str, folder: str = "gcp", period: str | None = "2026-05", currency: str = "EUR",
                      out_dir: str | None = None) -> DataFrame:
    """Import one folder's landed files by hand, with a month for undated lines and a currency; returns the ledger."""
    work = out_dir or work_dir(spark, "manual-import")
    path = _ledger_table(spark, tables_dir, work)
    mi.import_by_hand(spark, _landed(spark, tables_dir).where(F.col("folder") == folder), path, work, period, currency)
    return lt.read_ledger(spark, path)


def import_usage_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Daily spend per service of one Azure usage export, however large the file."""
    return mi.daily_spend_of_large_file(spark, path, "azure", _run_dir(spark, out_dir, "usage-export"))


# --- JSON documents and the export stream ------------------------------------------------------

def spend_json_io(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the ledger as JSON per provider and load it back."""
    path = f"{_run_dir(spark, out_dir, 'spend-json')}/spend"
    js.write_spend_json(_ledger(spark, tables_dir), path)
    return js.read_spend_json(spark, path)


def gcp_export_stream_spend(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the billing export into a maintained daily net-spend table; returns the table."""
    work = out_dir or work_dir(spark, "export-stream")
    source = _gcp_export(spark, tables_dir)
    table = f"{work}/daily"
    gstream.init_daily_table(spark, table)
    # A file stream needs a pattern; this one fits only the table itself, be it one file or a folder of part files.
    query = gstream.start_export_stream(spark, f"{tables_dir.rstrip('/')}/gcp_billing_export[.]parquet", source.schema,
                                        table, f"{work}/checkpoint", work,
                                        max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return gstream.read_daily_table(spark, table)
