"""Provider feeds turned into ledger rows or cost rows.

Each feed reads landed API responses (nested arrays and structs) and
flattens them with ``explode`` / ``posexplode``; repeated fetches are
resolved with ``max_by`` over the fetch time inside one aggregation, so
no feed needs a window or a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnrate.functions.columns import MONEY, loose_number, trim_all, utc_date, utc_midnight

# --- AWS cost responses ---------------------------------------------------------


def _response_amount(mv: Column) -> Column:
    text = trim_all(mv["Amount"])
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))


def _period_bound(text: Column) -> Column:
    """Dates become midnight UTC; timestamps are read as given."""
    t = trim_all(text)
    return F.when(F.length(t) == 10, utc_midnight(F.try_to_date(t, "yyyy-MM-dd"))).otherwise(t.try_cast("timestamp"))


def flatten_aws_results(responses: DataFrame) -> DataFrame:
    """One row per response period and group holding the requested metric.

    Ungrouped responses give one row from the period total (group_index
    -1); grouped ones give one row per group, duplicates kept apart by
    their position.
    """
    periods = responses.select("response_id", "metric", "group_by",
                               F.explode("ResultsByTime").alias("r"))
    base = [F.col("response_id"), _period_bound(F.col("r.TimePeriod.Start")).alias("period_start"),
            _period_bound(F.col("r.TimePeriod.End")).alias("period_end")]
    totals = (periods.filter(F.size("group_by") == 0)
              .select(*base, F.lit(-1).alias("group_index"), F.lit(None).cast("string").alias("key1"),
                      F.lit(None).cast("string").alias("key2"),
                      F.try_element_at(F.col("r.Total"), F.col("metric")).alias("mv"),
                      F.col("r.Estimated").alias("estimated")))
    groups = (periods.filter(F.size("group_by") > 0)
              .select(*base, F.posexplode("r.Groups").alias("group_index", "g"), F.col("metric"),
                      F.col("r.Estimated").alias("estimated"))
              .select("response_id", "period_start", "period_end", "group_index",
                      F.get(F.col("g.Keys"), 0).alias("key1"), F.get(F.col("g.Keys"), 1).alias("key2"),
                      F.try_element_at(F.col("g.Metrics"), F.col("metric")).alias("mv"), "estimated"))
    rows = totals.unionByName(groups).filter(F.col("mv").isNotNull())
    return rows.select("response_id", "period_start", "period_end", F.col("group_index").cast("int"),
                       "key1", "key2", _response_amount(F.col("mv")).alias("amount"),
                       _response_amount(F.col("mv")).alias("gross"), F.col("mv.Unit").alias("unit"),
                       "estimated")


# --- DigitalOcean invoices ------------------------------------------------------

# Label of items without a name, and of the overage and remainder lines.
UNNAMED_PRODUCT = "Product charges"
OVERAGES = "Overages"
UNEXPLAINED = "(other)"

# Gap between gross and the listed lines above which a remainder line is added.
REMAINDER_TOLERANCE = 0.005


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """The latest fetch of each invoice summary, with its gross charge."""
    latest = summaries.groupBy("invoice_uuid").agg(
        F.max_by(F.struct("product_charges", "overages"), "fetched_at").alias("s"))
    return latest.select(
        "invoice_uuid", F.col("s.product_charges.items").alias("items"),
        loose_number(F.col("s.overages.amount")).alias("overage"),
        (loose_number(F.col("s.product_charges.amount")) + loose_number(F.col("s.overages.amount"))).alias("gross"))


def invoice_product_lines(summaries: DataFrame) -> DataFrame:
    """Each invoice's gross split by product, plus overages and an unexplained remainder."""
    latest = latest_summaries(summaries)
    name = trim_all(F.col("i.name"))
    items = (latest.select("invoice_uuid", F.explode("items").alias("i"))
             .select("invoice_uuid",
                     F.when(F.coalesce(name, F.lit("")) == "", F.lit(UNNAMED_PRODUCT)).otherwise(name).alias("product"),
                     loose_number(F.col("i.amount")).alias("amount")))
    overages = latest.filter(F.col("overage") != 0).select(
        "invoice_uuid", F.lit(OVERAGES).alias("product"), F.col("overage").alias("amount"))
    lines = items.unionByName(overages).groupBy("invoice_uuid", "product").agg(F.sum("amount").alias("amount"))
    per_invoice = lines.groupBy("invoice_uuid").agg(F.sum("amount").alias("line_sum"))
    other = (latest.join(per_invoice, "invoice_uuid")
             .select("invoice_uuid", F.lit(UNEXPLAINED).alias("product"),
                     (F.col("gross") - F.col("line_sum")).alias("amount"))
             .filter(F.abs(F.col("amount")) > REMAINDER_TOLERANCE))
    # An item may itself carry the remainder's name.
    return lines.unionByName(other).groupBy("invoice_uuid", "product").agg(F.sum("amount").alias("amount"))


def _month_date(period: Column) -> Column:
    p = trim_all(period)
    return F.when(p.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(p, F.lit("-01")), "yyyy-MM-dd"))


def digitalocean_monthly_spend(invoices: DataFrame, summaries: DataFrame,
                               include_preview: bool = False) -> DataFrame:
    """Invoices as ledger rows dated the 1st, split by product where a summary allows."""
    inv = invoices if include_preview else invoices.filter(~F.col("is_preview"))
    inv = inv.select(trim_all(F.col("invoice_uuid")).alias("uuid"), F.col("invoice_uuid"),
                     _month_date(F.col("invoice_period")).alias("date"),
                     loose_number(F.col("amount")).alias("invoice_amount")).filter(F.col("date").isNotNull())
    lines = invoice_product_lines(summaries)
    has_lines = lines.groupBy("invoice_uuid").agg(F.max(F.lit(True)).alias("has_lines"))
    info = latest_summaries(summaries).select("invoice_uuid", "gross").join(has_lines, "invoice_uuid", "left")
    joined = inv.join(info, "invoice_uuid", "left")
    blank_or_missing = (F.col("uuid") == "") | F.col("gross").isNull()
    unsplit = (joined.filter(blank_or_missing | F.col("has_lines").isNull())
               .select("date", F.lit("").alias("service"),
                       F.when(blank_or_missing, F.col("invoice_amount")).otherwise(F.col("gross")).alias("amount")))
    split = (joined.filter(~blank_or_missing & F.col("has_lines"))
             .select("invoice_uuid", "date")
             .join(lines.filter(F.col("amount") != 0), "invoice_uuid")
             .select("date", F.col("product").alias("service"), "amount"))
    rows = unsplit.unionByName(split).groupBy("date", "service").agg(F.sum("amount").alias("amount"))
    return rows.select(F.lit("digitalocean").alias("provider"), "date", "service", "amount",
                       F.lit("USD").alias("currency"))


# --- IBM usage reports -----------------------------------------------------------

IBM_PROVIDERS = ["ibm-power", "ibm-z"]


def ibm_monthly_spend(reports: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Billable cost per provider, month and resource from the latest report of each month."""
    latest = reports.filter(F.col("provider").isin(IBM_PROVIDERS)).groupBy("account_id", "provider", "month").agg(
        F.max_by("resources", "fetched_at").alias("resources"))
    rows = latest.select("provider", _month_date(F.col("month")).alias("date"), F.explode("resources").alias("r")) \
        .filter(F.col("date").isNotNull())
    if start:
        rows = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.filter(F.col("date") < F.lit(end).cast("date"))
    name, rid = trim_all(F.col("r.resource_name")), trim_all(F.col("r.resource_id"))
    service = F.coalesce(F.when(name != "", name), rid, F.lit(""))
    g = (rows.groupBy("provider", "date", service.alias("service"))
         .agg(F.sum(F.col("r.billable_cost").cast(MONEY)).alias("amount"))
         .filter(F.col("amount") != 0))
    return g.select("provider", "date", "service", F.col("amount").cast("double").alias("amount"),
                    F.lit("USD").alias("currency"))


# --- Fastly stats ------------------------------------------------------------------

BYTES_PER_GB = 1e9


def fastly_daily_usage(stats: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily bandwidth in GB over all services; a refetched point keeps its latest value."""
    points = (stats.filter(F.col("status") == "success")
              .select("service_id", "fetched_at", F.explode("data").alias("p"))
              .groupBy("service_id", F.col("p.start_time").alias("start_time"))
              .agg(F.max_by(F.col("p.bandwidth"), "fetched_at").alias("bandwidth")))
    day = utc_date(F.timestamp_seconds(F.col("start_time")))
    rows = points.select(day.alias("date"), F.coalesce(F.col("bandwidth"), F.lit(0.0)).alias("bandwidth"))
    if start:
        rows = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.filter(F.col("date") < F.lit(end).cast("date"))
    g = rows.groupBy("date").agg((F.sum("bandwidth") / BYTES_PER_GB).alias("amount"))
    return g.select(F.lit("fastly").alias("provider"), "date", F.lit("").alias("service"), "amount",
                    F.lit("GB").alias("currency"))
