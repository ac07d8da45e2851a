"""Audits of the ledger and of cloud cost: late charges, differences from the feeds, and why cost changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnrate.functions.columns import SUM_MONEY, utc_date, utc_midnight
from burnrate.operators import aws_items as aws
from burnrate.operators import gcp_export as gcp

#: Amounts closer than this count as equal.
SAME_AMOUNT = 0.005


def _moment(months_later: int) -> Column:
    """The first instant (UTC) of a month after ``month_start``."""
    return utc_midnight(F.add_months("month_start", months_later))


def late_charges(export: DataFrame, items: DataFrame, metric: str = aws.DEFAULT_METRIC) -> DataFrame:
    """Each usage month's cost as it was known at its end, at its close a month later, and in the end.

    A billing export row is known from its export time. A version of an AWS
    line item is valid from its delivery to the next one, so one pass over
    the versions serves all moments; a restatement changes only later
    figures, also where it moves the item to another month. Months without
    cost rows at any of the moments are left out.
    """
    charges = gcp.with_net(export).select(
        F.lit("gcp").alias("cloud"), F.trunc(gcp.usage_day(), "MM").alias("month_start"), F.col("net").alias("amount"),
        F.col("export_time").alias("since"), F.lit(None).cast("timestamp").alias("until"))
    versions = aws.row_versions(items, month_start=F.trunc(utc_date(F.col("usage_start")), "MM"), amount=aws.metric_value(metric),
                                counts=aws.line_item_filter())
    later = Window.partitionBy("line_item_id").orderBy(F.unix_micros("bill_delivered_at")).rangeBetween(1, Window.unboundedFollowing)
    versions = (versions.withColumn("until", F.min("bill_delivered_at").over(later)).where("counts and amount is not null")
                .select(F.lit("aws").alias("cloud"), "month_start", "amount", F.col("bill_delivered_at").alias("since"), "until"))

    def known(moment: Column) -> Column:
        return (F.col("since") < moment) & (F.col("until").isNull() | (F.col("until") >= moment))

    moments = {"known_at_month_end": known(_moment(1)), "known_at_close": known(_moment(2)), "final": F.col("until").isNull()}

    def totals(rows: DataFrame, kind: str) -> DataFrame:
        sums = [F.coalesce(F.sum(F.when(at, F.col("amount").cast(kind))).cast("double"), F.lit(0.0)).alias(name) for name, at in moments.items()]
        return rows.groupBy("cloud", "month_start").agg(*sums, F.count_if(F.greatest(*moments.values())).alias("rows")).where("rows > 0")

    return totals(charges, "double").union(totals(versions, SUM_MONEY)).select(
        "cloud", F.date_format("month_start", "yyyy-MM").alias("month"), *moments,
        (F.abs(F.col("known_at_close") - F.col("final")) < SAME_AMOUNT).alias("settled"))


def reconcile_ledger(stored: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compare the stored ledger with the feeds' rows per provider, month and service.

    Both sides are added up together, first by day, so that sums, repeated
    copies and days found on one side only come from one aggregation. A null
    service counts as ''.
    """
    def side(rows: DataFrame, mine: str, other: str) -> DataFrame:
        return rows.select("provider", "date", F.coalesce("service", F.lit("")).alias("service"),
                           F.col("amount").cast(SUM_MONEY).alias(f"{mine}_amount"), F.lit(None).cast(SUM_MONEY).alias(f"{other}_amount"),
                           F.lit(1).alias(f"{mine}_rows"), F.lit(0).alias(f"{other}_rows"))

    days = (side(stored, "stored", "feed").unionByName(side(feeds, "feed", "stored")).groupBy("provider", "date", "service")
            .agg(*[F.sum(c).alias(c) for c in ("stored_amount", "feed_amount", "stored_rows", "feed_rows")]))
    months = days.groupBy("provider", F.date_format("date", "yyyy-MM").alias("month"), "service").agg(
        F.sum("stored_amount").cast("double").alias("stored_amount"), F.sum("feed_amount").cast("double").alias("feed_amount"),
        (F.sum("stored_rows") - F.count_if(F.col("stored_rows") > 0)).alias("extra_copies"),
        F.count_if(F.col("stored_rows") == 0).alias("missing_days"), F.count_if(F.col("feed_rows") == 0).alias("surplus_days"),
        F.sum("stored_rows").alias("stored_rows"), F.sum("feed_rows").alias("feed_rows"))
    status = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("feed_rows") == 0, "surplus")
              .when(F.abs(F.col("stored_amount") - F.col("feed_amount")) < SAME_AMOUNT, "match").otherwise("differs"))
    return months.select("provider", "month", "service", "stored_amount", "feed_amount", "extra_copies", "missing_days", "surplus_days",
                         status.alias("status"))


def cost_change_drivers(export: DataFrame, old_month: str, new_month: str) -> DataFrame:
    """Per project, SKU and unit: cost and usage of two months, and what the new usage would have cost at the old price.

    That last figure splits the change: up to it usage made the difference,
    from there on the price. It is null where the old month has no usage.
    """
    month = F.date_format(gcp.usage_day(), "yyyy-MM")
    either = gcp.filter_period(export, period=old_month).union(gcp.filter_period(export, period=new_month)) if old_month != new_month else (
        gcp.filter_period(export, period=old_month))
    rows = gcp.with_net(either).select(
        F.coalesce("project.id", F.lit("")).alias("project"), F.coalesce("sku.description", F.lit("")).alias("sku"),
        F.coalesce("usage.unit", F.lit("")).alias("unit"), month.alias("month"), "net", F.coalesce("usage.amount", F.lit(0.0)).alias("used"))
    total = lambda column, which: F.coalesce(F.sum(F.when(F.col("month") == which, F.col(column))), F.lit(0.0))
    sums = rows.groupBy("project", "sku", "unit").agg(
        total("net", old_month).alias("old_cost"), total("net", new_month).alias("new_cost"),
        total("used", old_month).alias("old_usage"), total("used", new_month).alias("new_usage"))
    return sums.withColumn("new_usage_at_old_price", F.try_divide(F.col("new_usage") * F.col("old_cost"), F.col("old_usage")))


def label_value_breakdown(export: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Daily net and gross per value of a label key in each label source (``keys``: source to key).

    Each row counts once per source, under '' where the source has no such
    label, so all sources have the same totals.
    """
    values = F.array(*[F.struct(F.lit(source).alias("source"), gcp.label_value(key, gcp.label_list(source)).alias("label_value"))
                       for source, key in keys.items()])
    rows = gcp.with_net(export).select(gcp.usage_day().alias("date"), "net", "gross", F.explode(values).alias("x"))
    return rows.groupBy("date", "x.source", "x.label_value").agg(F.sum("net").alias("net"), F.sum("gross").alias("gross"))
