from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from burnrate.operators import feeds

SUMMARY_SCHEMA = ("invoice_uuid string, billing_period string, fetched_at timestamp, amount string, "
                  "product_charges struct<name:string, amount:string, items:array<struct<name:string, amount:string>>>, "
                  "overages struct<name:string, amount:string, items:array<struct<name:string, amount:string>>>")
INVOICE_SCHEMA = "invoice_uuid string, account_id string, amount string, invoice_period string, is_preview boolean"


def _summary(uuid, pc_amount, items, overage, fetched=datetime(2026, 1, 2)):
    ov = None if overage is None else ("Overages", overage, [])
    return (uuid, "2026-01", fetched, "0.00", ("Product Charges", pc_amount, items), ov)


def test_product_split_with_overages_and_remainder(spark):
    s = spark.createDataFrame([_summary("u1", "100.00", [("Droplets", "70.00"), ("Spaces", "25.00")], "3.50")],
                              SUMMARY_SCHEMA)
    lines = {r.product: r.amount for r in feeds.invoice_product_lines(s).collect()}
    assert lines == pytest.approx({"Droplets": 70, "Spaces": 25, "Overages": 3.5, "(other)": 5})
    assert sum(lines.values()) == pytest.approx(103.5)


def test_no_items_no_split(spark):
    s = spark.createDataFrame([_summary("u1", "42.00", [], None)], SUMMARY_SCHEMA)
    assert feeds.invoice_product_lines(s).count() == 0
    inv = spark.createDataFrame([("u1", "a", "0.00", "2026-01", False)], INVOICE_SCHEMA)
    rows = feeds.digitalocean_monthly_spend(inv, s).collect()
    assert [(r.service, r.amount, r.date) for r in rows] == [("", 42.0, date(2026, 1, 1))]


def test_overages_without_items_leave_remainder(spark):
    s = spark.createDataFrame([_summary("u1", "42", [], "3")], SUMMARY_SCHEMA)
    lines = {r.product: r.amount for r in feeds.invoice_product_lines(s).collect()}
    assert lines == pytest.approx({"Overages": 3, "(other)": 42})


def test_latest_fetch_blank_names_and_bad_numbers(spark):
    s = spark.createDataFrame([
        _summary("u1", "10", [("old", "10")], None, datetime(2026, 1, 1)),
        _summary("u1", "1,234.50", [("  ", "4"), (" Apps ", "n/a"), ("Apps", "1")], "", datetime(2026, 1, 3)),
    ], SUMMARY_SCHEMA)
    lines = {r.product: r.amount for r in feeds.invoice_product_lines(s).collect()}
    # "1,234.50" does not parse, so gross is 0 and the remainder is -(4 + 1).
    assert lines == pytest.approx({"Product charges": 4, "Apps": 1, "(other)": -5})


def test_invoices_preview_blank_uuid_bad_period_and_missing_summary(spark):
    inv = spark.createDataFrame([
        ("u1", "a", "5.00", "2026-02", False), (" ", "a", "7.00", "2026-02", False),
        ("u2", "a", "9.00", "2026-3", False), ("u3", "a", "11.00", "2026-02", False),
        ("u4", "a", "13.00", "2026-07", True)], INVOICE_SCHEMA)
    s = spark.createDataFrame([_summary("u1", "6", [("Droplets", "6")], None)], SUMMARY_SCHEMA)
    rows = {(r.date, r.service): r.amount for r in feeds.digitalocean_monthly_spend(inv, s).collect()}
    assert rows == pytest.approx({(date(2026, 2, 1), "Droplets"): 6.0, (date(2026, 2, 1), ""): 18.0})
    with_preview = feeds.digitalocean_monthly_spend(inv, s, include_preview=True)
    assert with_preview.filter("date = '2026-07-01'").first().amount == 13.0


def test_ibm_latest_report_resource_names_and_zero_sums(spark):
    schema = ("account_id string, provider string, month string, fetched_at timestamp, "
              "resources array<struct<resource_id:string, resource_name:string, billable_cost:double>>")
    reports = spark.createDataFrame([
        ("acct", "ibm-z", "2026-01", datetime(2026, 2, 1), [("id1", "old", 1.0)]),
        ("acct", "ibm-z", "2026-01", datetime(2026, 2, 3), [("id1", " vsi ", 2.0), ("id2", "  ", 3.0),
                                                            ("id3", "zero", 0.0)]),
        ("acct2", "ibm-z", "2026-01", datetime(2026, 2, 3), [("x", "vsi", 1.5)]),
        ("acct", "ibm-power", "2026-1", datetime(2026, 2, 3), [("id1", "bad month", 5.0)]),
    ], schema)
    rows = {(r.provider, r.service): r.amount for r in feeds.ibm_monthly_spend(reports).collect()}
    assert rows == pytest.approx({("ibm-z", "vsi"): 3.5, ("ibm-z", "id2"): 3.0})


def test_fastly_refetched_points_keep_latest_value(spark):
    schema = "service_id string, fetched_at timestamp, status string, data array<struct<start_time:long, bandwidth:double>>"
    day = int(datetime(2026, 3, 1).timestamp()) // 86400 * 86400
    stats = spark.createDataFrame([
        ("s1", datetime(2026, 3, 2), "success", [(day, 1e9), (day + 86400, 2e9)]),
        ("s1", datetime(2026, 3, 5), "success", [(day, 4e9)]),
        ("s2", datetime(2026, 3, 5), "success", [(day, None)]),
        ("s1", datetime(2026, 3, 9), "error", [(day, 9e9)])], schema)
    rows = {r.date: r.amount for r in feeds.fastly_daily_usage(stats).collect()}
    assert rows == {date(2026, 3, 1): 4.0, date(2026, 3, 2): 2.0}


def test_flatten_responses(spark):
    mv = "map<string, struct<Amount:string, Unit:string>>"
    schema = (f"response_id string, metric string, group_by array<string>, ResultsByTime array<struct<"
              f"TimePeriod:struct<Start:string, End:string>, Total:{mv}, "
              f"Groups:array<struct<Keys:array<string>, Metrics:{mv}>>, Estimated:boolean>>")
    resp = spark.createDataFrame([
        ("r1", "UnblendedCost", [], [(("2026-01-01", "2026-01-02"), {"UnblendedCost": ("1.5", "USD")}, [], False),
                                     (("2026-01-02", "2026-01-03"), {}, [], True)]),
        ("r2", "UnblendedCost", ["TAG:team"], [(("2026-01-01", "2026-01-02"), {}, [
            (["team$"], {"UnblendedCost": ("", "USD")}), (["team$infra"], {"BlendedCost": ("3", "USD")}),
            (["team$"], {"UnblendedCost": ("2.25", "USD")})], False)]),
    ], schema)
    rows = sorted(feeds.flatten_aws_results(resp).collect(), key=lambda r: (r.response_id, r.group_index))
    assert [(r.response_id, r.group_index, r.key1, r.amount) for r in rows] == [
        ("r1", -1, None, Decimal("1.500000000")), ("r2", 0, "team$", Decimal("0E-9")),
        ("r2", 2, "team$", Decimal("2.250000000"))]
    assert rows[0].period_start == datetime(2026, 1, 1)
