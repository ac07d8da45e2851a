from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from burnrate.operators import budgets as bud
from burnrate.operators import metrics as met
from burnrate.operators import views
from conftest import BUDGET_SCHEMA, LEDGER_SCHEMA


def _days(start: date, end: date):
    while start <= end:
        yield start
        start += timedelta(days=1)


@pytest.fixture(scope="module")
def aws_ledger(spark):
    rows = []
    for day in _days(date(2026, 1, 1), date(2026, 5, 10)):
        amount = 10 if day.month <= 3 else 30 if day.month == 4 else 100
        rows.append(("aws", day, "EC2", Decimal(amount), "USD"))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


@pytest.fixture(scope="module")
def aws_budget(spark):
    saves = spark.createDataFrame([("aws", 2026, 6000.0, None, 0.9, datetime(2026, 1, 1))], BUDGET_SCHEMA)
    return bud.upsert_budgets(saves)


def test_run_rates_burn_budget_and_runway(spark, aws_ledger, aws_budget):
    m = met.provider_metrics(aws_ledger, aws_budget, "2026-05-10").collect()[0]
    assert m.mtd == pytest.approx(1000, abs=0.01)
    assert m.last_month_avg == pytest.approx(30, abs=0.01)
    assert m.avg_daily == pytest.approx(100, abs=0.01)
    assert m.projected == pytest.approx(3100, abs=0.01)
    assert m.yearly == pytest.approx(37200, abs=0.01)
    assert m.ytd == pytest.approx(2800, abs=0.01)
    assert m.daily_avg_over_year == pytest.approx(1.0605, abs=0.01)
    assert m.burn == pytest.approx(7861.54, abs=0.01)
    assert m.utilization == pytest.approx(1.3103, abs=0.01)
    assert m.alert is True
    assert m.remaining == pytest.approx(-1861.54, abs=0.01)
    assert m.months_until_exhausted == pytest.approx(4.8812, abs=0.01)
    assert m.days_until_exhausted == pytest.approx(148.57, abs=0.01)
    assert m.exhausted_date == date(2026, 10, 5)
    assert m.unit == "USD"


def test_forecast_series_ends_at_burn(spark, aws_ledger):
    pts = {r.month: r for r in met.monthly_forecast_series(aws_ledger, "2026-05-10").collect()}
    assert len(pts) == 12
    assert pts[5].amount == pytest.approx(1452.31, abs=0.01) and pts[5].forecast
    assert pts[6].amount == pytest.approx(646.15, abs=0.01)
    assert not pts[4].forecast
    assert pts[12].cumulative == pytest.approx(7861.54, abs=0.01)


def test_monthly_billed_provider_uses_whole_month(spark):
    rows = [("digitalocean", date(2026, 5, 1), "", Decimal("921.97"), "USD"),
            ("digitalocean", date(2026, 6, 1), "", Decimal("543.41"), "USD"),
            ("digitalocean", date(2026, 7, 1), "", Decimal("200.39"), "USD")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    empty = bud.upsert_budgets(spark.createDataFrame([], BUDGET_SCHEMA))
    m = met.provider_metrics(ledger, empty, "2026-07-01").collect()[0]
    assert m.mtd == pytest.approx(200.39, abs=0.01)
    assert m.projected == pytest.approx(200.39, abs=0.01)
    assert m.avg_daily == pytest.approx(6.4642, abs=0.01)
    assert m.last_month_avg == pytest.approx(18.1137, abs=0.01)
    assert m.data_days == 31
    assert m.annual_budget is None and m.alert is None
    weeks = met.amortized_weekly_series(ledger, "2026-07-01").collect()
    assert weeks and all(w.derived for w in weeks)


def test_service_breakdown_reconciles(spark):
    rows = [("azure", date(2026, 1, 10), "Virtual Machines", Decimal(100), "USD"),
            ("azure", date(2026, 1, 10), "Storage", Decimal(40), "USD"),
            ("azure", date(2026, 3, 5), "Virtual Machines", Decimal(60), "USD"),
            ("azure", date(2026, 3, 5), "NAT Gateway", Decimal(25), "USD"),
            ("azure", date(2026, 7, 2), "Virtual Machines", Decimal(30), "USD"),
            ("azure", date(2026, 7, 2), "Storage", Decimal(10), "USD")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    svc = met.service_breakdown(ledger, "2026-07-08").orderBy("rank").collect()
    assert svc[0].service == "Virtual Machines"
    assert sum(r.ytd for r in svc) == pytest.approx(265)
    assert sum(r.month for r in svc) == pytest.approx(40)
    t = met.period_totals(met.daily_totals(ledger), ["2026-07-08"]).collect()[0]
    assert float(t.ytd) == pytest.approx(265) and float(t.mtd) == pytest.approx(40)


def test_previous_month_is_the_calendar_month_on_the_31st(spark):
    rows = [("gcp", date(2026, 4, 30), "a", Decimal(7), "USD"), ("gcp", date(2026, 5, 31), "a", Decimal(1), "USD")]
    t = met.period_totals(met.daily_totals(spark.createDataFrame(rows, LEDGER_SCHEMA)), ["2026-05-31"]).collect()[0]
    assert float(t.prev_month_total) == 7 and float(t.mtd) == 1


def test_january_compares_with_december(spark):
    rows = [("gcp", date(2025, 12, 31), "a", Decimal(31), "USD"), ("gcp", date(2026, 1, 2), "a", Decimal(0), "USD")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    t = met.period_totals(met.daily_totals(ledger), ["2026-01-05"]).collect()[0]
    assert float(t.prev_month_total) == 31
    # A zero-amount day is still a day with data.
    assert t.days_with_data == 1


def test_old_and_future_rows_still_give_a_provider_row(spark):
    rows = [("aws", date(2024, 3, 1), "a", Decimal(5), "EUR"), ("gcp", date(2027, 1, 1), None, Decimal(5), "")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    empty = bud.upsert_budgets(spark.createDataFrame([], BUDGET_SCHEMA))
    m = {r.provider: r for r in met.provider_metrics(ledger, empty, "2026-05-10").collect()}
    assert set(m) == {"aws", "gcp"}
    assert m["aws"].ytd == 0 and m["aws"].burn == 0 and m["aws"].unit == "EUR"
    assert m["gcp"].unit == ""


def test_unknown_providers_are_not_reported(spark):
    rows = [("GCP", date(2026, 5, 1), "a", Decimal(5), "USD"), ("oracle", date(2026, 5, 1), "a", Decimal(5), "USD")]
    empty = bud.upsert_budgets(spark.createDataFrame([], BUDGET_SCHEMA))
    assert met.provider_metrics(spark.createDataFrame(rows, LEDGER_SCHEMA), empty, "2026-05-10").count() == 0


@pytest.mark.parametrize("day,friday", [("2026-05-08", "2026-05-08"), ("2026-05-09", "2026-05-15"),
                                        ("2025-12-31", "2026-01-02")])
def test_week_ends_on_friday(spark, day, friday):
    from pyspark.sql import functions as F
    from burnrate.functions.columns import week_end_friday
    got = spark.range(1).select(week_end_friday(F.lit(day).cast("date")).alias("w")).first().w
    assert got == date.fromisoformat(friday)


def test_budget_saves_latest_valid_wins(spark):
    saves = spark.createDataFrame([
        ("aws", 2026, 100.0, None, None, datetime(2026, 1, 1)),
        ("aws", 2026, 200.0, "EUR", 0.0, datetime(2026, 2, 1)),
        ("aws", 2026, -5.0, "USD", 0.5, datetime(2026, 3, 1)),
        ("AWS", 2026, 900.0, "USD", 0.5, datetime(2026, 4, 1)),
        (" aws", 2026, 900.0, "USD", 0.5, datetime(2026, 4, 1)),
        ("aws", 2025, 50.0, None, None, datetime(2026, 5, 1)),
    ], BUDGET_SCHEMA)
    b = {(r.provider, r.year): r for r in bud.upsert_budgets(saves).collect()}
    assert set(b) == {("aws", 2026), ("aws", 2025)}
    assert b[("aws", 2026)].annual_budget == 200.0 and b[("aws", 2026)].currency == "EUR"
    assert b[("aws", 2026)].alert_threshold == 0.0
    assert b[("aws", 2025)].currency == "USD" and b[("aws", 2025)].alert_threshold == 0.9


def test_alert_messages_and_digest(spark, aws_ledger, aws_budget):
    m = met.metrics_table(aws_ledger, aws_budget, ["2026-05-10"])
    rows = {r.kind: r for r in met.budget_alerts(m).collect()}
    line = "• *AWS*: projected 7862 / budget 6000 (131.0% utilization)"
    assert rows["line"].message == line
    assert rows["digest"].message == ":rotating_light: *Cloud budget alerts*\n" + line + "\n"


def test_no_alert_gives_no_rows(spark, aws_ledger):
    saves = spark.createDataFrame([("aws", 2026, 1e9, None, 0.9, datetime(2026, 1, 1))], BUDGET_SCHEMA)
    m = met.metrics_table(aws_ledger, bud.upsert_budgets(saves), ["2026-05-10"])
    assert met.budget_alerts(m).count() == 0


def test_report_lines_have_budget_figures_only_with_budget(spark, aws_ledger, aws_budget):
    lines = met.report_lines(met.provider_metrics(aws_ledger, aws_budget, "2026-05-10")).collect()
    assert sorted(r.seq for r in lines) == list(range(1, 13))
    alert = [r for r in lines if r.label == "Budget alert"][0]
    assert alert.text == "YES" and alert.value is None


def test_snapshots_cover_each_month(spark, aws_ledger, aws_budget):
    snaps = met.monthly_snapshots(aws_ledger, aws_budget, "2026-05-10").collect()
    labels = sorted({r.snapshot for r in snaps})
    assert labels == ["2026-01", "2026-02", "2026-03", "2026-04", "2026-05"]
    jan = [r for r in snaps if r.snapshot == "2026-01" and r.provider == "aws"][0]
    assert jan.snap_as_of == date(2026, 1, 31) and jan.mtd == pytest.approx(310)
    assert len([r for r in snaps if r.provider == "(total)"]) == 5


def test_top_spenders_fold_the_tail(spark):
    rows = [("gcp", date(2026, 2, 1), f"s{i:02d}", Decimal(i), "USD") for i in range(-1, 12)]
    top = views.top_spenders(spark.createDataFrame(rows, LEDGER_SCHEMA), "2026-05-10").orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 10))
    assert top[0].service == "s11" and top[-1].service == "Other (3)" and top[-1].value == 6
    assert sum(r.share for r in top) == pytest.approx(1.0)
