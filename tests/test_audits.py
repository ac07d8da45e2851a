"""Audits, budget history and the import by hand, with values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from burnrate.operators import audits
from burnrate.operators import budgets as bud
from burnrate.plans import jobs
from burnrate.plans import ledger_table as lt
from burnrate.plans import manual_import as mi
from conftest import BUDGET_SCHEMA, LEDGER_SCHEMA, d
from test_gcp_aws import ITEM_SCHEMA

USAGE_SCHEMA = ("usage_start_time timestamp, export_time timestamp, cost double, cost_type string, sku struct<description:string>, "
                "project struct<id:string>, usage struct<amount:double, unit:string>, credits array<struct<type:string, amount:double>>")


def _charge(used_at, exported, cost, sku="cpu", used=1.0, ctype="regular"):
    return (used_at, exported, cost, ctype, (sku,), ("p",), (used, "h"), None)


def _version(cost, used_at, delivered, record="Usage"):
    return ("a", used_at, used_at, "1", "EC2", "box", record, None, None, {}, {}, {"UnblendedCost": Decimal(cost)}, "USD", delivered)


def test_late_charges_follow_restatements_between_months(spark):
    march, april = datetime(2026, 3, 10), datetime(2026, 4, 1)
    items = spark.createDataFrame([
        _version(5, march, datetime(2026, 3, 12)), _version(5, march, datetime(2026, 3, 12)),
        _version(7, march, datetime(2026, 4, 20)),  # restated after the end of March, before its close
        _version(9, april, datetime(2026, 7, 2)),  # moved to April after that month's close
    ], ITEM_SCHEMA)
    export = spark.createDataFrame([
        _charge(datetime(2026, 3, 31, 12), datetime(2026, 3, 31, 13), 1.0), _charge(datetime(2026, 4, 1, 3), datetime(2026, 4, 1), 2.0),
        _charge(march, datetime(2026, 5, 1), 4.0), _charge(march, march, 8.0, ctype="tax")], USAGE_SCHEMA)
    got = {(r.cloud, r.month): tuple(r)[2:] for r in audits.late_charges(export, items).collect()}
    # 03:00 UTC on 1 April is 31 March in Los Angeles; its row was exported at the first instant of April, so too late for March's end.
    assert got == {("gcp", "2026-03"): (1.0, 3.0, 7.0, False), ("aws", "2026-03"): (5.0, 7.0, 0.0, False), ("aws", "2026-04"): (0.0, 0.0, 9.0, False)}


def test_cost_change_splits_into_usage_and_price(spark):
    april, may = datetime(2026, 4, 5), datetime(2026, 5, 5)
    rows = spark.createDataFrame([_charge(april, april, 10.0, used=5.0), _charge(may, may, 24.0, used=8.0), _charge(may, may, 3.0, "new"),
                                  _charge(april, april, 2.0, "free", used=0.0), _charge(april, april, 1.0, "gone")], USAGE_SCHEMA)
    got = {r.sku: tuple(r)[3:] for r in audits.cost_change_drivers(rows, "2026-04", "2026-05").collect()}
    assert got == {"cpu": (10.0, 24.0, 5.0, 8.0, 16.0), "new": (0.0, 3.0, 0.0, 1.0, None), "free": (2.0, 0.0, 0.0, 0.0, None),
                   "gone": (1.0, 0.0, 1.0, 0.0, 0.0)}


def test_reconciliation_finds_copies_and_missing_days(spark):
    row = lambda day, service, amount: ("gcp", d(day), service, Decimal(amount), "USD")
    stored = spark.createDataFrame([row("2026-01-01", "a", 1), row("2026-01-01", "a", 1), row("2026-01-02", None, 4), row("2026-01-03", "c", 5)], LEDGER_SCHEMA)
    feeds = spark.createDataFrame([row("2026-01-01", "a", 1), row("2026-01-09", "a", 2), row("2026-01-02", "", 4), row("2026-01-02", "b", 6)], LEDGER_SCHEMA)
    got = {r.service: tuple(r)[3:] for r in audits.reconcile_ledger(stored, feeds).collect()}
    assert got == {"a": (2.0, 3.0, 1, 1, 0, "differs"), "": (4.0, 4.0, 0, 0, 0, "match"), "b": (None, 6.0, 0, 1, 0, "missing"),
                   "c": (5.0, None, 0, 0, 1, "surplus")}


def test_backfilled_ledger_matches_its_feeds(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    backfilled = jobs.ledger_backfill(spark, sf)
    rows = audits.reconcile_ledger(backfilled, backfilled)
    assert rows.where("status != 'match' or extra_copies + missing_days + surplus_days > 0").count() == 0
    fresh = audits.reconcile_ledger(backfilled, jobs.rf.union_feeds(jobs._feeds(spark, sf)))
    assert fresh.where("status != 'match' or extra_copies + missing_days + surplus_days > 0").count() == 0 < fresh.count()


def test_a_later_save_changes_no_earlier_day(spark):
    saves = [("gcp", 2025, 730.0, None, None, datetime(2024, 11, 1)), ("gcp", 2025, -1.0, None, None, datetime(2025, 2, 1)),
             ("aws", 2025, 365.0, "EUR", 0.0, datetime(2025, 1, 3, 23))]
    later = [("gcp", 2025, 100.0, "USD", 0.5, datetime(2025, 1, 3, 12))]
    daily = spark.createDataFrame([("gcp", d("2024-12-31"), Decimal(99)), ("gcp", d("2025-01-02"), Decimal(4))], "provider string, date date, amount decimal(28,9)")
    before, after = ({(r.provider, r.date): tuple(r)[2:] for r in bud.budget_history(spark.createDataFrame(s, BUDGET_SCHEMA), daily, 2025).collect()}
                     for s in (saves, saves + later))
    assert len(before) == 2 * 365 and {k for k in before if before[k] != after[k]} == {("gcp", date.fromordinal(d("2025-01-03").toordinal() + i)) for i in range(363)}
    assert before["gcp", d("2025-01-01")] == (730.0, "USD", 0.9, 0.0, 0.0, False)
    assert before["gcp", d("2025-01-02")] == pytest.approx((730.0, "USD", 0.9, 730.0, 1.0, True))  # 4 in 2 days is 730 a year
    assert before["aws", d("2025-01-02")] == (None, None, None, 0.0, None, None)
    assert before["aws", d("2025-01-03")] == (365.0, "EUR", 0.0, 0.0, 0.0, False)


def test_import_by_hand_counts_keys_as_a_merge_in_turn(spark, scratch):
    texts = {  # landed in the order 2, 1, 3; the last one has no amount column
        2: ["Date,Cost,Service", "2026-05-02,1,a", "2026-05-02,2,a", ",7,Total"], 1: ["Cost,Service,Currency", "5,a,USD", "6,b,"], 3: ["Date,Service", "2026-05-02,a"]}
    landed = {2: datetime(2026, 6, 1), 1: datetime(2026, 6, 2), 3: datetime(2026, 6, 3)}
    lines = spark.createDataFrame([(i, "gcp", "f.csv", landed[i], n, line) for i, t in texts.items() for n, line in enumerate(t, start=1)],
                                  "file_id long, folder string, file_name string, landed_at timestamp, line_no int, line string")
    ledger = spark.createDataFrame([("gcp", d("2026-05-02"), "a", Decimal(9), "USD"), ("gcp", d("2026-05-03"), None, Decimal(8), "USD")] * 2, LEDGER_SCHEMA)
    lt.create_ledger(ledger, f"{scratch}/ledger")
    for run in (1, 2):
        mi.import_by_hand(spark, lines, f"{scratch}/ledger", f"{scratch}/work{run}", "2026-05", "EUR")
        rows = sorted((str(r.date), r.service or "", int(r.amount), r.currency) for r in lt.read_ledger(spark, f"{scratch}/ledger").collect())
        assert rows == [("2026-05-01", "Total", 7, "EUR"), ("2026-05-01", "a", 5, "USD"), ("2026-05-01", "b", 6, "EUR"), ("2026-05-02", "a", 2, "EUR"),
                        ("2026-05-03", "", 8, "USD"), ("2026-05-03", "", 8, "USD")]
        counts = {r.file_id: (r.added, r.updated) for r in spark.read.parquet(f"{scratch}/work{run}/imported_files").collect()}
        assert counts == ({2: (1, 1), 1: (2, 0)} if run == 1 else {2: (0, 2), 1: (0, 2)})
        assert [r.file_id for r in spark.read.parquet(f"{scratch}/work{run}/failed_files").collect()] == [3]
