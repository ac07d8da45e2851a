"""What jobs leave in their output folder, also when they run on it again."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from burnrate.plans import jobs
from burnrate.sources.billing_csv import import_billing_csv
from conftest import BUDGET_SCHEMA, LEDGER_SCHEMA
from test_large_tables import ITEMS


def _ledger(spark, folder):
    rows = [("aws", date(2026, 5, 1), "EC2", Decimal(1000), "USD"), ("gcp", date(2026, 5, 1), "GKE", Decimal(1), "USD")]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(f"{folder}/spend_ledger.parquet")


def test_alerts_are_delivered_and_report_lines_written(spark, scratch):
    _ledger(spark, scratch)
    spark.createDataFrame([("aws", 2026, 100.0, "USD", 0.9, datetime(2026, 1, 1))], BUDGET_SCHEMA) \
        .write.parquet(f"{scratch}/budget_records.parquet")
    out = f"{scratch}/out"
    for _ in range(2):
        alerts = {r.kind: r.message for r in jobs.budget_alerts(spark, scratch, out_dir=out).collect()}
        lines = jobs.report_lines(spark, scratch, out_dir=out)
    sent = spark.read.text(f"{out}/alerts", wholetext=True, recursiveFileLookup=True).collect()
    assert [r.value.strip() for r in sent] == [alerts["digest"].strip()] * 2
    written = spark.read.option("header", True).csv(f"{out}/report_lines")
    assert sorted((r.provider, int(r.seq), r.label) for r in written.collect()) == sorted((r.provider, r.seq, r.label) for r in lines.collect())


def test_a_refresh_runs_again_on_its_ledger_and_reports_counts(spark, scratch):
    _ledger(spark, scratch)
    day = datetime(2026, 5, 2)
    spark.createDataFrame([("item-1", day, day, "111", "S3", "Box", "Usage", None, None, {}, {}, {"UnblendedCost": Decimal(7)}, "USD", day)], ITEMS) \
        .write.parquet(f"{scratch}/aws_line_items.parquet")
    for _ in range(2):
        got = jobs.aws_spend_refresh(spark, scratch, out_dir=f"{scratch}/out").collect()
        assert sorted((r.provider, r.service, float(r.amount)) for r in got) == [("aws", "S3", 7.0), ("gcp", "GKE", 1.0)]
    counts = spark.read.json(f"{scratch}/out/refresh_counts").collect()
    assert [(r.removed, r.added) for r in counts] == [(1, 1)] * 2


def test_views_left_out_of_a_workload_refresh_keep_their_rows(spark, scratch):
    spark.createDataFrame([("aws", 1, '["2026-06-02","team","box",1.5]')], "view string, line_no long, line string") \
        .write.parquet(f"{scratch}/workload_store_lines.parquet")
    for _ in range(2):
        got = jobs.workload_collect_refresh(spark, scratch, out_dir=f"{scratch}/out", collect=()).collect()
        assert [(r.view, r.item, float(r.cost)) for r in got] == [("aws", "box", 1.5)]


def test_a_byte_order_mark_before_a_quoted_header(spark):
    lines = [(1, "aws", "a.csv", datetime(2026, 6, 1), 1, '\ufeff"Date","Cost","Service"'), (1, "aws", "a.csv", datetime(2026, 6, 1), 2, "2026-05-01,3,EC2")]
    got = import_billing_csv(spark.createDataFrame(lines, "file_id long, folder string, file_name string, landed_at timestamp, line_no int, line string"))
    assert [(r.date, r.service, float(r.amount)) for r in got.collect()] == [(date(2026, 5, 1), "EC2", 3.0)]


def test_lines_without_a_currency_take_the_given_one(spark):
    lines = [(1, "aws", "a.csv", datetime(2026, 6, 1), 1, "Date,Cost,Service"), (1, "aws", "a.csv", datetime(2026, 6, 1), 2, "2026-05-01,3,EC2")]
    landed = spark.createDataFrame(lines, "file_id long, folder string, file_name string, landed_at timestamp, line_no int, line string")
    assert [r.currency for r in import_billing_csv(landed, currency="EUR").collect()] == ["EUR"]


def test_exports_run_again_on_their_folder(spark, scratch):
    _ledger(spark, scratch)
    day = datetime(2026, 5, 2)
    spark.createDataFrame([("item-1", day, day, "111", "S3", "Box", "Usage", None, None, {}, {}, {"UnblendedCost": Decimal(7)}, "USD", day)], ITEMS) \
        .write.parquet(f"{scratch}/aws_line_items.parquet")
    spark.createDataFrame([("aws", 1, '["2026-06-02","team","box",1.5]')], "view string, line_no long, line string") \
        .write.parquet(f"{scratch}/workload_store_lines.parquet")
    for _ in range(2):
        assert sorted((r.provider, float(r.amount)) for r in jobs.spend_json_io(spark, scratch, out_dir=f"{scratch}/json").collect()) == [("aws", 1000.0), ("gcp", 1.0)]
        assert [tuple(r) for r in jobs.export_breakdown_csv(spark, scratch, out_dir=f"{scratch}/csv").collect()] == [("2026-05-01", "S3", "7.000000", "USD")]
        asked = jobs.aws_cost_query(spark, scratch, group_by=("SERVICE",), out_dir=f"{scratch}/asked").collect()
        assert sorted((r.label, float(r.total), r["rank"]) for r in asked) == [("S3", 7.0, 1), ("TOTAL", 7.0, None)]
        assert [(r.view, r.item, float(r.cost)) for r in jobs.workload_jsonl_io(spark, scratch, out_dir=f"{scratch}/store").collect()] == [("aws", "box", 1.5)]
