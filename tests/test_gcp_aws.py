from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from burnrate.operators import gcp_export as gcp

EXPORT_SCHEMA = ("usage_start_time timestamp, cost double, cost_type string, service struct<description:string>, "
                 "sku struct<description:string>, location struct<region:string>, "
                 "project struct<id:string, labels:array<struct<key:string, value:string>>>, "
                 "labels array<struct<key:string, value:string>>, system_labels array<struct<key:string, value:string>>, "
                 "credits array<struct<type:string, amount:double>>")


def _row(ts, cost, ctype="regular", service="Compute", project="p", labels=None, credits=None, sys_labels=None):
    return (ts, cost, ctype, (service,), ("sku",), ("us",), (project, []), labels or [], sys_labels or [], credits)


@pytest.fixture(scope="module")
def export(spark):
    return spark.createDataFrame([
        _row(datetime(2026, 7, 1, 3), 10.0, credits=[("COMMITTED_USAGE_DISCOUNT", -2.0), ("PROMOTION", -1.0),
                                                     ("DISCOUNT", None)]),
        _row(datetime(2026, 7, 1, 9), 5.0, labels=[("team", "infra"), ("team", "Infra"), ("prow_k8s_io_job", "ci-Scale-x")]),
        _row(datetime(2026, 7, 1, 9), 5.0, labels=[("team", "infra"), ("team", "Infra"), ("prow_k8s_io_job", "ci-Scale-x")]),
        _row(datetime(2026, 7, 2, 9), 1.0, ctype="tax", service="Invoice"),
        _row(datetime(2026, 7, 2, 9), 1.0, ctype=None, project="scale-lab"),
        _row(datetime(2026, 7, 2, 9), 2.0, project="Scale-lab", labels=[("Team", "infra")], credits=[]),
    ], EXPORT_SCHEMA)


def test_net_and_pacific_day(spark, export):
    daily = {(str(r.date), r.service): r.amount for r in gcp.gcp_daily_spend(export).collect()}
    # 03:00 UTC on 1 July is still 30 June in Los Angeles.
    assert daily == pytest.approx({("2026-06-30", "Compute"): 8.0, ("2026-07-01", "Compute"): 10.0,
                                   ("2026-07-02", "Compute"): 2.0})


def test_label_and_project_filters(spark, export):
    assert gcp.filter_by_label(export, "team", "infra").count() == 2
    assert gcp.filter_by_label(export, "team").count() == 2
    assert gcp.filter_by_label(export, "team", "infra", source="system").count() == 0
    assert gcp.filter_by_project(export, like="%scale%").count() == 1
    assert gcp.filter_by_project(export, projects=["p"], like="%scale%").count() == 0
    jobs = [r.label_value for r in gcp.attribute_by_label(export, "job").collect()]
    assert sorted(jobs) == ["", "", "", "", "ci-Scale-x", "ci-Scale-x"]


def test_period_filter_uses_local_day(spark, export):
    assert gcp.filter_period(export, period="2026-06").count() == 1
    assert gcp.filter_period(export, start="2026-07-01", end="2026-07-02").count() == 2


def test_label_listing_counts_every_element(spark, export):
    keys = {r.name: r for r in gcp.list_label_keys(export).collect()}
    assert keys["team"].row_count == 4 and keys["team"].cost == pytest.approx(20.0)
    vals = {r.name: r for r in gcp.list_label_values(export, "team").collect()}
    # Equal costs rank by name, in binary order: "Infra" before "infra".
    assert vals["infra"].row_count == 2 and vals["Infra"].rank == 1 and vals["infra"].rank == 2


def test_workload_job_filter_is_case_insensitive(spark, export):
    rows = gcp.workload_by_job(export).collect()
    assert {r.group_name for r in rows} == {"ci-Scale-x"}


ITEM_SCHEMA = ("line_item_id string, usage_start timestamp, usage_end timestamp, linked_account string, "
               "service string, usage_type string, record_type string, region string, instance_type string, "
               "tags map<string,string>, cost_categories map<string,string>, metrics map<string,decimal(28,9)>, "
               "unit string, bill_delivered_at timestamp")


def _item(iid, cost, delivered, record="Usage", tags=None, unit="USD", account="1", metric="UnblendedCost"):
    ts = datetime(2026, 3, 1, 5)
    return (iid, ts, ts, account, "EC2", "box", record, None, None, tags or {}, {},
            {metric: Decimal(str(cost))}, unit, delivered)
