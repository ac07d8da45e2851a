"""Dashboard views over small hand-made series."""

from __future__ import annotations

from datetime import datetime

from burnrate.operators import views
from burnrate.operators.gcp_export import workload_by_project
from test_gcp_aws import EXPORT_SCHEMA, _row


def test_trajectory_against_the_budget(spark):
    series = spark.createDataFrame([("aws", 1, 60.0), ("aws", 12, 600.0), ("fastly", 12, 7.0)], "provider string, month int, cumulative double")
    metrics = spark.createDataFrame([("aws", 1200.0, "USD"), ("fastly", None, "GB")], "provider string, annual_budget double, unit string")
    got = {(r.provider, r.month): tuple(r)[2:] for r in views.budget_trajectory(series, metrics).collect()}
    assert got == {("aws", 1): (5.0, 60.0, 100.0, 600.0), ("aws", 12): (50.0, 600.0, 100.0, 600.0), ("fastly", 12): (None, None, None, 7.0)}


def test_averages_count_only_points_that_exist(spark):
    weekly = spark.createDataFrame([("aws", 2.0), ("aws", 4.0)], "provider string, amount double")
    amortized = spark.createDataFrame([("azure", 3.0)], "provider string, amount double")
    daily = spark.createDataFrame([("group", "gcp", "ci", 6.0), ("view", "gcp", None, 6.0), ("view", "gcp", None, 2.0)],
                                  "scope string, view string, group_name string, cost double")
    got = sorted(tuple(r) for r in views.series_averages(weekly, amortized, daily).collect())
    assert got == [("daily", "gcp", 2, 4.0), ("daily", "gcp / ci", 1, 6.0), ("weekly", "aws", 2, 3.0), ("weekly", "azure", 1, 3.0)]


def test_workload_rows_of_matching_projects(spark):
    credit = [("COMMITTED_USAGE_DISCOUNT", -2.0)]
    export = spark.createDataFrame([
        _row(datetime(2026, 7, 2, 9), 5.0, project="scale-lab", credits=credit), _row(datetime(2026, 7, 2, 10), 1.0, project="scale-lab"),
        _row(datetime(2026, 7, 2, 9), 9.0, project="Scale-lab"), _row(datetime(2026, 7, 2, 9), 9.0)], EXPORT_SCHEMA)
    assert [(r.view, str(r.date), r.group_name, r.item, r.cost, r.gross) for r in workload_by_project(export).collect()] == \
        [("gcp-projects", "2026-07-02", "scale-lab", "Compute", 4.0, 6.0)]
