from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from burnrate.plans import reports as rep
from conftest import WORKLOAD_SCHEMA


def _rows(spark, data):
    return spark.createDataFrame([(v, date.fromisoformat(dt), g, i, Decimal(str(c)), Decimal(str(gr)))
                                  for v, dt, g, i, c, gr in data], WORKLOAD_SCHEMA)


@pytest.fixture(scope="module")
def report_rows(spark):
    return _rows(spark, [
        ("gcp", "2026-07-01", "job-a", "cpu", 100, 150), ("gcp", "2026-07-01", "job-a", "ram", 50, 60),
        ("gcp", "2026-07-03", "job-a", "cpu", 120, 170), ("gcp", "2026-07-04", "job-a", "disk", 1, 1),
        ("gcp", "2026-08-02", "job-b", "cpu", 40, 40)])


def test_workload_documents_per_view(spark, report_rows):
    docs = rep.workload_documents(report_rows).collect()
    assert [d.view for d in docs] == ["gcp"] and '"groups"' in docs[0].document
