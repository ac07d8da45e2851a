from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest

from burnrate.operators import gcp_export as gcp
from burnrate.plans import jobs
from burnrate.streaming import gcp_export_stream as gs
from test_gcp_aws import EXPORT_SCHEMA, _row


def _land(df, scratch, landing, name):
    """Write one export file into the landing folder under a unique name."""
    tmp = f"{scratch}/tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.makedirs(landing, exist_ok=True)
    os.rename(part, f"{landing}/{name}.parquet")


def test_export_stream_matches_batch_and_survives_restart(spark, scratch):
    first = spark.createDataFrame([_row(datetime(2026, 7, 1, 12), 10.0), _row(datetime(2026, 7, 1, 12), 10.0),
                                   _row(datetime(2026, 7, 2, 12), 1.0, ctype="tax")], EXPORT_SCHEMA)
    late = spark.createDataFrame([_row(datetime(2026, 6, 1, 12), 4.0, credits=[("DISCOUNT", -1.0)]),
                                  _row(datetime(2026, 7, 1, 12), 2.5)], EXPORT_SCHEMA)
    landing, table = f"{scratch}/export", f"{scratch}/daily"
    gs.init_daily_table(spark, table)
    run = dict(export_dir=landing, schema=first.schema, table_path=table, checkpoint=f"{scratch}/ckpt",
               work=f"{scratch}/work", file_glob="export-*.parquet")
    _land(first, scratch, landing, "export-1")
    gs.start_export_stream(spark, **run).awaitTermination()
    assert {r.amount for r in gs.read_daily_table(spark, table).collect()} == {20.0}
    # A later file with a row weeks late and a repeat of a known day; the
    # restarted query must not count the first file again.
    _land(late, scratch, landing, "export-2")
    gs.start_export_stream(spark, **run).awaitTermination()
    got = {(str(r.date), r.service): r.amount for r in gs.read_daily_table(spark, table).collect()}
    expected = {(str(r.date), r.service): r.amount for r in gcp.gcp_daily_spend(first.unionByName(late)).collect()}
    assert got == pytest.approx(expected)
    assert got == pytest.approx({("2026-07-01", "Compute"): 22.5, ("2026-06-01", "Compute"): 3.0})


def test_export_stream_job_reads_only_its_own_table(spark, scratch):
    for name, cost in (("gcp_billing_export", 5.0), ("gcp_billing_export_old", 70.0)):
        spark.createDataFrame([_row(datetime(2026, 7, 1, 12), cost)], EXPORT_SCHEMA).write.parquet(f"{scratch}/tables/{name}.parquet")
    assert [r.amount for r in jobs.gcp_export_stream_spend(spark, f"{scratch}/tables", f"{scratch}/out").collect()] == [5.0]
