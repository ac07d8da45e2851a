"""Results that must not depend on a table's size or layout."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from burnrate.functions.columns import loose_number
from burnrate.operators.ranking import global_row_number
from burnrate.plans import jobs
from test_gcp_aws import EXPORT_SCHEMA, _row

ITEMS = ("line_item_id string, usage_start timestamp, usage_end timestamp, linked_account string, service string, "
         "usage_type string, record_type string, region string, instance_type string, tags map<string,string>, "
         "cost_categories map<string,string>, metrics map<string,decimal(28,9)>, unit string, bill_delivered_at timestamp")


def test_ranks_of_a_million_rows_are_gapless(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 1000).alias("total"), F.col("id").alias("label"),
                                         F.repeat(F.lit("x"), (F.col("id") % 40).cast("int")).alias("other"))
    ranked = global_row_number(rows, [F.col("total").desc(), F.col("label").asc()], partitions=16)
    got = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.sum(F.length("other"))).first()
    assert tuple(got)[:3] == (1_000_000, 1, 1_000_000)


@pytest.mark.parametrize("parts", [1, 3])
def test_export_stream_reads_a_folder_table_and_runs_again(spark, scratch, parts):
    rows = [_row(datetime(2026, 7, day, 12), float(day)) for day in range(1, 7)]
    spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(parts).write.parquet(f"{scratch}/gcp_billing_export.parquet")
    for _ in range(2):
        got = jobs.gcp_export_stream_spend(spark, scratch, out_dir=f"{scratch}/out").collect()
        assert sorted(r.amount for r in got) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_only_plain_numbers_count(spark):
    cells = ["12", " 1.5 ", "12f", "1d", "NaN", "Infinity", "", None, "-3", "1,000"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = [r.x for r in rows.orderBy("i").select(loose_number(F.col("cell")).alias("x")).collect()]
    assert got == [12.0, 1.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -3.0, 0.0]
