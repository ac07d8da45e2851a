"""CSV files read by several tasks: records, line numbers and sums don't depend on the splits."""

from __future__ import annotations

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burnrate.plans.manual_import import daily_spend_of_large_file
from burnrate.sources import billing_csv
from burnrate.sources.billing_csv import csv_cells
from burnrate.sources.large_csv import read_records


@pytest.fixture()
def split_bytes(spark):
    def set_size(size: int) -> None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)

    yield set_size
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("size", [211, 5000, 1 << 20])
def test_records_equal_those_of_a_sequential_reader(spark, scratch, split_bytes, size):
    draw = random.Random(6)
    cell = lambda: draw.choice(["", "x", 'say "hi"', "a,b", "two\nlines", '\n"\n\n', "é ß", "long\n" * 30])
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n").writerows([["a", cell(), cell(), "z"] for _ in range(150)])
    text = out.getvalue().replace(',"', ',  "')
    with open(f"{scratch}/export.csv", "w", newline="") as file:
        file.write(text)
    reader, want, start = csv.reader(io.StringIO(text, newline=""), skipinitialspace=True), [], 1
    for record in reader:
        want.append((start, record))
        start = reader.line_num + 1
    split_bytes(size)
    records = read_records(spark, f"{scratch}/export.csv", "azure")
    assert sorted((r.line_no, r.cells) for r in records.select("line_no", csv_cells(records["line"]).alias("cells")).collect()) == want


def test_large_file_sums_and_rejected_records(spark, scratch, split_bytes):
    split_bytes(40)
    with open(f"{scratch}/export.csv", "w") as file:
        file.write('Date, ServiceName, ServiceResource, Cost\n1/2/2026, " Disk, fast", "r\n1", 0.10\n1/2/2026, "Disk, fast", "r\n""2""", 0.20\n'
                   '1/3/2026, VM, "r\n\n3",\n1/3/2026, VM, r4, (1.5)\n')
    rows = daily_spend_of_large_file(spark, f"{scratch}/export.csv", "azure", f"{scratch}/work").collect()
    assert {tuple(r) for r in rows} == {("azure", date(2026, 1, 2), "Disk, fast", Decimal("0.3"), "USD", 2),
                                        ("azure", date(2026, 1, 3), "VM", Decimal("-1.5"), "USD", 1)}
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/work/rejected_records").collect()] == [6]


def test_file_with_an_unreadable_date_is_refused(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as file:
        file.write("Date,ServiceName,Cost\nsoon,VM,1\n")
    with pytest.raises(ValueError, match="date"):
        daily_spend_of_large_file(spark, f"{scratch}/export.csv", "azure", f"{scratch}/work")


def test_lines_of_one_file_stay_spread_and_are_summed_unsorted(spark, scratch):
    line = F.when(F.col("id") == 1, "Date,ServiceName,Cost").otherwise("1/2/2026,VM,1")
    spark.range(1, 801, numPartitions=8).select(F.lit(7).cast("long").alias("file_id"), F.lit("azure").alias("folder"),
                                                F.col("id").alias("line_no"), line.alias("line")).write.parquet(f"{scratch}/lines")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        lines = spark.read.parquet(f"{scratch}/lines")
        parsed = billing_csv.parsed_lines(lines)
        spend = billing_csv.lines_of_importing_files(parsed, billing_csv.file_verdicts(parsed, billing_csv.header_bindings(lines)))
        assert [rows.select(F.spark_partition_id()).distinct().count() for rows in (parsed, spend)] == [8, 8]
        spend.write.parquet(f"{scratch}/spend")
        sums = billing_csv.rollup_daily_service(spark.read.parquet(f"{scratch}/spend"))
        steps = [step for step in sums._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in step or "Sort [" in step]
        assert "HashAggregate(" in steps[-1]
        assert [(r.amount, r.line_count) for r in sums.collect()] == [(799, 799)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
