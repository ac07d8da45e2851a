from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burnrate.functions.columns import text_amount
from burnrate.sources import billing_csv as csv
from burnrate.streaming import drop_folder as drop

LINES_SCHEMA = "file_id long, folder string, file_name string, landed_at timestamp, line_no int, line string"


def _files(spark, files):
    rows = []
    for file_id, folder, landed, text_lines in files:
        for i, line in enumerate(text_lines, start=1):
            rows.append((file_id, folder, f"{folder}-{file_id}.csv", landed, i, line))
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("text,expected", [
    ("$1,234.56", Decimal("1234.56")), ("(123.45)", Decimal("-123.45")), ("€ 5", Decimal(5)),
    ("1.234,56", Decimal("1.23456")), ("  -7.5\t", Decimal("-7.5")), ("£3", Decimal(3)),
    ("", None), ("()", None), ("n/a", None), ("12f", None), ("NaN", None), ("1e5", None), ("Infinity", None),
])
def test_amount_cleaning(spark, text, expected):
    got = spark.range(1).select(text_amount(F.lit(text)).alias("a")).first().a
    assert (got is None and expected is None) or got == expected


def test_azure_rollup_per_file(spark):
    header = "SubscriptionName,SubscriptionGuid,Date,ResourceGuid,ServiceName,ServiceType,ServiceRegion,ServiceResource,Quantity,Cost"
    body = ["dev,g,8/17/2024,r1,Storage,t,eu,x,1,0.10", "dev,g,8/17/2024,r2,Storage,t,eu,x,1,0.20",
            "dev,g,8/17/2024,r3,Virtual Machines,t,eu,x,1,1.00", "dev,g,8/18/2024,r4,Storage,t,eu,x,1,0.30"]
    lines = _files(spark, [(1, "azure", datetime(2026, 1, 1), [header] + body)])
    rows = sorted((r.date, r.service, r.amount) for r in csv.import_billing_csv(lines).collect())
    assert rows == [(date(2024, 8, 17), "Storage", Decimal("0.300000000")),
                    (date(2024, 8, 17), "Virtual Machines", Decimal("1.000000000")),
                    (date(2024, 8, 18), "Storage", Decimal("0.300000000"))]


def test_headers_bound_per_file_with_bom_case_and_duplicates(spark):
    lines = _files(spark, [
        (1, "gcp", datetime(2026, 1, 1), ["﻿ Date ,Cost,Subtotal,Service", "2026-01-02,1,2,Compute"]),
        (2, "gcp", datetime(2026, 1, 2), ["service,subtotal,date,currency", '"Cloud, SQL",3,2026/01/03,EUR']),
        (3, "aws", datetime(2026, 1, 3), ["date,cost,service,cost", "2026-01-04,1,EC2,9", "", ",,,",
                                          "2026-01-05,(2.50),S3"]),
    ])
    rows = {(r.file_id, r.line_no): r for r in csv.import_billing_csv(lines).collect()}
    assert rows[(1, 2)].amount == Decimal(2) and rows[(1, 2)].currency == "USD"
    assert rows[(2, 2)].service == "Cloud, SQL" and rows[(2, 2)].date == date(2026, 1, 3)
    assert rows[(2, 2)].currency == "EUR"
    # The last of two 'cost' columns is bound; a short row reads an empty cell and is rejected.
    assert rows[(3, 2)].amount == Decimal(9)
    assert (3, 5) not in rows and len([k for k in rows if k[0] == 3]) == 1


def test_date_layouts_by_profile(spark):
    lines = _files(spark, [
        (1, "azure", datetime(2026, 1, 1), ["date,cost", "8/7/2024,1", "2025-05-01T23:00:00Z,1"]),
        (2, "aws", datetime(2026, 1, 1), ["date,cost", "08/07/2024,1", "2024/08/09,1"]),
    ])
    got = {(r.file_id, r.line_no): r.date for r in csv.clean_dates(lines).collect()}
    assert got == {(1, 2): date(2024, 8, 7), (1, 3): date(2025, 5, 1), (2, 2): date(2024, 8, 7),
                   (2, 3): date(2024, 8, 9)}
    bad = _files(spark, [(3, "aws", datetime(2026, 1, 1), ["date,cost", "8/7/2024,1"])])
    assert csv.clean_dates(bad).first().failed is True
    assert csv.import_billing_csv(bad).count() == 0


def test_files_without_amount_or_date_and_period_fallback(spark):
    lines = _files(spark, [
        (1, "gcp", datetime(2026, 1, 1), ["service,subtotal", "Compute,5"]),
        (2, "gcp", datetime(2026, 1, 1), ["date,service", "2026-01-01,Compute"]),
        (3, "oracle", datetime(2026, 1, 1), ["date,cost", "2026-01-01,1"]),
    ])
    assert csv.import_billing_csv(lines).count() == 0
    with_period = csv.import_billing_csv(lines, period="2026-03").collect()
    assert [(r.file_id, r.date, r.amount) for r in with_period] == [(1, date(2026, 3, 1), Decimal(5))]


def test_rollup_keeps_first_lines_currency(spark):
    lines = _files(spark, [(1, "aws", datetime(2026, 1, 1), ["date,cost,service,currency", "2026-01-01,1,EC2,EUR",
                                                             "2026-01-01,2,EC2,USD", "2026-01-01,4,,"])])
    r = {x.service: x for x in csv.rollup_daily_service(csv.spend_lines(lines)).collect()}
    assert r["EC2"].amount == Decimal(3) and r["EC2"].currency == "EUR" and r["EC2"].line_count == 2
    assert r[""].currency == "USD"


def test_ingest_order_last_file_wins_and_stops_at_failure(spark):
    ledger = spark.createDataFrame([("aws", date(2026, 1, 1), "EC2", Decimal(1), "USD"),
                                    ("aws", date(2026, 1, 1), "EC2", Decimal(1), "USD")],
                                   "provider string, date date, service string, amount decimal(28,9), currency string")
    lines = _files(spark, [
        (1, "aws", datetime(2026, 1, 1), ["date,cost,service", "2026-01-01,5,EC2", "2026-01-01,6,EC2"]),
        (2, "aws", datetime(2026, 1, 2), ["date,cost,service", "2026-01-01,7,EC2"]),
        (3, "aws", datetime(2026, 1, 3), ["date,cost,service", "13/45/2026,8,EC2"]),
        (4, "aws", datetime(2026, 1, 4), ["date,cost,service", "2026-01-01,9,EC2"]),
        (5, "fastly", datetime(2026, 1, 1), ["day,bandwidth_gb", "2026-01-01,3"]),
    ])
    out = drop.ingest_lines(ledger, lines).collect()
    assert [(r.service, r.amount) for r in out] == [("EC2", Decimal(7))]


def test_drop_folder_stream_imports_each_file_once(spark, scratch):
    import os

    from burnrate.plans import ledger_table as lt
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/aws")
    os.makedirs(f"{landing}/fastly")
    with open(f"{landing}/aws/a-1.CSV", "w") as f:
        f.write("date,cost,service\n2026-01-01,5,EC2\n2026-01-02,$1.50,S3\n")
    with open(f"{landing}/fastly/f-1.csv", "w") as f:
        f.write("day,gb\n2026-01-01,3\n")
    ledger = f"{scratch}/ledger"
    lt.write_ledger(spark.range(0).selectExpr("'aws' provider", "cast(null as date) date", "'' service",
                                              "cast(0 as decimal(28,9)) amount", "'USD' currency"), ledger)
    q = drop.start_drop_folder_stream(spark, landing, f"{scratch}/work", f"{scratch}/ckpt", ledger)
    q.awaitTermination()
    with open(f"{landing}/aws/a-2.csv", "w") as f:
        f.write("date,cost,service\n2026-01-01,6,EC2\n")
    q = drop.start_drop_folder_stream(spark, landing, f"{scratch}/work", f"{scratch}/ckpt", ledger)
    q.awaitTermination()
    got = sorted((str(r.date), r.service, float(r.amount)) for r in lt.read_ledger(spark, ledger).collect())
    assert got == [("2026-01-01", "EC2", 6.0), ("2026-01-02", "S3", 1.5)]


def test_a_custom_profile_imports_a_new_dialect(spark):
    profiles = dict(csv.PROFILES)
    profiles["oracle"] = {"provider": "oracle", "date": ["Usage Day"], "amount": ["Charge"], "service": ["Product"],
                          "currency": ["Currency"], "layouts": ["dd.MM.yyyy"], "rollup": True}
    lines = _files(spark, [(1, "oracle", datetime(2026, 1, 1), ["usage day,charge,product", "05.02.2026,2,db",
                                                                "05.02.2026,3,db"])])
    rows = csv.import_billing_csv(lines, profiles=profiles).collect()
    assert [(r.provider, r.date, r.service, r.amount) for r in rows] == [("oracle", date(2026, 2, 5), "db", Decimal(5))]
    assert csv.import_billing_csv(lines).count() == 0
