from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from burnrate.operators import budgets as bud
from burnrate.operators.ranking import global_row_number, top_n_with_tail
from burnrate.plans import reports as rep
from burnrate.sources import json_io
from conftest import BUDGET_SCHEMA, LEDGER_SCHEMA


def test_global_row_number_matches_a_plain_sort(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 101).alias("v"), F.col("id").cast("string").alias("k"))
    ranked = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], partitions=7).collect()
    expected = sorted(((r.v, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.v, r.k) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 501))


def test_top_n_with_tail_matches_brute_force(spark):
    rows = [(g, f"i{i}", Decimal(str((i * 37 + len(g or "")) % 11))) for g in ("a", "bb", None) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, item string, cost decimal(38,9)")
    got = top_n_with_tail(df, ["g"], "item", "cost", 4, ["cost"]).collect()
    for g in ("a", "bb", None):
        mine = sorted([r for r in got if r.g == g], key=lambda r: r["rank"])
        items = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        assert [r.item for r in mine[:4]] == [r[1] for r in items[:4]]
        assert mine[4].is_tail and mine[4].tail_count == 5 and mine[4].cost == sum(r[2] for r in items[4:])


def test_spend_json_round_trip_omits_empty_service(spark, scratch):
    rows = [("aws", date(2026, 1, 2), "EC2", Decimal("1.123456789"), "USD"),
            ("aws", date(2026, 1, 1), "", Decimal("2"), "USD"),
            ("fastly", date(2026, 1, 1), None, Decimal("-3.5"), "GB")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    json_io.write_spend_json(ledger, f"{scratch}/spend")
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/spend/provider=aws") for f in fs
             if f.endswith(".json")]
    records = [json.loads(line) for path in sorted(files) for line in open(path) if line.strip()]
    assert [r["date"] for r in records] == ["2026-01-01", "2026-01-02"] and "service" not in records[0]
    back = sorted(tuple(r) for r in json_io.read_spend_json(spark, f"{scratch}/spend").collect())
    assert back == sorted([("aws", date(2026, 1, 2), "EC2", Decimal("1.123456789"), "USD"),
                           ("aws", date(2026, 1, 1), None, Decimal("2.000000000"), "USD"),
                           ("fastly", date(2026, 1, 1), None, Decimal("-3.500000000"), "GB")])
    assert json_io.read_spend_json(spark, f"{scratch}/missing").count() == 0


def test_budget_files_in_both_shapes(spark, scratch):
    os.makedirs(f"{scratch}/budgets")
    with open(f"{scratch}/budgets/aws.json", "w") as f:
        f.write('[{"provider": "aws", "year": 2026, "annualBudget": 6000, "alertThreshold": 0.8}]')
    with open(f"{scratch}/budgets/legacy.json", "w") as f:
        f.write('{"provider": "gcp ", "year": 2025, "annualBudget": 10, "currency": "EUR"}')
    got = sorted(tuple(r) for r in json_io.read_budget_files(spark, f"{scratch}/budgets").collect())
    assert got == [("aws", 2026, 6000.0, None, 0.8), ("gcp ", 2025, 10.0, "EUR", None)]


def test_report_run_publishes_and_summarises(spark, scratch):
    rows = [("aws", date(2026, m, 1), "EC2", Decimal(100), "USD") for m in range(1, 6)]
    rows += [("fastly", date(2026, 5, 1), "", Decimal(5), "GB")]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    budgets = bud.upsert_budgets(spark.createDataFrame([("aws", 2026, 100.0, None, 0.9, datetime(2026, 1, 1))],
                                                       BUDGET_SCHEMA))
    out = f"{scratch}/report"
    summary = {r.provider: r for r in rep.spend_report_run(spark, ledger, budgets, "2026-05-10", out).collect()}
    assert summary["aws"].seq == 1 and summary["fastly"].seq == 2
    assert summary["aws"].alert is True and summary["fastly"].alert is None
    assert summary["aws"].n_services == 1 and summary["aws"].n_weeks == 5
    assert os.path.isdir(f"{out}/tables/provider_metrics/as_of=2026-05-10")
    digests = [d for d in os.listdir(f"{out}/alerts")]
    assert len(digests) == 1
    docs = spark.read.json(f"{out}/dashboard").collect()
    assert {d.provider for d in docs} == {"aws", "fastly", "(total)"}
