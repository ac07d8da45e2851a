from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from burnrate.operators import ledger as led
from burnrate.plans import ledger_table as lt
from burnrate.plans import refresh as rf
from conftest import LEDGER_SCHEMA


def _ledger(spark, rows):
    return spark.createDataFrame([(p, date.fromisoformat(d), s, Decimal(str(a)), c) for p, d, s, a, c in rows],
                                 LEDGER_SCHEMA)


def test_upsert_replaces_every_copy_and_counts(spark):
    existing = _ledger(spark, [("aws", "2026-01-01", "EC2", 1, "USD"), ("aws", "2026-01-01", "EC2", 2, "USD"),
                               ("aws", "2026-01-02", None, 3, "USD"), ("gcp", "2026-01-01", "EC2", 4, "USD")])
    incoming = _ledger(spark, [("aws", "2026-01-01", "EC2", 10, "EUR"), ("aws", "2026-01-02", "", 30, "USD"),
                               ("aws", "2026-01-03", "S3", 5, "USD")])
    out = led.upsert_spend(existing, incoming).collect()
    assert sorted((r.provider, str(r.date), r.service or "", float(r.amount)) for r in out) == [
        ("aws", "2026-01-01", "EC2", 10.0), ("aws", "2026-01-02", "", 30.0), ("aws", "2026-01-03", "S3", 5.0),
        ("gcp", "2026-01-01", "EC2", 4.0)]
    c = led.upsert_counts(existing, incoming).first()
    assert (c.incoming, c.added, c.updated) == (3, 1, 2)
    again = led.upsert_spend(led.upsert_spend(existing, incoming), incoming).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_last_row_per_key_wins_in_a_batch(spark):
    batch = _ledger(spark, [("aws", "2026-01-01", "EC2", 1, "USD"), ("aws", "2026-01-01", "EC2", 2, "USD")])
    batch = batch.withColumn("seq", batch["amount"])
    assert float(led.last_per_key(batch, ["seq"]).first().amount) == 2.0


def test_range_replace_rejects_outside_rows_and_clears_when_empty(spark):
    existing = _ledger(spark, [("gcp", "2026-03-31", "a", 1, "USD"), ("gcp", "2026-04-01", "a", 2, "USD"),
                               ("gcp", "2026-04-01", "a", 2, "USD"), ("aws", "2026-04-01", "a", 3, "USD"),
                               ("gcp", "2026-07-01", "a", 4, "USD")])
    incoming = _ledger(spark, [("gcp", "2026-04-02", "b", 5, "USD"), ("gcp", "2026-07-05", "b", 6, "USD")])
    out = led.replace_spend_range(existing, incoming, "gcp", "2026-04-01", "2026-07-01")
    got = sorted((r.provider, str(r.date), float(r.amount)) for r in out.collect())
    assert got == [("aws", "2026-04-01", 3.0), ("gcp", "2026-03-31", 1.0), ("gcp", "2026-04-02", 5.0),
                   ("gcp", "2026-07-01", 4.0)]
    cleared = led.replace_spend_range(existing, incoming.limit(0), "gcp", "2026-04-01", "2026-07-01")
    assert cleared.filter("provider = 'gcp' and date >= '2026-04-01' and date < '2026-07-01'").count() == 0


def test_covering_range(spark):
    batch = _ledger(spark, [("digitalocean", "2026-02-01", "", 1, "USD"), ("digitalocean", "2026-05-01", "", 1, "USD")])
    r = led.covering_month_range(batch).first()
    assert (r.start, r.end) == (date(2026, 2, 1), date(2026, 6, 1))
    assert led.covering_month_range(batch.limit(0)).count() == 0
    assert led.widen_to_months("2026-01-15", "2026-07-01") == ("2026-01-01", "2026-07-01")
    assert led.widen_to_months("2026-01-15", "2026-06-21") == ("2026-01-01", "2026-07-01")


def test_ledger_table_window_replace_clears_emptied_months(spark, scratch):
    path = f"{scratch}/ledger"
    lt.write_ledger(_ledger(spark, [("gcp", "2026-04-03", "a", 1, "USD"), ("gcp", "2026-05-03", "a", 2, "USD"),
                                    ("gcp", "2026-06-03", "a", 3, "USD"), ("aws", "2026-05-03", "a", 4, "USD")]), path)
    incoming = _ledger(spark, [("gcp", "2026-05-04", "b", 7, "USD"), ("gcp", "2026-09-01", "z", 9, "USD")])
    counts = rf.replace_window(spark, path, incoming, ["gcp"], "2026-05-01", "2026-07-01", f"{scratch}/work")
    assert counts == {"removed": 2, "added": 1}
    got = sorted((r.provider, str(r.date), float(r.amount)) for r in lt.read_ledger(spark, path).collect())
    assert got == [("aws", "2026-05-03", 4.0), ("gcp", "2026-04-03", 1.0), ("gcp", "2026-05-04", 7.0)]
    again = rf.replace_window(spark, path, incoming, ["gcp"], "2026-05-01", "2026-07-01", f"{scratch}/work2")
    assert again == {"removed": 1, "added": 1}
    assert sorted((r.provider, str(r.date)) for r in lt.read_ledger(spark, path).collect()) == [
        ("aws", "2026-05-03"), ("gcp", "2026-04-03"), ("gcp", "2026-05-04")]


def test_ledger_table_upsert(spark, scratch):
    path = f"{scratch}/ledger"
    lt.write_ledger(_ledger(spark, [("fastly", "2026-05-03", "", 1, "GB"), ("fastly", "2026-05-03", None, 1, "GB")]),
                    path)
    c = rf.upsert_rows(spark, path, _ledger(spark, [("fastly", "2026-05-03", "", 5, "GB"),
                                                    ("fastly", "2026-06-01", "", 6, "GB")]), f"{scratch}/w")
    assert c == {"incoming": 2, "added": 1, "updated": 1}
    assert sorted(float(r.amount) for r in lt.read_ledger(spark, path).collect()) == [5.0, 6.0]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_new_ledger_replaces_all_of_the_old_one(spark, scratch, mode):
    path, before = f"{scratch}/ledger", spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        lt.write_ledger(_ledger(spark, [("gcp", "2026-04-03", "a", 1, "USD"), ("aws", "2026-05-03", "a", 2, "USD")]), path)
        lt.write_ledger(lt.read_ledger(spark, path).where("provider = 'aws'"), path)
        assert [(r.provider, float(r.amount)) for r in lt.read_ledger(spark, path).collect()] == [("aws", 2.0)]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_a_write_that_fails_leaves_the_ledger_as_it_was(spark, scratch):
    path = f"{scratch}/ledger"
    good = _ledger(spark, [("gcp", "2026-04-03", "a", 1, "USD")])
    broken = good.withColumn("service", F.raise_error(F.lit("feed broke off")).cast("string"))
    with pytest.raises(Exception, match="feed broke off"):
        lt.create_ledger(broken, path)
    lt.create_ledger(good, path)
    with pytest.raises(Exception, match="feed broke off"):
        lt.write_ledger(broken, path)
    assert [(r.provider, float(r.amount)) for r in lt.read_ledger(spark, path).collect()] == [("gcp", 1.0)]
