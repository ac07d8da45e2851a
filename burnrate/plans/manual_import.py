"""Imports by hand: one provider's billing files with a count of what each changed, and single files of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnrate.plans import ledger_table as lt
from burnrate.plans import refresh as rf
from burnrate.sources import billing_csv as csv
from burnrate.sources.large_csv import read_records

_KEY = ["provider", "date", "service"]


def file_changes(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """How many ledger keys each file adds and updates when the files are merged in turn.

    ``rows`` holds one row per file (``file_id``, ``position``) and key. A key
    is added by the first file that holds it, unless the ledger has it, so one
    window over the keys replaces merging file by file.
    """
    stored = ledger.select("provider", "date", F.coalesce("service", F.lit("")).alias("service")).distinct().withColumn("stored", F.lit(True))
    first = F.min("position").over(Window.partitionBy(*_KEY))
    new = F.col("stored").isNull() & (F.col("position") == F.col("first"))
    return (rows.withColumn("first", first).join(stored, _KEY, "left").groupBy("file_id")
            .agg(F.count_if(new).alias("added"), F.count_if(~new).alias("updated")))


def import_by_hand(spark: SparkSession, lines: DataFrame, ledger_path: str, work: str, period: str | None = None, currency: str = "USD",
                   profiles: Mapping[str, dict] = csv.PROFILES) -> None:
    """Merge landed CSV lines into the ledger table, file by file in landing order.

    Lines without a readable date get the first day of ``period`` and those
    without a currency get ``currency``. A file that cannot be imported
    changes nothing and does not stop the others. The folder
    ``imported_files`` gets the keys added and updated per file, the folder
    ``failed_files`` the files that failed.
    """
    parsed = rf.stage_any(spark, csv.parsed_lines(lines, period, profiles, currency), work, "parsed")
    verdicts = csv.file_verdicts(parsed, csv.header_bindings(lines, profiles), period)
    files = (lines.where(F.col("folder").isin(list(profiles))).select(*csv.LANDING).distinct().join(verdicts, "file_id", "left")
             .select(*csv.LANDING, F.coalesce("imports", F.lit(False)).alias("imports"), F.struct(*csv.LANDING).alias("position")))
    rows = (csv.import_rows(csv.lines_of_importing_files(parsed, verdicts)).join(files.select("file_id", "position"), "file_id")
            .groupBy("file_id", "position", *_KEY).agg(F.max_by(F.struct("amount", "currency"), "line_no").alias("v")))
    rows = rf.stage_any(spark, rows, work, "rows")
    changes = file_changes(rows, lt.read_ledger(spark, ledger_path))
    (files.where("imports").select(*csv.LANDING).join(changes, "file_id", "left").fillna(0, ["added", "updated"])
     .write.mode("append").parquet(f"{work}/imported_files"))
    files.where("not imports").select(*csv.LANDING).write.mode("append").parquet(f"{work}/failed_files")
    last = rows.groupBy(*_KEY).agg(F.max_by("v", "position").alias("v")).select(*_KEY, "v.*")
    if not last.isEmpty():
        rf.upsert_rows(spark, ledger_path, last, work)


def daily_spend_of_large_file(spark: SparkSession, path: str, folder: str, work: str, currency: str = "USD",
                              profiles: Mapping[str, dict] = csv.PROFILES) -> DataFrame:
    """Spend per day and service of one CSV file that many tasks read, with the number of records behind each sum.

    ``folder`` names the file's import profile. Records without a readable
    amount are left out and listed in the folder ``rejected_records`` with
    the line they start on. A file without the needed columns, or with a
    date that cannot be read, raises a ``ValueError``.
    """
    records = rf.stage_any(spark, read_records(spark, path, folder), work, "records")
    parsed = rf.stage_any(spark, csv.parsed_lines(records, None, profiles, currency), work, "parsed")
    parsed.where("amount is null").select("line_no", "amount_text").write.parquet(f"{work}/rejected_records")
    verdicts = csv.file_verdicts(parsed, csv.header_bindings(records, profiles))
    if not verdicts.where("not imports").isEmpty():
        raise ValueError(f"{path} lacks a date or amount column, or holds a date that cannot be read")
    return csv.rollup_daily_service(csv.lines_of_importing_files(parsed, verdicts)).select(
        "provider", "date", "service", "amount", "currency", F.col("line_count").alias("records"))
