"""Drop-folder ingestion of billing CSV files into the spend ledger.

Files are read as a stream, parsed batch by batch, and kept as import rows
with the landing position of their file. Merging then gives each ledger key
the last row of the last file that holds it, among the files before the first
one that fails. That is what importing the files one after another would
give, so neither the size of the batches nor the order in which files reach
the stream changes the ledger.

The stream's checkpoint remembers the files read and the list ``archive`` the
files merged, so a restart neither loses nor repeats one. A file stream
remembers paths, so landings must use unique paths.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burnrate.operators.ledger import upsert_spend
from burnrate.plans import refresh as rf
from burnrate.sources import billing_csv as csv

_LANDING_SCHEMA = "landed_at timestamp, folder string, file_name string, file_id long"
_FILE_SCHEMA = f"{_LANDING_SCHEMA}, imports boolean"
_ROW_SCHEMA = "file_id long, line_no int, provider string, date date, service string, amount decimal(28,9), currency string"
_KEY = ["provider", "date", "service"]


class ImportFailed(RuntimeError):
    """A landed file could not be imported; it and later files were not merged."""


def parsed_files(lines: DataFrame, parsed: DataFrame, profiles: Mapping[str, dict] = csv.PROFILES) -> tuple[DataFrame, DataFrame]:
    """The files of folders with a profile (and whether they import), and the import rows of those that do.

    ``parsed`` is ``parsed_lines(lines)``.
    """
    verdicts = csv.file_verdicts(parsed, csv.header_bindings(lines, profiles))
    files = lines.where(F.col("folder").isin(list(profiles))).select(*csv.LANDING).distinct().join(verdicts, "file_id", "left")
    return (files.select(*csv.LANDING, F.coalesce("imports", F.lit(False)).alias("imports")),
            csv.import_rows(csv.lines_of_importing_files(parsed, verdicts)))


def mergeable(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files that land before the first one that fails, and that one, each with its ``position``."""
    files = files.withColumn("position", F.struct(*csv.LANDING))
    first = F.broadcast(files.where("not imports").agg(F.min("position").alias("first_failure")))
    files = files.join(first)
    return (files.where("imports and (first_failure is null or position < first_failure)").drop("first_failure"),
            files.where("position = first_failure").select(*csv.LANDING))


def last_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger rows after importing ``files`` one after another: per key the last row of the last file."""
    latest = rows.join(files.select("file_id", "position"), "file_id").groupBy(*_KEY).agg(
        F.max_by(F.struct("amount", "currency"), F.struct("position", "line_no")).alias("v"))
    return latest.select(*_KEY, "v.amount", "v.currency")


def ingest_lines(existing: DataFrame, lines: DataFrame, profiles: Mapping[str, dict] = csv.PROFILES) -> DataFrame:
    """The ledger after importing every landed file at once (no table, no stream)."""
    files, rows = parsed_files(lines, csv.parsed_lines(lines, None, profiles), profiles)
    return upsert_spend(existing, last_rows(rows, mergeable(files)[0]))


def import_batch(files: DataFrame, work: str, batch_id: int, profiles: Mapping[str, dict] = csv.PROFILES) -> None:
    """Parse whole files into the tables ``files``, ``rows`` and ``rejected`` of the work folder.

    Each batch has a partition of its own, which a replay of the batch writes anew.
    """
    spark = files.sparkSession
    lines = rf.stage_any(spark, csv.numbered_lines(files), work, f"lines-{batch_id}")
    parsed = rf.stage_any(spark, csv.parsed_lines(lines, None, profiles), work, f"parsed-{batch_id}")
    found, rows = parsed_files(lines, parsed, profiles)
    rejected = parsed.where("amount_idx is not null and amount is null").select("file_id", "line_no", "amount_text")
    for name, table in (("rejected", rejected), ("rows", rows), ("files", found)):
        (table.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{work}/{name}"))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_files(spark: SparkSession, ledger_path: str, work: str, leave_out: Sequence[int] = ()) -> dict[str, int]:
    """Merge the parsed files that are not merged yet into the ledger table; returns the counts.

    Keys that they hold get their last row among all files merged so far, so
    a file that arrives late does not undo one that landed after it. Merged
    files are added to the list ``archive``. Raises ``ImportFailed`` after
    merging the files before one that fails; name its id in ``leave_out`` to
    go on without it.
    """
    files, failed = mergeable(_table(spark, f"{work}/files", _FILE_SCHEMA).where(~F.col("file_id").isin(list(leave_out))))
    new = rf.stage_any(spark, files.join(_table(spark, f"{work}/archive", _LANDING_SCHEMA).select("file_id"), "file_id", "left_anti"), work, "new")
    rows, counts = _table(spark, f"{work}/rows", _ROW_SCHEMA), {"incoming": 0, "added": 0, "updated": 0}
    if not new.isEmpty():
        touched = rows.join(new, "file_id", "left_semi").select(*_KEY).distinct()
        counts = rf.upsert_rows(spark, ledger_path, last_rows(rows.join(touched, _KEY, "left_semi"), files), work)
        new.select(*csv.LANDING).write.mode("append").parquet(f"{work}/archive")
    bad = failed.first()
    if bad:
        failed.write.mode("append").parquet(f"{work}/failed")
        raise ImportFailed(f"import failed at {bad['folder']}/{bad['file_name']} (file {bad['file_id']})")
    return counts


def start_drop_folder_stream(spark: SparkSession, landing_root: str, work: str, checkpoint: str, ledger_path: str | None = None,
                             by_landing: bool = False, max_files: int | None = None, available_now: bool = True,
                             profiles: Mapping[str, dict] = csv.PROFILES) -> StreamingQuery:
    """Stream landed CSV files into the work folder.

    Files lie in ``<root>/<folder>/*.csv`` and land at their modification
    time. With ``by_landing``, each has a folder of its own instead, named
    ``landed_at=.../folder=.../file_name=.../file_id=...`` below the root.
    Given ``ledger_path``, each batch is merged into that table at once;
    otherwise call ``merge_files`` when the stream has ended.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if by_landing:
        files = reader.schema(f"value string, {_LANDING_SCHEMA}").load(landing_root)
    else:
        files = csv.named_files(reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]").load(landing_root))

    def take(batch: DataFrame, batch_id: int) -> None:
        import_batch(batch, work, batch_id, profiles)
        if ledger_path:
            merge_files(batch.sparkSession, ledger_path, work)

    writer = files.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
