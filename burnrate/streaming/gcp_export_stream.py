"""Daily GCP net spend kept current while the billing export streams in.

The export arrives as files of rows in export-time order, with rows that
are days or weeks late and rows repeated. A stateful streaming sum per
(Pacific day, service) absorbs them: no watermark, because late billing
corrections must never be dropped, and the state is bounded by days x
services, not by rows. Each micro-batch emits the totals it changed
(update mode), and ``foreachBatch`` upserts those absolute totals into a
maintained daily table (a ledger-layout table touched month by month), so
a replayed batch rewrites the same values and restarts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from burnrate.operators.gcp_export import BILLING_ZONE, usage_day, with_net
from burnrate.plans import ledger_table as lt
from burnrate.plans import refresh as rf


def daily_net_changes(export_stream: DataFrame, zone: str = BILLING_ZONE) -> DataFrame:
    """Running net total per (local day, service) over the streamed export rows."""
    rows = with_net(export_stream).select(
        usage_day(zone).alias("date"), F.coalesce(F.col("service.description"), F.lit("")).alias("service"),
        "net")
    return rows.groupBy("date", "service").agg(F.sum("net").alias("amount"))


def start_export_stream(spark: SparkSession, export_dir: str, schema: StructType, table_path: str,
                        checkpoint: str, work: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains the daily table at ``table_path``.

    ``export_dir`` is the folder the export files land in, or a pattern for
    folders and files (``file_glob`` picks file names out of it). The table must exist (``init_daily_table``); its
    rows are ledger rows of provider gcp in USD.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = daily_net_changes(reader.parquet(export_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit("gcp").alias("provider"), "date", "service", "amount",
                            F.lit("USD").alias("currency"))
        if rows.limit(1).count():
            rf.upsert_rows(batch.sparkSession, table_path, rows, f"{work}/batch-{batch_id}")

    writer = (changes.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def init_daily_table(spark: SparkSession, table_path: str) -> None:
    """Create the empty maintained daily table, unless it is there already."""
    empty = spark.range(0).select(F.lit("gcp").alias("provider"), F.lit(None).cast("date").alias("date"),
                                  F.lit(None).cast("string").alias("service"),
                                  F.lit(None).cast("decimal(38,9)").alias("amount"), F.lit("USD").alias("currency"))
    lt.create_ledger(empty, table_path)


def read_daily_table(spark: SparkSession, table_path: str) -> DataFrame:
    t = lt.read_ledger(spark, table_path)
    return t.withColumn("amount", t["amount"].cast("double"))
