"""JSON documents of the ledger and of saved budgets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPEND_JSON_SCHEMA = "date date, service string, amount decimal(28,9), currency string, provider string"
BUDGET_JSON_SCHEMA = "provider string, year int, annualBudget double, currency string, alertThreshold double"


def write_spend_json(ledger: DataFrame, path: str) -> None:
    """Write ledger records as JSON lines in ``provider=<id>`` folders, ordered by (date, service).

    An empty service is left out of its record. Range partitioning keeps
    the ordering distributed: part files in name order form the sorted
    sequence of each provider.
    """
    records = ledger.select("provider", F.date_format("date", "yyyy-MM-dd").alias("date"),
                            F.when(F.col("service") != "", F.col("service")).alias("service"),
                            F.col("amount").cast("decimal(28,9)").alias("amount"), "currency")
    (records.repartitionByRange("provider", "date", "service")
     .sortWithinPartitions("provider", "date", "service")
     .write.mode("errorifexists").partitionBy("provider").json(path))


def read_spend_json(spark: SparkSession, path: str) -> DataFrame:
    """Load ledger JSON with the ledger's schema; a missing folder reads as no rows."""
    try:
        df = spark.read.schema(SPEND_JSON_SCHEMA).json(path)
    except AnalysisException:
        df = spark.range(0).select(F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("service"),
                                   F.lit(None).cast("decimal(28,9)").alias("amount"),
                                   F.lit(None).cast("string").alias("currency"),
                                   F.lit(None).cast("string").alias("provider"))
    return df.select("provider", "date", "service", "amount", "currency")


def read_budget_files(spark: SparkSession, path: str) -> DataFrame:
    """Budget files holding a JSON array of budgets or a single legacy budget object.

    Whole-file JSON parsing takes both shapes with one schema.
    """
    df = spark.read.schema(BUDGET_JSON_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    return df.select("provider", "year", F.col("annualBudget").alias("annual_budget"), "currency",
                     F.col("alertThreshold").alias("alert_threshold"))
