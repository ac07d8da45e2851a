"""Readers for the landed billing tables.

Each reader names only the columns its callers use, so the Parquet scan
prunes the rest (nested fields included) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table as a DataFrame; callers select the columns they need."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spend_ledger").select(
        "provider", "date", "service", "amount", "currency")
