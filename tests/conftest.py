"""Shared Spark session and helpers for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("burnrate-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-wh-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def d(text: str) -> date:
    return date.fromisoformat(text)


LEDGER_SCHEMA = "provider string, date date, service string, amount decimal(28,9), currency string"
BUDGET_SCHEMA = ("provider string, year int, annualBudget double, currency string, alertThreshold double, "
                 "updated_at timestamp")
WORKLOAD_SCHEMA = "view string, date date, group_name string, item string, cost decimal(28,9), gross decimal(28,9)"
