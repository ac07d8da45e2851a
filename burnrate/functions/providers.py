"""The fixed provider catalogue: ids, report order, display names, cadence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider ids in report order (ids are matched case-sensitively).
PROVIDERS = ["gcp", "aws", "azure", "fastly", "digitalocean", "ibm-power", "ibm-z"]

# Display names shown in reports and alert messages, by provider id.
DISPLAY_NAMES = {
    "gcp": "GCP",
    "aws": "AWS",
    "azure": "Azure",
    "fastly": "Fastly",
    "digitalocean": "DigitalOcean",
    "ibm-power": "IBM Power",
    "ibm-z": "IBM Z (s390x)",
}

# Providers billed once a month, with each invoice dated the 1st.
MONTHLY_BILLED = ["digitalocean", "ibm-power", "ibm-z"]

# Providers billed per day.
DAILY_BILLED = [p for p in PROVIDERS if p not in MONTHLY_BILLED]


def provider_order(col: Column) -> Column:
    """1-based report position of a provider id, null for unknown ids."""
    expr = F.lit(None).cast("int")
    for i, p in reversed(list(enumerate(PROVIDERS, start=1))):
        expr = F.when(col == p, F.lit(i)).otherwise(expr)
    return expr


def display_name(col: Column) -> Column:
    expr = col
    for p, name in DISPLAY_NAMES.items():
        expr = F.when(col == p, F.lit(name)).otherwise(expr)
    return expr
