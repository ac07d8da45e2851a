"""Billing CSV import: header binding, amount and date cleaning, roll-up.

Input is landed CSV lines: ``file_id, folder, file_name, landed_at,
line_no, line`` with line 1 the header (``read_landed_files`` produces
this from real files). Every step is column expressions plus two small
per-file tables (header bindings and file verdicts) broadcast to the lines,
so files are parsed in parallel and a large file is never handled by one
task. Headers are bound per file, never per batch, so
files with reordered columns cannot be misaligned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnrate.functions.columns import MONEY, SUM_MONEY, amount_from_trimmed, trim_all

# Import profiles by drop-folder name: header aliases per role, in priority
# order (matched after BOM stripping, trimming and lowercasing), the date
# layouts tried after the ISO prefix, and whether files are rolled up.
PROFILES = {
    "aws": {
        "provider": "aws",
        "date": ["date", "usage date", "lineitem/usagestartdate", "bill/billingperiodstartdate", "day"],
        "amount": ["cost", "amount", "unblended cost", "lineitem/unblendedcost", "total costs($)", "total"],
        "service": ["service", "product name", "lineitem/productcode", "product/productname"],
        "currency": ["currency", "currency code", "lineitem/currencycode"],
        "layouts": ["MM/dd/yyyy", "yyyy/MM/dd"],
        "rollup": False,
    },
    "gcp": {
        "provider": "gcp",
        "date": ["date", "usage_start_time", "usage date", "day"],
        "amount": ["subtotal", "cost", "amount", "total"],
        "service": ["service description", "service.description", "service", "sku description"],
        "currency": ["currency"],
        "layouts": ["yyyy/MM/dd"],
        "rollup": False,
    },
    "digitalocean": {
        "provider": "digitalocean",
        "date": ["date", "start", "period"],
        "amount": ["amount", "cost", "usd", "total"],
        "service": ["product", "description", "name", "category"],
        "currency": ["currency"],
        "layouts": ["MM/dd/yyyy"],
        "rollup": False,
    },
    "azure": {
        "provider": "azure",
        "date": ["date", "usagedatetime", "usage date", "day"],
        "amount": ["cost", "costinbillingcurrency", "pretaxcost", "amount", "total"],
        "service": ["servicename", "metercategory", "service", "servicetype"],
        "currency": ["currency", "billingcurrency", "currencycode"],
        "layouts": ["M/d/yyyy", "yyyy/MM/dd"],
        "rollup": True,
    },
}

ROLES = ["date", "amount", "service", "currency"]

# One CSV field after a leading comma: a quoted field (doubled quotes
# escape, spaces may lead) or an unquoted run without commas.
_FIELD = r',([ \t]*"[^"]*(?:""[^"]*)*"|[^,]*)'
_QUOTED = r'(?s)^[ \t]*"(.*)"$'


def csv_cells(line: Column) -> Column:
    """Split one CSV record into its unquoted cells."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda c: F.when(
        c.rlike(_QUOTED), F.replace(F.regexp_extract(c, _QUOTED, 1), F.lit('""'), F.lit('"'))).otherwise(c))


def _normalize_header(cell: Column) -> Column:
    return F.lower(trim_all(F.regexp_replace(cell, r"^\x{FEFF}", "")))


def _by_profile(folder: Column, per_profile, profiles: Mapping[str, dict]) -> Column:
    expr = F.lit(None)
    for name, profile in profiles.items():
        expr = F.when(folder == name, per_profile(profile)).otherwise(expr)
    return expr


def alias_table(spark: SparkSession, profiles: Mapping[str, dict] = PROFILES) -> DataFrame:
    """The profiles' header aliases as rows: folder, role, alias, priority (0 = first)."""
    rows = [F.struct(F.lit(folder).alias("folder"), F.lit(role).alias("role"), F.lit(alias).alias("alias"),
                     F.lit(prio).alias("priority"))
            for folder, profile in profiles.items() for role in ROLES
            for prio, alias in enumerate(a.lower() for a in profile[role])]
    return spark.range(1).select(F.inline(F.array(*rows)))


def header_bindings(lines: DataFrame, profiles: Mapping[str, dict] = PROFILES) -> DataFrame:
    """Per importable file: provider, roll-up flag and the column position of each role.

    Header cells are exploded and joined to the alias table (a fixed,
    broadcast list); per role the highest-priority alias present wins, and
    a header name repeated in a file binds to its last position.
    """
    headers = (lines.filter((F.col("line_no") == 1) & F.col("folder").isin(list(profiles)))
               .select("file_id", "folder",
                       F.posexplode(F.transform(csv_cells(F.regexp_replace("line", r"^\x{FEFF}", "")), _normalize_header))
                       .alias("pos", "name")))
    last = headers.groupBy("file_id", "folder", "name").agg((F.max("pos") + 1).cast("int").alias("position"))
    aliases = F.broadcast(alias_table(lines.sparkSession, profiles))
    matched = last.join(aliases, (last["folder"] == aliases["folder"]) & (last["name"] == aliases["alias"]))
    best = (matched.groupBy("file_id", "role").agg(F.min_by("position", "priority").alias("idx"))
            .groupBy("file_id").pivot("role", ROLES).agg(F.first("idx")))
    files = headers.select("file_id", "folder").distinct()
    folder = F.col("folder")
    return files.join(best, "file_id", "left").select(
        "file_id", folder,
        _by_profile(folder, lambda p: F.lit(p["provider"]), profiles).alias("provider"),
        _by_profile(folder, lambda p: F.lit(p["rollup"]), profiles).alias("rollup"),
        *[F.col(role).cast("int").alias(f"{role}_idx") for role in ROLES])


def _cell(cells: Column, idx: Column) -> Column:
    return F.coalesce(F.try_element_at(cells, idx), F.lit(""))


def _parse_date(t: Column, folder: Column, period_start: str | None, profiles: Mapping[str, dict]) -> Column:
    """Date of trimmed text: ISO prefix, then the folder profile's layouts, then the period."""
    iso = F.when(F.length(t) >= 10, F.try_to_date(t.substr(1, 10), "yyyy-MM-dd"))

    def layouts(profile: dict) -> Column:
        return F.coalesce(*[F.try_to_date(t, fmt) for fmt in profile["layouts"]])

    parsed = F.coalesce(iso, _by_profile(folder, layouts, profiles).cast("date"))
    if period_start:
        parsed = F.coalesce(parsed, F.lit(period_start).cast("date"))
    return parsed


def parsed_lines(lines: DataFrame, period: str | None = None, profiles: Mapping[str, dict] = PROFILES,
                 default_currency: str = "USD") -> DataFrame:
    """Every non-blank data line of every importable file, with cells and bindings.

    Adds ``amount_text``, ``amount`` (null when rejected), ``date_text``,
    ``date``, ``service``, ``currency`` and the file's role positions. Each
    intermediate (cells, cell text, trimmed text) is its own column, so no
    expensive expression is evaluated twice or inlined into a giant
    generated method.
    """
    period_start = f"{period}-01" if period else None
    bindings = header_bindings(lines, profiles)
    data = lines.filter(F.col("line_no") > 1).select("file_id", "line_no", F.col("line"))
    x = (data.join(F.broadcast(bindings), "file_id")
         .withColumn("cells", csv_cells(F.col("line")))
         .filter(~F.forall(F.col("cells"), lambda c: trim_all(c) == "")))
    x = x.select(
        "file_id", "line_no", "folder", "provider", "rollup", "amount_idx", "date_idx",
        F.when(F.col("amount_idx").isNotNull(), _cell(F.col("cells"), F.col("amount_idx"))).alias("amount_text"),
        F.when(F.col("date_idx").isNotNull(), _cell(F.col("cells"), F.col("date_idx"))).alias("date_text"),
        trim_all(_cell(F.col("cells"), F.col("service_idx"))).alias("service"),
        trim_all(_cell(F.col("cells"), F.col("currency_idx"))).alias("currency_text"))
    x = x.select("*", trim_all(F.coalesce(F.col("amount_text"), F.lit(""))).alias("amount_trim"),
                 trim_all(F.coalesce(F.col("date_text"), F.lit(""))).alias("date_trim"))
    has_date = F.col("date_idx").isNotNull() | F.lit(period_start is not None)
    return x.select(
        "file_id", "line_no", "folder", "provider", "rollup", "amount_idx", "date_idx", "amount_text",
        amount_from_trimmed(F.col("amount_trim")).alias("amount"),
        "date_text",
        F.when(has_date, _parse_date(F.col("date_trim"), F.col("folder"), period_start, profiles)).alias("date"),
        "service",
        F.when(F.col("currency_text") == "", F.lit(default_currency)).otherwise(F.col("currency_text")).alias("currency"))


def clean_amounts(lines: DataFrame, profiles: Mapping[str, dict] = PROFILES) -> DataFrame:
    """Each data line's amount cell as an exact number, or rejected (null)."""
    p = parsed_lines(lines, None, profiles).filter(F.col("amount_idx").isNotNull())
    return p.select("file_id", "line_no", "amount_text", "amount", F.col("amount").isNull().alias("rejected"))


def clean_dates(lines: DataFrame, period: str | None = None, profiles: Mapping[str, dict] = PROFILES) -> DataFrame:
    """Each kept line's date cell as a date; ``failed`` marks cells no layout reads."""
    p = parsed_lines(lines, period, profiles).filter(
        F.col("amount_idx").isNotNull() & F.col("amount").isNotNull() & F.col("date_idx").isNotNull())
    return p.select("file_id", "line_no", "date_text", "date", F.col("date").isNull().alias("failed"))


def file_verdicts(parsed: DataFrame, bindings: DataFrame, period: str | None = None) -> DataFrame:
    """Per importable file: whether it imports (amount and date bound, every kept date parsed)."""
    bad_dates = (parsed.filter(F.col("amount").isNotNull() & F.col("date").isNull())
                 .groupBy("file_id").agg(F.max(F.lit(True)).alias("bad_date")))
    v = bindings.join(bad_dates, "file_id", "left")
    ok = (F.col("amount_idx").isNotNull() & (F.col("date_idx").isNotNull() | F.lit(period is not None))
          & F.col("bad_date").isNull())
    return v.select("file_id", ok.alias("imports"))


def spend_lines(lines: DataFrame, period: str | None = None, profiles: Mapping[str, dict] = PROFILES,
                default_currency: str = "USD") -> DataFrame:
    """Per-line spend rows of every file that imports, before any roll-up."""
    parsed = parsed_lines(lines, period, profiles, default_currency)
    return lines_of_importing_files(parsed, file_verdicts(parsed, header_bindings(lines, profiles), period))


def lines_of_importing_files(parsed: DataFrame, verdicts: DataFrame) -> DataFrame:
    good = parsed.join(F.broadcast(verdicts.filter(F.col("imports"))), "file_id", "left_semi")
    return good.filter(F.col("amount").isNotNull()).select(
        "file_id", "line_no", "provider", "rollup", "date", "service", "amount", "currency")


def rollup_daily_service(rows: DataFrame) -> DataFrame:
    """Sum one file's rows by (date, service); currency of the group's first line.

    Picking a text per group sorts its input, so rows are first summed per
    currency, which needs no sort, and the first currency is picked from these sums.
    """
    sums = rows.groupBy("file_id", "provider", "date", "service", "currency").agg(
        F.sum(F.col("amount").cast(SUM_MONEY)).alias("amount"),
        F.min("line_no").alias("line_no"),
        F.count(F.lit(1)).alias("line_count"))
    return sums.groupBy("file_id", "date", "service").agg(
        F.sum("amount").alias("amount"),
        F.min_by("currency", "line_no").alias("currency"),
        F.min("line_no").alias("line_no"),
        F.sum("line_count").alias("line_count"),
        F.first("provider").alias("provider"))


def import_billing_csv(lines: DataFrame, period: str | None = None,
                       profiles: Mapping[str, dict] = PROFILES, currency: str = "USD") -> DataFrame:
    """Spend rows of every landed file under its folder's profile; roll-up files summed.

    ``profiles`` maps a folder name to a profile like those of ``PROFILES``
    (provider, header aliases per role, date layouts, roll-up flag), so
    further export dialects can be added without code changes. Lines that
    name no currency are in ``currency``.
    """
    return import_rows(spend_lines(lines, period, profiles, currency))


def import_rows(rows: DataFrame) -> DataFrame:
    """Per-line spend rows to imported rows: roll-up profiles summed per (file, date, service)."""
    plain = rows.filter(~F.col("rollup")).select(
        "file_id", "line_no", "provider", "date", "service", F.col("amount").cast(MONEY).alias("amount"),
        "currency")
    rolled = rollup_daily_service(rows.filter(F.col("rollup"))).select(
        "file_id", F.col("line_no").cast("int"), "provider", "date", "service",
        F.col("amount").cast(MONEY).alias("amount"), "currency")
    return plain.unionByName(rolled)


#: What identifies a landed file; files are imported in the order of these columns.
LANDING = ["landed_at", "folder", "file_name", "file_id"]


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files under ``<root>/<folder>/*.csv`` (suffix in any case) as numbered lines.

    Each file is read whole and split into lines, so the numbering follows
    the file; the landing time is the file's modification time and the
    file id a hash of its path and that time.
    """
    files = (spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(root))
    return numbered_lines(named_files(files))


def named_files(files: DataFrame) -> DataFrame:
    """Whole files (``value``) read from per-provider folders, with the columns of ``LANDING`` from their path and time."""
    path, landed_at = F.col("_metadata.file_path"), F.col("_metadata.file_modification_time")
    parts = F.split(path, "/")
    return files.select("value", landed_at.alias("landed_at"), F.element_at(parts, -2).alias("folder"),
                        F.element_at(parts, -1).alias("file_name"), F.xxhash64(path, landed_at).alias("file_id"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Whole files (``value``) to numbered lines."""
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")
    return (files.select(*LANDING, F.posexplode(lines).alias("pos", "line"))
            .select("file_id", "folder", "file_name", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
