"""CRM export and the two side files (customer type, booked package).

Uploads are CSV files in practice; the same field mapping applies to any
table holding them. Values are read as text and never cleaned: a mobile
stays exactly as exported, so ``'9876543210.0'`` and ``' 9876543210 '`` are
their own keys, and only an empty field is null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of the CRM export a job needs, mapped to their lead-table names.
CRM_FIELDS: dict[str, str] = {
    "created_date": "created_date",
    "mobile": "Mobile",
    "status": "Status",
    "shifting_type": "Shifting_Type",
}

# Headers of the CRM export as downloaded, mapped to the field names above.
CRM_EXPORT_HEADERS: dict[str, str] = {
    "House Shifting Opportunity: Created Date": "created_date",
    "Mobile": "mobile",
    "Status": "status",
    "Shifting Type": "shifting_type",
}


@dataclass(frozen=True)
class SideFile:
    """One side file: its tag, the header names of its date and attribute, and its attribute column."""

    side: str
    date_header: str
    attribute_header: str
    attribute_column: str


# The customer-type ('ne') and booked-package ('bhk') side files.
CUSTOMER_TYPE_FILE = SideFile("ne", "DATE", "CUSTOMER_TYPE", "CUSTOMER_TYPE")
PACKAGE_FILE = SideFile("bhk", "OPP_CREATED_DATE", "PACKAGE_NAME", "PACKAGE_NAME")

# Canonical header names that may hold a side file's mobile, in order of precedence.
SIDE_MOBILE_HEADERS: tuple[str, ...] = ("LEAD_MOBILE", "MOBILE")
SIDE_KEY = "Mobile"

_BOM = "﻿"


class MissingColumnsError(ValueError):
    """Raised before any processing when an input lacks required columns."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def missing_columns(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    """Required names absent from ``columns``, compared case-insensitively."""
    present = {canonical_header(c) for c in columns}
    return [r for r in required if canonical_header(r) not in present]


def require_columns(df: DataFrame, table: str, required: Sequence[str]) -> None:
    """Fail naming every missing column; looks at the schema only, reads no rows."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(table, missing)


def canonical_header(name: str) -> str:
    """A header as compared: upper-cased, trimmed, byte-order mark removed."""
    return str(name).replace(_BOM, "").replace("\xef\xbb\xbf", "").strip().upper()


def resolve_side_headers(columns: Sequence[str], side: SideFile) -> dict[str, str]:
    """Map the role names ``Mobile``, date and attribute header to actual column names.

    A column named exactly ``Mobile`` is the key. Otherwise the first of
    :data:`SIDE_MOBILE_HEADERS` present after canonicalising is used; when
    several columns canonicalise to the same name the last one counts.
    """
    by_canonical: dict[str, str] = {}
    for c in columns:
        by_canonical[canonical_header(c)] = c
    roles: dict[str, str] = {}
    if SIDE_KEY in columns:
        roles[SIDE_KEY] = SIDE_KEY
    else:
        for candidate in SIDE_MOBILE_HEADERS:
            if candidate in by_canonical:
                roles[SIDE_KEY] = by_canonical[candidate]
                break
    for header in (side.date_header, side.attribute_header):
        if header in columns:
            roles[header] = header
        elif header in by_canonical:
            roles[header] = by_canonical[header]
    return roles


def canonical_headers(spark: SparkSession, tables: dict[str, tuple[DataFrame, SideFile]]) -> DataFrame:
    """Describe how each side table's headers are matched: one row per header.

    Works on schemas only; ``role`` is ``Mobile``, the date or the attribute
    header when the column fills that role, else null.
    """
    out = []
    for table_name, (df, side) in tables.items():
        roles = {v: k for k, v in resolve_side_headers(df.columns, side).items()}
        for pos, c in enumerate(df.columns, start=1):
            out.append((table_name, pos, c, canonical_header(c), roles.get(c)))
    return spark.createDataFrame(
        out, "table_name string, position int, header string, canonical string, role string")


def project_side_columns(df: DataFrame, side: SideFile, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """Cut a side table to its mobile, date and attribute, under canonical names, values as stored."""
    roles = resolve_side_headers(df.columns, side)
    missing = [r for r in (SIDE_KEY, side.date_header, side.attribute_header) if r not in roles]
    if missing:
        raise MissingColumnsError(side.side, missing)
    extra = [F.col(k) for k in keep if k in df.columns]
    return df.select(
        *extra,
        F.col(roles[SIDE_KEY]).cast("string").alias(SIDE_KEY),
        F.col(roles[side.date_header]).cast("string").alias(side.date_header),
        F.col(roles[side.attribute_header]).cast("string").alias(side.attribute_column),
    )


def side_rows(df: DataFrame, side: SideFile) -> DataFrame:
    """A side table as ``side, line_no, Mobile, raw_date, attribute``."""
    cut = project_side_columns(df, side)
    return cut.select(
        F.lit(side.side).alias("side"),
        F.col("line_no").cast("bigint").alias("line_no"),
        SIDE_KEY,
        F.col(side.date_header).alias("raw_date"),
        F.col(side.attribute_column).alias("attribute"),
    )


def crm_rows(df: DataFrame) -> DataFrame:
    """CRM rows as ``line_no, created_date, Mobile, Status, Shifting_Type``, values as stored.

    Accepts either the field names or the export headers; fails naming any
    required field that is absent.
    """
    columns = df.columns
    renames = {h: f for h, f in CRM_EXPORT_HEADERS.items() if h in columns and f not in columns and h != f}
    named = [renames.get(c, c) for c in columns]
    missing = missing_columns(named, list(CRM_FIELDS))
    if missing:
        raise MissingColumnsError("crm", missing)
    lookup = {canonical_header(n): c for c, n in zip(columns, named)}
    picks = ["CAST(line_no AS BIGINT) AS line_no"] if "line_no" in columns else []
    picks += [f"CAST(`{lookup[canonical_header(src)]}` AS STRING) AS {dst}" for src, dst in CRM_FIELDS.items()]
    return df.selectExpr(*picks)


def read_csv_upload(spark: SparkSession, path: str, encoding: str = "UTF-8",
                    multiline: bool = True) -> DataFrame:
    """A headed CSV upload, every column as text.

    Doubled quotes are the escape, quoted newlines stay inside their field
    (``multiline``; turn it off to let Spark split one large file across
    tasks), a leading byte-order mark is dropped, and an empty field is null, as are
    fields missing at the end of a short row.
    A file's own ``line_no`` is kept. Without one it is taken at the scan with
    ``monotonically_increasing_id``: unique,
    and increasing in file order within a file (Spark keeps a file's splits in
    offset order), so "smallest line_no" means "earliest in the upload" without
    any sort or single-task numbering.
    """
    df = (spark.read.option("header", True).option("encoding", encoding)
          .option("escape", '"').option("multiLine", multiline)
          .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    # Spark numbers headers that differ in case alone; an exact key header gets its name back.
    numbered = [c for i, c in enumerate(df.columns) if c == f"{SIDE_KEY}{i}"]
    if numbered and SIDE_KEY not in df.columns:
        df = df.withColumnRenamed(numbered[0], SIDE_KEY)
    return df if "line_no" in df.columns else df.withColumn("line_no", F.monotonically_increasing_id())


def read_crm_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The CRM export as downloaded: a Latin-1 CSV with its own headers."""
    return crm_rows(read_csv_upload(spark, path, encoding="ISO-8859-1", multiline=multiline))


def read_side_file(spark: SparkSession, path: str, side: SideFile, multiline: bool = True) -> DataFrame:
    """A side file as downloaded (UTF-8, optional BOM) as :func:`side_rows`."""
    return side_rows(read_csv_upload(spark, path, encoding="UTF-8", multiline=multiline), side)
