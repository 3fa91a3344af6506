"""Landed traffic-report rows and campaign-ID report pages.

Both reports arrive as landed files: the traffic report one row per report
row with its fetch, page and position; the campaign-ID report as pages whose
rows hold their values by position. Reads always use the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import parse_report_date
from touchline.schema import CAMPAIGN_PAGE_SCHEMA, TRAFFIC_COLUMNS, TRAFFIC_SCHEMA


def read_traffic_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed traffic rows under their fixed schema (no inference)."""
    return spark.read.format(fmt).schema(TRAFFIC_SCHEMA).load(path)


def read_campaign_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed campaign-ID report pages under their fixed schema."""
    return spark.read.format(fmt).schema(CAMPAIGN_PAGE_SCHEMA).load(path)


def with_valid_dates(traffic: DataFrame) -> DataFrame:
    """The same rows; any invalid ``report_date`` fails the job, whatever columns are read later."""
    return traffic.where(parse_report_date("report_date").isNotNull())


def scan_traffic_report(traffic: DataFrame) -> DataFrame:
    """All landed rows and columns, values as stored, failing on an invalid report date."""
    return with_valid_dates(traffic).select(*TRAFFIC_COLUMNS)


def dedupe_landed_rows(traffic: DataFrame) -> DataFrame:
    """One row per report position.

    Copies sharing ``fetch_id, page_no, row_pos`` are identical in every column,
    so a plain ``distinct`` is exact; it runs as a hash aggregate with a
    map-side combine, so a row landed many times costs one shuffled copy per task.
    """
    return traffic.select(*TRAFFIC_COLUMNS).distinct()


def decode_campaign_pages(pages: DataFrame) -> DataFrame:
    """One row per report row in every page, values decoded by position.

    ``position`` is the 0-based index in the page's list. A page landed twice
    yields identical rows; :func:`scan_campaign_ids` collapses them, while
    first-seen lookups need not, since copies tie exactly.
    """
    exploded = pages.select("fetch_id", "page_no", F.posexplode("rows").alias("position", "r"))
    return exploded.selectExpr(
        "fetch_id", "page_no", "CAST(position AS INT) AS position",
        "r.dimension_values[0].value AS first_user_campaign",
        "r.dimension_values[1].value AS first_user_campaign_id",
        "r.dimension_values[2].value AS session_campaign",
        "r.dimension_values[3].value AS session_campaign_id",
        "CAST(r.metric_values[0].value AS BIGINT) AS sessions",
    )


def scan_campaign_ids(pages: DataFrame) -> DataFrame:
    """Decoded campaign-ID rows, one per report row of each distinct page."""
    return decode_campaign_pages(pages).distinct()


# Dimension and metric positions of a landed traffic-report page row, in report order.
REPORT_DIMENSIONS: tuple[str, ...] = (
    "pnm_parameter", "report_date", "first_user_campaign", "session_source", "session_medium",
    "session_campaign", "gtes_mobile", "ad_content", "operating_system",
)
REPORT_METRICS: tuple[str, ...] = ("sessions", "engaged_sessions")

_API_VALUES = T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))

# A landed page of the traffic report as the reporting API returns it, with the run's fetch and page number.
REPORT_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimensionValues", _API_VALUES),
        T.StructField("metricValues", _API_VALUES),
    ]))),
])


def read_report_pages(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Landed traffic-report pages (one JSON object per page) flattened to traffic rows.

    Values are decoded by position; ``row_pos`` is the row's index in its page,
    so ``fetch_id, page_no, row_pos`` identifies it. Metrics arrive as text and
    are read as integers.
    """
    pages = spark.read.format(fmt).schema(REPORT_PAGE_SCHEMA).load(path)
    rows = pages.select("fetch_id", "page_no", "fetched_at", F.posexplode("rows").alias("row_pos", "r"))
    dims = [f"r.dimensionValues[{i}].value AS {name}" for i, name in enumerate(REPORT_DIMENSIONS)]
    metrics = [f"CAST(r.metricValues[{i}].value AS BIGINT) AS {name}" for i, name in enumerate(REPORT_METRICS)]
    return rows.selectExpr("fetch_id", "page_no", "CAST(row_pos AS INT) AS row_pos", "fetched_at",
                           *dims, *metrics).select(*TRAFFIC_COLUMNS)
