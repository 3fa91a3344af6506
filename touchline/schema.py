"""Fixed schemas and column lists shared by the readers, jobs and tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the base lead table, as stored.
LEAD_COLUMNS: list[str] = [
    "PnM_Parameter", "Date", "First_User_Campaign", "First_User_Campaign_ID", "Sessions",
    "Source_Medium", "Session_Campaign", "Session_Campaign_ID", "Engaged_Sessions", "Keyword",
    "Operating_System", "Mobile", "Final_Source", "Final_Source_Campaign_ID", "Status",
    "Shifting_Type", "Month", "Year",
]

# Those that come from the CRM export.
CRM_COLUMNS: tuple[str, ...] = ("Status", "Shifting_Type")

_LONG_COLUMNS = {"Sessions", "Engaged_Sessions", "Month", "Year"}

LEAD_SCHEMA = T.StructType([
    T.StructField(
        name,
        T.DateType() if name == "Date" else T.LongType() if name in _LONG_COLUMNS else T.StringType(),
        nullable=(name != "Date"),
    )
    for name in LEAD_COLUMNS
])

# The two optional customer attributes an enriched lead carries after the base columns.
ATTRIBUTE_COLUMNS: list[str] = ["CUSTOMER_TYPE", "PACKAGE_NAME"]
ENRICHED_COLUMNS: list[str] = LEAD_COLUMNS + ATTRIBUTE_COLUMNS
ENRICHED_SCHEMA = T.StructType(
    LEAD_SCHEMA.fields + [T.StructField(c, T.StringType(), True) for c in ATTRIBUTE_COLUMNS]
)

# Upsert key of every stored lead table.
MERGE_KEYS: list[str] = ["Mobile", "Month", "Year"]
PARTITION_COLUMNS: list[str] = ["Year", "Month"]

# Position of a landed traffic-report row: unique per report row, shared by re-landed copies.
POSITION_COLUMNS: list[str] = ["fetch_id", "page_no", "row_pos"]

# Landed rows of the 9-dimension, 2-metric traffic report.
TRAFFIC_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("pnm_parameter", T.StringType()),
    T.StructField("report_date", T.StringType()),
    T.StructField("first_user_campaign", T.StringType()),
    T.StructField("session_source", T.StringType()),
    T.StructField("session_medium", T.StringType()),
    T.StructField("session_campaign", T.StringType()),
    T.StructField("gtes_mobile", T.StringType()),
    T.StructField("ad_content", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("engaged_sessions", T.LongType()),
])
TRAFFIC_COLUMNS: list[str] = TRAFFIC_SCHEMA.fieldNames()

_VALUE_LIST = T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))

# Landed pages of the campaign-ID report: each page holds a list of positional rows.
CAMPAIGN_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("range_start", T.StringType()),
    T.StructField("range_end", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("dimension_values", _VALUE_LIST),
        T.StructField("metric_values", _VALUE_LIST),
    ]))),
])

# Columns of a typed touch record, before a mobile is attached.
TOUCH_COLUMNS: list[str] = [
    "fetch_id", "page_no", "row_pos", "PnM_Parameter", "Date", "First_User_Campaign",
    "First_User_Campaign_ID", "Sessions", "Source_Medium", "Session_Campaign", "Session_Campaign_ID",
    "Engaged_Sessions", "Keyword", "Operating_System",
]

# Report dimensions of the session rollup, in report order.
ROLLUP_DIMENSIONS: list[str] = [
    "report_date", "pnm_parameter", "first_user_campaign", "session_source", "session_medium",
    "session_campaign", "ad_content", "operating_system",
]
