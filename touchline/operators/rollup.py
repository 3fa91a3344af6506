"""The traffic report's session metrics, computed from event-level hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import ROLLUP_DIMENSIONS


def hit_dimensions(hits: DataFrame) -> DataFrame:
    """Hits reduced to the report dimensions, the session and its engaged flag.

    ``report_date`` is the UTC calendar date of the event: a zone-less
    timestamp is already UTC wall-clock time, a zoned one is converted. A null
    engaged flag counts as not engaged.
    """
    if isinstance(hits.schema["event_ts"].dataType, T.TimestampNTZType):
        utc = F.col("event_ts")
    else:
        utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_ts").cast("timestamp_ntz"))
    return hits.select(
        F.to_date(utc).alias("report_date"),
        *[c for c in ROLLUP_DIMENSIONS if c != "report_date"],
        "session_id",
        F.coalesce(F.col("is_engaged"), F.lit(False)).alias("engaged"),
    )


def rollup_sessions(hits: DataFrame) -> DataFrame:
    """Distinct sessions and distinct engaged sessions per dimension combination.

    First one row per combination and session with an engaged flag (hits
    delivered twice collapse here, map-side), then counts per combination:
    two hash aggregates, no ``Expand`` for the two distinct counts.
    """
    per_session = hit_dimensions(hits).groupBy(*ROLLUP_DIMENSIONS, "session_id").agg(
        F.max(F.col("engaged").cast("int")).alias("_engaged"))
    return per_session.groupBy(*ROLLUP_DIMENSIONS).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("_engaged").cast("bigint").alias("engaged_sessions"),
    )
