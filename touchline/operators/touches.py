"""From landed traffic rows to identified touches.

A touch is one report row: a tracking parameter, a date, campaign names,
source, medium, keyword, operating system and two session metrics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import bimonth_period, parse_report_date
from touchline.functions.labels import bucket_os, extract_mobile, source_medium
from touchline.operators.keep_first import keep_first
from touchline.schema import POSITION_COLUMNS, TOUCH_COLUMNS

# Tracking-parameter values that mean the row carries no tracking at all.
UNTRACKED_VALUES: tuple[str, ...] = ("(not set)", "")

# Report roles of a campaign name, with the positions of name and ID in a campaign-ID report row.
CAMPAIGN_ROLES: dict[str, tuple[str, str]] = {
    "first_user": ("first_user_campaign", "first_user_campaign_id"),
    "session": ("session_campaign", "session_campaign_id"),
}


def filter_tracked(traffic: DataFrame, column: str = "pnm_parameter") -> DataFrame:
    """Rows whose tracking parameter is set: exactly ``(not set)`` and ``''`` are dropped."""
    return traffic.where(~F.col(column).isin(*UNTRACKED_VALUES))


def filter_report_range(traffic: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose ``report_date`` lies in ``[start, end]``; invalid dates fail the job.

    The bounds are compared as ``yyyyMMdd`` text as well, which Parquet can
    push into the scan; the typed check keeps strict validation.
    """
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    day = parse_report_date("report_date")
    return traffic.where(F.col("report_date").between(lo, hi) & day.between(F.lit(start), F.lit(end)))


def shape_touches(tracked: DataFrame) -> DataFrame:
    """The typed touch record, without campaign IDs: one projection, no shuffle."""
    return tracked.select(
        *POSITION_COLUMNS,
        F.col("pnm_parameter").alias("PnM_Parameter"),
        parse_report_date("report_date").alias("Date"),
        F.col("first_user_campaign").alias("First_User_Campaign"),
        F.col("sessions").cast("bigint").alias("Sessions"),
        source_medium("session_source", "session_medium").alias("Source_Medium"),
        F.col("session_campaign").alias("Session_Campaign"),
        F.col("engaged_sessions").cast("bigint").alias("Engaged_Sessions"),
        F.col("ad_content").alias("Keyword"),
        bucket_os("operating_system").alias("Operating_System"),
    )


def campaign_id_rows(decoded: DataFrame) -> DataFrame:
    """Decoded campaign-ID rows stacked by role: ``role, campaign_name, campaign_id`` plus order.

    One ``explode`` of a two-element array, so the pages are read once for both roles.
    """
    pairs = ", ".join(f"named_struct('role', '{role}', 'campaign_name', {name}, 'campaign_id', {cid})"
                      for role, (name, cid) in CAMPAIGN_ROLES.items())
    return decoded.selectExpr("fetch_id", "page_no", "position", f"explode(array({pairs})) AS _r").selectExpr(
        "_r.role", "_r.campaign_name", "_r.campaign_id", "fetch_id", "page_no", "position")


def first_campaign_id(decoded: DataFrame) -> DataFrame:
    """Per role and exact name, the ID on its earliest report row (fetch, page, position).

    One aggregate for both roles; page copies tie exactly and carry the same ID.
    """
    return keep_first(
        campaign_id_rows(decoded), ["role", "campaign_name"],
        [F.col("fetch_id"), F.col("page_no"), F.col("position")], payload=["campaign_id"],
    )


def join_campaign_ids(touches: DataFrame, first_ids: DataFrame) -> DataFrame:
    """Attach both campaign IDs by the raw names; a miss gives ``''``.

    The lookup has one row per role and name, so the row count is unchanged.
    Its size is not assumed: adaptive execution broadcasts it only after
    measuring it, and otherwise joins by hash with skew splitting.
    """
    out = touches
    for role, column in (("first_user", "First_User_Campaign"), ("session", "Session_Campaign")):
        lookup = (first_ids.where(F.col("role") == role)
                  .select(F.col("campaign_name").alias(f"_{role}_name"),
                          F.col("campaign_id").alias(f"_{role}_id")))
        out = (out.join(lookup, out[column] == lookup[f"_{role}_name"], "left")
                  .withColumn(f"{column}_ID", F.coalesce(F.col(f"_{role}_id"), F.lit("")))
                  .drop(f"_{role}_name", f"_{role}_id"))
    return out.select(*TOUCH_COLUMNS, *[c for c in touches.columns if c not in TOUCH_COLUMNS])


def drop_unidentified(touches: DataFrame, column: str = "PnM_Parameter") -> DataFrame:
    """Attach ``Mobile`` (first ten consecutive ASCII digits) and drop touches without one."""
    return touches.withColumn("Mobile", extract_mobile(column)).where(F.col("Mobile").isNotNull())


def with_bucket(df: DataFrame, date_column: str = "Date",
                year: str = "_bucket_year", period: str = "_bucket") -> DataFrame:
    """Add the calendar year and two-month period of a date column."""
    return df.withColumn(year, F.year(date_column)).withColumn(period, bimonth_period(date_column))


def first_touch(identified: DataFrame, keep_bucket: bool = False, per: Sequence[str] = ()) -> DataFrame:
    """Each mobile's earliest touch per bucket, whole row, ties to the smallest position.

    Later touches are discarded, metrics included: ``Sessions`` is the kept
    row's value, never a sum. Re-landed copies tie exactly, so they need no
    separate de-duplication here. With ``keep_bucket`` the grouping columns
    ``_bucket_year`` and ``_bucket`` stay, so a later join on mobile and bucket
    can use the partitioning this aggregate already produced. ``per`` names
    further columns to keep a touch for each value of.
    """
    columns = identified.columns
    best = keep_first(
        with_bucket(identified), ["Mobile", "_bucket_year", "_bucket", *per],
        [F.col("Date"), *[F.col(c) for c in POSITION_COLUMNS]],
        payload=[c for c in columns if c != "Mobile"],
    )
    return best.select(*columns, *(["_bucket_year", "_bucket"] if keep_bucket else []))
