"""Building the lead table from landed reports and uploads, enriching and measuring it.

``build_leads`` is one lazy plan: filter tracked rows, type them, find the
mobile, keep the first touch per mobile and bucket (an aggregate that
combines map-side, so a hot number costs one row per task), then look up
campaign IDs, blank placeholder names, credit a source, and attach the CRM
status - all on the reduced lead rows rather than on every report row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import expand_range
from touchline.functions.labels import NO_CAMPAIGN, attribute_source
from touchline.operators.crm import join_crm_status
from touchline.operators.enrich import attach_attribute
from touchline.operators.keep_first import keep_first
from touchline.operators.reports import LeadFilter, apply_filter, lead_kpis
from touchline.operators.touches import (
    campaign_id_rows,
    drop_unidentified,
    filter_report_range,
    filter_tracked,
    first_campaign_id,
    first_touch,
    shape_touches,
)
from touchline.plans.inputs import LeadInputs
from touchline.schema import CRM_COLUMNS, ENRICHED_COLUMNS, LEAD_COLUMNS, MERGE_KEYS, TOUCH_COLUMNS
from touchline.sources.traffic import decode_campaign_pages, with_valid_dates

CAMPAIGN_COLUMNS: tuple[str, ...] = ("First_User_Campaign", "Session_Campaign")


def campaign_lookup(pages: DataFrame) -> DataFrame:
    """First campaign ID per role and name, from landed campaign-ID pages."""
    return first_campaign_id(decode_campaign_pages(pages))


def campaign_names(pages: DataFrame, placeholders: DataFrame | None = None) -> DataFrame:
    """One row per raw campaign name with ``ids``: its first first-user ID, first session ID, placeholder flag.

    A single aggregate over the stacked ID rows and the placeholder list, so
    both ID lookups and both placeholder checks of a touch come from one
    table that is built once and joined twice.
    """
    rows = campaign_id_rows(decode_campaign_pages(pages)).withColumn("_placeholder", F.lit(False))
    if placeholders is not None:
        listed = placeholders.selectExpr(
            "CAST(NULL AS STRING) AS role", "campaign_name", "CAST(NULL AS STRING) AS campaign_id",
            "CAST(NULL AS BIGINT) AS fetch_id", "CAST(NULL AS INT) AS page_no", "CAST(NULL AS INT) AS position",
            "true AS _placeholder")
        rows = rows.unionByName(listed)

    def first(role: str) -> str:
        return f"min(CASE WHEN role = '{role}' THEN struct(fetch_id, page_no, position, campaign_id) END).campaign_id"

    ids = F.expr(f"named_struct('first_user_id', {first('first_user')}, 'session_id', {first('session')}, "
                 "'is_placeholder', max(_placeholder))")
    return rows.groupBy("campaign_name").agg(ids.alias("ids"))


def attach_campaigns(touches: DataFrame, pages: DataFrame, placeholders: DataFrame | None,
                     blank: bool) -> DataFrame:
    """Look up both campaign IDs by raw name (a miss gives ''), then blank placeholder names if asked.

    One lookup of distinct campaign names serves both roles. It is built anew from the
    pages each time, and the planner chooses the join from measured sizes.
    """
    lookup = campaign_names(pages, placeholders)
    out = touches
    for role, column in (("first_user", "First_User_Campaign"), ("session", "Session_Campaign")):
        look = lookup.select(F.col("campaign_name").alias("_name"), F.col("ids").alias("_ids"))
        out = out.join(look, out[column] == look["_name"], "left").withColumn(
            f"{column}_ID", F.coalesce(F.col(f"_ids.{role}_id"), F.lit("")))
        if blank:
            out = out.withColumn(column, F.when(F.col("_ids.is_placeholder"), F.lit(NO_CAMPAIGN))
                                 .otherwise(F.col(column)))
        out = out.drop("_name", "_ids")
    return out


def ingest_traffic_report(traffic: DataFrame, pages: DataFrame) -> DataFrame:
    """Typed touch records with campaign IDs: one row per tracked report position.

    Re-landed copies are identical, so ``distinct`` collapses them with a
    map-side combine. A report date that is not a valid ``yyyyMMdd`` fails the job,
    also on a row that isn't tracked.
    """
    touches = shape_touches(filter_tracked(with_valid_dates(traffic))).distinct()
    return attach_campaigns(touches, pages, None, blank=False).select(*TOUCH_COLUMNS)


def blank_placeholders(df: DataFrame, placeholders: DataFrame,
                       columns: tuple[str, ...] = CAMPAIGN_COLUMNS) -> DataFrame:
    """Replace names equal to a placeholder (exact, case-sensitive) with 'NA'; IDs are untouched.

    A left join per column against the distinct placeholder list. That list is
    a business's set of meaningless names, sized like a config table, and the
    planner broadcasts it from its measured file size.
    """
    names = placeholders.select(F.col("campaign_name").alias("_placeholder")).distinct()
    out = df
    for c in columns:
        if c not in out.columns:
            continue
        hit = names.select(F.col("_placeholder").alias(f"_ph_{c}"))
        out = (out.join(hit, out[c] == hit[f"_ph_{c}"], "left")
                  .withColumn(c, F.when(F.col(f"_ph_{c}").isNotNull(), F.lit(NO_CAMPAIGN)).otherwise(F.col(c)))
                  .drop(f"_ph_{c}"))
    return out


def credit_source(df: DataFrame) -> DataFrame:
    """Add ``Final_Source`` and ``Final_Source_Campaign_ID``; absent names count as 'NA', absent IDs as ''."""
    def col_or(name: str, default: str):
        return F.col(name) if name in df.columns else F.lit(default)
    source, source_id = attribute_source(
        col_or("First_User_Campaign", NO_CAMPAIGN), col_or("First_User_Campaign_ID", ""),
        col_or("Session_Campaign", NO_CAMPAIGN), col_or("Session_Campaign_ID", ""))
    return df.withColumn("Final_Source", source).withColumn("Final_Source_Campaign_ID", source_id)


def add_month_year(df: DataFrame, date_column: str = "Date") -> DataFrame:
    """Calendar ``Month`` and ``Year`` of the date, as 64-bit integers (the upsert key parts)."""
    return (df.withColumn("Month", F.month(date_column).cast("bigint"))
              .withColumn("Year", F.year(date_column).cast("bigint")))


def identified_touches(traffic: DataFrame) -> DataFrame:
    """Tracked, typed touches with a mobile, without campaign IDs (copies not yet collapsed)."""
    return drop_unidentified(shape_touches(filter_tracked(traffic)))


def build_leads(inputs: LeadInputs) -> DataFrame:
    """The 18-column lead table: one row per mobile and two-month bucket.

    Empty input gives an empty table with all 18 columns.
    """
    firsts = first_touch(identified_touches(inputs.traffic))
    named = attach_campaigns(firsts, inputs.pages, inputs.placeholders, blank=True)
    credited = credit_source(named)
    labelled = join_crm_status(credited, inputs.crm)
    return add_month_year(labelled).select(*LEAD_COLUMNS)


def build_enriched_leads(inputs: LeadInputs) -> DataFrame:
    """``build_leads`` followed by ``enrich_leads``, planned so the lead rows move less.

    The side files are joined on the first-touch aggregate's own grouping
    columns (mobile, year, bucket), which the lead rows are already
    partitioned by, before the CRM join re-partitions them by mobile. The
    result equals ``enrich_leads(build_leads(inputs), ...)``. Without a CRM
    export the leads have no ``Status`` and ``Shifting_Type``.
    """
    firsts = first_touch(identified_touches(inputs.traffic), keep_bucket=True)
    named = attach_campaigns(firsts, inputs.pages, inputs.placeholders, blank=True)
    out = credit_source(named)
    for side, column in ((inputs.customer_types, "CUSTOMER_TYPE"), (inputs.package_bookings, "PACKAGE_NAME")):
        if side is not None:
            out = attach_attribute(out, side, column, year="_bucket_year", bucket="_bucket")
    labelled = add_month_year(out if inputs.crm is None else join_crm_status(out, inputs.crm))
    return labelled.select(*[c for c in ENRICHED_COLUMNS if c in labelled.columns])


def backfilled_leads(inputs: LeadInputs) -> DataFrame:
    """The lead table without CRM columns after publishing every landed fetch in order.

    A fetch publishes its own first touches. A later date replaces the stored
    row and an equal one doesn't, so the latest date of the earliest fetch is
    what remains; no fetch has to wait for the one before.
    """
    per_fetch = add_month_year(first_touch(identified_touches(inputs.traffic), per=["fetch_id"]))
    last = keep_first(per_fetch, MERGE_KEYS, [F.col("Date"), -F.col("fetch_id")], largest=True)
    credited = credit_source(attach_campaigns(last, inputs.pages, inputs.placeholders, blank=True))
    return credited.select(*[c for c in LEAD_COLUMNS if c not in CRM_COLUMNS])


def build_leads_for_range(inputs: LeadInputs, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Leads built only from touches inside ``[start, end]`` widened to whole buckets.

    Widening first keeps first-touch selection independent of the range
    chosen; CRM and side files are used in full.
    """
    return build_leads(ranged_inputs(inputs, start, end))


def ranged_inputs(inputs: LeadInputs, start: dt.date | str, end: dt.date | str) -> LeadInputs:
    """The same inputs with traffic cut to ``[start, end]`` widened to whole buckets (start after end fails)."""
    lo, hi = expand_range(start, end)
    return inputs.replace(traffic=filter_report_range(inputs.traffic, lo, hi))


def enrich_leads(leads: DataFrame, customer_types: DataFrame | None,
                 package_bookings: DataFrame | None) -> DataFrame:
    """Add ``CUSTOMER_TYPE`` and then ``PACKAGE_NAME`` from the side files that are given.

    Each side input is ``side_rows`` output; an omitted side adds no column.
    The row count is unchanged.
    """
    out = leads
    if customer_types is not None:
        out = attach_attribute(out, customer_types, "CUSTOMER_TYPE")
    if package_bookings is not None:
        out = attach_attribute(out, package_bookings, "PACKAGE_NAME")
    return out


def kpis_for_view(leads: DataFrame, view: LeadFilter) -> DataFrame:
    """The four KPIs of a filtered lead view."""
    return lead_kpis(apply_filter(leads, view))
