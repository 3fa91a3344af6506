"""Every job as a function of ``(spark, folder)``.

``folder`` holds the run's Parquet tables under their names
(``traffic_rows.parquet``, ``campaign_id_pages.parquet``,
``crm_opportunities.parquet``, ``placeholder_campaigns.parquet``,
``customer_types.parquet``, ``package_bookings.parquet``,
``hit_events.parquet``, ``stored_leads.parquet``,
``stored_enriched_leads.parquet``, ``published_batches.parquet``). Each function reads what it needs and
returns a lazy DataFrame; nothing here writes to ``folder``.

The fixed parameters below (date ranges, facet lists) are the standard
views of the reporting screen; the underlying operators take any values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import functions as fn
from touchline.functions.dates import period_of_month
from touchline.functions.ranks import CRM_STATUS_RANKS, MERGE_STATUS_RANKS
from touchline.operators import crm as crm_ops
from touchline.operators import history as history_ops
from touchline.operators import merge as merge_ops
from touchline.operators import reports as report_ops
from touchline.operators.enrich import attach_attribute, earliest_attribute as side_winners
from touchline.operators import quarantine as quarantine_ops
from touchline.operators.lead_scores import score_open_leads as score
from touchline.operators.number_slips import recover_matches
from touchline.operators.people import resolve_people as find_people
from touchline.operators.rollup import rollup_sessions as rollup
from touchline.operators.touches import (
    CAMPAIGN_ROLES,
    campaign_id_rows,
    drop_unidentified as attach_mobile,
    filter_report_range as keep_range,
    filter_tracked as keep_tracked,
    first_touch as keep_first_touch,
    join_campaign_ids as attach_ids,
    shape_touches as shape,
)
from touchline.plans import campaigns as campaign_plans
from touchline.plans import leads as lead_plans
from touchline.plans.inputs import LeadInputs, load_inputs, placeholder_names, read_stored, table_path
from touchline.plans.publish import preview, rule_for
from touchline.schema import (
    ATTRIBUTE_COLUMNS,
    CRM_COLUMNS,
    ENRICHED_COLUMNS,
    LEAD_COLUMNS,
    LEAD_SCHEMA,
    ENRICHED_SCHEMA,
    MERGE_KEYS,
    POSITION_COLUMNS,
    TRAFFIC_COLUMNS,
)
from touchline.session import fresh_path
from touchline.sources import export as export_io
from touchline.sources.traffic import (
    decode_campaign_pages,
    dedupe_landed_rows as collapse_copies,
    read_campaign_pages,
    read_traffic_rows,
    scan_campaign_ids as decode_distinct_pages,
    scan_traffic_report as checked_scan,
)
from touchline.sources.uploads import (
    CRM_FIELDS,
    CUSTOMER_TYPE_FILE,
    PACKAGE_FILE,
    canonical_headers as describe_headers,
    crm_rows,
    missing_columns,
    project_side_columns as cut_side,
    side_rows,
)
from touchline.sources.warehouse import LeadTable, Staging, storage_schema_rows

# The reporting screen's standard views.
KPI_VIEW = report_ops.LeadFilter(dt.date(2024, 1, 1), dt.date(2024, 6, 30),
                                 {"Operating_System": ["Android", "iOS"]})
DATE_VIEW = (dt.date(2024, 2, 15), dt.date(2024, 5, 31))
FACET_VIEW = {"Source_Medium": ["google / cpc", "bing / cpc"], "Shifting_Type": ["Intracity", "Intercity"],
              "Final_Source": [], "Operating_System": []}
REFRESH_RANGE = (dt.date(2024, 3, 10), dt.date(2024, 4, 9))
STATUS_DAYS = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1))   # the stored statuses are looked up as of these days

# Required upload fields, per table, as the uploads name them.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "crm_opportunities": list(CRM_FIELDS),
    "customer_types": ["date", "customer_type", "lead_mobile"],
    "package_bookings": ["opp_created_date", "package_name", "mobile"],
}


# ---- shared inputs -------------------------------------------------------------------------------

def _inputs(spark: SparkSession, folder: str) -> LeadInputs:
    return load_inputs(spark, folder)


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    return read_traffic_rows(spark, table_path(folder, "traffic_rows"))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_campaign_pages(spark, table_path(folder, "campaign_id_pages"))


def _crm(spark: SparkSession, folder: str) -> DataFrame:
    return crm_rows(spark.read.parquet(table_path(folder, "crm_opportunities")))


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _leads(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.build_leads(_inputs(spark, folder))


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.build_enriched_leads(_inputs(spark, folder))


def _side_union(spark: SparkSession, folder: str) -> DataFrame:
    ne = side_rows(_raw(spark, folder, "customer_types"), CUSTOMER_TYPE_FILE)
    bhk = side_rows(_raw(spark, folder, "package_bookings"), PACKAGE_FILE)
    return ne.unionByName(bhk)


def _shaped(spark: SparkSession, folder: str) -> DataFrame:
    return shape(keep_tracked(_traffic(spark, folder))).distinct()


def _touches(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.ingest_traffic_report(_traffic(spark, folder), _pages(spark, folder))


# ---- scans and sources ---------------------------------------------------------------------------

def scan_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return checked_scan(_traffic(spark, folder))


def scan_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return decode_distinct_pages(_pages(spark, folder))


def scan_crm_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _crm(spark, folder)


def scan_side_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _side_union(spark, folder)


def dedupe_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return collapse_copies(_traffic(spark, folder))


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required upload columns, from the schemas alone (no rows are read)."""
    rows = []
    for table, required in REQUIRED_FIELDS.items():
        for missing in missing_columns(_raw(spark, folder, table).columns, required):
            rows.append((table, missing))
    return spark.createDataFrame(rows, "table_name string, missing_column string")


def canonical_headers(spark: SparkSession, folder: str) -> DataFrame:
    return describe_headers(spark, {
        "customer_types": (_raw(spark, folder, "customer_types"), CUSTOMER_TYPE_FILE),
        "package_bookings": (_raw(spark, folder, "package_bookings"), PACKAGE_FILE),
    })


def project_side_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cut_side(_raw(spark, folder, "customer_types"), CUSTOMER_TYPE_FILE)


# ---- scalar functions over whole tables ------------------------------------------------------------

def extract_mobile(spark: SparkSession, folder: str) -> DataFrame:
    return (_traffic(spark, folder).select(*POSITION_COLUMNS, "pnm_parameter").distinct()
            .withColumn("Mobile", fn.extract_mobile("pnm_parameter")))


def parse_report_date(spark: SparkSession, folder: str) -> DataFrame:
    dates = _traffic(spark, folder).select("report_date").distinct()
    return dates.select("report_date", fn.parse_report_date("report_date").alias("Date"))


def bimonth_period(spark: SparkSession, folder: str) -> DataFrame:
    dates = _traffic(spark, folder).select("report_date").distinct()
    day = fn.parse_report_date("report_date")
    return dates.select("report_date", day.alias("date")).select(
        "report_date", "date", F.year("date").alias("year"), fn.bimonth_period("date").alias("period"),
        fn.bucket_start("date").alias("bucket_start"))


def expand_to_buckets(spark: SparkSession, folder: str) -> DataFrame:
    ranges = _pages(spark, folder).select("range_start", "range_end").distinct()
    lo = F.to_date("range_start", "yyyy-MM-dd")
    hi = F.to_date("range_end", "yyyy-MM-dd")
    return ranges.select("range_start", "range_end", fn.bucket_start(lo).alias("widened_start"),
                         fn.bucket_end(hi).alias("widened_end"))


def add_month_year(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.add_month_year(_shaped(spark, folder)).select(*POSITION_COLUMNS, "Date", "Month", "Year")


def parse_crm_date(spark: SparkSession, folder: str) -> DataFrame:
    return _crm(spark, folder).select("line_no", "created_date",
                                      fn.parse_crm_created("created_date").alias("created"))


def parse_dayfirst_date(spark: SparkSession, folder: str) -> DataFrame:
    return _side_union(spark, folder).select("side", "line_no", "raw_date",
                                             fn.parse_dayfirst("raw_date").alias("day"))


def source_medium(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _traffic(spark, folder).select("session_source", "session_medium").distinct()
    return pairs.withColumn("Source_Medium", fn.source_medium("session_source", "session_medium"))


def bucket_os(spark: SparkSession, folder: str) -> DataFrame:
    names = _traffic(spark, folder).select("operating_system").distinct()
    return names.select("operating_system", fn.bucket_os("operating_system").alias("os_group"))


def blank_placeholder_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    traffic = _traffic(spark, folder)
    names = None
    for role, (column, _) in CAMPAIGN_ROLES.items():
        part = traffic.select(F.lit(role).alias("role"), F.col(column).alias("campaign_name")).distinct()
        names = part if names is None else names.unionByName(part)
    placeholders = placeholder_names(spark, _raw(spark, folder, "placeholder_campaigns"))
    blanked = lead_plans.blank_placeholders(names.withColumn("blanked", F.col("campaign_name")),
                                            placeholders, ("blanked",))
    return blanked.select("role", "campaign_name", "blanked")


def attribute_source(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    cols = ["First_User_Campaign", "First_User_Campaign_ID", "Session_Campaign", "Session_Campaign_ID"]
    names = shape(keep_tracked(inputs.traffic)).select("First_User_Campaign", "Session_Campaign").distinct()
    combos = lead_plans.attach_campaigns(names, inputs.pages, inputs.placeholders, blank=True).select(*cols).distinct()
    return lead_plans.credit_source(combos).select(*cols, "Final_Source", "Final_Source_Campaign_ID")


def crm_status_rank(spark: SparkSession, folder: str) -> DataFrame:
    statuses = _raw(spark, folder, "crm_opportunities").select("status").distinct()
    return statuses.withColumn("rank", fn.status_rank("status", CRM_STATUS_RANKS))


def merge_status_rank(spark: SparkSession, folder: str) -> DataFrame:
    statuses = read_stored(spark, folder, "stored_leads").select("Status").distinct()
    return statuses.withColumn("rank", fn.status_rank("Status", MERGE_STATUS_RANKS))


def key_as_string(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder, "crm_opportunities").select("line_no", fn.key_as_string("mobile").alias("key"))


def transition_label(spark: SparkSession, folder: str) -> DataFrame:
    pairs = join_changed_status(spark, folder).select("old_status", "new_status").distinct()
    return pairs.withColumn("transition", fn.transition_label("old_status", "new_status"))


# ---- projections and filters ---------------------------------------------------------------------

def filter_tracked(spark: SparkSession, folder: str) -> DataFrame:
    return keep_tracked(_traffic(spark, folder)).select(*TRAFFIC_COLUMNS)


def filter_report_range(spark: SparkSession, folder: str) -> DataFrame:
    lo, hi = fn.expand_range(*REFRESH_RANGE)
    return keep_range(_traffic(spark, folder), lo, hi).select(*TRAFFIC_COLUMNS)


def shape_touches(spark: SparkSession, folder: str) -> DataFrame:
    return _shaped(spark, folder)


def drop_unidentified(spark: SparkSession, folder: str) -> DataFrame:
    return attach_mobile(_touches(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.conform(_enriched(spark, folder), LEAD_SCHEMA)


def derive_storage_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse column types of the enriched lead table, from its plan's schema."""
    return spark.createDataFrame(storage_schema_rows(_enriched(spark, folder).schema),
                                 "position int, column_name string, storage_type string, mode string")


def filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.filter_dates(_leads(spark, folder), *DATE_VIEW)


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.filter_facets(_leads(spark, folder), FACET_VIEW)


# ---- touches, CRM and enrichment -------------------------------------------------------------------

def ingest_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    return _touches(spark, folder)


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table under the shared work folder, and read back from it."""
    path = fresh_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_touches(spark: SparkSession, folder: str) -> DataFrame:
    """The touch table, stored."""
    return _written(spark, ingest_traffic_report(spark, folder), "touches")


def first_campaign_id(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.campaign_lookup(_pages(spark, folder)).select("role", "campaign_name", "campaign_id")


def join_campaign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return attach_ids(_shaped(spark, folder), lead_plans.campaign_lookup(_pages(spark, folder)))


def first_touch(spark: SparkSession, folder: str) -> DataFrame:
    return keep_first_touch(attach_mobile(_touches(spark, folder)))


def build_leads(spark: SparkSession, folder: str) -> DataFrame:
    return _leads(spark, folder)


def best_crm_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return crm_ops.best_crm_per_bucket(_crm(spark, folder))


def latest_crm_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return crm_ops.latest_crm_per_lead(crm_ops.best_crm_per_bucket(_crm(spark, folder))).select(
        "Mobile", "line_no", "Status", "Shifting_Type")


def join_crm_status(spark: SparkSession, folder: str) -> DataFrame:
    identified = attach_mobile(_touches(spark, folder))
    return crm_ops.crm_status_of_mobiles(identified, _crm(spark, folder))


def join_crm_same_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return crm_ops.join_crm_same_bucket(_leads(spark, folder), _crm(spark, folder))


def earliest_attribute(spark: SparkSession, folder: str) -> DataFrame:
    return side_winners(_side_union(spark, folder))


def join_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return attach_attribute(lead_plans.build_leads(inputs), inputs.customer_types, "CUSTOMER_TYPE")


def join_package(spark: SparkSession, folder: str) -> DataFrame:
    inputs = _inputs(spark, folder)
    return attach_attribute(lead_plans.build_leads(inputs), inputs.package_bookings, "PACKAGE_NAME")


def enrich_leads(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder).select(*ENRICHED_COLUMNS)


# ---- reporting -----------------------------------------------------------------------------------

def lead_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return lead_plans.kpis_for_view(_leads(spark, folder), KPI_VIEW)


def count_leads(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.lead_kpis(_leads(spark, folder)).select("total_leads")


def count_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.lead_kpis(_leads(spark, folder)).select("total_conversions", "not_found_count")


def conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.lead_kpis(_leads(spark, folder)).withColumn("conversion_rate", report_ops.converted_percent())


def kpis_for_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """The KPIs of every date range a user can pick."""
    return report_ops.kpis_for_ranges(_leads(spark, folder))


def lead_kpis_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.lead_kpis(_leads(spark, folder), ["Final_Source"])


def lead_kpis_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    leads = _leads(spark, folder)
    return report_ops.lead_kpis(leads, [F.col("Year"), period_of_month("Month").alias("bucket")])


def approx_lead_count(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.approx_lead_count(_leads(spark, folder)).select(
        F.col("approx_leads").alias("approx_total_leads"))


def approx_leads_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.approx_lead_count(_leads(spark, folder), ["Final_Source"])


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.facet_values(_leads(spark, folder))


def sort_facets(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.sort_facets(report_ops.facet_values(_leads(spark, folder)))


def sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return report_ops.sort_chronological(_leads(spark, folder))


def rollup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return rollup(spark.read.parquet(table_path(folder, "hit_events")))


def quarantine_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_ops.quarantine_report_rows(_traffic(spark, folder))


def quarantine_crm_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_ops.quarantine_crm_rows(_crm(spark, folder))


def write_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rows that can't become leads, stored in a table of their own."""
    return _written(spark, quarantine_report_rows(spark, folder), "quarantined-report-rows")


def write_crm_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The report on CRM rows that can't be matched or dated, stored."""
    return _written(spark, quarantine_crm_rows(spark, folder), "quarantined-crm-rows")


def export_leads_csv(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the standard KPI view as a dated CSV export under ``out_folder`` and read it back."""
    view = report_ops.apply_filter(_leads(spark, folder), KPI_VIEW)
    path = export_io.export_csv(view, out_folder, "leads", export_io.today(), LEAD_COLUMNS)
    return export_io.read_export(spark, path)


def export_enriched_csv(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the enriched KPI view (20 columns) as a dated CSV export under ``out_folder`` and read it back."""
    view = report_ops.apply_filter(_enriched(spark, folder), KPI_VIEW)
    path = export_io.export_csv(view, out_folder, "enriched_leads", export_io.today(), ENRICHED_COLUMNS)
    return export_io.read_export(spark, path)


# ---- merge ---------------------------------------------------------------------------------------

def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, folder, "stored_leads")


def _stored_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored(spark, folder, "stored_enriched_leads", enriched=True)


def validate_upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.validate_batch(spark, _leads(spark, folder), LEAD_SCHEMA)


def anti_join_new(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.anti_join_new(_leads(spark, folder), _stored(spark, folder)).select(*LEAD_COLUMNS)


def join_changed_status(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.changed_status_pairs(_leads(spark, folder), _stored(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.status_transitions(join_changed_status(spark, folder))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return merge_ops.merge_counts(_leads(spark, folder), _stored(spark, folder))


def stored_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for name, frame in (("stored_leads", _stored(spark, folder)),
                        ("stored_enriched_leads", _stored_enriched(spark, folder))):
        parts.append(merge_ops.key_audit(frame).select(F.lit(name).alias("table_name"), *MERGE_KEYS,
                                                       "row_count"))
    return parts[0].unionByName(parts[1])


def preview_merge(spark: SparkSession, folder: str) -> DataFrame:
    return preview(_leads(spark, folder), _stored(spark, folder))


def upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    merged = merge_ops.merge_rows(_stored(spark, folder), _leads(spark, folder), merge_ops.MergeRule())
    return merge_ops.merged_table(merged)


def upsert_by_date(spark: SparkSession, folder: str) -> DataFrame:
    merged = merge_ops.merge_rows(_stored(spark, folder), _leads(spark, folder),
                                  merge_ops.MergeRule(rule=merge_ops.BY_DATE))
    return merge_ops.merged_table(merged)


def upsert_fill_once(spark: SparkSession, folder: str) -> DataFrame:
    batch = merge_ops.conform(_enriched(spark, folder), ENRICHED_SCHEMA)
    merged = merge_ops.merge_rows(_stored_enriched(spark, folder), batch, rule_for(batch, ("CUSTOMER_TYPE",
                                                                                            "PACKAGE_NAME")))
    return merge_ops.merged_table(merged)


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the base table exists; the given one does, so it is left untouched."""
    table = LeadTable(spark, table_path(folder, "stored_leads"), LEAD_SCHEMA, name="stored_leads")
    created = table.ensure()
    return table.read().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table.name).alias("table_name"), F.lit(created).alias("created"), "row_count")


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the lead batch under a unique path, keep a checkpointed copy, and remove the staging.

    Needs the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    with Staging(spark, "stage") as staging:
        staged = staging.write(merge_ops.conform(_leads(spark, folder), LEAD_SCHEMA), "batch", LEAD_SCHEMA)
        kept = staged.checkpoint(eager=True)
    return kept


def publish_without_crm(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table after publishing leads that have no CRM columns yet; stored statuses stay."""
    batch = lead_plans.build_enriched_leads(_inputs(spark, folder).replace(crm=None))
    rule = merge_ops.MergeRule(rule=merge_ops.BY_DATE, fill_once=tuple(ATTRIBUTE_COLUMNS), keep=CRM_COLUMNS)
    return merge_ops.merged_table(merge_ops.merge_rows(
        _stored_enriched(spark, folder), merge_ops.conform(batch, ENRICHED_SCHEMA), rule))


def refresh_stored_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored leads with the statuses of the current CRM export, where these rank as high."""
    winners = crm_ops.crm_winner_per_mobile(_crm(spark, folder))
    return crm_ops.refresh_status(_stored(spark, folder), winners).select(*LEAD_COLUMNS)


def _stored_table(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a new stored table by month under the shared work folder, and read back from it."""
    table = LeadTable(spark, fresh_path(spark, name), rows.schema, name=name)
    table.ensure()
    table.overwrite_partitions(rows)
    return table.read()


def backfill_touch_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads without CRM columns, as if every landed fetch had been published in order."""
    return lead_plans.backfilled_leads(_inputs(spark, folder))


def write_backfilled_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The backfilled leads, stored."""
    return _stored_table(spark, backfill_touch_leads(spark, folder), "backfilled-leads")


def restore_stored_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The lead table rebuilt from the batches of all publishing runs, with the run of each row."""
    return history_ops.restored_rows(_raw(spark, folder, "published_batches"), LEAD_COLUMNS)


def write_restored_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt lead table, stored, after a merge report per run."""
    _written(spark, history_ops.reports_per_run(_raw(spark, folder, "published_batches")), "merge-reports")
    return _stored_table(spark, restore_stored_leads(spark, folder), "restored-leads")


def lead_status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored lead's status changed over all publishing runs, and in which direction."""
    return history_ops.status_drift(_raw(spark, folder, "published_batches"))


def lead_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored lead's periods of one status over all publishing runs."""
    batches = _raw(spark, folder, "published_batches")
    return history_ops.status_periods(batches.withColumn("published_at", F.col("published_at").cast("timestamp")))


def write_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The status history, stored, and every lead's status as of the standard days, looked up from it."""
    periods = _written(spark, lead_status_history(spark, folder), "status-history")
    for day in STATUS_DAYS:
        _written(spark, history_ops.status_as_of(periods, F.lit(day)), f"status-as-of-{day:%Y-%m-%d}")
    return periods


def time_to_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per credited source, the share of leads that has converted after how many days."""
    return history_ops.conversion_curves(_raw(spark, folder, "published_batches"))


def score_open_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Every open lead's chance of converting; the leads are stored first, as training and scoring both read them."""
    return score(_written(spark, _enriched(spark, folder), "leads-to-score"))


def resolve_people(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each user key of the event-level hits."""
    return find_people(_raw(spark, folder, "hit_events"))


# ---- CRM numbers -----------------------------------------------------------------------------------

def recover_crm_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The lead behind each CRM row whose number is written differently or mistyped."""
    return recover_matches(_raw(spark, folder, "crm_opportunities"), lead_plans.identified_touches(_traffic(spark, folder)))


# ---- campaigns -------------------------------------------------------------------------------------

def credit_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_plans.credit_opportunities(_raw(spark, folder, "crm_opportunities"), _inputs(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_plans.campaign_performance(_inputs(spark, folder))


def campaign_credit_models(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_plans.campaign_credit_models(_inputs(spark, folder))


def traffic_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_plans.traffic_breaks(_inputs(spark, folder))


# ---- audits and extra splits -----------------------------------------------------------------------

def campaign_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign names that carry more than one ID, one row per role, name and ID.

    Audits the first-seen rule: ``first_fetch_id``/``last_fetch_id`` show when
    each ID was reported, ``row_count`` how often, ``id_count`` how many IDs
    the name has. Two aggregates and a semi-join; no name's rows are gathered.
    """
    rows = campaign_id_rows(decode_campaign_pages(decode_distinct_pages_input(spark, folder)))
    per_id = rows.groupBy("role", "campaign_name", "campaign_id").agg(
        F.min("fetch_id").alias("first_fetch_id"), F.max("fetch_id").alias("last_fetch_id"),
        F.count(F.lit(1)).alias("row_count"))
    per_name = (per_id.groupBy("role", "campaign_name").agg(F.count(F.lit(1)).alias("id_count"))
                      .where(F.col("id_count") > 1))
    return per_id.join(per_name, ["role", "campaign_name"]).select(
        "role", "campaign_name", "campaign_id", "first_fetch_id", "last_fetch_id", "row_count", "id_count")


def decode_distinct_pages_input(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign-ID pages with pages landed twice counted once."""
    return _pages(spark, folder).dropDuplicates(["fetch_id", "page_no"])


def lead_kpis_by_os_and_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The four KPIs per grouped operating system and two-month bucket of the unfiltered lead table."""
    leads = _leads(spark, folder)
    return report_ops.lead_kpis(leads, [F.col("Operating_System"), F.col("Year"),
                                        period_of_month("Month").alias("bucket")])
