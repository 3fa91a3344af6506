"""Physical plans: no Python evaluation, no cartesian products, pushdown and pruning where expected."""

import datetime as dt
import os

import pytest

from touchline.plans import table_jobs
from touchline.plans.inputs import load_inputs
from touchline.plans.leads import build_leads
from touchline.sources.warehouse import LeadTable

from tests.helpers import leads_frame

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df):
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", ["build_leads", "enrich_leads", "lead_kpis", "rollup_sessions",
                                 "upsert_fill_once", "preview_merge", "ingest_traffic_report",
                                 "lead_kpis_by_source", "quarantine_crm_rows"])
def test_no_python_or_cartesian_nodes(spark, small, job):
    text = full_plan(getattr(table_jobs, job)(spark, small))
    for node in FORBIDDEN:
        assert node not in text, f"{job} plans {node}"


def test_traffic_scan_prunes_columns_and_pushes_filter(spark, small):
    text = full_plan(build_leads(load_inputs(spark, small)))
    scan = [line for line in text.splitlines() if "traffic_rows" in line and "FileScan" in line][0]
    assert "PushedFilters: [Not(In(pnm_parameter" in scan
    assert "gtes_mobile" not in scan and "fetched_at" not in scan


def test_per_key_picks_combine_before_the_shuffle(spark, small):
    text = full_plan(build_leads(load_inputs(spark, small)))
    assert text.count("partial_min(") >= 2 and "partial_max(" in text


def test_kpis_need_no_expand(spark, small):
    text = full_plan(table_jobs.lead_kpis(spark, small))
    assert "Expand" not in text


def test_upsert_reads_only_touched_partitions(spark, scratch):
    table = LeadTable(spark, os.path.join(scratch, "t"))
    table.replace_all(leads_frame(spark, [{"Mobile": "9000000001", "Date": dt.date(2023, 5, 1)},
                                          {"Mobile": "9000000002", "Date": dt.date(2024, 1, 1)}]))
    batch = leads_frame(spark, [{"Mobile": "9000000002", "Date": dt.date(2024, 1, 3)}])
    touched = table.read_partitions_of(batch)
    text = full_plan(touched)
    assert "PartitionFilters: [" in text and "Year" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.Mobile for r in touched.collect()] == ["9000000002"]


def test_pages_landing_between_two_builds_count(spark, small):
    from touchline.plans import leads as lead_plans
    touches = spark.createDataFrame([("Made-up campaign", "x")], "First_User_Campaign string, Session_Campaign string")
    inputs = load_inputs(spark, small)
    before = lead_plans.attach_campaigns(touches, inputs.pages.limit(0), None, blank=False).first()
    value = lambda v: f"named_struct('value', '{v}')"
    rows = f"""array(named_struct('dimension_values', array({value('Made-up campaign')}, {value('7')}, {value('x')}, {value('8')}),
                                  'metric_values', array({value('1')})))"""
    page = spark.sql(f"SELECT 1L AS fetch_id, 0 AS page_no, {rows} AS rows")
    after = lead_plans.attach_campaigns(touches, page, None, blank=False).first()
    assert (before.First_User_Campaign_ID, after.First_User_Campaign_ID, after.Session_Campaign_ID) == ("", "7", "8")


def test_enriched_build_equals_build_then_enrich(spark, small):
    from touchline.plans import leads as lead_plans
    inputs = load_inputs(spark, small)
    one = lead_plans.build_enriched_leads(inputs)
    two = lead_plans.enrich_leads(lead_plans.build_leads(inputs), inputs.customer_types, inputs.package_bookings)
    assert one.columns == two.columns
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
