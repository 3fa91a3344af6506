"""Operators on small hand-built tables: first touch, CRM and side matching, upsert rules, reports.

All mobiles, campaigns and dates below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import crm as crm_ops
from touchline.operators import merge as merge_ops
from touchline.operators import reports as report_ops
from touchline.operators.keep_first import keep_first
from touchline.operators.numbering import number_rows
from touchline.operators.touches import first_touch
from touchline.schema import LEAD_SCHEMA
from touchline.sources.uploads import CUSTOMER_TYPE_FILE, PACKAGE_FILE, resolve_side_headers

from tests.helpers import leads_frame

CRM_DDL = "line_no long, created_date string, Mobile string, Status string, Shifting_Type string"
SIDE_DDL = "side string, line_no long, Mobile string, raw_date string, attribute string"


def touches(spark, rows):
    ddl = ("fetch_id long, page_no int, row_pos int, PnM_Parameter string, Date date, First_User_Campaign string, "
           "First_User_Campaign_ID string, Sessions long, Source_Medium string, Session_Campaign string, "
           "Session_Campaign_ID string, Engaged_Sessions long, Keyword string, Operating_System string, Mobile string")
    full = [(f, 0, p, "p", d, "c", "", s, "g / c", "c", "", 0, "k", "iOS", m) for f, p, d, s, m in rows]
    return spark.createDataFrame(full, ddl)


def test_first_touch_per_calendar_bucket(spark):
    rows = [(1, 0, dt.date(2024, 1, 31), 5, "9000000001"), (1, 1, dt.date(2024, 2, 1), 7, "9000000001"),
            (1, 2, dt.date(2024, 3, 1), 2, "9000000001"), (1, 3, dt.date(2025, 1, 5), 3, "9000000001")]
    kept = first_touch(touches(spark, rows)).orderBy("Date").collect()
    assert [r.Date for r in kept] == [dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2025, 1, 5)]
    assert [r.Sessions for r in kept] == [5, 2, 3]


def test_first_touch_ties_and_copies(spark):
    day = dt.date(2024, 5, 3)
    rows = [(2, 4, day, 1, "9000000002"), (1, 9, day, 2, "9000000002"), (1, 9, day, 2, "9000000002"),
            (1, 3, dt.date(2024, 5, 4), 3, "9000000002")]
    kept = first_touch(touches(spark, rows)).collect()
    assert len(kept) == 1 and (kept[0].fetch_id, kept[0].row_pos) == (1, 9)


def test_first_touch_survives_a_hot_number(spark):
    hot = [(1, i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 50), i, "9999999999") for i in range(3000)]
    cold = [(2, i, dt.date(2024, 1, 2), i, f"90000{i:05d}") for i in range(1000)]
    df = touches(spark, hot + cold).repartition(16)
    kept = first_touch(df)
    assert kept.count() == 1001
    assert kept.where(F.col("Mobile") == "9999999999").first().row_pos == 0


def crm(spark, rows):
    return spark.createDataFrame(rows, CRM_DDL)


def test_best_crm_per_bucket_rank_then_latest(spark):
    c = crm(spark, [(1, "1/3/2024", "9000000001", "Converted", "Intracity"),
                    (2, "2/20/2024", "9000000001", "Open", "Intercity"),
                    (3, "1/3/2024", "9000000002", "Prospect", None),
                    (4, "2/20/2024", "9000000002", "Open", "Intercity")])
    got = {r.Mobile: r.Status for r in crm_ops.best_crm_per_bucket(c).collect()}
    assert got == {"9000000001": "Converted", "9000000002": "Prospect"}


def test_latest_bucket_wins_and_undated_counts_as_latest(spark):
    c = crm(spark, [(1, "1/10/2024", "9000000001", "Converted", "Intracity"),
                    (2, "5/10/2024", "9000000001", "Open", "Intracity"),
                    (3, "5/10/2024", "9000000002", "Converted", "Intracity"),
                    (4, "not a date", "9000000002", "Open", "Intercity"),
                    (5, "5/10/2024", "9000000003", "Quoted", None),
                    (6, "5/10/2024", None, "Converted", "x")])
    leads = leads_frame(spark, [{"Mobile": m, "Status": "x", "Shifting_Type": "y"} for m in
                                ["9000000001", "9000000002", "9000000003", "9000000004"]])
    got = {r.Mobile: (r.Status, r.Shifting_Type) for r in crm_ops.join_crm_status(leads, c).collect()}
    assert got == {"9000000001": ("Open", "Intracity"), "9000000002": ("Open", "Intercity"),
                   "9000000003": ("Quoted", "Not Found"), "9000000004": ("Not Found", "Not Found")}
    fused = {r.Mobile: r.line_no for r in crm_ops.crm_winner_per_mobile(c).collect()}
    staged = {r.Mobile: r.line_no for r in
              crm_ops.latest_crm_per_lead(crm_ops.best_crm_per_bucket(c)).collect()}
    assert fused == staged


def test_empty_crm_gives_not_found(spark):
    leads = leads_frame(spark, [{"Mobile": "9000000001"}])
    row = crm_ops.join_crm_status(leads, crm(spark, [])).first()
    assert (row.Status, row.Shifting_Type) == ("Not Found", "Not Found")


def test_same_bucket_crm_option(spark):
    c = crm(spark, [(1, "1/10/2024", "9000000001", "Converted", "Intracity"),
                    (2, "5/10/2024", "9000000001", "Open", "Intracity")])
    leads = leads_frame(spark, [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 20)},
                                {"Mobile": "9000000001", "Date": dt.date(2024, 7, 1)}])
    got = {r.Month: r.Status for r in crm_ops.join_crm_same_bucket(leads, c).collect()}
    assert got == {1: "Converted", 7: "Not Found"}


@pytest.mark.parametrize("columns,expected", [
    (["Mobile", "LEAD_MOBILE", "DATE", "CUSTOMER_TYPE"], "Mobile"),
    (["mobile", "lead_mobile", "date", "customer_type"], "lead_mobile"),
    (["﻿LEAD_MOBILE", " date ", "Customer_Type"], "﻿LEAD_MOBILE"),
    (["mobile", " MOBILE", "DATE", "CUSTOMER_TYPE"], " MOBILE"),
])
def test_side_header_precedence(columns, expected):
    assert resolve_side_headers(columns, CUSTOMER_TYPE_FILE)["Mobile"] == expected


def test_side_headers_resolve_package_file():
    roles = resolve_side_headers(["mobile", "opp_created_date", "package_name"], PACKAGE_FILE)
    assert roles == {"Mobile": "mobile", "OPP_CREATED_DATE": "opp_created_date", "PACKAGE_NAME": "package_name"}


def merged_rows(spark, stored, batch, rule=merge_ops.MergeRule()):
    s = leads_frame(spark, stored)
    b = leads_frame(spark, batch)
    return merge_ops.merge_rows(s, b, rule)


def test_upsert_latest_rules(spark):
    stored = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 10), "Status": "Converted"},
              {"Mobile": "9000000002", "Date": dt.date(2024, 1, 10), "Status": "Open"},
              {"Mobile": "9000000003", "Date": dt.date(2024, 1, 10), "Status": "Open"},
              {"Mobile": "9000000004", "Date": dt.date(2024, 2, 10), "Status": "Open"}]
    batch = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 12), "Status": "Open", "Keyword": "new"},
             {"Mobile": "9000000002", "Date": dt.date(2024, 1, 8), "Status": "Converted"},
             {"Mobile": "9000000003", "Date": dt.date(2024, 1, 10), "Status": "Prospect"},
             {"Mobile": "9000000004", "Date": dt.date(2024, 1, 20), "Status": "Open"}]
    merged = merged_rows(spark, stored, batch)
    table = {(r.Mobile, r.Month): (r.Status, r.Keyword) for r in merge_ops.merged_table(merged).collect()}
    assert table == {("9000000001", 1): ("Open", "new"), ("9000000002", 1): ("Open", "kw"),
                     ("9000000003", 1): ("Open", "kw"), ("9000000004", 2): ("Open", "kw"),
                     ("9000000004", 1): ("Open", "kw")}
    report = merge_ops.merge_report(merged).first()
    assert report.new_records == 1 and report.total_rows == 5
    assert dict(report.status_updates) == {"Converted → Open": 1}


def test_upsert_by_date_needs_strictly_later(spark):
    stored = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 10), "Status": "Open"}]
    batch = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 10), "Status": "Converted"}]
    merged = merged_rows(spark, stored, batch, merge_ops.MergeRule(rule=merge_ops.BY_DATE))
    assert merge_ops.merged_table(merged).first().Status == "Open"


def test_fill_once_columns(spark):
    from touchline.schema import ENRICHED_SCHEMA
    ddl_rows = [
        ("9000000001", dt.date(2024, 1, 10), "Open", "Existing"),
        ("9000000002", dt.date(2024, 1, 10), "Converted", None),
    ]
    def enriched(rows):
        base = leads_frame(spark, [{"Mobile": m, "Date": d, "Status": s} for m, d, s, _ in rows])
        ct = spark.createDataFrame([(m, c) for m, _, _, c in rows], "m string, CUSTOMER_TYPE string")
        joined = base.join(ct, base.Mobile == ct.m).drop("m").withColumn("PACKAGE_NAME", F.lit(None).cast("string"))
        return merge_ops.conform(joined, ENRICHED_SCHEMA)
    stored = enriched(ddl_rows)
    batch = enriched([("9000000001", dt.date(2024, 1, 12), "Quoted", "New"),
                      ("9000000002", dt.date(2024, 1, 8), "Open", "New")])
    rule = merge_ops.MergeRule(fill_once=("CUSTOMER_TYPE", "PACKAGE_NAME"))
    got = {r.Mobile: (r.Status, r.CUSTOMER_TYPE) for r in
           merge_ops.merged_table(merge_ops.merge_rows(stored, batch, rule)).collect()}
    assert got == {"9000000001": ("Quoted", "Existing"), "9000000002": ("Converted", None)}


def test_null_stored_status_is_updated_but_not_counted(spark):
    stored = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 10), "Status": None}]
    batch = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 12), "Status": "Open"}]
    merged = merged_rows(spark, stored, batch)
    assert merge_ops.merged_table(merged).first().Status == "Open"
    assert dict(merge_ops.merge_report(merged).first().status_updates) == {}


def test_upsert_twice_equals_once(spark):
    stored = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 10), "Status": "Converted"},
              {"Mobile": None, "Date": dt.date(2024, 1, 10), "Status": "Open"},
              {"Mobile": "9000000005", "Date": dt.date(2024, 3, 1), "Status": "Open"},
              {"Mobile": "9000000005", "Date": dt.date(2024, 3, 2), "Status": "Junk"}]
    batch = [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 12), "Status": "Open"},
             {"Mobile": "9000000005", "Date": dt.date(2024, 3, 2), "Status": "Closed"},
             {"Mobile": "9000000006", "Date": dt.date(2024, 3, 2), "Status": "Closed"}]
    once = merge_ops.merged_table(merged_rows(spark, stored, batch))
    b = leads_frame(spark, batch)
    twice = merge_ops.merged_table(merge_ops.merge_rows(once, b, merge_ops.MergeRule()))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert once.count() == 5


def test_validate_batch_rules(spark):
    batch = leads_frame(spark, [{"Mobile": "9000000001"}, {"Mobile": "9000000001"}, {"Mobile": None}])
    batch = batch.withColumn("extra", F.lit(1))
    got = sorted((r.rule, r.row_count, r.column_name) for r in
                 merge_ops.validate_batch(spark, batch, LEAD_SCHEMA).collect())
    assert got == [("duplicate_key", 2, None), ("null_key", None, None), ("unknown_column", None, "extra")]


def test_kpis_on_empty_and_groups(spark):
    empty = leads_frame(spark, []).limit(0)
    row = report_ops.lead_kpis(empty).first()
    assert tuple(row) == (0, 0, 0.0, 0)
    leads = leads_frame(spark, [
        {"Mobile": "9000000001", "Status": "Converted", "Final_Source": "A"},
        {"Mobile": "9000000001", "Status": "Converted", "Final_Source": "A", "Date": dt.date(2024, 3, 1)},
        {"Mobile": "9000000002", "Status": "Not Found", "Final_Source": "B"},
        {"Mobile": "9000000003", "Status": "Open", "Final_Source": "A"}])
    assert tuple(report_ops.lead_kpis(leads).first()) == (3, 1, 100.0 * 1 / 3, 1)
    by = {r.Final_Source: (r.total_leads, r.total_conversions) for r in
          report_ops.lead_kpis(leads, ["Final_Source"]).collect()}
    assert by == {"A": (2, 1), "B": (1, 0)}


def test_filters_skip_unset_parts(spark):
    leads = leads_frame(spark, [{"Mobile": "9000000001", "Date": dt.date(2024, 1, 1)},
                                {"Mobile": "9000000002", "Date": dt.date(2024, 6, 1), "Operating_System": "Android"}])
    assert report_ops.filter_dates(leads, dt.date(2024, 2, 1), None).count() == 2
    assert report_ops.filter_dates(leads, dt.date(2024, 2, 1), dt.date(2024, 6, 30)).count() == 1
    assert report_ops.filter_facets(leads, {"Operating_System": [], "Missing": ["x"]}).count() == 2
    assert report_ops.filter_facets(leads, {"Operating_System": ["Android"]}).count() == 1


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = number_rows(df, [F.col("k")]).collect()
    assert sorted((r.position, r.k) for r in got) == [(i + 1, i) for i in range(5000)]


def test_keep_first_largest(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, o int, v string")
    got = {r.k: r.v for r in keep_first(df, ["k"], [F.col("o")], largest=True).collect()}
    assert got == {"a": "y", "b": "z"}


def test_empty_side_file_adds_all_null_column(spark):
    from touchline.plans.leads import enrich_leads
    leads = leads_frame(spark, [{"Mobile": "9000000001"}])
    empty = spark.createDataFrame([], SIDE_DDL)
    out = enrich_leads(leads, empty, None)
    assert out.columns[-1] == "CUSTOMER_TYPE" and "PACKAGE_NAME" not in out.columns
    assert [r.CUSTOMER_TYPE for r in out.collect()] == [None]


def test_empty_traffic_gives_empty_lead_table(spark, data_root):
    import os
    from touchline.plans.inputs import load_inputs
    from touchline.plans.leads import build_enriched_leads, build_leads
    from touchline.schema import ENRICHED_COLUMNS, LEAD_COLUMNS
    inputs = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    empty = inputs.replace(traffic=inputs.traffic.limit(0))
    leads = build_leads(empty)
    assert leads.columns == LEAD_COLUMNS and leads.count() == 0
    assert build_enriched_leads(empty).columns == ENRICHED_COLUMNS
