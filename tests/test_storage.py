"""Stored tables, publishing, CSV uploads and exports, on small tables built by the tests.

Mobiles, names and remarks are made up for the tests.
"""

import datetime as dt
import os

import pytest
from touchline.schema import ENRICHED_SCHEMA, LEAD_COLUMNS, LEAD_SCHEMA
from touchline.sources.uploads import (
    CUSTOMER_TYPE_FILE,
    MissingColumnsError,
    read_crm_export,
    read_side_file,
)
from touchline.sources.warehouse import LeadTable, storage_schema_rows
from touchline.operators.merge import conform

from tests.helpers import leads_frame


def stored_table(spark, scratch, rows, schema=LEAD_SCHEMA, name="leads"):
    table = LeadTable(spark, os.path.join(scratch, name), schema)
    table.ensure()
    frame = leads_frame(spark, rows)
    if schema is not LEAD_SCHEMA:
        frame = conform(frame, schema)
    table.replace_all(frame)
    return table


def test_ensure_creates_once_and_reset_empties(spark, scratch):
    table = LeadTable(spark, os.path.join(scratch, "t"))
    assert table.ensure() is True
    assert table.ensure() is False
    table.replace_all(leads_frame(spark, [{"Mobile": "9000000001"}]))
    assert table.ensure() is False and table.read().count() == 1
    table.reset()
    back = table.read()
    assert back.count() == 0 and back.columns == LEAD_COLUMNS


def test_storage_schema_rows():
    rows = storage_schema_rows(ENRICHED_SCHEMA)
    assert rows[1] == (2, "Date", "DATE", "REQUIRED")
    assert rows[4] == (5, "Sessions", "INTEGER", "NULLABLE")
    assert rows[-1] == (20, "PACKAGE_NAME", "STRING", "NULLABLE")


def test_crm_export_reader_latin1_quotes_and_newlines(spark, scratch):
    path = os.path.join(scratch, "crm.csv")
    # A made-up CRM export with a quoted comma, a doubled quote and a newline inside a field.
    text = ('House Shifting Opportunity: Created Date,Mobile,Status,Shifting Type,Remarks\r\n'
            '1/5/2024,09000000001,Open,Intracity,"caf\xe9, ""big"" move\nsecond line"\r\n'
            '2/6/2024,,Converted,,plain\r\n')
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    rows = read_crm_export(spark, path).orderBy("line_no").collect()
    assert [(r.created_date, r.Mobile, r.Status, r.Shifting_Type) for r in rows] == [
        ("1/5/2024", "09000000001", "Open", "Intracity"), ("2/6/2024", None, "Converted", None)]


def test_crm_export_reader_names_missing_columns(spark, scratch):
    path = os.path.join(scratch, "crm.csv")
    with open(path, "w") as fh:
        fh.write("Mobile,Status\n9000000001,Open\n")
    with pytest.raises(MissingColumnsError) as err:
        read_crm_export(spark, path)
    assert set(err.value.missing) == {"created_date", "shifting_type"}


def test_side_file_reader_drops_bom_and_matches_headers(spark, scratch):
    path = os.path.join(scratch, "ne.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write("lead_mobile,Date,customer_type,source\n9000000001,5-1-2024,New,ops\n")
    row = read_side_file(spark, path, CUSTOMER_TYPE_FILE).first()
    assert (row.side, row.Mobile, row.raw_date, row.attribute) == ("ne", "9000000001", "5-1-2024", "New")


def test_report_pages_json_decode_by_position(spark, scratch):
    import json
    from touchline.sources.traffic import read_report_pages, scan_traffic_report
    from touchline.plans.leads import ingest_traffic_report
    # A made-up landed page: two report rows, values by position as the reporting API returns them.
    page = {"fetch_id": 7, "page_no": 0, "fetched_at": "2024-03-01T02:00:00",
            "rows": [{"dimensionValues": [{"value": v} for v in
                                          ["lead_9000000001_web", "20240229", "(direct)", "google", "cpc",
                                           "Brand_Search", "(not set)", "kw_1", "iOS"]],
                      "metricValues": [{"value": "3"}, {"value": "1"}]},
                     {"dimensionValues": [{"value": v} for v in
                                          ["(not set)", "20240301", "x", "bing", "organic", "y", "(not set)",
                                           "kw_2", "ios"]],
                      "metricValues": [{"value": "1"}, {"value": "0"}]}]}
    path = os.path.join(scratch, "pages.json")
    with open(path, "w") as fh:
        fh.write(json.dumps(page) + "\n")
    rows = scan_traffic_report(read_report_pages(spark, path)).orderBy("row_pos").collect()
    assert [(r.row_pos, r.pnm_parameter, r.report_date, r.operating_system, r.sessions, r.engaged_sessions)
            for r in rows] == [(0, "lead_9000000001_web", "20240229", "iOS", 3, 1),
                               (1, "(not set)", "20240301", "ios", 1, 0)]
    touches = ingest_traffic_report(read_report_pages(spark, path), spark.createDataFrame(
        [], "fetch_id long, page_no int, fetched_at timestamp, range_start string, range_end string, "
            "rows array<struct<dimension_values: array<struct<value: string>>, "
            "metric_values: array<struct<value: string>>>>")).collect()
    assert len(touches) == 1 and touches[0].Source_Medium == "google / cpc"


def test_scan_fails_on_invalid_report_date(spark):
    import datetime as _dt
    from touchline.schema import TRAFFIC_SCHEMA
    from touchline.sources.traffic import scan_traffic_report
    # Made-up rows; the second carries an impossible date on purpose.
    rows = [(1, 0, i, _dt.datetime(2024, 3, 1), "p", d, "c", "s", "m", "c", "g", "k", "iOS", 1, 0)
            for i, d in enumerate(["20240229", "20230229"])]
    df = spark.createDataFrame(rows, TRAFFIC_SCHEMA)
    with pytest.raises(Exception):
        scan_traffic_report(df).collect()
    assert scan_traffic_report(df.where("row_pos = 0")).count() == 1


def test_storage_schema_of_enriched_table():
    from pyspark.sql import types as T
    from touchline.sources.warehouse import storage_schema
    derived = storage_schema(ENRICHED_SCHEMA)
    assert derived.fieldNames() == ENRICHED_SCHEMA.fieldNames()
    assert derived["Date"].dataType == T.DateType() and not derived["Date"].nullable
    assert derived["Sessions"].dataType == T.LongType() and derived["PACKAGE_NAME"].dataType == T.StringType()
