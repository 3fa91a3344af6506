"""Writes that stop halfway, tables without a status, and inputs of odd shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from touchline.functions.dates import parse_crm_created, parse_dayfirst
from touchline.sources.traffic import with_valid_dates
from touchline.sources.uploads import read_csv_upload

DAY = dt.date(2024, 1, 3)


def test_days_of_three_digits_are_no_dates(spark):
    row = spark.range(1).select(parse_dayfirst(F.lit("005-1-2024")).alias("a"), parse_dayfirst(F.lit("5-1-2024")).alias("b"),
                                parse_crm_created(F.lit("001/5/2024")).alias("c"), parse_crm_created(F.lit("1/5/2024")).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (None, dt.date(2024, 1, 5), None, dt.datetime(2024, 1, 5))


def test_counting_rows_finds_an_invalid_date(spark):
    rows = spark.createDataFrame([("20240103",), ("20241303",)], "report_date string")
    with pytest.raises(Exception, match="invalid report_date"):
        with_valid_dates(rows).count()


def test_short_rows_and_headers_that_differ_in_case(spark, scratch):
    with open(f"{scratch}/side.csv", "w") as file:   # made up for the test
        file.write("MOBILE,Mobile,Date,CUSTOMER TYPE\n1,9000000001,5-1-2024,New\n2,9000000002\n")
    rows = read_csv_upload(spark, f"{scratch}/side.csv").orderBy("line_no").collect()
    assert [(r["Mobile"], r["Date"]) for r in rows] == [("9000000001", "5-1-2024"), ("9000000002", None)]
