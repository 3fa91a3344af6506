"""Column functions on small hand-built inputs, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline import functions as fn
from touchline.functions.dates import expand_range


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_extract_mobile_takes_first_ten_ascii_digits(spark):
    # The tracking values and numbers are made up for the test.
    values = ["x_9000000001_y", "919000000001", "90000-00001", "12345", None, "+91-9000000001",
              "१२३४५६७८९०", "lead_9000000001_web?utm=9111111111"]
    got = [r[0] for r in one_col(spark, values).select(fn.extract_mobile("v")).collect()]
    assert got == ["9000000001", "9190000000", None, None, None, "9000000001", None, "9000000001"]


@pytest.mark.parametrize("start,end,lo,hi", [
    ("2024-02-10", "2024-03-05", dt.date(2024, 1, 1), dt.date(2024, 4, 30)),
    ("2023-12-31", "2024-01-01", dt.date(2023, 11, 1), dt.date(2024, 2, 29)),
    ("2024-03-10", "2024-04-09", dt.date(2024, 3, 1), dt.date(2024, 4, 30)),
    ("2023-02-01", "2023-02-01", dt.date(2023, 1, 1), dt.date(2023, 2, 28)),
])
def test_expand_range_to_whole_buckets(start, end, lo, hi):
    assert expand_range(start, end) == (lo, hi)


def test_expand_range_rejects_reversed_range():
    with pytest.raises(ValueError):
        expand_range("2024-03-02", "2024-03-01")


def test_bucket_columns_match_python_rule(spark):
    days = [dt.date(2024, m, d) for m in range(1, 13) for d in (1, 28)] + [dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for row in df.select("d", fn.bimonth_period("d").alias("p"), fn.bucket_start("d").alias("s"),
                         fn.bucket_end("d").alias("e")).collect():
        period = (row.d.month - 1) // 2 + 1
        assert row.p == period
        assert row.s == dt.date(row.d.year, period * 2 - 1, 1)
        first_next = dt.date(row.d.year + (period == 6), 1 if period == 6 else period * 2 + 1, 1)
        assert row.e == first_next - dt.timedelta(days=1)


def test_report_date_is_strict(spark):
    ok = one_col(spark, ["20240229", "20231101"]).select(fn.parse_report_date("v")).collect()
    assert [r[0] for r in ok] == [dt.date(2024, 2, 29), dt.date(2023, 11, 1)]
    for bad in ["20230229", "2024-02-01", "2024021", "２０２４０１０１"]:
        with pytest.raises(Exception):
            one_col(spark, [bad]).select(fn.parse_report_date("v")).collect()


def test_crm_dates_accept_listed_layouts_only(spark):
    values = ["1/5/2024", "12/14/2023 21:32", "2024-01-05", "2024-01-05 10:11:12", "31/31/2024", "5-1-2024",
              "2/30/2024", " 1/5/2024", "unknown", "", None, "01/05/2024 9:05"]
    got = [r[0] for r in one_col(spark, values).select(fn.parse_crm_created("v")).collect()]
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2023, 12, 14, 21, 32), dt.datetime(2024, 1, 5),
                   dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None, None, None, None,
                   dt.datetime(2024, 1, 5, 9, 5)]


def test_dayfirst_dates(spark):
    values = ["5-1-2024", "05-01-2024", "2024-01-05", "31-02-2024", "junk", "", None, "29-2-2024"]
    got = [r[0] for r in one_col(spark, values).select(fn.parse_dayfirst("v")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_bucket_os_is_exact(spark):
    got = [r[0] for r in one_col(spark, ["iOS", "ios", "Macintosh", "Windows", "Android", "(not set)"])
           .select(fn.bucket_os("v")).collect()]
    assert got == ["iOS", "Others", "Others", "Windows", "Android", "Others"]


@pytest.mark.parametrize("fu,fu_id,ss,ss_id,source,source_id", [
    ("Brand_Search", "f1", "X", "s1", "Brand_Search", "f1"),
    ("NA", "f1", "City_Brand", "s1", "FT_Organic", ""),
    ("NA", "f1", "brand_lower", "s1", "brand_lower", "s1"),
    ("NA", "f1", "NA", "s1", "NA", ""),
    (None, "f1", "NA", "s1", None, "f1"),
])
def test_attribute_source_rules(spark, fu, fu_id, ss, ss_id, source, source_id):
    df = spark.createDataFrame([(fu, fu_id, ss, ss_id)], "a string, b string, c string, d string")
    s, sid = fn.attribute_source("a", "b", "c", "d")
    assert tuple(df.select(s, sid).first()) == (source, source_id)


def test_status_ranks_disagree_on_open_and_prospect(spark):
    df = one_col(spark, ["Open", "Prospect", "Quoted", "Closed", "Converted", "open", "Open ", "Junk", None])
    crm = [r[0] for r in df.select(fn.status_rank("v", fn.CRM_STATUS_RANKS)).collect()]
    merge = [r[0] for r in df.select(fn.status_rank("v", fn.MERGE_STATUS_RANKS)).collect()]
    assert crm == [1, 2, 3, 4, 5, 0, 0, 0, 0]
    assert merge == [2, 1, 3, 4, 5, 0, 0, 0, 0]


def test_labels(spark):
    df = spark.createDataFrame([("google", "cpc", "Open", "Converted")], "s string, m string, o string, n string")
    row = df.select(fn.source_medium("s", "m"), fn.transition_label("o", "n"),
                    fn.key_as_string(F.lit(" 9000000001.0"))).first()
    assert tuple(row) == ("google / cpc", "Open → Converted", " 9000000001.0")
