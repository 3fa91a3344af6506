"""Filtering the lead table and measuring it.

The four KPIs count distinct leads (exact text of ``Mobile``): all of them,
those with status exactly 'Converted', those exactly 'Not Found', and the
conversion rate in percent. Filters apply after first-touch selection, so a
lead whose first touch in a bucket falls outside the range is absent even if
later touches fall inside.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.numbering import number_rows

CONVERTED = "Converted"
NOT_FOUND = "Not Found"

# The four facets a lead view can be filtered on.
FACET_COLUMNS: tuple[str, ...] = ("Final_Source", "Source_Medium", "Operating_System", "Shifting_Type")

KPI_COLUMNS: tuple[str, ...] = ("total_leads", "total_conversions", "conversion_rate", "not_found_count")

KPI_COUNTS: tuple[str, ...] = ("total_leads", "total_conversions", "not_found_count")


@dataclass(frozen=True)
class LeadFilter:
    """A lead view: an inclusive date range (used only when both ends are set) and facet value lists.

    An empty list, or a facet column the table lacks, means no filter on that facet.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    facets: dict[str, Sequence[str]] = field(default_factory=dict)

    def predicate(self, columns: Sequence[str]) -> Column:
        """The whole filter as one Column, for a single ``where``."""
        cond = F.lit(True)
        if self.start is not None and self.end is not None:
            cond = cond & F.col("Date").between(F.lit(self.start), F.lit(self.end))
        for facet, values in self.facets.items():
            if values and facet in columns:
                cond = cond & F.col(facet).isin(*values)
        return cond


def filter_dates(leads: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Leads dated within ``[start, end]``; nothing is removed unless both bounds are set."""
    return leads.where(LeadFilter(start, end).predicate(leads.columns))


def filter_facets(leads: DataFrame, facets: dict[str, Sequence[str]]) -> DataFrame:
    """Leads matching every non-empty value list (exact, case-sensitive)."""
    return leads.where(LeadFilter(facets=facets).predicate(leads.columns))


def apply_filter(leads: DataFrame, view: LeadFilter) -> DataFrame:
    return leads.where(view.predicate(leads.columns))


def lead_kpis(leads: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """The four KPIs, overall or per group.

    Two aggregates instead of three distinct counts: first one row per group
    and mobile with its outcome flags, then sums per group. Both combine
    map-side, and the plan needs no ``Expand``. With no rows the overall
    result is one row of zeros.
    """
    status = F.col("Status") if "Status" in leads.columns else F.lit(None).cast("string")
    keyed = leads.select(*by, "Mobile", status.alias("_status")).where(F.col("Mobile").isNotNull())
    group = [F.col(n) for n in keyed.columns[: len(by)]]
    per_lead = keyed.groupBy(*group, "Mobile").agg(
        F.max((F.col("_status") == CONVERTED).cast("int")).alias("_conv"),
        F.max((F.col("_status") == NOT_FOUND).cast("int")).alias("_nf"),
    )
    totals = per_lead.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.coalesce(F.sum(F.coalesce("_conv", F.lit(0))), F.lit(0)).cast("bigint").alias("total_conversions"),
        F.coalesce(F.sum(F.coalesce("_nf", F.lit(0))), F.lit(0)).cast("bigint").alias("not_found_count"),
    )
    rate = F.when(F.col("total_leads") > 0,
                  F.lit(100.0) * F.col("total_conversions") / F.col("total_leads")).otherwise(F.lit(0.0))
    return totals.select(*group, F.col("total_leads").cast("bigint").alias("total_leads"),
                         "total_conversions", rate.cast("double").alias("conversion_rate"),
                         "not_found_count")


def converted_percent() -> Column:
    """The share of leads that converted, in percent, divided before it is multiplied; 0 without leads."""
    share = F.col("total_conversions") / F.col("total_leads") * F.lit(100.0)
    return F.when(F.col("total_leads") > 0, share).otherwise(F.lit(0.0))


def kpis_for_ranges(leads: DataFrame) -> DataFrame:
    """The four KPIs for every range between two days that have leads.

    Distinct leads of single days can't be added up. But a number counts in a range
    exactly once as the first of its dates there: the one whose previous date lies
    before the range. So numbers are counted per pair of previous and own date, and
    summed up over previous dates, then over own dates. From the pairs on, the work
    depends on the number of days alone.
    """
    status = F.col("Status")
    counted = F.array(F.lit("total_leads"), F.when(status == CONVERTED, "total_conversions"), F.when(status == NOT_FOUND, "not_found_count"))
    rows = leads.where("Mobile IS NOT NULL AND Date IS NOT NULL").select("Mobile", "Date", F.explode(F.array_compact(counted)).alias("kpi")).distinct()
    dates = Window.partitionBy("kpi", "Mobile").orderBy("Date")
    pairs = (rows.withColumn("before", F.lag("Date").over(dates)).groupBy("kpi", "before", "Date").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("before", "Date").pivot("kpi", list(KPI_COUNTS)).agg(F.sum("n")))
    days = leads.where("Mobile IS NOT NULL").select("Date").where("Date IS NOT NULL").distinct()
    numbered = days.withColumn("day", F.row_number().over(Window.orderBy("Date")))   # a row per day
    of = lambda name, day: numbered.select(F.col("Date").alias(name), F.col("day").alias(day))
    # A range from day s on counts the pairs whose previous date lies before s; the first such day follows that date.
    placed = pairs.join(of("before", "_before"), "before", "left").join(of("Date", "end"), "Date").select(
        "end", (F.coalesce("_before", F.lit(0)) + 1).alias("start"), *KPI_COUNTS)
    grid = numbered.select(F.col("day").alias("end"), F.explode(F.sequence(F.lit(1), F.col("day"))).alias("start"))
    so_far = lambda by, along: Window.partitionBy(by).orderBy(along).rowsBetween(Window.unboundedPreceding, 0)
    sums = grid.join(placed, ["end", "start"], "left")
    for window in (so_far("end", "start"), so_far("start", "end")):
        sums = sums.select("start", "end", *[F.coalesce(F.sum(c).over(window), F.lit(0)).alias(c) for c in KPI_COUNTS])
    return (sums.join(of("start_date", "start"), "start").join(of("end_date", "end"), "end")
                .select("start_date", "end_date", "total_leads", "total_conversions", converted_percent().alias("conversion_rate"), "not_found_count"))


def approx_lead_count(leads: DataFrame, by: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """Distinct leads by HyperLogLog++; ``rsd`` 0.01 keeps a 5% error bound about five deviations away."""
    return leads.groupBy(*by).agg(
        F.approx_count_distinct("Mobile", rsd=rsd).cast("bigint").alias("approx_leads"))


def facet_values(leads: DataFrame, facets: Sequence[str] = FACET_COLUMNS) -> DataFrame:
    """Distinct non-null values of each facet column the table has, in one scan."""
    present = [f for f in facets if f in leads.columns]
    long = leads.select(*[F.col(f).cast("string").alias(f) for f in present]).unpivot(
        [], present, "facet", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def sort_facets(values: DataFrame) -> DataFrame:
    """Per facet, ``position`` 1, 2, ... in binary (code point) order of ``value``."""
    numbered = number_rows(values, [F.col("facet"), F.col("value")], "_global")
    starts = numbered.groupBy("facet").agg(F.min("_global").alias("_first"))
    return (numbered.join(F.broadcast(starts), "facet")
                    .select("facet", (F.col("_global") - F.col("_first") + 1).cast("int").alias("position"),
                            "value"))


def sort_chronological(leads: DataFrame) -> DataFrame:
    """Leads numbered by ``Date`` then ``Mobile`` (code point order)."""
    numbered = number_rows(leads, [F.col("Date"), F.col("Mobile")], "position")
    return numbered.select("position", *leads.columns)
