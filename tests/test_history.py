"""Kept batches, refreshed statuses and campaign credit on small tables with hand-worked results."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import leads_frame
from touchline.operators.history import reports_per_run, restored_rows, status_drift
from touchline.schema import LEAD_COLUMNS

JAN3, JAN9 = dt.date(2024, 1, 3), dt.date(2024, 1, 9)


def batches(spark):
    """Four runs of one number: inserted, raised, beaten (an earlier date), lowered by a later date; run 2 landed twice."""
    runs = [(1, JAN3, "Open"), (2, JAN3, "Quoted"), (2, JAN3, "Quoted"), (3, dt.date(2024, 1, 1), "Converted"), (4, JAN9, "Open")]
    frames = [leads_frame(spark, [{"Date": day, "Status": status}]).withColumn("run_id", F.lit(run).cast("long"))
              for run, day, status in runs]
    other = leads_frame(spark, [{"Mobile": "9000000002", "Date": JAN3, "Status": None}]).withColumn("run_id", F.lit(3).cast("long"))
    for frame in frames:
        other = other.unionByName(frame)
    return other


def test_batches_give_the_table_its_drift_and_a_report_per_run(spark):
    kept = restored_rows(batches(spark), LEAD_COLUMNS)
    assert {(r.Mobile, r.Date, r.Status, r.run_id) for r in kept.collect()} == {
        ("9000000001", JAN9, "Open", 4), ("9000000002", JAN3, None, 3)}
    drift = {r.Mobile: tuple(r)[3:] for r in status_drift(batches(spark)).collect()}
    assert drift == {"9000000001": ("Open", "Open", 2, 1, 1, 0), "9000000002": (None, None, 0, 0, 0, 0)}
    reports = [tuple(r) for r in reports_per_run(batches(spark)).orderBy("run_id").collect()]
    assert reports == [(1, 1, {}, 1), (2, 0, {"Open → Quoted": 1}, 1), (3, 1, {}, 2), (4, 0, {"Quoted → Open": 1}, 2)]
