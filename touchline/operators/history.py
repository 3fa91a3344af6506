"""What successive upserts of kept batches did, without running them one after another.

A batch row replaces the stored row of its key when its date is later, or
equal with a status rank at least as high. This order is total, so the row
stored after any number of runs is the greatest one by date, rank and run,
and the row that a batch met is the greatest one before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import transition_label
from touchline.functions.ranks import MERGE_STATUS_RANKS, status_rank
from touchline.operators.keep_first import keep_first
from touchline.operators.reports import CONVERTED
from touchline.schema import MERGE_KEYS


def restored_rows(batches: DataFrame, columns: Sequence[str], run: str = "run_id") -> DataFrame:
    """The table after all runs: per key the winning batch row with its run, rows never mixed."""
    rank = status_rank("Status", MERGE_STATUS_RANKS)
    return keep_first(batches, MERGE_KEYS, [F.col("Date"), rank, F.col(run)], largest=True,
                      payload=[*columns, run]).select(*columns, run)


def upsert_steps(batches: DataFrame, run: str = "run_id") -> DataFrame:
    """Every published key and run with ``_inserted``, ``_won``, ``_changed`` and the pair's statuses.

    Copies of a batch row count once, so a key has at most one row per run and
    its window stays as small as the number of runs.
    """
    rows = batches.select(*MERGE_KEYS, run, "Date", "Status").distinct().withColumn(
        "_rank", status_rank("Status", MERGE_STATUS_RANKS))
    earlier = Window.partitionBy(*MERGE_KEYS).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    met = rows.withColumn("_met", F.max(F.struct("Date", "_rank", run, "Status")).over(earlier))
    judged = met.select(
        "*", F.col("_met").isNull().alias("_inserted"), F.col("_met.Status").alias("_old_status"),
        F.col("Status").alias("_new_status"),
        F.coalesce(F.struct("Date", "_rank") >= F.struct("_met.Date", "_met._rank"), F.lit(False)).alias("_won"))
    changed = F.col("_won") & ~F.col("_inserted") & (F.col("_old_status") != F.col("_new_status"))
    return judged.withColumn("_changed", F.coalesce(changed, F.lit(False)))


def status_periods(batches: DataFrame, run: str = "run_id", at: str = "published_at") -> DataFrame:
    """Every stored key's unbroken periods of one status, each with the runs and times that began and ended it.

    A batch row that loses, or wins with the same status, neither begins nor ends
    a period. ``to_run`` and ``valid_to`` are null while a status holds.
    """
    published = batches.groupBy(run).agg(F.max(at).alias("valid_from"))   # a row per run
    begins = F.col("_inserted") | (F.col("_won") & ~F.col("_old_status").eqNullSafe(F.col("_new_status")))
    begun = upsert_steps(batches, run).where(begins).join(published, run)
    following = Window.partitionBy(*MERGE_KEYS).orderBy(run)
    return begun.select(*MERGE_KEYS, "Status", F.col(run).alias("from_run"), F.lead(run).over(following).alias("to_run"),
                        "valid_from", F.lead("valid_from").over(following).alias("valid_to"))


def status_as_of(periods: DataFrame, when: Column) -> DataFrame:
    """The status that every key stored by then had at the time ``when``: its last period that had begun."""
    holds = (F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return periods.where(holds).select(*MERGE_KEYS, "Status", "valid_from")


def conversion_curves(batches: DataFrame, run: str = "run_id", at: str = "published_at") -> DataFrame:
    """Per source and number of days: leads at risk, conversions, and the share converted by then.

    This is the product-limit estimate: a lead without a conversion counts until the
    day it was last published, so leads still open neither drop out nor count as lost.
    Leads are first reduced to counts per source and duration.
    """
    converted = F.to_date(F.min(F.when(F.col("Status") == CONVERTED, F.col(at))))
    leads = batches.groupBy(*MERGE_KEYS).agg(
        F.min("Date").alias("start"), F.min(F.struct(run, "Final_Source")).getField("Final_Source").alias("Final_Source"),
        converted.alias("converted"), F.to_date(F.max(at)).alias("seen"))
    days = F.greatest(F.date_diff(F.coalesce("converted", "seen"), "start"), F.lit(0)).alias("days")
    counts = leads.groupBy("Final_Source", days).agg(F.count(F.lit(1)).alias("_leads"), F.count("converted").alias("conversions"))
    by_days = Window.partitionBy("Final_Source").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("_leads").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    stay = F.product(1 - F.col("conversions") / F.col("at_risk")).over(by_days)
    return at_risk.where("conversions > 0").select("Final_Source", "days", "at_risk", "conversions", (1 - stay).alias("converted_share"))


def status_drift(batches: DataFrame, run: str = "run_id") -> DataFrame:
    """Per key its first and last stored status, and how often upserts changed it to a higher, lower or equal rank."""
    before, changed = F.col("_met._rank"), F.col("_changed")
    place = F.struct("Date", "_rank", run, "Status")
    return upsert_steps(batches, run).groupBy(*MERGE_KEYS).agg(
        F.min(F.struct(run, "Status")).getField("Status").alias("first_status"),
        F.max(place).getField("Status").alias("last_status"),
        F.count_if(changed).alias("status_changes"),
        F.count_if(changed & (F.col("_rank") > before)).alias("raised"),
        F.count_if(changed & (F.col("_rank") < before)).alias("lowered"),
        F.count_if(changed & (F.col("_rank") == before)).alias("same_rank"))


def reports_per_run(batches: DataFrame, run: str = "run_id") -> DataFrame:
    """The merge report of every run: ``new_records, status_updates, total_rows``."""
    label = F.when(F.col("_changed"), transition_label("_old_status", "_new_status"))
    counted = upsert_steps(batches, run).groupBy(run, label.alias("_label")).agg(
        F.count_if(F.col("_inserted")).alias("_new"), F.count(F.lit(1)).alias("_rows"))
    updates = F.collect_list(F.when(F.col("_label").isNotNull(), F.struct("_label", "_rows")))
    per_run = counted.groupBy(run).agg(F.sum("_new").alias("new_records"),
                                       F.map_from_entries(updates).alias("status_updates"))
    return per_run.withColumn("total_rows", F.sum("new_records").over(Window.orderBy(run)))   # a row per run
