"""CRM matching: pick one CRM row per number and label leads with it.

CRM rows are ranked per mobile and two-month bucket of their created date;
the lookup for a lead is by mobile alone, so the latest bucket's winner
labels every lead of that number. A row whose created date cannot be read
forms a bucket of its own that counts as later than every dated bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import bimonth_period, parse_crm_created, period_of_month
from touchline.functions.ranks import CRM_STATUS_RANKS, MERGE_STATUS_RANKS, status_rank
from touchline.operators.keep_first import keep_first
from touchline.schema import CRM_COLUMNS

NOT_FOUND = "Not Found"


def crm_candidates(crm: DataFrame) -> DataFrame:
    """CRM rows with a usable key: ``Mobile, line_no, created, rank, bucket_year, bucket, Status, Shifting_Type``.

    The key is the mobile text exactly as exported; a null key matches nothing
    and is left out here.
    """
    created = parse_crm_created("created_date")
    return (crm.where(F.col("Mobile").isNotNull())
               .select("Mobile", F.col("line_no").cast("bigint").alias("line_no"),
                       created.alias("created"),
                       status_rank("Status", CRM_STATUS_RANKS).alias("rank"),
                       "Status", "Shifting_Type")
               .withColumn("bucket_year", F.year("created").cast("int"))
               .withColumn("bucket", bimonth_period("created")))


def best_crm_per_bucket(crm: DataFrame) -> DataFrame:
    """Per mobile and created-date bucket: highest rank, then latest created, then smallest line_no."""
    cands = crm_candidates(crm)
    best = keep_first(
        cands, ["Mobile", "bucket_year", "bucket"],
        [F.col("rank"), F.col("created"), -F.col("line_no")], largest=True,
        payload=["line_no", "created", "rank", "Status", "Shifting_Type"],
    )
    return best.select("Mobile", "bucket_year", "bucket", "line_no", "created", "rank",
                       "Status", "Shifting_Type")


def latest_crm_per_lead(per_bucket: DataFrame) -> DataFrame:
    """Per mobile, the winner of the latest bucket; the undated bucket counts as latest."""
    return keep_first(
        per_bucket, ["Mobile"],
        [F.col("bucket_year").isNull(), F.col("bucket_year"), F.col("bucket")], largest=True,
        payload=["line_no", "Status", "Shifting_Type"],
    )


def crm_winner_per_mobile(crm: DataFrame) -> DataFrame:
    """The two picks above fused into one aggregate: ``Mobile, line_no, Status, Shifting_Type``.

    Ordering by (undated, bucket, rank, created, -line_no) descending is the
    same as taking the best row per bucket and then the latest bucket.
    """
    cands = crm_candidates(crm)
    return keep_first(
        cands, ["Mobile"],
        [F.col("bucket_year").isNull(), F.col("bucket_year"), F.col("bucket"),
         F.col("rank"), F.col("created"), -F.col("line_no")],
        largest=True, payload=["line_no", "Status", "Shifting_Type"],
    )


def join_crm_status(leads: DataFrame, crm: DataFrame) -> DataFrame:
    """Replace or add ``Status`` and ``Shifting_Type`` from each number's winning CRM row.

    Each falls back to 'Not Found' on its own, for a miss or a null value.
    The winner table has one row per mobile, so the row count is unchanged.
    """
    return label_with_winners(leads, crm_winner_per_mobile(crm))


def label_with_winners(leads: DataFrame, per_mobile: DataFrame) -> DataFrame:
    """:func:`join_crm_status` with the CRM rows of :func:`crm_winner_per_mobile` already picked."""
    winners = per_mobile.select(
        F.col("Mobile").alias("_crm_mobile"), F.col("Status").alias("_crm_status"),
        F.col("Shifting_Type").alias("_crm_type"))
    base = leads.drop("Status", "Shifting_Type")
    joined = base.join(winners, base["Mobile"] == winners["_crm_mobile"], "left")
    return (joined.withColumn("Status", F.coalesce("_crm_status", F.lit(NOT_FOUND)))
                  .withColumn("Shifting_Type", F.coalesce("_crm_type", F.lit(NOT_FOUND)))
                  .drop("_crm_mobile", "_crm_status", "_crm_type"))


def refresh_status(stored: DataFrame, per_mobile: DataFrame) -> DataFrame:
    """Stored leads with the status and shifting type of a newer CRM export, and ``_old_status``, ``_old_type``.

    ``per_mobile`` comes from :func:`crm_winner_per_mobile`. Both values change
    together, and only if the new status ranks at least as high as the stored
    one in an upsert. A number without a CRM row keeps what it has.
    """
    winners = per_mobile.select(F.col("Mobile").alias("_crm_mobile"), *[
        F.coalesce(c, F.lit(NOT_FOUND)).alias(f"_crm_{c}") for c in CRM_COLUMNS])
    rises = (status_rank("_crm_Status", MERGE_STATUS_RANKS) >= status_rank("Status", MERGE_STATUS_RANKS))
    wins = F.col("_crm_mobile").isNotNull() & rises
    return stored.join(winners, stored["Mobile"] == winners["_crm_mobile"], "left").select(
        *[F.when(wins, F.col(f"_crm_{c}")).otherwise(F.col(c)).alias(c) if c in CRM_COLUMNS else c for c in stored.columns],
        F.col("Status").alias("_old_status"), F.col("Shifting_Type").alias("_old_type"))


def join_crm_same_bucket(leads: DataFrame, crm: DataFrame) -> DataFrame:
    """Label each lead with the best CRM row of its own bucket instead of the latest one."""
    winners = best_crm_per_bucket(crm).where(F.col("bucket_year").isNotNull()).select(
        F.col("Mobile").alias("_crm_mobile"), F.col("bucket_year").alias("_crm_year"),
        F.col("bucket").alias("_crm_bucket"), F.col("Status").alias("_crm_status"),
        F.col("Shifting_Type").alias("_crm_type"))
    columns = leads.columns
    keyed = leads.withColumn("_lead_bucket", period_of_month("Month"))
    joined = keyed.join(
        winners,
        (keyed["Mobile"] == winners["_crm_mobile"]) & (keyed["Year"] == winners["_crm_year"])
        & (keyed["_lead_bucket"] == winners["_crm_bucket"]),
        "left")
    return (joined.withColumn("Status", F.coalesce("_crm_status", F.lit(NOT_FOUND)))
                  .withColumn("Shifting_Type", F.coalesce("_crm_type", F.lit(NOT_FOUND)))
                  .select(*columns))


def crm_status_of_mobiles(mobiles: DataFrame, crm: DataFrame) -> DataFrame:
    """``Mobile, Status, Shifting_Type`` for each distinct mobile given."""
    return join_crm_status(mobiles.select("Mobile").distinct(), crm).select(
        "Mobile", "Status", "Shifting_Type")
