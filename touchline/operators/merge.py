"""Upsert logic as pure transformations: which batch rows are new, which win, what changes.

The key is ``Mobile, Month, Year`` under plain equality, so a null key never
matches. A batch row wins over a stored row of the same key when its date is
later, or equal with a status rank at least as high (``latest`` rule); under
the ``by_date`` rule it must be strictly later. A win replaces every non-key
column, except fill-once columns, which keep a stored non-null value. New
keys are inserted; nothing is deleted.

Batch keys must be unique (see :func:`validate_batch`); stored keys need not
be, and each stored row is judged on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.labels import transition_label
from touchline.functions.ranks import MERGE_STATUS_RANKS, status_rank
from touchline.schema import MERGE_KEYS

LATEST = "latest"
BY_DATE = "by_date"


@dataclass(frozen=True)
class MergeRule:
    """How a matched batch row is judged which columns are filled only once, and which keep their stored values."""

    rule: str = LATEST
    fill_once: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    keys: tuple[str, ...] = tuple(MERGE_KEYS)

    def __post_init__(self):
        if self.rule not in (LATEST, BY_DATE):
            raise ValueError(f"unknown merge rule {self.rule!r}")


def conform(df: DataFrame, schema) -> DataFrame:
    """Exactly the schema's columns in its order and types: extras dropped, missing ones null."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def batch_wins(new_date: Column, old_date: Column, new_status: Column, old_status: Column,
               rule: str = LATEST) -> Column:
    """Whether a batch row replaces a matched stored row."""
    later = new_date > old_date
    if rule == BY_DATE:
        return F.coalesce(later, F.lit(False))
    tie = (new_date == old_date) & (status_rank(new_status, MERGE_STATUS_RANKS)
                                    >= status_rank(old_status, MERGE_STATUS_RANKS))
    return F.coalesce(later | tie, F.lit(False))


def _has_null_key(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def validate_batch(spark: SparkSession, batch: DataFrame, schema,
                   keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """One row per violation; no rows means the batch may be merged.

    Rules: ``null_key`` per row with a null key part, ``duplicate_key`` once per
    key held by two or more rows (with ``row_count``), ``null_date`` per row
    with a null ``Date``, ``unknown_column`` once per column the schema lacks.
    """
    out_schema = "rule string, Mobile string, Month bigint, Year bigint, row_count bigint, column_name string"
    known = set(schema.fieldNames())
    unknown = [c for c in batch.columns if c not in known]
    parts = [spark.createDataFrame([("unknown_column", None, None, None, None, c) for c in unknown], out_schema)]
    key_cols = [(F.col(k) if k in batch.columns else F.lit(None)) for k in keys]
    typed = batch.select(
        key_cols[0].cast("string").alias("Mobile"), key_cols[1].cast("bigint").alias("Month"),
        key_cols[2].cast("bigint").alias("Year"),
        (F.col("Date") if "Date" in batch.columns else F.lit(None)).alias("_date"))
    null_key = typed.where(_has_null_key(["Mobile", "Month", "Year"]))
    parts.append(null_key.select(F.lit("null_key").alias("rule"), "Mobile", "Month", "Year",
                                 F.lit(None).cast("bigint").alias("row_count"),
                                 F.lit(None).cast("string").alias("column_name")))
    dupes = (typed.where(~_has_null_key(["Mobile", "Month", "Year"]))
                  .groupBy("Mobile", "Month", "Year").agg(F.count(F.lit(1)).alias("row_count"))
                  .where(F.col("row_count") > 1))
    parts.append(dupes.select(F.lit("duplicate_key").alias("rule"), "Mobile", "Month", "Year",
                              "row_count", F.lit(None).cast("string").alias("column_name")))
    parts.append(typed.where(F.col("_date").isNull()).select(
        F.lit("null_date").alias("rule"), "Mobile", "Month", "Year",
        F.lit(None).cast("bigint").alias("row_count"), F.lit(None).cast("string").alias("column_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_keys(stored: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Distinct non-null keys of the stored table (copies of a key collapse map-side)."""
    return stored.where(~_has_null_key(keys)).select(*keys).distinct()


def anti_join_new(batch: DataFrame, stored: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Batch rows whose key is not stored; a null key never matches, so it counts as new.

    An outer join with a flag: Spark moves an anti join below the step that deals
    the batch out, and would then deal it out once more for the other join of an upsert.
    """
    flagged = batch.join(stored_keys(stored, keys).withColumn("_stored", F.lit(True)), list(keys), "left")
    return flagged.where(F.col("_stored").isNull()).select(*batch.columns)


def changed_status_pairs(batch: DataFrame, stored: DataFrame, rule: str = LATEST,
                         keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Matched (batch, stored) pairs where both statuses are set, differ, and the batch wins."""
    s = stored.where(~_has_null_key(keys)).select(
        *keys, F.col("Status").alias("old_status"), F.col("Date").alias("old_date"))
    b = batch.select(*keys, F.col("Status").alias("new_status"), F.col("Date").alias("new_date"))
    pairs = b.join(s, list(keys), "inner")
    wins = batch_wins(F.col("new_date"), F.col("old_date"), F.col("new_status"), F.col("old_status"), rule)
    return (pairs.where(F.col("old_status").isNotNull() & F.col("new_status").isNotNull()
                        & (F.col("old_status") != F.col("new_status")) & wins)
                 .select("Mobile", "Month", "Year", "old_status", "new_status", "old_date", "new_date"))


def status_transitions(pairs: DataFrame) -> DataFrame:
    """Pairs counted per old and new status, with the ``old → new`` label."""
    return (pairs.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("cnt"))
                 .select("old_status", "new_status",
                         transition_label("old_status", "new_status").alias("transition"), "cnt"))


def merge_rows(stored: DataFrame, batch: DataFrame, merge: MergeRule = MergeRule()) -> DataFrame:
    """The stored table after the upsert, with bookkeeping columns.

    Two joins that share the batch's shuffle: stored LEFT JOIN batch gives
    every stored row, updated where the batch wins (a skewed stored key can be
    split, since the batch side has one row per key); batch LEFT ANTI stored
    keys gives the inserts. Stored rows with a null key never match and pass
    through without being shuffled to one task.

    Bookkeeping columns: ``_inserted``, ``_matched``, ``_won`` and the pair's
    ``_old_status`` / ``_new_status``.
    """
    keys = list(merge.keys)
    columns = stored.columns
    status, new_status = ("Status", "_b_Status") if "Status" in columns else ("CAST(NULL AS STRING)",) * 2
    values = [c for c in columns if c not in keys]
    b = batch.selectExpr(*[f"`{k}`" for k in keys], *[f"`{c}` AS `_b_{c}`" for c in values], "true AS _b_present")
    keyed = stored.where(~_has_null_key(keys))
    loose = stored.where(_has_null_key(keys))
    joined = keyed.join(b, keys, "left")
    matched = F.coalesce(F.col("_b_present"), F.lit(False))
    won = matched & batch_wins(F.col("_b_Date"), F.col("Date"), F.expr(new_status), F.expr(status), merge.rule)
    flagged = joined.select("*", matched.alias("_matched"), won.alias("_won"))
    picks = []
    for c in columns:
        if c in keys or c in merge.keep:
            picks.append(f"`{c}`")
        elif c in merge.fill_once:
            picks.append(f"CASE WHEN _won THEN coalesce(`{c}`, `_b_{c}`) ELSE `{c}` END AS `{c}`")
        else:
            picks.append(f"CASE WHEN _won THEN `_b_{c}` ELSE `{c}` END AS `{c}`")
    updated = flagged.selectExpr(
        *picks, "false AS _inserted", "_matched", "_won",
        f"CASE WHEN _matched THEN {status} END AS _old_status", f"CASE WHEN _matched THEN {new_status} END AS _new_status")
    tail = ["CAST(NULL AS STRING) AS _old_status", "CAST(NULL AS STRING) AS _new_status"]
    inserted = anti_join_new(batch, stored, keys).selectExpr(
        *[f"`{c}`" for c in columns], "true AS _inserted", "false AS _matched", "false AS _won", *tail)
    passed = loose.selectExpr(
        *[f"`{c}`" for c in columns], "false AS _inserted", "false AS _matched", "false AS _won", *tail)
    return updated.unionByName(inserted).unionByName(passed)


def deal_by_partition(rows: DataFrame, partition_by: Sequence[str], slices: int) -> DataFrame:
    """The rows with a ``_slice``, dealt out so that each slice of a stored partition is in one task.

    Two tables dealt out alike can be merged on ``_slice`` and the merge keys
    without another shuffle, and the result can be written by partition as few
    files. Equal numbers share a slice; rows without one are spread by date.
    """
    spread = F.xxhash64(F.coalesce("Mobile", F.col("Date").cast("string")))
    return rows.withColumn("_slice", F.coalesce(F.pmod(spread, F.lit(slices)), F.lit(0))).repartition(*partition_by, "_slice")


BOOKKEEPING = ("_inserted", "_matched", "_won", "_old_status", "_new_status")


def merged_table(merged: DataFrame) -> DataFrame:
    """Drop the bookkeeping columns of :func:`merge_rows`."""
    return merged.drop(*BOOKKEEPING)


def merge_report(merged: DataFrame) -> DataFrame:
    """``new_records, status_updates, total_rows`` from :func:`merge_rows` output, in one aggregate.

    ``total_rows`` is every row after the merge (stored rows plus inserts);
    ``status_updates`` maps ``old → new`` to the number of winning pairs whose
    statuses are both set and differ.
    """
    changed = (F.col("_won") & F.col("_old_status").isNotNull() & F.col("_new_status").isNotNull()
               & (F.col("_old_status") != F.col("_new_status")))
    per_pair = (merged.groupBy(F.when(changed, transition_label("_old_status", "_new_status")).alias("_label"))
                      .agg(F.sum(F.col("_inserted").cast("bigint")).alias("_new"),
                           F.count(F.lit(1)).alias("_rows"),
                           F.sum(changed.cast("bigint")).alias("_changed")))
    return per_pair.agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("new_records"),
        F.map_from_entries(F.filter(
            F.collect_list(F.struct(F.col("_label"), F.col("_changed").cast("bigint"))),
            lambda e: e.getField("_label").isNotNull())).alias("status_updates"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def merge_counts(batch: DataFrame, stored: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """``new_records`` (batch rows without a stored match) and ``total_rows`` after the upsert."""
    new = anti_join_new(batch, stored, keys).agg(F.count(F.lit(1)).alias("n"))
    old = stored.agg(F.count(F.lit(1)).alias("n"))
    both = new.select(F.col("n").alias("new_records"), F.lit(0).cast("bigint").alias("old")).unionByName(
        old.select(F.lit(0).cast("bigint").alias("new_records"), F.col("n").alias("old")))
    return both.agg(F.sum("new_records").cast("bigint").alias("new_records"),
                    (F.sum("new_records") + F.sum("old")).cast("bigint").alias("total_rows"))


def key_audit(stored: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Keys held by two or more stored rows; a null key part groups as its own value."""
    return (stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
                  .where(F.col("row_count") > 1))
