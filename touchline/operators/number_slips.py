"""Finding the lead behind a CRM number that is written differently or mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 10
WHOLE = -1   # in place of a gap


def plain_number(mobile: str) -> Column:
    """A CRM number without a final ``.0``, anything but ASCII digits, and the country code 91; '' for null."""
    digits = F.regexp_replace(F.regexp_replace(mobile, r"\.0\z", ""), "[^0-9]", "")
    bare = F.when((F.length(digits) == DIGITS + 2) & digits.startswith("91"), F.substring(digits, 3, DIGITS)).otherwise(digits)
    return F.coalesce(bare, F.lit(""))


def _without(number: Column, at: Column) -> Column:
    """The number without its digit at place ``at``, from 0."""
    return F.concat(F.substring(number, F.lit(1), at), F.substring(number, at + 2, F.lit(DIGITS + 1)))


def _swapped(number: Column, at: Column) -> Column:
    """The number with the digits at ``at`` and the next place swapped."""
    return F.concat(F.substring(number, F.lit(1), at), F.substring(number, at + 2, F.lit(1)), F.substring(number, at + 1, F.lit(1)),
                    F.substring(number, at + 3, F.lit(DIGITS)))


def _keys(places: int, key) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(places - 1)), key)


def _key(gap: Column | int, number: Column) -> Column:
    return F.struct(F.lit(gap).cast("int").alias("gap"), number.alias("rest"))


def lead_keys(number: Column) -> Column:
    """What a lead number is looked up by: itself, and itself with a gap at each place."""
    return F.concat(F.array(_key(WHOLE, number)), _keys(DIGITS, lambda i: _key(i, _without(number, i))))


def slip_keys(number: Column) -> Column:
    """Keys that a number shares with every lead number one slip away, and with no others.

    A replaced digit leaves the same gap in both. A number that lacks a digit is a
    lead number with a gap. Swapped neighbours and an added digit are undone.
    """
    same_length = F.concat(_keys(DIGITS, lambda i: _key(i, _without(number, i))), _keys(DIGITS - 1, lambda i: _key(WHOLE, _swapped(number, i))))
    return (F.when(F.length(number) == DIGITS, F.concat(F.array(_key(WHOLE, number)), same_length))
             .when(F.length(number) == DIGITS - 1, _keys(DIGITS, lambda i: _key(i, number)))
             .when(F.length(number) == DIGITS + 1, _keys(DIGITS + 1, lambda i: _key(WHOLE, _without(number, i)))))


def recover_matches(opportunities: DataFrame, leads: DataFrame) -> DataFrame:
    """Every CRM row whose number is no lead number, with the lead number it most likely means.

    ``leads`` has a ``Mobile`` of ten digits per lead. ``match`` is 'spelling' if only
    the notation differs, 'slip' if a single lead number is one slip away (a digit
    replaced, left out or added, or two neighbours swapped), 'ambiguous' if several
    are, else 'none'. Each distinct number is searched once. A key with a gap fits
    ten lead numbers at most, so no key is hot.
    """
    known = leads.select("Mobile").distinct()
    rows = opportunities.join(known, opportunities["mobile"] == known["Mobile"], "left_anti").select(
        "line_no", "opportunity_id", "mobile", plain_number("mobile").alias("number"))
    asked = rows.select("number").distinct().select("number", F.explode(slip_keys(F.col("number"))).alias("key"))
    posted = known.select(F.col("Mobile").alias("lead"), F.explode(lead_keys(F.col("Mobile"))).alias("key"))
    found = asked.join(posted, "key").groupBy("number").agg(
        F.count_distinct("lead").alias("near"), F.min("lead").alias("lead"), F.max(F.col("lead") == F.col("number")).alias("same"))
    fits = rows.join(found, "number", "left")
    match = (F.when(F.col("same"), "spelling").when(F.col("near") == 1, "slip").when(F.col("near") > 1, "ambiguous").otherwise("none"))
    return fits.withColumn("match", match).select(
        "line_no", "opportunity_id", "mobile", "number", "match",
        F.when(F.col("same"), F.lit(1)).otherwise(F.coalesce("near", F.lit(0))).cast("long").alias("candidates"),
        F.when(F.col("same"), F.col("number")).when(F.col("match") == "slip", F.col("lead")).alias("lead_mobile"))
