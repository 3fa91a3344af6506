"""Recognising the people behind devices and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.labels import extract_mobile
from touchline.operators.components import connected_components
from touchline.session import cut_lineage

MOST_KEYS = 20   # user keys of one person's number; with more it is a shared or a test number


def resolve_people(hits: DataFrame, most_keys: int = MOST_KEYS) -> DataFrame:
    """Per distinct ``user_key`` its ``person`` (the smallest key), with the person's keys and numbers counted.

    Two keys are one person if a chain of numbers joins them. Numbers with more than
    ``most_keys`` keys join nobody, so what is left of any number is small. Each
    number links its keys to the smallest of them, never pair by pair.
    """
    seen = hits.select("user_key", extract_mobile("pnm_parameter").alias("Mobile")).distinct()
    pairs = cut_lineage(seen.where("user_key IS NOT NULL"))
    per_number = pairs.where("Mobile IS NOT NULL").groupBy("Mobile").agg(
        F.count(F.lit(1)).alias("n"), F.min("user_key").alias("least")).where(F.col("n") <= most_keys)
    linked = pairs.join(per_number, "Mobile").select("Mobile", "user_key", "least")
    roots = connected_components(linked.select(F.col("user_key").alias("a"), F.col("least").alias("b")))
    keys = (pairs.select("user_key").distinct().join(roots, F.col("user_key") == F.col("node"), "left")
                 .select("user_key", F.coalesce("root", "user_key").alias("person")))
    numbers = per_number.join(roots, F.col("least") == F.col("node"), "left").groupBy(F.coalesce("root", "least").alias("person")).agg(
        F.count(F.lit(1)).alias("person_mobiles"))
    sizes = keys.groupBy("person").agg(F.count(F.lit(1)).alias("person_keys")).join(numbers, "person", "left")
    return keys.join(sizes, "person").select("user_key", "person", "person_keys", F.coalesce("person_mobiles", F.lit(0)).alias("person_mobiles"))
