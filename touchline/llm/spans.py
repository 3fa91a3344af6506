"""Places of regular-expression matches in a text column, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256   # matches whose lengths are summed up together
_EMPTY = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, sign: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, value>>``.

    Places count code points from 0, ends are exclusive. The gaps between
    matches and the matches themselves alternate, so their lengths add up to
    the places. ``sign`` is a cheap condition that every text with a match meets.

    Lengths are summed up within blocks of matches, then over blocks, so that a text
    with very many matches doesn't copy all earlier ones for each.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_EMPTY).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.char_length(step["value"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), step["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(F.coalesce(state["spans"], F.array().cast(_EMPTY)), span).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(F.coalesce(state["spans"], F.array().cast(_EMPTY)), moved).alias("spans"))

    last = F.floor((F.greatest(F.size(steps), F.lit(1)) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.aggregate(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)), start, add))
    spans = F.coalesce(F.aggregate(F.filter(blocks, lambda b: b["spans"].isNotNull()), start, append)["spans"], F.array().cast(_EMPTY))
    found_any = text.rlike(pattern) if sign is None else sign & text.rlike(pattern)
    return F.when(found_any, spans).otherwise(F.array().cast(_EMPTY))


def tagged(spans: Column, kind: str, order: int) -> Column:
    """The spans as ``array<struct<start, order, kind, end>>``, which sorts by start, then order."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def written(spans: Sequence[Column]) -> Column:
    """Tagged spans as ``kind:start:end``, sorted and comma-joined."""
    return F.array_join(F.transform(F.array_sort(F.concat(*spans)),
                                    lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
