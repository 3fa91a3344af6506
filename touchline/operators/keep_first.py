"""Keep one whole row per key, chosen by an ordering.

Written as a ``min`` (or ``max``) over a struct of the ordering columns
followed by the row itself, rather than a window. The aggregate combines
map-side, so a key that holds a third of all rows sends one partial winner
per task through the shuffle instead of all its rows, and no task ever holds
a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               largest: bool = False, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the smallest (or largest) by ``order``, compared left to right.

    ``order`` should end in a unique tie-break; rows that tie on all of it must
    be identical copies. Nulls in an ordering field sort before any value.
    Returns ``keys`` followed by ``payload`` (default: every other column).
    """
    keep = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    row = F.expr("struct(" + ", ".join(f"`{c}`" for c in keep) + ")").alias("_row")
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row)
    pick = F.max if largest else F.min
    return (df.groupBy(*keys).agg(pick(ranked).alias("_best"))
              .selectExpr(*[f"`{k}`" for k in keys], "_best._row.*"))
