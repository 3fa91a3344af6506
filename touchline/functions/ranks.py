"""Status rankings.

Two orders exist on purpose: picking the best CRM row ranks Prospect above
Open, while the upsert's tie rule ranks Open above Prospect. Any status not
listed (other casings, trailing spaces, 'Junk', 'Not Found', null) ranks 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of a CRM status when choosing the best CRM row for a number.
CRM_STATUS_RANKS: Mapping[str, int] = {"Open": 1, "Prospect": 2, "Quoted": 3, "Closed": 4, "Converted": 5}

# Rank of a stored status in the upsert's equal-date tie rule.
MERGE_STATUS_RANKS: Mapping[str, int] = {"Prospect": 1, "Open": 2, "Quoted": 3, "Closed": 4, "Converted": 5}


def status_rank(c: str | Column, ranks: Mapping[str, int] = CRM_STATUS_RANKS) -> Column:
    """Integer rank of an exact status value, 0 when unlisted or null."""
    status = F.col(c) if isinstance(c, str) else c
    expr = None
    for name, rank in ranks.items():
        expr = (F.when(status == name, F.lit(rank)) if expr is None
                else expr.when(status == name, F.lit(rank)))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")
