"""Days on which the level of a daily series changes for good."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stretches(values: list[int]) -> list[int]:
    """Where the stretches of a series begin when it is cut so that the total cost is smallest.

    A stretch costs the squared differences from its mean, a cut ``2 * v * ln(n)``,
    where ``v`` is half the mean squared change from one value to the next. Of
    equal totals the one with the fewest cuts is chosen, then the one with the earliest.

    The best cuts of every tail are built up from its end. A next cut that is no good
    for one tail, even without the price of the cut, is no good for any longer one and
    is dropped. Sums are whole numbers, so costs are exact up to one division.
    """
    n = len(values)
    series = np.array(values, dtype=object if n * sum(v * v for v in values) >= 2 ** 62 else np.int64)
    sums, squares = np.concatenate([series[:1] * 0, np.cumsum(series)]), np.concatenate([series[:1] * 0, np.cumsum(series * series)])
    price = math.log(n) * float(np.sum(np.diff(series) ** 2)) / max(1, n - 1)   # 2 * v is the mean squared change
    total, cuts, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[n], cuts[n], open_ends = -price, -1, np.array([n])
    for i in range(n - 1, -1, -1):
        length, part = open_ends - i, sums[open_ends] - sums[i]
        without = ((length * (squares[open_ends] - squares[i]) - part * part) / length).astype(float) + total[open_ends]
        least = without.min() + price
        same = 1e-12 * max(abs(least), price)
        chosen = np.flatnonzero(without + price <= least + same)
        best = min(chosen, key=lambda k: (cuts[open_ends[k]], open_ends[k]))
        total[i], cuts[i], following[i] = without[best] + price, cuts[open_ends[best]] + 1, open_ends[best]
        open_ends = np.r_[i, open_ends[without <= total[i] + same]]
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at = int(following[at])
    return begins


def level_breaks(daily: DataFrame) -> DataFrame:
    """``daily`` (``Final_Source, Date, sessions``, a row per day with traffic) cut into stretches of even level.

    Days without traffic between a source's first and last day count as 0. A source has a row per day at most,
    so each fits one task.
    """

    def cut(group: pa.Table) -> pa.Table:
        day = group["Date"].cast(pa.int32()).to_numpy()
        values = [0] * int(day.max() - day.min() + 1)
        for at, sessions in zip((day - day.min()).tolist(), group["sessions"].to_pylist(), strict=True):
            values[at] += sessions or 0
        begins = stretches(values)
        ends = [*begins[1:], len(values)]
        total = [sum(values[a:b]) for a, b in zip(begins, ends, strict=True)]
        date = lambda places: pa.array([int(day.min()) + p for p in places], pa.int32()).cast(pa.date32())
        return pa.table({"Final_Source": pa.array([group["Final_Source"][0].as_py()] * len(begins), pa.string()),
                         "first_day": date(begins), "last_day": date(e - 1 for e in ends), "sessions": pa.array(total, pa.int64()),
                         "daily_mean": pa.array([t / (b - a) for t, a, b in zip(total, begins, ends, strict=True)], pa.float64())})

    by_day = daily.where("Date IS NOT NULL").groupBy("Final_Source", "Date").agg(F.sum("sessions").cast("long").alias("sessions"))
    return by_day.groupBy("Final_Source").applyInArrow(
        cut, "Final_Source string, first_day date, last_day date, sessions long, daily_mean double")
