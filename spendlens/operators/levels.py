"""Lasting changes of a member's monthly spend.

A series of monthly totals is cut into stretches so that the squared deviations from the stretches' means, plus a price for
every cut, are least. Dynamic programming finds the best cuts of a series exactly. A series has one entry for each month,
so it is short however many documents there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries of the shortest stretch.
LEAST_MONTHS = 6


def level_starts(values: list[int], least: int = LEAST_MONTHS) -> list[int]:
    """First entry of every stretch of the best segmentation.

    A cut costs ``2 v ln(n)``, with ``v`` the variance of the ``n`` values. Among equal costs (to a billionth of ``n v``) the
    fewest cuts win, then the earlier cut.
    """
    n = len(values)
    if n < 2 * least or min(values) == max(values):
        return [0]
    centered = np.array(values, dtype=float) - math.fsum(values) / n
    variance = float(np.mean(centered**2))
    price, equal = 2 * variance * math.log(n), 1e-9 * n * variance
    sums = np.concatenate([[0], np.cumsum(centered)])
    squares = np.concatenate([[0], np.cumsum(centered**2)])
    # For every entry: least cost of the series from there on, its cuts, and where its next stretch starts.
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n], cuts[n] = -price, -1  # the end needs no cut
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + price + cost[ends]
        best = ends[total < total.min() + equal]
        best = best[cuts[best] == cuts[best].min()]
        following[start] = best[0]
        cost[start], cuts[start] = total[best[0] - start - least], cuts[best[0]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _stretches(series: pa.Array) -> pa.Array:
    rows = []
    for entries in series.to_pylist():
        cents = [entry["cents"] for entry in entries]
        starts, before, found = level_starts(cents), None, []
        for first, end in zip(starts, [*starts[1:], len(cents)]):
            mean = sum(cents[first:end]) / (100 * (end - first))
            change = None if before is None else mean - before
            found.append({"first_month": entries[first]["month"], "last_month": entries[end - 1]["month"], "n_months": end - first, "mean_total": mean, "change": change})
            before = mean
        rows.append(found)
    return pa.array(rows, pa.list_(pa.struct([
        ("first_month", pa.string()), ("last_month", pa.string()), ("n_months", pa.int64()), ("mean_total", pa.float64()), ("change", pa.float64()),
    ])))


def spend_level_changes(monthly: DataFrame) -> DataFrame:
    """Stretches of even spend of every member in ``monthly(month, member_label, total)``, with the change from the one before."""

    def stretches(series: pa.Array) -> pa.Array:
        return _stretches(series)

    entry = F.struct("month", (F.col("total") * 100).cast("decimal(38,0)").cast("long").alias("cents"))
    series = monthly.groupBy("member_label").agg(F.array_sort(F.collect_list(entry)).alias("series"))
    kind = "array<struct<first_month: string, last_month: string, n_months: long, mean_total: double, change: double>>"
    found = series.select("member_label", F.explode(F.arrow_udf(stretches, kind)("series")).alias("s"))
    return found.select("member_label", "s.*")
