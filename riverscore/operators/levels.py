"""Periods of steady level in the history of each parameter at each site."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore.schemas import SITE_KEY

LEVELS = "array<struct<level_no:int, month_from:date, month_to:date, n_months:bigint, level:double>>"


def _mean_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal values share the mean of theirs."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    last = np.cumsum(counts)
    return (last - (counts - 1) / 2)[place]


def level_starts(numbers: np.ndarray, shortest: int) -> list[int]:
    """Where the levels of a series start: the division with the smallest total cost.

    A level costs the squared differences of its ranks from their mean, and a fixed
    amount that grows with the length of the series, so that noise alone makes no level.
    The best division up to each place is built on the best ones before it.
    """
    n = len(numbers)
    if n < 2 * shortest:
        return [0]
    ranks = _mean_ranks(numbers)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (ranks, ranks**2))
    price = 2 * math.log(n) * (n * n - 1) / 12
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        totals = best[starts] + spread + price
        start[end] = totals.argmin()
        best[end] = totals[start[end]]
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def _levels(months: list[dt.date], values: list[float], shortest: int) -> list[dict]:
    x = np.array(values)
    names = np.array([month.month for month in months])
    usual = np.zeros(13)
    for name in set(names.tolist()):
        usual[name] = np.median(x[names == name])
    starts = level_starts(np.round(x - usual[names], 8), shortest)
    return [
        {"level_no": number, "month_from": months[a], "month_to": months[b - 1], "n_months": b - a, "level": float(np.median(x[a:b]))}
        for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]), 1)
    ]


def level_shifts(long: DataFrame, shortest: int = 12) -> DataFrame:
    """Divide the history of each parameter at each site into levels of ``shortest`` months or more.

    Takes long samples and reduces them to one median per calendar month; like months
    are compared, so seasons make no level.  A series has one value per month, so it
    fits any task however many samples there are.  One row per level, with the median
    of its months; a history shorter than two levels is one.
    """
    series = [*SITE_KEY, "parameter"]
    monthly = (
        long.where(F.col("value").isNotNull())
        .groupBy(*series, F.trunc("time", "month").alias("month"))
        .agg(F.median("value").alias("x"))
        .groupBy(*series)
        .agg(F.array_sort(F.collect_list(F.struct("month", "x"))).alias("months"))
    )
    made = monthly.select(*series, F.col("months.month").alias("months"), F.col("months.x").alias("x"))
    kind = pa.list_(
        pa.struct([("level_no", pa.int32()), ("month_from", pa.date32()), ("month_to", pa.date32()), ("n_months", pa.int64()), ("level", pa.float64())])
    )

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("months").to_pylist(), batch.column("x").to_pylist())
            levels = pa.array([_levels(months, values, shortest) for months, values in pairs], kind)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in series), levels], names=[*series, "levels"])

    schema = ", ".join(f"{c} string" for c in series)
    return made.mapInArrow(divide, f"{schema}, levels {LEVELS}").select(*series, F.inline("levels"))
