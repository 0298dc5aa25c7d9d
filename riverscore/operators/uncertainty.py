"""How much the index depends on which samples happened to be taken.

The samples of a site window are drawn again and again, with replacement, and the
index is computed for each draw.  Most windows hold a few dozen samples and are
drawn within one task.  The samples of a large window are dealt to blocks; each block
gives its samples random weights, and the draws are put together from the sums of
the blocks, so no task sees the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.operators.scoring import index_factors
from riverscore.schemas import SAMPLE_KEY, SITE_KEY

SHARE = 0.95
DRAWS = 500
BLOCK = 4096

_KEYS = (*SITE_KEY, "year_end")


def _index(failed: np.ndarray, fails: np.ndarray, excursion: np.ndarray, tested: np.ndarray, infinite: np.ndarray, n_parameters: int) -> np.ndarray:
    """The index of each draw; NaN where it is undefined."""
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(infinite | (tested == 0), np.nan, excursion / tested)
        f1, f2, f3 = failed / n_parameters * 100, fails / tested * 100, mean / (0.01 * mean + 0.01)
        return 100 - np.sqrt(f1**2 + f2**2 + f3**2) / settings.INDEX_DIVISOR


def _drawn(samples: list[dict], weights: np.ndarray, n_parameters: int) -> np.ndarray:
    """Sums over each draw: failures by parameter, tests with a value, excursion, samples without a finite one."""
    bits = np.arange(n_parameters)
    facts = np.array(
        [[*(s["failed"] >> bits & 1), s["tested"], s["excursion"], s["infinite"]] for s in samples], dtype=np.float64
    )
    return weights @ facts


def index_uncertainty(
    tests: DataFrame,
    windows: DataFrame,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    window_years: int = settings.WINDOW_YEARS,
    draws: int = DRAWS,
    block: int = BLOCK,
) -> DataFrame:
    """A range for the index of each site window that holds 95 % of the redrawn indexes.

    ``tests`` are guideline tests and ``windows`` the scored windows, one row each.  Draws
    without a defined index don't count, and a window without one has no range.  The same
    input gives the same range: each draw's seed comes from the window.  In windows of
    more than ``block`` samples, the number of samples of a draw varies a little, which
    makes no difference at that size.
    """
    n_parameters = len(parameters)
    place = F.array_position(F.array(*map(F.lit, parameters)), F.col("parameter")).cast("int") - 1
    failed = F.bit_or(F.when(F.col("fail"), F.call_function("shiftleft", F.lit(1), place)))
    samples = tests.groupBy(*SAMPLE_KEY).agg(
        F.coalesce(failed, F.lit(0)).alias("failed"),
        F.count("value").alias("tested"),
        F.coalesce(F.sum("excursion"), F.lit(0.0)).alias("excursion"),
        F.coalesce(F.bool_or("infinite"), F.lit(False)).alias("infinite"),
    )
    scored = windows.select(*SITE_KEY, "year_start", "year_end", "n_group", "wqi")
    year = F.year("time")
    blocks = F.ceil(F.col("n_group") / block)
    fact = F.struct("failed", "tested", "excursion", "infinite")
    dealt = (
        samples.withColumn("year_end", F.explode(F.sequence(year, year + window_years - 1)))
        .join(scored.where("wqi IS NOT NULL").select(*_KEYS, blocks.alias("blocks")), list(_KEYS))
        .withColumn("block", F.pmod(F.xxhash64("time", "project", "sample_id"), "blocks").cast("int"))
        .groupBy(*_KEYS, "blocks", "block")
        .agg(F.array_sort(F.collect_list(fact)).alias("samples"))
        .withColumn("seed", F.xxhash64("site", "year_end", "block"))
    )
    tail = round((1 - SHARE) / 2, 9)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1)
                drawn, low, high, sums = row.column("samples")[0].as_py(), None, None, None
                n, random = len(drawn), np.random.default_rng(row.column("seed")[0].as_py() % 2**63)
                if row.column("blocks")[0].as_py() == 1:
                    totals = _drawn(drawn, random.multinomial(n, np.full(n, 1 / n), draws), n_parameters)
                    by_parameter, (tested, excursion, infinite) = totals[:, :n_parameters], totals[:, n_parameters:].T
                    found = _index((by_parameter > 0).sum(axis=1), by_parameter.sum(axis=1), excursion, tested, infinite > 0, n_parameters)
                    found = np.sort(found[~np.isnan(found)])
                    if len(found):
                        low, high = (float(found[math.ceil(len(found) * p) - 1]) for p in (tail, 1 - tail))
                else:
                    sums = _drawn(drawn, random.poisson(1.0, (draws, n)), n_parameters).tolist()
                made = [pa.array([low], pa.float64()), pa.array([high], pa.float64()), pa.array([sums], pa.list_(pa.list_(pa.float64())))]
                yield pa.RecordBatch.from_arrays([*(row.column(c) for c in _KEYS), *made], names=[*_KEYS, "wqi_low", "wqi_high", "sums"])

    keys = ", ".join(f"{c} string" for c in SITE_KEY)
    drawn = dealt.mapInArrow(draw, f"{keys}, year_end int, wqi_low double, wqi_high double, sums array<array<double>>")

    # A large window's blocks are added up draw by draw; others pass through with their range.
    at = [F.sum(F.col("_sums")[i]) for i in range(n_parameters + 3)]
    totals = (
        drawn.select(*_KEYS, "wqi_low", "wqi_high", F.posexplode_outer("sums").alias("_draw", "_sums"))
        .groupBy(*_KEYS, "_draw")
        .agg(F.max("wqi_low").alias("_low"), F.max("wqi_high").alias("_high"), *[c.alias(f"_{i}") for i, c in enumerate(at)])
    )
    fails = [F.col(f"_{i}") for i in range(n_parameters)]
    tested, excursion, infinite = (F.col(f"_{n_parameters + i}") for i in range(3))
    failed_parameters = reduce(add, [(c > 0).cast("int") for c in fails])
    *_, index = index_factors(failed_parameters, reduce(add, fails), excursion, tested, infinite > 0, n_parameters)

    def bound(known: str, share: float) -> Column:
        return F.coalesce(F.max(known), F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY _index)"))

    ranges = totals.withColumn("_index", index).groupBy(*_KEYS).agg(
        bound("_low", tail).alias("wqi_low"), bound("_high", 1 - tail).alias("wqi_high")
    )
    return scored.join(ranges, list(_KEYS), "left").select(
        *SITE_KEY, "year_start", "year_end", "n_group", "wqi", "wqi_low", "wqi_high"
    )
