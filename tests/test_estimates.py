"""Estimates over the history of sites against plain computations of the same."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from riverscore.operators.levels import level_shifts, level_starts
from riverscore.operators.uncertainty import index_uncertainty

LONG = "site_name string, region string, site string, time timestamp_ntz, parameter string, value double"
TESTS = (
    "site_name string, region string, site string, time timestamp_ntz, project string, sample_id string, "
    "parameter string, value double, fail boolean, excursion double, infinite boolean"
)
WINDOWS = "site_name string, region string, site string, year_start int, year_end int, n_group long, wqi double"


def total_cost(numbers, starts):
    """What a division costs: spread of ranks within levels, and a price for each level."""
    n = len(numbers)
    ranks = [sum(x < y for x in numbers) + (sum(x == y for x in numbers) + 1) / 2 for y in numbers]
    parts = [ranks[a:b] for a, b in itertools.pairwise([*starts, n])]
    return sum(sum((r - sum(p) / len(p)) ** 2 for r in p) for p in parts) + len(parts) * 2 * math.log(n) * (n * n - 1) / 12


def test_no_division_into_levels_is_cheaper():
    draw = random.Random(2)
    for n, shortest in [(5, 3), (9, 3), (14, 3), (16, 4), (17, 4)] * 8:
        step = draw.randrange(1, n)
        numbers = [round(draw.gauss(0, 1) + (8 if i >= step else 0), draw.choice([0, 3])) for i in range(n)]
        found = level_starts(np.array(numbers), shortest)
        allowed = [
            (0, *cuts)
            for k in range(n // shortest)
            for cuts in itertools.combinations(range(1, n), k)
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts, n]))
        ]
        assert tuple(found) in allowed or found == [0]
        assert total_cost(numbers, found) == pytest.approx(min([total_cost(numbers, cut) for cut in allowed] or [total_cost(numbers, [0])]))


def test_levels_ignore_seasons_and_gaps(spark):
    # Made-up months: each January is 50 higher, and the level rises by 10 in 2012. July is never sampled.
    months = [(y, m) for y in range(2009, 2015) for m in range(1, 13) if m != 7]
    rows = [("Site", "N", "a", dt.datetime(y, m, day), "pH", (10.0 if y > 2011 else 0.0) + 50 * (m == 1) + m % 2 + day / 100) for y, m in months for day in (1, 2, 9)]
    rows += [("Site", "N", "a", dt.datetime(2010, 7, 1), "pH", None), ("Site", "N", "b", dt.datetime(2010, 1, 1), "pH", 3.0)]
    found = {(r["site"], r["level_no"]): tuple(r)[5:] for r in level_shifts(spark.createDataFrame(rows, LONG)).collect()}
    assert found[("a", 1)][:3] == (dt.date(2009, 1, 1), dt.date(2011, 12, 1), 33)
    assert found[("a", 2)][:3] == (dt.date(2012, 1, 1), dt.date(2014, 12, 1), 33)
    assert found[("b", 1)] == (dt.date(2010, 1, 1), dt.date(2010, 1, 1), 1, 3.0) and len(found) == 3


def _index(samples):
    """The index of some samples of two parameters, each a list of (fails, excursion)."""
    tests = [t for sample in samples for t in sample]
    failed = sum(any(sample[p][0] for sample in samples) for p in range(2))
    mean = sum(e for _, e in tests) / len(tests)
    factors = failed / 2 * 100, sum(f for f, _ in tests) / len(tests) * 100, mean / (0.01 * mean + 0.01)
    return 100 - math.sqrt(sum(f * f for f in factors)) / 1.732


@pytest.mark.parametrize("block", [4096, 10])
def test_ranges_hold_the_redrawn_indexes(spark, block):
    # Invented samples. With blocks of 10, the larger windows are drawn in several parts.
    draw = random.Random(6)
    rows, windows, samples = [], [], {}
    for number, size in enumerate([1, 2, 5, 36, 60]):
        site = f"s{number}"
        samples[site] = [[(f, draw.random() * 3 if f else 0.0) for f in (draw.random() < 0.3, draw.random() < 0.1)] for _ in range(size)]
        for at, sample in enumerate(samples[site]):
            when = dt.datetime(2010, 1, 1) + dt.timedelta(days=at)
            rows += [("Site", "N", site, when, None, None, p, 1.0, f, e, False) for p, (f, e) in zip("xy", sample)]
        windows.append(("Site", "N", site, 2008, 2010, size, _index(samples[site])))
    windows.append(("Site", "N", "undefined", 2008, 2010, 3, None))
    given = spark.createDataFrame(rows, TESTS), spark.createDataFrame(windows, WINDOWS)
    found = {r["site"]: r for r in index_uncertainty(*given, parameters=("x", "y"), block=block).collect()}
    assert found["undefined"]["wqi_low"] is found["undefined"]["wqi_high"] is None and len(found) == len(windows)
    for site, taken in samples.items():
        low, high = found[site]["wqi_low"], found[site]["wqi_high"]
        redrawn = sorted(_index(draw.choices(taken, k=len(taken))) for _ in range(4000))
        if len(taken) == 1:
            assert low == pytest.approx(redrawn[0]) and high == pytest.approx(redrawn[0])
        below, above = (sum(x < low - 1e-6 for x in redrawn), sum(x > high + 1e-6 for x in redrawn))
        at_low, at_high = (sum(x <= low + 1e-6 for x in redrawn), sum(x >= high - 1e-6 for x in redrawn))
        # Drawn blocks vary in size, which a window of few samples feels.
        most = 0.06 if block > len(taken) else 0.09
        assert max(below, above) <= most * len(redrawn) and min(at_low, at_high) >= 0.005 * len(redrawn)
    again = index_uncertainty(*(table.repartition(3) for table in given), parameters=("x", "y"), block=block).collect()
    assert [(r["site"], pytest.approx(r["wqi_low"]), pytest.approx(r["wqi_high"])) for r in sorted(again, key=lambda r: r["site"])] == [
        (r["site"], r["wqi_low"], r["wqi_high"]) for _, r in sorted(found.items())
    ]
