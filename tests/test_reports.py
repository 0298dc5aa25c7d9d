"""Report tables: ranking, stacking, distributions, bands and completeness."""

from __future__ import annotations

import datetime as dt

import pytest

from riverscore import schemas
from riverscore.operators.reports import (
    band_counts,
    dataset_completeness,
    index_band,
    region_distribution_approx,
    report_index_breakdown,
    report_index_facets,
    report_region_distribution,
    site_rank,
)

from builders import bands, determinands

D = dt.datetime


def windows(spark, rows):
    """One row per site window: (site, year_end, wqi, n_group)."""
    data = [(f"{s} name", "R", s, y - 2, y, n, None, None, None, None, w) for s, y, w, n in rows]
    return spark.createDataFrame(
        data,
        "site_name string, region string, site string, year_start int, year_end int, n_group bigint, "
        "n_all_samples bigint, f1 double, f2 double, f3 double, wqi double",
    )


def test_bands(spark):
    scores = [44.99, 45.0, 65.0, 80.0, 95.0, 100.0, -0.002, None]
    df = windows(spark, [(f"S{i}", 2016, w, 1) for i, w in enumerate(scores)])
    got = {r["site"]: r["band"] for r in index_band(df, bands(spark)).collect()}
    assert [got[f"S{i}"] for i in range(len(scores))] == [
        "Poor", "Marginal", "Fair", "Good", "Excellent", "Excellent", "Poor", None]


def test_band_counts_count_every_window_once(spark):
    rows = [
        ("A", 2016, 44.99, 30), ("B", 2016, 45.0, 29), ("C", 2016, 45.5, 31), ("D", 2016, None, 40),
        ("E", 2016, None, 2), ("A", 2017, 100.0, 36), ("B", 2017, -0.002, 0),
    ]
    got = sorted((tuple(r) for r in band_counts(windows(spark, rows), bands(spark)).collect()), key=repr)
    assert got == sorted([
        (2016, "Poor", 1, 1), (2016, "Marginal", 2, 1), (2016, None, 2, 1),
        (2017, "Excellent", 1, 1), (2017, "Poor", 1, 0),
    ], key=repr)


def test_completeness(spark):
    df = windows(spark, [("A", 2016, 50.0, 29), ("B", 2016, None, 30)])
    got = {r["site"]: r["complete"] for r in dataset_completeness(df).collect()}
    assert got == {"A": False, "B": True}


def test_site_rank_ties_and_nulls(spark):
    df = windows(spark, [("b", 2016, 50.0, 1), ("a", 2016, 50.0, 1), ("c", 2016, None, 1), ("d", 2016, 10.0, 1), ("e", 2015, 99.0, 1)])
    got = {(r["year_end"], r["site"]): (r["site_rank"], r["n_sites"]) for r in site_rank(df).collect()}
    assert got == {(2016, "d"): (1, 4), (2016, "a"): (2, 4), (2016, "b"): (3, 4), (2016, "c"): (4, 4), (2015, "e"): (1, 1)}


def index_rows(spark, site, year, wqi, contributions):
    rows = [(f"{site} name", "R", site, year - 2, year, 30, 100, 1.0, 1.0, 1.0,
             None if wqi is None else 100 - wqi, "WQI", wqi, "WQI", None)]
    for p, v in contributions.items():
        rows.append((f"{site} name", "R", site, year - 2, year, 30, 100, 1.0, 1.0, 1.0,
                     None if wqi is None else 100 - wqi, p, v, "Parameter Contribution", p))
    return rows


def test_breakdown_and_facets_stacking(spark):
    contrib = {"Turbidity": -10.0, "SINitrogen": None, "Phosphorus": -5.0, "Ecoli": 0.0,
               "pH": -1.0, "Oxygen": 0.0, "Temperature": 0.0, "Ammonia": -4.0, "Nitrate": 0.0}
    rows = index_rows(spark, "A", 2015, 80.0, contrib) + index_rows(spark, "B", 2015, 90.0, {p: 0.0 for p in contrib})
    rows += index_rows(spark, "A", 2016, 80.0, contrib)
    index = spark.createDataFrame(rows, schemas.INDEX_LONG)
    bd = {(r["site"], r["parameter"]): r for r in report_index_breakdown(index, 2016).collect()}
    assert len(bd) == 20
    assert bd[("A", "WQI")]["site_rank"] == 1 and bd[("B", "WQI")]["site_rank"] == 2
    assert (bd[("A", "WQI")]["stack_start"], bd[("A", "WQI")]["stack_end"]) == (0.0, 80.0)
    assert (bd[("A", "Turbidity")]["stack_start"], bd[("A", "Turbidity")]["stack_end"]) == (80.0, 90.0)
    assert bd[("A", "SINitrogen")]["stack_start"] is None and bd[("A", "SINitrogen")]["value"] is None
    assert (bd[("A", "Phosphorus")]["stack_start"], bd[("A", "Phosphorus")]["stack_end"]) == (90.0, 95.0)
    fa = {r["parameter"]: r for r in report_index_facets(index, 2016).collect()}
    assert len(fa) == 10
    assert (fa["WQI"]["stack_start"], fa["WQI"]["stack_end"]) == (0.0, 80.0)
    assert (fa["Turbidity"]["stack_start"], fa["Turbidity"]["stack_end"]) == (0.0, -10.0)
    assert (fa["Phosphorus"]["stack_start"], fa["Phosphorus"]["stack_end"]) == (-10.0, -15.0)
    assert (fa["Ecoli"]["stack_start"], fa["Ecoli"]["stack_end"]) == (0.0, 0.0)
    assert (fa["Ammonia"]["stack_start"], fa["Ammonia"]["stack_end"]) == (-16.0, -20.0)


def long_rows(spark, values, region="South Basin", year=2014, site_name="X"):
    rows = [(site_name, region, f"{site_name}-site", D(year, 1 + i % 12, 1 + i // 12 % 28), "P", str(i), "pH", None if v is None else float(v), "pH")
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows,
        "site_name string, region string, site string, time timestamp_ntz, project string, sample_id string, "
        "parameter string, value double, label string",
    )


def test_box_statistics(spark):
    long = long_rows(spark, [1, 2, 3, 4, 5, 100, None, -3])
    (r,) = report_region_distribution(long, determinands(spark), "South Basin", 2016).collect()
    assert r["n"] == 7
    assert (r["v_min"], r["v_max"]) == (1.0, 100.0)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((2.5, 3.0, 4.5))
    assert (r["whisker_low"], r["whisker_high"]) == (1.0, 5.0)
    assert (r["guide_lower"], r["guide_upper"]) == (6.7, 7.8)
    six = long_rows(spark, [1, 2, 3, 4, 5, 100])
    (s,) = report_region_distribution(six, determinands(spark), "South Basin", 2016).collect()
    assert (s["q1"], s["median"], s["q3"]) == pytest.approx((2.25, 3.5, 4.75))
    assert (s["whisker_low"], s["whisker_high"]) == (1.0, 5.0)


def test_distribution_filters_period_and_region(spark):
    long = (
        long_rows(spark, [1.0, 2.0], year=2012)
        .unionByName(long_rows(spark, [3.0], year=2013))
        .unionByName(long_rows(spark, [5.0], year=2016))
        .unionByName(long_rows(spark, [7.0], region="South Basin ", year=2014))
    )
    (r,) = report_region_distribution(long, determinands(spark), "South Basin", 2016).collect()
    assert r["n"] == 1 and r["v_min"] == 3.0


def test_approx_quartiles_are_close_ranks(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.lognormvariate(0, 1), 3) for _ in range(3000)]
    long = long_rows(spark, vals)
    (r,) = region_distribution_approx(long, "South Basin", 2016).collect()
    ordered = sorted(vals)
    n = len(ordered)
    assert r["n"] == n and r["v_min"] == ordered[0] and r["v_max"] == ordered[-1]
    for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
        target = -(-p * n // 1)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
        assert ranks and min(abs(k - target) for k in ranks) <= -(-0.01 * n // 1)
    assert r["v_min"] <= r["q1"] <= r["median"] <= r["q3"] <= r["v_max"]


def test_rank_across_many_partitions_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(600):
        year = 2010 + i % 3
        deficit = None if i % 41 == 0 else float(rnd.choice([0.0, 5.5, 12.25, 12.25, 40.0, rnd.random() * 60]))
        rows.append((f"name{rnd.randint(0, 40):02d}", "R", f"site{i:04d}", year, deficit))
    df = spark.createDataFrame(rows, "site_name string, region string, site string, year_end int, deficit double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        from riverscore.operators.reports import rank_by_year

        got = {(r["year_end"], r["site"]): (r["site_rank"], r["n_sites"]) for r in rank_by_year(df).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for year in (2010, 2011, 2012):
        members = [r for r in rows if r[3] == year]
        members.sort(key=lambda r: (r[4] is None, -(r[4] or 0.0), r[0].encode(), r[2].encode()))
        for k, r in enumerate(members, start=1):
            expected[(year, r[2])] = (k, len(members))
    assert got == expected


def test_weighted_running_total_across_partitions(spark):
    import random

    from riverscore.operators.ordered import running_total

    rnd = random.Random(11)
    rows = [(f"g{rnd.randint(0, 4)}", float(v), rnd.randint(1, 9)) for v in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {(r["g"], r["v"]): (r["_before"], r["_total"]) for r in running_total(df, ["g"], ["v"], "c").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        total = sum(r[2] for r in members)
        before = 0
        for r in members:
            assert got[(g, r[1])] == (before, total)
            before += r[2]
