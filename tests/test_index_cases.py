"""Worked cases of the index, computed by hand from the formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverscore.operators.guidelines import guideline_tests
from riverscore.operators.scoring import yearly_parameter_totals
from riverscore.plans.pipeline import Inputs, build

from builders import determinands, exclusions, observations, sample, seasonal, sites

D = dt.datetime


def run(spark, rows, excluded=(), site_names=("S1",)):
    inputs = Inputs(
        observations=observations(spark, rows),
        sites=sites(spark, site_names),
        determinands=determinands(spark),
        seasonal_limits=seasonal(spark),
        exclusions=exclusions(spark, excluded),
    )
    return build(inputs)


def windows(stages):
    rows = stages.index.where(F.col("parameter") == "WQI").orderBy("site", "year_end").collect()
    return [r.asDict() for r in rows]


def case_a_rows():
    return (
        sample("S1", D(2014, 1, 15, 10), Turbidity=11.2)
        + sample("S1", D(2015, 7, 15, 10), Ammonia=0.28, Ecoli=None)
        + sample("S1", D(2016, 1, 15, 10), Ammonia=0.28, Oxygen=35)
        + sample("S1", D(2017, 1, 15, 10))
    )


def test_case_a_scores(spark):
    stages = run(spark, case_a_rows())
    got = windows(stages)
    expected = [
        (2012, 2014, 1, 9, 11.111111, 11.111111, 10.000000, 89.246180),
        (2013, 2015, 2, 17, 22.222222, 11.764706, 10.526316, 84.261699),
        (2014, 2016, 3, 26, 44.444444, 19.230769, 14.473684, 70.817993),
        (2015, 2017, 3, 26, 33.333333, 15.384615, 11.564626, 77.776701),
    ]
    assert len(got) == len(expected)
    for row, (ys, ye, ng, na, f1, f2, f3, wqi) in zip(got, expected):
        assert (row["year_start"], row["year_end"], row["n_group"], row["n_all_samples"]) == (ys, ye, ng, na)
        assert row["f1"] == pytest.approx(f1, abs=1e-6)
        assert row["f2"] == pytest.approx(f2, abs=1e-6)
        assert row["f3"] == pytest.approx(f3, abs=1e-6)
        assert row["value"] == pytest.approx(wqi, abs=1e-6)
        assert row["deficit"] == pytest.approx(100 - wqi, abs=1e-6)


def test_case_a_contributions(spark):
    stages = run(spark, case_a_rows())
    rows = stages.scores.where(F.col("year_end") == 2016).collect()
    got = {r["parameter"]: r["contribution"] for r in rows}
    expected = {
        "Turbidity": -6.234338,
        "Oxygen": -6.234338,
        "Ammonia": -4.244656,
        "SINitrogen": -12.468676,
        "Phosphorus": 0.0,
        "Ecoli": 0.0,
        "pH": 0.0,
        "Temperature": 0.0,
        "Nitrate": 0.0,
    }
    assert set(got) == set(expected)
    for p, v in expected.items():
        assert got[p] == pytest.approx(v, abs=1e-6)
    assert stages.index.count() == 40
    assert sum(got.values()) == pytest.approx(rows[0]["wqi"] - 100, abs=1e-9)


def test_gap_years_and_perfect_score(spark):
    stages = run(spark, sample("S1", D(2010, 6, 1)) + sample("S1", D(2015, 6, 1)))
    got = windows(stages)
    assert [r["year_end"] for r in got] == [2010, 2011, 2012, 2015]
    assert all(r["value"] == pytest.approx(100.0) for r in got)
    contribs = stages.index.where(F.col("parameter") != "WQI").select("value").collect()
    assert len(contribs) == 36 and all(r["value"] is None for r in contribs)


def test_sparse_site_divides_by_all_parameters(spark):
    rows = sample("S1", D(2016, 3, 1), **{p: None for p in ("Nitrite", "Phosphorus", "Ecoli", "pH", "Oxygen", "Temperature", "Ammonia", "Nitrate")}, Turbidity=11.2)
    (w,) = windows(run(spark, rows))
    assert w["f1"] == pytest.approx(11.111111, abs=1e-6)
    assert w["f2"] == pytest.approx(100.0)
    assert w["f3"] == pytest.approx(50.0)
    assert w["value"] == pytest.approx(35.130394, abs=1e-6)


def test_zero_reading_voids_amplitude(spark):
    stages = run(spark, sample("S1", D(2016, 3, 1), Ecoli=0))
    (w,) = windows(stages)
    assert w["f1"] == pytest.approx(11.111111, abs=1e-6)
    assert w["f2"] == pytest.approx(11.111111, abs=1e-6)
    assert w["f3"] is None and w["value"] is None and w["deficit"] is None
    assert all(r["contribution"] is None for r in stages.scores.collect())
    tests = {r["parameter"]: r for r in stages.tests.collect()}
    assert tests["Ecoli"]["infinite"] is True and tests["Ecoli"]["excursion"] is None
    assert tests["Turbidity"]["infinite"] is False


def test_no_values(spark):
    rows = sample_rows_junk()
    (w,) = windows(run(spark, rows))
    assert (w["n_group"], w["n_all_samples"], w["f1"]) == (1, 0, 0.0)
    assert w["f2"] is None and w["f3"] is None and w["value"] is None


def sample_rows_junk():
    from builders import CLEAN, sample_rows

    return sample_rows("S1", D(2016, 3, 1), {p: "n/a" for p in CLEAN})


def test_negative_reading(spark):
    stages = run(spark, sample("S1", D(2016, 3, 1), Temperature=-20))
    tests = {r["parameter"]: r for r in stages.tests.collect()}
    assert tests["Temperature"]["excursion"] == pytest.approx(-0.5)
    (w,) = windows(stages)
    assert w["f3"] == pytest.approx(-5.882353, abs=1e-6)
    assert w["value"] == pytest.approx(90.312686, abs=1e-6)


def test_one_sided_limit(spark):
    long = spark.createDataFrame(
        [("N", "R", "S1", D(2016, 3, 1), "P", "1", "X", 10.0, None)],
        "site_name string, region string, site string, time timestamp_ntz, project string, "
        "sample_id string, parameter string, value double, label string",
    )
    limits = spark.createDataFrame(
        [("X", None, None, None, None, 5.0, None, None)],
        "parameter string, request_name string, measurement string, public_name string, "
        "lower double, upper double, units string, colour string",
    )
    tests = guideline_tests(long, limits)
    (row,) = tests.collect()
    assert row["fail"] is True and row["excursion"] is None
    (year,) = yearly_parameter_totals(tests).collect()
    assert year["excursion_sum"] == 0.0 and year["fail_sum"] == 1


def test_limits_and_season_edges(spark):
    rows = (
        sample("S1", D(2016, 2, 1), pH=6.7)
        + sample("S1", D(2016, 2, 2), pH=7.8)
        + sample("S1", D(2016, 3, 31, 23, 59), Ammonia=0.5)
        + sample("S1", D(2016, 4, 1), Ammonia=0.5)
        + sample("S1", D(2016, 10, 31, 23, 59), Ammonia=0.5)
        + sample("S1", D(2016, 11, 1), Ammonia=0.5)
    )
    tests = run(spark, rows).tests
    ph = tests.where("parameter = 'pH'").select("fail").collect()
    assert all(r["fail"] is False for r in ph)
    amm = tests.where("parameter = 'Ammonia' and value = 0.5").orderBy("time").select("fail").collect()
    assert [r["fail"] for r in amm] == [True, False, False, True]


def test_exclusion_keeps_wide_and_null_ids(spark):
    rows = (
        sample("S1", D(2016, 1, 1), sample_id="X1", Turbidity=50)
        + sample("S1", D(2016, 2, 1), sample_id="X2")
        + [r[:7] + (None,) + r[8:] for r in sample("S1", D(2016, 3, 1), sample_id="X3")]
    )
    stages = run(spark, rows, excluded=("X1", "X1", "nomatch"))
    assert stages.wide.count() == 3
    kept = {r["sample_id"] for r in stages.long.select("sample_id").distinct().collect()}
    assert kept == {"X2", None}
    (w,) = windows(stages)
    assert w["n_group"] == 2 and w["value"] == pytest.approx(100.0)


def test_contributions_sum_and_shape_properties(spark):
    rows = []
    for y in range(2010, 2016):
        for m in (2, 5, 9):
            rows += sample("S1", D(y, m, 10), Turbidity=2 + y % 7, Ecoli=100 * (m + y % 5), Ammonia=0.1 * m / 3)
            rows += sample("S2", D(y, m, 11), Phosphorus=0.005 * m, Oxygen=60 + m)
    stages = run(spark, rows, site_names=("S1", "S2"))
    idx = stages.index
    per_window = idx.groupBy("site", "year_end").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("parameter") != "WQI", F.col("value"))).alias("s"),
        F.max(F.when(F.col("parameter") == "WQI", F.col("value"))).alias("wqi"),
        F.count(F.when(F.col("parameter") != "WQI", F.col("value"))).alias("defined"),
    ).collect()
    assert per_window and all(r["n"] == 10 for r in per_window)
    for r in per_window:
        if r["defined"] == 9:
            assert r["s"] == pytest.approx(r["wqi"] - 100, abs=1e-9)
    # The result does not depend on the other sites or on the partitioning.
    alone = run(spark, [r for r in rows if r[0] == "S1"], site_names=("S1",)).index
    assert_same_rows(alone.collect(), idx.where("site = 'S1'").collect())
    spread = run(spark, list(reversed(rows)), site_names=("S1", "S2"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spread.index.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(again, idx.collect())


def assert_same_rows(left, right, rel=1e-12):
    """Equal as multisets, floats to within a relative tolerance (sum order may differ)."""

    def key(row):
        return tuple(round(v, 6) if isinstance(v, float) else v for v in row)

    a, b = sorted(left, key=lambda r: repr(key(r))), sorted(right, key=lambda r: repr(key(r)))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=rel, abs=1e-9)
            else:
                assert u == v
