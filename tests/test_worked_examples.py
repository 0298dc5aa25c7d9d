"""Results written out by hand for small inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from builders import determinands, sites
from riverscore import schemas
from riverscore.operators import guidelines
from riverscore.operators.readings import observations_scan
from riverscore.operators.samples import exclusion_matches
from riverscore.operators.scoring import rolling_year_windows, site_year_span, three_factor_contribution

SAMPLES = "site_name string, region string, site string, time timestamp_ntz, sample_id string"


def samples(spark, rows):
    return spark.createDataFrame([("Stream", "North", site, dt.datetime(year, 6, 1), key) for site, year, key in rows], SAMPLES)


def test_years_and_windows_of_a_site_with_gap_years(spark):
    rows = samples(spark, [("a", 2010, "1"), ("a", 2010, "2"), ("a", 2015, "3"), ("b", 2020, None)])
    assert sorted(tuple(r)[2:] for r in site_year_span(rows).collect()) == [("a", 2010, 2015), ("b", 2020, 2020)]
    found = sorted((r["site"], r["year_start"], r["year_end"], r["n_years"], r["n_samples"]) for r in rolling_year_windows(rows).collect())
    assert found == [
        ("a", 2008, 2010, 1, 2),
        ("a", 2009, 2011, 1, 2),
        ("a", 2010, 2012, 1, 2),
        ("a", 2013, 2015, 1, 1),
        ("b", 2018, 2020, 1, 1),
    ]


def test_exclusion_list_against_samples(spark):
    first, last = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    listed = spark.createDataFrame([("1", None, first), ("1", "again", last), ("9", None, first)], schemas.SAMPLE_EXCLUSIONS)
    rows = samples(spark, [("a", 2010, "1"), ("b", 2010, "1"), ("a", 2011, "2"), ("a", 2012, None)])
    found = sorted(tuple(row) for row in exclusion_matches(listed, rows).collect())
    assert found == [("1", 2, 2, True, last), ("9", 1, 0, False, first)]


def test_three_factor_contribution(spark):
    key = schemas.SAMPLE_KEY
    base = {"site_name": "Stream", "region": "North", "site": "a", "project": None, "infinite": False, "lower": 0.0, "upper": 1.0}
    rows = [
        base | {"time": dt.datetime(2020, month, 1), "sample_id": str(month), "parameter": name, "value": value, "fail": value > 1, "excursion": max(0.0, value - 1)}
        for month, name, value in [(1, "pH", 1.0), (1, "Ecoli", 2.0), (2, "pH", 0.5), (2, "Ecoli", 1.0)]
    ]
    kinds = {"time": "timestamp_ntz", "value": "double", "lower": "double", "upper": "double", "fail": "boolean", "excursion": "double", "infinite": "boolean"}
    columns = [*key, "parameter", "value", "lower", "upper", "fail", "excursion", "infinite"]
    tests = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns))
    found = {row["parameter"]: row for row in three_factor_contribution(tests, n_parameters=2).collect()}
    # One of two parameters failed (50 %), one of four tests (25 %), and the mean excursion 0.25 gives 20.
    lost = math.sqrt(50**2 + 25**2 + 20**2) / 1.732
    assert found["Ecoli"]["wqi"] == pytest.approx(100 - lost)
    assert found["Ecoli"]["ratio"] == pytest.approx(lost / 95)
    assert found["Ecoli"]["contribution"] == pytest.approx((1 / 6 + 1 / 12 + 20 / 300) / lost)
    assert found["pH"]["contribution"] == 0


def test_scan_keeps_listed_sites_wanted_measurements_and_the_period(spark):
    def reading(site, year, measurement):
        return site, dt.datetime(year, 1, 1), measurement, "<0.5", "bad", None, "other", None, dt.datetime(2021, 1, 1)

    rows = [reading("S1", 2007, "pH"), reading("S1", 2006, "pH"), reading("S1", 2020, "pH"), reading("S1", 2010, "Zinc"), reading("S2", 2010, "pH")]
    found = observations_scan(spark.createDataFrame(rows, schemas.OBSERVATIONS), sites(spark), determinands(spark), end=dt.datetime(2020, 1, 1))
    assert [(r["site_name"], r["time"].year, r["raw_value"]) for r in found.collect()] == [("S1 Stream", 2007, "<0.5")]


def test_guideline_lookups(spark):
    table = determinands(spark)
    labels = {r["parameter"]: (r["label"], r["scored"]) for r in guidelines.determinand_labels(table).collect()}
    assert labels["Turbidity"] == ("Turbidity [NTU]", True)
    assert labels["pH"] == ("pH", True) and labels["Nitrite"] == (None, False)
    wanted = {"Turbidity", "Nitrite", "Phosphorus", "Ecoli", "pH", "Oxygen", "Temperature", "Ammonia", "Nitrate"}
    assert {r[0] for r in guidelines.measurement_list(table).collect()} == wanted
    limits = {r["parameter"]: (r["lower"], r["upper"]) for r in guidelines.guideline_table(table).collect()}
    assert set(limits) == wanted - {"Nitrite"} | {"SINitrogen"} and limits["pH"] == (6.7, 7.8)
    shown = {r["parameter"]: (r["guide_lower"], r["guide_upper"]) for r in guidelines.display_guidelines(table).collect()}
    assert shown["pH"] == (6.7, 7.8) and shown["Oxygen"] == (70.0, None) and shown["Ecoli"] == (None, 550.0)
    colours = {r["series"]: r["colour"] for r in guidelines.parameter_colours(table).collect()}
    assert colours["WQI"] == "blue" and colours["Ecoli"] == "red" and "Nitrite" not in colours
