"""Cleaning of delivered readings: parsing, filters, merge and the pivot."""

from __future__ import annotations

import datetime as dt

import pytest

from riverscore import schemas
from riverscore.functions.parsing import (
    is_censored,
    parse_censored,
    parse_quality_code,
    strip_all_censors,
)
from riverscore.operators.deliveries import current_readings, duplicate_readings, merge_new_deliveries
from riverscore.operators.readings import quarantine_readings, split_samples, typed_readings
from riverscore.operators.samples import (
    repeated_sample_readings,
    samples_of_log,
    samples_then_and_now,
    samples_wide,
    unpivot_samples,
)

from builders import determinands, observations, sample, sample_rows, sites

D = dt.datetime


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_parse_censored(spark):
    texts = ["<0.005", ">2400", "< 0.5", "> 2400", "  7.1 ", "1.5E-03", "-20", "0",
             "<<5", "n/a", "1f", "NaN", "Inf", "0x1A", "1,200", "ND", "*", "-", "", None]
    got = values(spark, texts, parse_censored)
    assert got[:8] == [0.005, 2400.0, 0.5, 2400.0, 7.1, 0.0015, -20.0, 0.0]
    assert got[8:] == [None] * 12
    flags = values(spark, ["<0.005", "7", None], is_censored)
    assert flags == [True, False, False]


def test_strip_all_censors(spark):
    got = values(spark, ["<<0.5", ">>10", "<0.004", "12.3", "n/a", ""], strip_all_censors)
    assert got == [0.5, 10.0, 0.004, 12.3, None, None]


def test_parse_quality_code(spark):
    got = values(spark, ["600", "600.0", "600.7", "0", "-1", "bad", "", None, " 500 "], parse_quality_code)
    assert got == [600, 600, 600, 0, -1, None, None, None, 500]


def test_merge_keeps_latest_delivery_and_null_keys(spark):
    t = D(2016, 1, 1)
    rows = [
        ("S1", t, "pH", "7.0", "600", "a", None, None, D(2016, 1, 2)),
        ("S1", t, "pH", "7.0", "600", "a", None, None, D(2016, 1, 2)),  # exact repeat
        ("S1", t, "pH", "7.4", "600", "fixed", None, None, D(2017, 5, 1)),  # correction, delivered late
        ("S1", t, "pH", "6.0", "600", "x", "SW SoE ", None, D(2016, 1, 3)),  # another project (trailing space)
    ]
    obs = observations(spark, rows)
    cur = {(r["project"], r["raw_value"]) for r in current_readings(obs).collect()}
    assert cur == {(None, "7.4"), ("SW SoE ", "6.0")}
    dup = duplicate_readings(obs).collect()
    assert len(dup) == 1
    assert (dup[0]["n_deliveries"], dup[0]["n_distinct_rows"], dup[0]["n_values"]) == (3, 2, 2)
    # Any split of the log merges to the same table, and merging again changes nothing.
    first, later = obs.where("received_at < '2016-01-03'"), obs.where("received_at >= '2016-01-03'")
    merged = merge_new_deliveries(current_readings(first), later)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, current_readings(obs).collect()))
    twice = merge_new_deliveries(merged, later)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


def test_programme_and_quality_filters(spark):
    t = D(2016, 1, 1)
    rows = []
    for i, (project, quality) in enumerate(
        [("SW SoE", "600"), ("Other", "600"), (None, "600"), ("SW SoE", "600.7"), ("SW SoE", "0"),
         ("SW SoE", "-1"), ("SW SoE", "bad"), ("SW SoE", None), ("sw soe", "600")]
    ):
        rows.append(("S1", t, "pH", "7", quality, None, project, str(i), t))
    typed = typed_readings(observations(spark, rows), sites(spark), determinands(spark))
    kept = sorted(r["sample_id"] for r in typed.collect())
    assert kept == ["0", "2", "3", "4", "6", "7"]
    q = {r["sample_id"]: r["reason"] for r in quarantine_readings(observations(spark, rows), sites(spark), determinands(spark)).collect()}
    assert q == {"1": "project_excluded", "5": "quality_below_minimum", "8": "project_excluded"}


def test_unlisted_site_and_unmapped_measurement(spark):
    t = D(2016, 1, 1)
    rows = [
        ("S1", t, "Conductivity", "120", "600", None, "SW SoE", "1", t),
        ("S9", t, "pH", "7", "600", None, "SW SoE", "2", t),
        ("S1", t, "pH", "abc", "600", None, "SW SoE", "3", t),
    ]
    obs = observations(spark, rows)
    typed = typed_readings(obs, sites(spark), determinands(spark))
    assert {(r["sample_id"], r["parameter"]) for r in typed.collect()} == {("1", None), ("3", "pH")}
    wide = samples_wide(typed)
    assert wide.count() == 2  # the unmapped reading still makes a sample
    q = {r["sample_id"]: r["reason"] for r in quarantine_readings(obs, sites(spark), determinands(spark)).collect()}
    assert q == {"1": "measurement_unmapped", "2": "site_not_listed", "3": "value_unparsed"}


def test_split_sample_does_not_combine(spark):
    t = D(2016, 1, 1)
    rows = sample_rows("S1", t, {"Ammonia": 0.1}, sample_id="A") + sample_rows("S1", t, {"Nitrite": 0.2}, sample_id="B")
    typed = typed_readings(observations(spark, rows), sites(spark), determinands(spark))
    wide = samples_wide(typed).collect()
    assert len(wide) == 2 and all(r["sinitrogen"] is None for r in wide)
    (split,) = split_samples(typed).collect()
    assert (split["n_samples"], split["n_readings"], split["has_null_sample_id"]) == (2, 2, False)


def test_derived_nitrogen_and_label_rows(spark):
    rows = sample("S1", D(2016, 1, 1), Ammonia=0.1, Nitrite=0.25)
    typed = typed_readings(observations(spark, rows), sites(spark), determinands(spark))
    (w,) = samples_wide(typed).collect()
    assert w["sinitrogen"] == pytest.approx(0.35)
    assert "nitrite" not in w.asDict()
    long = unpivot_samples(samples_wide(typed))
    assert long.count() == 9
    got = {r["parameter"]: r["value"] for r in long.collect()}
    assert got["Turbidity"] == 2.0 and got["SINitrogen"] == pytest.approx(0.35)


def test_repeated_reading_fails_the_pivot(spark):
    t = D(2016, 1, 1)
    typed = spark.createDataFrame(
        [("N", "R", "S1", t, "P", "1", "m1", "Turbidity", 1.0, 600, None),
         ("N", "R", "S1", t, "P", "1", "m2", "Turbidity", 2.0, 600, None)],
        "site_name string, region string, site string, time timestamp_ntz, project string, sample_id string, "
        "measurement string, parameter string, value double, quality int, qa_comment string",
    )
    with pytest.raises(Exception, match="repeated Turbidity reading"):
        samples_wide(typed).collect()
    (rep,) = repeated_sample_readings(typed).collect()
    assert rep["count"] == 2


def test_samples_of_the_log_equal_those_of_merged_readings(spark):
    t, later = D(2016, 1, 1), D(2018, 1, 1)
    lookup = determinands(spark).unionByName(  # an older name of a measurement
        spark.createDataFrame([("pH", None, "Acidity", None, None, None, None, None)], schemas.DETERMINANDS)
    )

    def reading(sample_id, measurement, text, quality="600", received=t, project="SW SoE"):
        return ("S1", t, measurement, text, quality, None, project, sample_id, received)

    rows = [
        reading("corrected", "pH", "7.0"), reading("corrected", "pH", "7.5", received=later),
        reading("copied", "pH", "7.0"), reading("copied", "pH", "7.0"),
        reading("undated", "pH", "7.0", received=None),
        reading("once undated", "pH", "7.0", received=None), reading("once undated", "pH", "7.3"),
        reading("no longer a number", "pH", "7.0"), reading("no longer a number", "pH", "ND", received=later),
        reading("withdrawn", "pH", "7.0"), reading("withdrawn", "pH", "7.0", "-1", later),
        reading("unmapped", "Conductivity", "120"),
        reading("unmapped, withdrawn", "Conductivity", "120"), reading("unmapped, withdrawn", "Conductivity", "120", "-1", later),
        reading("one left", "Conductivity", "120", "-1", later), reading("one left", "Clarity", "1"),
        reading("old name", "Acidity", "6.9"),
        reading("one name left", "Acidity", "6.9"), reading("one name left", "pH", "7.1", "-1", later),
        reading(None, "Ammonia", "<0.1", project=None), reading(None, "Nitrite", "0.2", project=None),
        reading("other project", "pH", "7", project="Other"),
    ]
    log = observations(spark, rows)

    def merged(deliveries):
        return sorted(map(repr, samples_wide(typed_readings(current_readings(deliveries), sites(spark), lookup)).collect()))

    assert sorted(map(repr, samples_of_log(log, sites(spark), lookup).collect())) == merged(log)
    assert len(merged(log)) == 10
    then, now = samples_then_and_now(log, sites(spark), lookup, D(2017, 1, 1))
    assert sorted(map(repr, now.collect())) == merged(log)
    assert sorted(map(repr, then.collect())) == merged(log.where("received_at < '2017-01-01'"))
    both = observations(spark, [reading("both names", "Acidity", "6.9"), reading("both names", "pH", "7.1")])
    with pytest.raises(Exception, match="repeated pH reading in sample: site=S1"):
        samples_of_log(both, sites(spark), lookup).collect()


def test_declared_schemas_match_test_tables(spark, data_root):
    from riverscore.sources.tables import read_table

    for name, schema in schemas.TABLES.items():
        df = read_table(spark, f"{data_root}/sf0.001", name)
        assert df.schema == schema
        df.limit(1).collect()
        inferred = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        assert [f.dataType for f in inferred.schema] == [f.dataType for f in schema]
