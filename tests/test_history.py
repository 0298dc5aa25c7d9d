from __future__ import annotations

import datetime as dt

import pytest

from riverscore.operators.history import index_revisions, parameter_trends, suspect_samples
from riverscore.plans import jobs
from riverscore import settings

import builders


def test_trend_compares_like_months(spark):
    # Januaries 1, 2, 2, 4 and one July, far higher: 5 rises, 1 tie.
    days = [(2001, 1, 1.0), (2002, 1, 2.0), (2003, 1, 1.0), (2003, 1, 3.0), (2005, 1, 4.0), (2004, 7, 90.0)]
    rows = [("Site", "N", "a", dt.datetime(y, m, 5), "pH", v) for y, m, v in days]
    rows += [("Site", "N", "b", dt.datetime(2001, 1, 5), "pH", 7.0), ("Site", "N", "b", dt.datetime(2002, 1, 5), "pH", None)]
    schema = "site_name string, region string, site string, time timestamp_ntz, parameter string, value double"
    found = {r["site"]: tuple(r)[4:] for r in parameter_trends(spark.createDataFrame(rows, schema)).collect()}
    variance = (4 * 3 * 13 - 2 * 1 * 9) / 18
    # Changes a year: 1, 1/2, 3/4, 0, 2/3, 1.
    assert found["a"] == (5, 5, pytest.approx(4 / variance**0.5), pytest.approx((2 / 3 + 3 / 4) / 2))
    assert found["b"] == (1, 0, None, None)


def test_samples_far_outside_their_history(spark):
    columns = [settings.wide_column(p) for p in settings.PARAMETER_ORDER]
    start = dt.datetime(2010, 1, 1)

    def sample(day: int, **values: float) -> tuple:
        usual = {"turbidity": 2.0 + day % 3, "ph": 7.0 + day % 2, "sinitrogen": 1.0}
        return ("Site", "N", "a", start + dt.timedelta(days=day), None, None, *[(usual | values).get(c) for c in columns])

    rows = [sample(day) for day in range(20)]
    rows += [sample(20, turbidity=900.0, ph=-40.0), sample(21, turbidity=900.0, sinitrogen=900.0)]
    keys = "site_name string, region string, site string, time timestamp_ntz, project string, sample_id string, "
    wide = spark.createDataFrame(rows, keys + ", ".join(f"{c} double" for c in columns))
    found = [tuple(r)[3:] for r in suspect_samples(wide).collect()]
    assert found == [(start + dt.timedelta(days=20), None, None, 2, 2, ["Turbidity", "pH"])]


def test_revised_windows(spark):
    schema = "site_name string, region string, site string, year_end int, n_group long, wqi double"
    then = [("A", "N", "a", 2015, 9, 80.0), ("A", "N", "a", 2016, 9, 80.0), ("A", "N", "a", 2017, 9, None), ("A", "N", "a", 2018, 9, None)]
    now = [("A", "N", "a", 2016, 9, 80.0 + 1e-9), ("A", "N", "a", 2017, 9, 70.0), ("A", "N", "a", 2018, 9, None), ("B", "S", "b", 2016, 3, 50.0)]
    found = index_revisions(spark.createDataFrame(then, schema), spark.createDataFrame(now, schema)).collect()
    assert {(r["site"], r["year_end"]): (r["region"], r["status"]) for r in found} == {
        ("a", 2015): ("N", "removed"),
        ("a", 2016): ("N", "unchanged"),
        ("a", 2017): ("N", "changed"),
        ("a", 2018): ("N", "unchanged"),
        ("b", 2016): ("S", "added"),
    }


def test_index_as_known_before_a_correction_and_an_exclusion(spark, scratch):
    day = dt.datetime(2015, 5, 1)
    rows = builders.sample("S1", day, "one") + builders.sample("S1", day + dt.timedelta(days=30), "two", Turbidity=50)
    # The turbidity of the first sample is corrected years later.
    rows += builders.sample_rows("S1", day, {"Turbidity": 80}, "one", received_at=dt.datetime(2021, 1, 1))
    tables = {
        "observations": builders.observations(spark, rows),
        "monitoring_sites": builders.sites(spark),
        "determinands": builders.determinands(spark),
        "seasonal_limits": builders.seasonal(spark),
        "sample_exclusions": builders.exclusions(spark, ["two"]),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    (row,) = jobs.index_revisions(spark, scratch).collect()
    assert (row["n_then"], row["n_now"], row["status"]) == (2, 1, "changed")
    (row,) = jobs.index_revisions(spark, scratch, dt.datetime(2030, 1, 1)).collect()
    assert (row["n_then"], row["n_now"], row["status"]) == (1, 1, "unchanged")


def test_pairs_of_years_stay_in_the_row_of_their_series(spark):
    """There are many times more pairs than values, so they never become rows."""
    schema = "site_name string, region string, site string, time timestamp_ntz, parameter string, value double"
    rows = [("A", "R", "a", dt.datetime(2000 + year, 1, 1), "pH", float(year)) for year in range(4)]
    trends = parameter_trends(spark.createDataFrame(rows, schema))
    assert "Generate" not in trends._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[4:6] + (r["slope"],) for r in trends.collect()] == [(4, 6, 1.0)]
