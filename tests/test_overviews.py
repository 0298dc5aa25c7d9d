from __future__ import annotations

import datetime as dt

from riverscore import settings
from riverscore.operators.overviews import region_lost_points, sampling_gaps, site_map_feed


def test_gaps_between_samples(spark):
    days = [("a", 2014, 11), ("a", 2014, 11), ("a", 2015, 3), ("a", 2015, 4), ("a", 2015, 6), ("b", 2020, 1)]
    rows = [("Site", "North", site, dt.datetime(year, month, 9)) for site, year, month in days]
    samples = spark.createDataFrame(rows, "site_name string, region string, site string, time timestamp_ntz")
    found = sorted(tuple(row)[2:] for row in sampling_gaps(samples).collect())
    assert found == [("a", dt.date(2014, 12, 1), dt.date(2015, 2, 1), 3), ("a", dt.date(2015, 5, 1), dt.date(2015, 5, 1), 1)]


def test_lost_points_of_a_region(spark):
    columns = [settings.wide_column(p) for p in settings.PARAMETER_ORDER]
    rest = [0.0] * (len(columns) - 2)
    rows = [
        ("N", 2020, 90.0, -8.0, -2.0, *rest),
        ("N", 2020, 100.0, None, None, *[None] * len(rest)),
        ("N", 2020, 80.0, None, None, *[None] * len(rest)),
        ("N", 2020, None, None, None, *[None] * len(rest)),
    ]
    schema = "region string, year_end int, wqi double, " + ", ".join(f"{c} double" for c in columns)
    found = {r["parameter"]: (r["n_sites"], r["mean_lost"]) for r in region_lost_points(spark.createDataFrame(rows, schema)).collect()}
    assert found == dict(zip(settings.PARAMETER_ORDER, [(2, 4.0), (2, 1.0), *[(2, 0.0)] * len(rest)]))


def test_map_shows_the_latest_window_even_without_an_index(spark):
    sites = spark.createDataFrame(
        [("a", "A", "N", "<b>x</b>", None), ("b", "B", "N", None, "y")],
        "site string, site_name string, region string, web_text string, plot_notes string",
    )
    places = spark.createDataFrame([("a", 1.0, 2.0)], "site string, easting double, northing double")
    rated = spark.createDataFrame(
        [("a", 2017, 2019, 40, 90.0, "Good", True), ("a", 2018, 2020, 3, None, None, False)],
        "site string, year_start int, year_end int, n_group long, wqi double, band string, complete boolean",
    )
    found = {r["site"]: tuple(r)[3:] for r in site_map_feed(sites, places, rated).collect()}
    assert found["a"] == (1.0, 2.0, "<b>x</b>", None, 2018, 2020, 3, None, None, False)
    assert found["b"] == (None, None, None, "y", *[None] * 6)
