"""Lookup CSV reading, feed appends, wide contributions and band edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riverscore.operators.publish import contributions_wide, index_long
from riverscore.operators.reports import band_thresholds
from riverscore.sources.snapshots import stamped_name
from riverscore.operators.readings import measurement_map
from riverscore.sources.tables import read_lookup_csv

from builders import bands, determinands

# Made-up site descriptions with HTML, commas, doubled quotes and an empty field.
SITES_CSV = (
    'site,site_name,region,web_text,plot_notes\n'
    'S1,North Stream,Tarn Hills / Coast,"<p>spring fed, ""cold"" water</p>",\n'
    'S2,South Stream,Lower Valley,,"Partial record: fewer than 30 samples"\n'
)

LIMITS_CSV = (
    "parameter,request_name,measurement,public_name,lower,upper,units,colour\n"
    "Turbidity,Turbidity (Lab),Turbidity (Lab),Turbidity,1.00E-04,5.6,NTU,#8a8f99\n"
)


def test_lookup_csv_round_trip(spark, scratch):
    with open(f"{scratch}/sites.csv", "w", encoding="utf-8") as f:
        f.write(SITES_CSV)
    with open(f"{scratch}/limits.csv", "w", encoding="utf-8") as f:
        f.write(LIMITS_CSV)
    rows = {r["site"]: r for r in read_lookup_csv(spark, f"{scratch}/sites.csv", "monitoring_sites").collect()}
    assert rows["S1"]["web_text"] == '<p>spring fed, "cold" water</p>'
    assert rows["S1"]["region"] == "Tarn Hills / Coast"
    assert rows["S1"]["plot_notes"] is None and rows["S2"]["web_text"] is None
    (lim,) = read_lookup_csv(spark, f"{scratch}/limits.csv", "determinands").collect()
    assert lim["lower"] == pytest.approx(0.0001) and lim["upper"] == 5.6


def test_contributions_wide_and_back(spark):
    scores = spark.createDataFrame(
        [("N", "R", "S", 2014, 2016, 3, 26, 1.0, 2.0, 3.0, 70.0, p, float(-i)) for i, p in enumerate(
            ("Turbidity", "SINitrogen", "Phosphorus", "Ecoli", "pH", "Oxygen", "Temperature", "Ammonia", "Nitrate"))],
        "site_name string, region string, site string, year_start int, year_end int, n_group bigint, "
        "n_all_samples bigint, f1 double, f2 double, f3 double, wqi double, parameter string, contribution double",
    )
    (w,) = contributions_wide(scores).collect()
    assert (w["turbidity"], w["ph"], w["nitrate"]) == (0.0, -4.0, -8.0)
    long = index_long(scores, determinands(spark))
    assert long.count() == 10
    assert long.where(F.col("parameter") == "WQI").first()["value"] == 70.0


def test_band_thresholds(spark):
    got = sorted(r["threshold"] for r in band_thresholds(bands(spark)).collect())
    assert got == [45.0, 65.0, 80.0, 95.0]


def test_report_name_stamp():
    assert stamped_name("index_trend", dt.date(2016, 4, 1)) == "index_trend20160401"


def test_lookup_of_any_size(spark):
    rows = [(f"m{i}", f"p{i}") for i in range(20_000)]
    lookup = measurement_map(spark.createDataFrame(rows, "measurement string, parameter string"))
    facts = spark.createDataFrame([("m7",), ("m19999",), ("other",)], "measurement string")
    found = {r["measurement"]: r["parameter"] for r in facts.join(lookup, "measurement", "left").collect()}
    assert found == {"m7": "p7", "m19999": "p19999", "other": None}
