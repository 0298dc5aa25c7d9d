"""Collections, archived series and site metadata."""

from __future__ import annotations

import datetime as dt

import pytest

from riverscore import schemas
from riverscore.operators.collections import (
    collection_empty_sites,
    collection_members,
    collection_scan,
    collection_wide,
    series_to_rows,
    site_enrich,
)

from builders import determinands, observations, sites

D = dt.datetime


def test_collection_selects_every_combination(spark):
    coll = spark.createDataFrame(
        [("C", "north", "pH"), ("C", "south", "Turbidity"), ("C", "south", "Turbidity"), ("D", "east", "pH")],
        schemas.COLLECTIONS,
    )
    members = {(r["member_kind"], r["member"]) for r in collection_members(coll, "C").collect()}
    assert members == {("site", "north"), ("site", "south"), ("measurement", "pH"), ("measurement", "Turbidity")}
    t = D(2016, 1, 1)
    rows = [(s, t, m, "<1.5", "600", None, p, None, t) for s in ("north", "south", "east") for m in ("pH", "Turbidity", "Ecoli") for p in ("SW SoE",)]
    obs = observations(spark, rows)
    scanned = collection_scan(obs, coll, "C")
    assert {(r["site"], r["measurement"]) for r in scanned.collect()} == {
        ("north", "pH"), ("north", "Turbidity"), ("south", "pH"), ("south", "Turbidity")}
    assert collection_scan(obs, coll, "C", project="Other").count() == 0
    assert collection_scan(obs, coll, "C", start=D(2016, 1, 2)).count() == 0
    catalog = spark.createDataFrame([("north", " 1600000.5 ", "unknown")], schemas.SITE_CATALOG)
    wide = {r["site"]: r for r in collection_wide(scanned, determinands(spark), catalog).collect()}
    assert wide["north"]["ph"] == 1.5 and wide["north"]["turbidity"] == 1.5 and wide["north"]["ecoli"] is None
    assert wide["north"]["easting"] == 1600000.5 and wide["north"]["northing"] is None
    assert wide["south"]["easting"] is None
    assert collection_empty_sites(scanned, coll, "C").count() == 0


def test_collection_wide_fails_on_repeated_reading(spark):
    t = D(2016, 1, 1)
    rows = [("north", t, "pH", "7", "600", None, "A", None, t), ("north", t, "pH", "7.1", "600", None, "B", None, t)]
    catalog = spark.createDataFrame([], schemas.SITE_CATALOG)
    with pytest.raises(Exception, match="repeated pH reading"):
        collection_wide(observations(spark, rows), determinands(spark), catalog).collect()


def test_series_to_rows(spark):
    t1, t2 = D(2016, 1, 1), D(2016, 1, 2)
    series = spark.createDataFrame(
        [("s", "pH", [t1, t1, t2], ["<0.005", "<<0.5", "n/a"]), ("s", "Ecoli", [t2], [">>10"])],
        schemas.SERIES,
    )
    got = sorted((r["measurement"], r["pos"], r["time"], r["value"]) for r in series_to_rows(series).collect())
    assert got == [("Ecoli", 1, t2, 10.0), ("pH", 1, t1, 0.005), ("pH", 2, t1, 0.5), ("pH", 3, t2, None)]


def test_site_enrich(spark):
    catalog = spark.createDataFrame(
        [("S1", " 0 ", ""), ("S2", "-", None), ("S9", "1", "2")], schemas.SITE_CATALOG
    )
    got = {r["site"]: r for r in site_enrich(sites(spark, ("S1", "S2", "S3")), catalog).collect()}
    assert set(got) == {"S1", "S2", "S3"}
    assert (got["S1"]["easting"], got["S1"]["northing"], got["S1"]["in_catalog"]) == (0.0, None, True)
    assert (got["S2"]["easting"], got["S2"]["in_catalog"]) == (None, True)
    assert got["S3"]["in_catalog"] is False


def test_empty_sites_with_one_dominant_site(spark):
    from riverscore.operators.readings import empty_sites

    # Made-up readings: site A holds almost every row, B one reading, C and D none.
    rows = [("A", D(2016, 1, 1) + dt.timedelta(hours=h), "pH", "7", "600", None, "P1", None, D(2016, 2, 1))
            for h in range(300)]
    rows.append(("B", D(2016, 1, 1), "pH", None, "600", None, "P1", "b1", D(2016, 2, 1)))
    scanned = observations(spark, rows).repartition(7)
    listed = sites(spark, names=("A", "B", "C", "D"))
    got = sorted(r["site"] for r in empty_sites(listed, scanned).collect())
    assert got == ["C", "D"]
    assert empty_sites(listed, scanned).columns == ["site", "site_name", "region"]


def test_archived_readings_fill_only_what_was_never_delivered(spark):
    from riverscore.operators.collections import archive_backfill
    from riverscore.operators.deliveries import current_readings

    first, second, third = (dt.datetime(2010, month, 1) for month in (1, 2, 3))
    received = dt.datetime(2010, 6, 1)
    log = spark.createDataFrame(
        [
            ("a", first, "pH", "7.1", "600", None, "Other", "id1", received),
            ("a", first, "pH", "7.2", "600", None, "Other", "id1", received + dt.timedelta(days=1)),
            ("b", first, "pH", None, None, None, None, None, received),
        ],
        schemas.OBSERVATIONS,
    )
    series = spark.createDataFrame(
        [
            # The first time was delivered, whatever its project; the second is given twice, and its last value counts.
            ("a", "pH", [first, second, second, None], ["6.0", "<5", "<6", "9"]),
            ("a", "Nitrate", [first], ["0.2"]),
            ("b", "pH", [first, third], ["8.0", None]),
            ("c", "pH", [], []),
        ],
        schemas.SERIES,
    )
    found = archive_backfill(current_readings(log), log, series)
    columns = ("site", "time", "measurement", "raw_value", "project", "sample_id", "source")
    assert sorted((tuple(row[c] for c in columns) for row in found.collect()), key=str) == sorted(
        [
            ("a", first, "pH", "7.2", "Other", "id1", "delivery"),
            ("b", first, "pH", None, None, None, "delivery"),
            ("a", second, "pH", "<6", None, None, "archive"),
            ("a", first, "Nitrate", "0.2", None, None, "archive"),
            ("b", third, "pH", None, None, None, "archive"),
        ],
        key=str,
    )
