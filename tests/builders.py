"""Small input tables built by the tests.

Sites, sample numbers and readings here are invented for the tests.  The
determinand lookup carries the programme's guideline values; its
measurement names are the parameter names themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from riverscore import schemas

# Guideline lookup: parameter, request name, measurement, public name, lower, upper, units, colour.
DETERMINANDS = [
    ("Turbidity", "Turbidity", "Turbidity", "Turbidity", 0.0001, 5.6, "NTU", "grey"),
    ("Nitrite", "Nitrite", "Nitrite", None, None, None, None, None),
    ("Phosphorus", "Phosphorus", "Phosphorus", "Phosphorus", 0.0001, 0.015, "mg/L", "teal"),
    ("Ecoli", "Ecoli", "Ecoli", "E. coli", 0.0001, 550.0, "E.coli/100mL", "red"),
    ("pH", "pH", "pH", "pH", 6.7, 7.8, None, "purple"),
    ("Oxygen", "Oxygen", "Oxygen", "Dissolved oxygen", 70.0, 300.0, "%", "blue"),
    ("Temperature", "Temperature", "Temperature", "Temperature", -10.0, 21.5, "deg C", "orange"),
    ("Ammonia", "Ammonia", "Ammonia", "Ammonia", 0.0001, 0.2, "mg/L", "pink"),
    ("Nitrate", "Nitrate", "Nitrate", "Nitrate", 0.0001, 2.4, "mg/L", "olive"),
    ("SINitrogen", None, None, "Soluble inorganic nitrogen", 0.0001, 0.165, "mg/L", "green"),
]

SEASONAL = [("Ammonia", 4, 10, 0.76)]

BANDS = [
    ("Poor", 0.0, 45.0),
    ("Marginal", 45.0, 65.0),
    ("Fair", 65.0, 80.0),
    ("Good", 80.0, 95.0),
    ("Excellent", 95.0, 100.0),
]

# A sample that passes every guideline.
CLEAN = {
    "Turbidity": 2,
    "Nitrite": 0.05,
    "Phosphorus": 0.01,
    "Ecoli": 100,
    "pH": 7.2,
    "Oxygen": 95,
    "Temperature": 15,
    "Ammonia": 0.02,
    "Nitrate": 0.5,
}


def determinands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DETERMINANDS, schemas.DETERMINANDS)


def seasonal(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SEASONAL, schemas.SEASONAL_LIMITS)


def bands(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BANDS, schemas.INDEX_BANDS)


def sites(spark: SparkSession, names=("S1",), region: str = "North") -> DataFrame:
    rows = [(s, f"{s} Stream", region, None, None) for s in names]
    return spark.createDataFrame(rows, schemas.MONITORING_SITES)


def exclusions(spark: SparkSession, ids=()) -> DataFrame:
    rows = [(i, "test", dt.datetime(2020, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, schemas.SAMPLE_EXCLUSIONS)


def sample_rows(site: str, when: dt.datetime, values: dict, sample_id: str | None = None, **extra) -> list[tuple]:
    """Observation rows of one sample: one reading per parameter in ``values``.

    A value of None leaves the reading out; a string is delivered as is.
    """
    sid = sample_id if sample_id is not None else f"{site}-{when:%Y%m%d%H%M}"
    project = extra.get("project", "SW SoE")
    quality = extra.get("quality", "600")
    received = extra.get("received_at", when + dt.timedelta(days=1))
    rows = []
    for parameter, value in values.items():
        if value is None:
            continue
        text = value if isinstance(value, str) else repr(float(value))
        rows.append((site, when, parameter, text, quality, None, project, sid, received))
    return rows


def sample(site: str, when: dt.datetime, sample_id: str | None = None, **changes) -> list[tuple]:
    """A clean sample with some values changed (None removes a reading)."""
    values = dict(CLEAN)
    values.update(changes)
    return sample_rows(site, when, values, sample_id)


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)
