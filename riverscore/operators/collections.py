"""Named collections of sites and measurements, and archived series.

A collection names sites and measurements; reading it selects **every**
member site with **every** member measurement, not only the listed pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.functions.parsing import parse_decimal, strip_all_censors
from riverscore.operators.readings import measurement_map, time_range

COLLECTION_PARAMETERS = (
    "Turbidity",
    "Nitrite",
    "Phosphorus",
    "Ecoli",
    "pH",
    "Oxygen",
    "Temperature",
    "Ammonia",
    "Nitrate",
)


def _members(collections: DataFrame, collection: str) -> DataFrame:
    return collections.where(F.col("collection") == F.lit(collection))


def collection_members(collections: DataFrame, collection: str) -> DataFrame:
    """Distinct member sites and distinct member measurements of a collection."""
    rows = _members(collections, collection)
    sites = rows.select(F.lit("site").alias("member_kind"), F.col("site").alias("member"))
    measurements = rows.select(F.lit("measurement").alias("member_kind"), F.col("measurement").alias("member"))
    return sites.unionByName(measurements).distinct()


def collection_scan(
    current: DataFrame,
    collections: DataFrame,
    collection: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    project: str | None = None,
) -> DataFrame:
    """Current readings of every member site with every member measurement.

    Sites and measurements are two separate semi joins against the member
    rows (repeats change nothing in a semi join), so the selection is every
    combination of the member sets without materialising it.  Optional half-open period and exact project.
    """
    rows = _members(collections, collection)
    sites = rows.select("site")
    measurements = rows.select("measurement")
    df = time_range(current, start, end)
    if project is not None:
        df = df.where(F.col("project") == F.lit(project))
    return df.join(sites, "site", "left_semi").join(measurements, "measurement", "left_semi").select(*current.columns)


def parse_coordinates(catalog: DataFrame) -> DataFrame:
    """Site catalogue with grid coordinates parsed: trimmed decimal text, else NULL."""
    return catalog.select(
        "site",
        parse_decimal("easting").alias("easting"),
        parse_decimal("northing").alias("northing"),
    )


def site_enrich(sites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Listed sites with their catalogue coordinates; unlisted catalogue rows are absent."""
    coords = parse_coordinates(catalog).withColumn("_in", F.lit(True))
    return sites.join(coords, "site", "left").select(
        "site",
        "site_name",
        "region",
        "easting",
        "northing",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
    )


def collection_wide(
    scanned: DataFrame,
    determinands: DataFrame,
    catalog: DataFrame,
    parameters: tuple[str, ...] = COLLECTION_PARAMETERS,
) -> DataFrame:
    """A collection's readings as one row per site and time, one column per parameter.

    Values have every censoring mark removed.  Aligning the series of a site
    is one aggregation on (site, time) with a conditional value per
    parameter, which equals a chain of full outer joins on time without
    running one join per series.  A site, time and parameter with several
    readings fails the job, naming them.
    """
    readings = scanned.join(measurement_map(determinands), "measurement", "inner").withColumn("value", strip_all_censors("raw_value"))

    def cell(p: str):
        hit = F.col("parameter") == F.lit(p)
        message = F.concat(
            F.lit(f"repeated {p} reading: site="),
            F.col("site"),
            F.lit(", time="),
            F.col("time").cast("string"),
        )
        return F.when(F.count_if(hit) > 1, F.raise_error(message)).otherwise(F.max(F.when(hit, F.col("value"))))

    wide = readings.groupBy("site", "time").agg(*[cell(p).alias(settings.wide_column(p)) for p in parameters])
    coords = parse_coordinates(catalog)
    return wide.join(coords, "site", "left").select(
        "site", "time", "easting", "northing", *[settings.wide_column(p) for p in parameters]
    )


def collection_empty_sites(scanned: DataFrame, collections: DataFrame, collection: str) -> DataFrame:
    """Member sites of a collection with no reading in the scan.

    As in :func:`riverscore.operators.readings.empty_sites`, the readings
    are reduced to distinct sites before the join.
    """
    sites = _members(collections, collection).select("site").distinct()
    return sites.join(scanned.select("site").distinct(), "site", "left_anti")


def series_to_rows(series: DataFrame) -> DataFrame:
    """Archived series (lists of times and value texts) as numeric rows.

    One row per list position, 1-based; every censoring mark is removed
    before parsing.  ``posexplode`` over zipped lists runs per row, so a
    long series is split across tasks only by its row, never collected.
    """
    return series.select(
        "site",
        "measurement",
        F.posexplode(F.arrays_zip("times", "values")).alias("_i", "_e"),
    ).select(
        "site",
        "measurement",
        (F.col("_i") + 1).cast("int").alias("pos"),
        F.col("_e.times").alias("time"),
        strip_all_censors(F.col("_e.values")).alias("value"),
    )


def series_value_texts(series: DataFrame) -> DataFrame:
    """Distinct value texts of archived series with their parsed numbers."""
    return (
        series.select(F.explode("values").alias("raw_value"))
        .distinct()
        .select("raw_value", strip_all_censors("raw_value").alias("value"))
    )


def archive_backfill(current: DataFrame, observations: DataFrame, series: DataFrame) -> DataFrame:
    """Current readings, and the archived readings that were never delivered.

    Any delivery of the same site, time and measurement wins over the
    archive, whatever its project or sample.  Where an archived series
    repeats a time, its last value counts.  Archived texts stay as they are.
    """
    reading = ["site", "time", "measurement"]
    archived = (
        series.select("site", "measurement", F.posexplode(F.arrays_zip("times", "values")).alias("_i", "_e"))
        .select("site", "measurement", "_i", F.col("_e.times").alias("time"), F.col("_e.values").alias("raw_value"))
        .where(F.col("time").isNotNull())
        .groupBy(*reading)
        .agg(F.max(F.struct("_i", "raw_value"))["raw_value"].alias("raw_value"))
    )
    missing = archived.join(observations.select(*reading).distinct(), reading, "left_anti")
    return current.withColumn("source", F.lit("delivery")).unionByName(
        missing.withColumn("source", F.lit("archive")), allowMissingColumns=True
    )
