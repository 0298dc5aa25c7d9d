"""Typed readings of the monitoring programme, and audits of the log.

Site and determinand lookups are joined by equality on exact text.  How to
join is left to Spark's size estimate (``spark.sql.autoBroadcastJoinThreshold``)
and adaptive execution: a small lookup is broadcast, a large one is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.functions.parsing import (
    in_programme,
    parse_censored,
    parse_quality_code,
    passes_quality,
)

TYPED_COLUMNS = (
    "site_name",
    "region",
    "site",
    "time",
    "project",
    "sample_id",
    "measurement",
    "parameter",
    "value",
    "quality",
    "qa_comment",
)


def _site_names(sites: DataFrame) -> DataFrame:
    return sites.select("site", "site_name", "region")


def measurement_map(determinands: DataFrame) -> DataFrame:
    """Response measurement name to short parameter name."""
    return determinands.where(F.col("measurement").isNotNull()).select("measurement", "parameter")


def programme_readings(
    current: DataFrame,
    determinands: DataFrame,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
) -> DataFrame:
    """Parse, map and filter current readings, before any site lookup.

    Narrow operations only, so the partitioning of the merged deliveries
    is kept for the pivot into samples.
    """
    return (
        current.join(measurement_map(determinands), "measurement", "left")
        .withColumn("value", parse_censored("raw_value"))
        .withColumn("quality", parse_quality_code("raw_quality"))
        .where(in_programme("project", programme) & passes_quality("quality", min_quality))
    )


def typed_readings(
    current: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
) -> DataFrame:
    """Type, map and filter current readings into readings of the programme.

    Keeps readings of listed sites (attaching site name and region), parses
    the value (first censoring mark removed) and the quality code, maps the
    measurement to its parameter (NULL when unmapped), and keeps the
    programme's readings and those with no programme, with a passing or
    missing quality code.
    """
    readings = programme_readings(current, determinands, programme, min_quality)
    return readings.join(_site_names(sites), "site", "inner").select(*TYPED_COLUMNS)


def time_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Half-open period filter ``start <= time < end``; None is unbounded.

    Bounds are timestamp literals, so the filter reaches the Parquet scan.
    """
    if start is not None:
        df = df.where(F.col("time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("time") < F.lit(end).cast("timestamp_ntz"))
    return df


def observations_scan(
    current: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    start: dt.datetime | None = settings.HISTORY_START,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Current readings of the listed sites and requested measurements in a period.

    Nothing is parsed and no programme or quality filter applies; site
    name and region are attached.
    """
    wanted = determinands.where(F.col("measurement").isNotNull()).select("measurement")
    return (
        time_range(current, start, end)
        .join(wanted, "measurement", "left_semi")
        .join(_site_names(sites), "site", "inner")
        .select(
            "site_name",
            "region",
            "site",
            "time",
            "measurement",
            "raw_value",
            "raw_quality",
            "qa_comment",
            "project",
            "sample_id",
        )
    )


def empty_sites(sites: DataFrame, scanned: DataFrame) -> DataFrame:
    """Listed sites with no reading in a scan (the scan's period and measurements).

    The readings are reduced to their distinct sites first, combined in the
    tasks that read them, so a site holding a large share of all readings
    reaches the join as a handful of rows.
    """
    seen = scanned.select("site").distinct()
    return sites.join(seen, "site", "left_anti").select("site", "site_name", "region")


QUARANTINE_REASONS = (
    "site_not_listed",
    "project_excluded",
    "quality_below_minimum",
    "measurement_unmapped",
    "value_unparsed",
)


def first_faults(
    current: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
) -> DataFrame:
    """Add ``reason``: the first check that a current reading fails, NULL if none.

    Checks in order: site not listed, project excluded, quality below the
    minimum, measurement unmapped, value present but unparsable.  The first
    three are exactly the readings that :func:`typed_readings` drops.
    """
    listed = sites.select("site").distinct().withColumn("_listed", F.lit(True))
    mapped = measurement_map(determinands).select("measurement").distinct().withColumn("_mapped", F.lit(True))
    quality = parse_quality_code("raw_quality")
    reason = (
        F.when(F.col("_listed").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(~in_programme("project", programme), F.lit(QUARANTINE_REASONS[1]))
        .when(~passes_quality(quality, min_quality), F.lit(QUARANTINE_REASONS[2]))
        .when(F.col("_mapped").isNull(), F.lit(QUARANTINE_REASONS[3]))
        .when(F.col("raw_value").isNotNull() & parse_censored("raw_value").isNull(), F.lit(QUARANTINE_REASONS[4]))
    )
    return (
        current.join(listed, "site", "left").join(mapped, "measurement", "left").withColumn("reason", reason).drop("_listed", "_mapped")
    )


def quarantine_readings(
    current: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
) -> DataFrame:
    """Current readings that cannot feed the index, each with its first failed check."""
    return (
        first_faults(current, sites, determinands, programme, min_quality)
        .where(F.col("reason").isNotNull())
        .select("site", "time", "measurement", "project", "sample_id", "raw_value", "raw_quality", "reason")
    )


def split_samples(typed: DataFrame) -> DataFrame:
    """Site visits whose readings carry several sample keys (project, sample_id).

    Such readings stay separate samples, so a derived parameter needs its
    inputs under one key.  Counted in two aggregation levels instead of a
    distinct aggregate, so each level partially aggregates before its shuffle.
    """
    per_key = typed.groupBy("site", "time", "project", "sample_id").agg(
        F.count("*").alias("_n"),
    )
    return (
        per_key.groupBy("site", "time")
        .agg(
            F.count("*").alias("n_samples"),
            F.sum("_n").alias("n_readings"),
            F.bool_or(F.col("sample_id").isNull()).alias("has_null_sample_id"),
        )
        .where(F.col("n_samples") > 1)
        .select(
            "site",
            "time",
            F.col("n_samples").cast("bigint"),
            F.col("n_readings").cast("bigint"),
            "has_null_sample_id",
        )
    )
