"""Summaries of scored windows and sampling for regions, sites and the public map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore import settings


def region_lost_points(
    contributions: DataFrame, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """Mean index points that each parameter cost the sites of a region, per window end year.

    Takes one row per site window with a column per parameter.  Windows with
    a full score count with no loss; others without contributions don't
    count.  Every site weighs the same.
    """
    columns = [settings.wide_column(p) for p in parameters]
    full = F.col("wqi") == F.lit(100.0)
    defined = F.lit(True)
    for column in columns:
        defined = defined & F.col(column).isNotNull()
    lost = [F.avg(F.when(full, F.lit(0.0)).otherwise(-F.col(c))).alias(c) for c in columns]
    means = (
        contributions.where(F.coalesce(full, F.lit(False)) | (F.col("wqi").isNotNull() & defined))
        .groupBy("region", "year_end")
        .agg(F.count("*").alias("n_sites"), *lost)
    )
    named = [F.col(c).alias(p) for c, p in zip(columns, parameters)]
    return means.unpivot(["region", "year_end", "n_sites"], named, "parameter", "mean_lost").select(
        "region", "year_end", "parameter", "n_sites", "mean_lost"
    )


def sampling_gaps(samples: DataFrame) -> DataFrame:
    """Unbroken runs of months without a sample, between a site's first and last one.

    A site has one row per sampled month before the window function, so the
    rows of a site stay few however dense its sampling is.
    """
    site = ["site_name", "region", "site"]
    months = samples.select(*site, (F.year("time") * 12 + F.month("time") - 1).alias("_month")).distinct()
    before = F.lag("_month").over(Window.partitionBy(*site).orderBy("_month"))

    def first_day(month: str) -> Column:
        return F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))

    return (
        months.withColumn("_before", before)
        .where(F.col("_month") > F.col("_before") + 1)
        .select(*site, (F.col("_before") + 1).alias("_from"), (F.col("_month") - 1).alias("_to"))
        .select(
            *site,
            first_day("_from").alias("gap_start"),
            first_day("_to").alias("gap_end"),
            (F.col("_to") - F.col("_from") + 1).cast("int").alias("n_months"),
        )
    )


def site_map_feed(sites: DataFrame, places: DataFrame, rated: DataFrame) -> DataFrame:
    """Every listed site with its place, captions and latest window.

    ``rated`` has the index, band and completeness of each site window.  The
    latest window counts even if it has no index; sites without windows stay.
    """
    shown = ("year_start", "year_end", "n_group", "wqi", "band", "complete")
    latest = rated.groupBy("site").agg(F.max_by(F.struct(*shown), "year_end").alias("_latest"))
    return (
        sites.join(places.select("site", "easting", "northing"), "site", "left")
        .join(latest, "site", "left")
        .select(
            "site",
            "site_name",
            "region",
            "easting",
            "northing",
            "web_text",
            "plot_notes",
            *[F.col(f"_latest.{name}").alias(name) for name in shown],
        )
    )
