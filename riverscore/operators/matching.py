"""Likely meanings of measurement names that the lookup doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverscore.schemas import READING_KEY


def _plain(name: Column) -> Column:
    """Lower case, without outer white space, and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def measurement_matches(observations: DataFrame, determinands: DataFrame, least: float = 0.6) -> DataFrame:
    """Propose a parameter for each measurement name that isn't in the lookup.

    A name gets the parameter of the most similar name in the lookup, if the
    edit distance leaves ``least`` of the longer one.  ``n_readings`` counts the current
    readings that stay unused because of it.  Each distinct name is compared with the
    lookup's few names, which come as a single value; readings aren't.
    """
    known = determinands.where(F.col("measurement").isNotNull()).select("measurement")
    unknown = (
        observations.select(*READING_KEY)
        .join(known, "measurement", "left_anti")
        .distinct()
        .groupBy("measurement")
        .agg(F.count("*").alias("n_readings"))
    )
    names = determinands.select("parameter", F.explode(F.array("measurement", "request_name", "public_name")).alias("name"))
    listed = names.where("name IS NOT NULL").agg(F.collect_set(F.struct("parameter", _plain(F.col("name")).alias("name")))).scalar()

    def candidate(of: Column) -> Column:
        longer = F.greatest(F.length("_name"), F.length(of["name"]))
        distance = F.levenshtein(F.col("_name"), of["name"])
        # The farthest goes last, and of equally near ones the first parameter wins.
        return F.struct((-F.when(longer == 0, 1.0).otherwise(1 - distance / longer)).alias("far"), of["parameter"].alias("parameter"))

    best = F.array_min(F.transform("_listed", candidate))
    near = F.col("_best.far") <= -least
    return (
        unknown.withColumns({"_name": _plain(F.col("measurement")), "_listed": listed})
        .withColumn("_best", best)
        .select(
            "measurement",
            "n_readings",
            F.when(near, F.col("_best.parameter")).alias("parameter"),
            F.when(near, -F.col("_best.far")).alias("similarity"),
        )
    )
