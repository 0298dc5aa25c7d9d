"""What became of every delivered row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore.operators.readings import first_faults
from riverscore.operators.samples import listed_sample
from riverscore.schemas import READING_KEY


def delivery_accounts(
    observations: DataFrame, sites: DataFrame, determinands: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Count the delivered rows by calendar year and fate.

    A row is ``repeated`` if it copies another, ``superseded`` if the reading was delivered
    again later, dropped for the reason that its quarantine gives, ``value_missing``,
    ``sample_excluded``, or ``used`` for the index.  The counts add up to the whole log.

    Copies are counted in the tasks that read them.  All rows of a reading share its
    year, so only the reading's latest delivery has to be looked at.
    """
    delivered = observations.groupBy(*READING_KEY, "received_at").agg(
        F.count("*").alias("_copies"), F.max(F.struct("raw_value", "raw_quality")).alias("_row")
    )
    readings = delivered.groupBy(*READING_KEY).agg(
        (F.sum("_copies") - F.count("*")).alias("repeated"),
        (F.count("*") - 1).alias("superseded"),
        F.max(F.struct("received_at", "_row"))["_row"].alias("_row"),
    )
    current = readings.select(*READING_KEY, "repeated", "superseded", "_row.*")
    excluded = exclusions.where(F.col("sample_id").isNotNull()).select(F.col("sample_id").alias("_listed_id")).distinct()
    judged = first_faults(current, sites, determinands)
    judged = judged.join(excluded, listed_sample(judged, "_listed_id"), "left")
    fate = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("raw_value").isNull(), "value_missing")
        .when(F.col("_listed_id").isNotNull(), "sample_excluded")
        .otherwise("used")
    )
    counts = judged.groupBy(F.year("time").alias("year"), fate.alias("_fate")).agg(
        F.count("*").alias("_n"), F.sum("repeated").alias("repeated"), F.sum("superseded").alias("superseded")
    )
    fates = [F.struct(F.col("_fate").alias("fate"), F.col("_n").alias("n"))]
    fates += [F.struct(F.lit(c).alias("fate"), F.col(c).alias("n")) for c in ("repeated", "superseded")]
    return (
        counts.select("year", F.inline(F.array(*fates)))
        .groupBy("year", "fate")
        .agg(F.sum("n").alias("n_rows"))
        .where("n_rows > 0")
    )
