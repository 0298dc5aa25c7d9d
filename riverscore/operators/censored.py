"""Summaries of measurements that are often too small to be measured.

A laboratory reports such a value as '<0.005': it lies below the detection limit,
but nobody knows where.  Taking it at face value makes averages too high.  The
product-limit estimate places each such value among the smaller ones in
the shares that the measured values suggest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverscore.schemas import SITE_KEY

# Probabilities nearer than this are equal: they are products of many fractions.
TOLERANCE = 1e-9

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def censored_summaries(readings: DataFrame) -> DataFrame:
    """Mean and quartiles per site and parameter by the product-limit estimate.

    Takes readings with a ``value`` and ``below``: whether the value is a limit
    that the true one lies below.  With ``d`` measured readings of a value and
    ``n`` readings up to it, the share of values below it is the product of
    ``1 - d/n`` over that value and all greater ones.  A quartile that lies among the
    values below the smallest measured one is NULL.  In the mean, those
    count as the smallest value of all.

    Readings are counted per distinct value first, partially in the tasks that
    read them, so a site with a great many readings is one row per value here.
    """
    series = [*SITE_KEY, "parameter"]
    counts = readings.groupBy(*series, "value").agg(
        F.count("*").alias("_n"), F.count_if(~F.col("below")).alias("_detected")
    )
    everything = Window.partitionBy(*series)
    greater = everything.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = F.sum("_n").over(everything) - F.coalesce(F.sum("_n").over(greater), F.lit(0))
    hazard = F.col("_detected") / F.col("_up_to")
    # The logarithm of the smallest value's factor may not exist; no other value needs it.
    share = F.exp(F.coalesce(F.sum(F.log1p(-hazard)).over(greater), F.lit(0.0)))
    steps = counts.withColumn("_up_to", up_to).withColumn("_share", share).withColumn("_step", F.col("_share") * hazard)
    measured = F.col("_detected") > 0
    summed = steps.groupBy(*series).agg(
        F.sum("_n").alias("n"),
        (F.sum("_n") - F.sum("_detected")).alias("n_below"),
        F.min("value").alias("_least"),
        F.min(F.when(measured, F.col("_share") - F.col("_step"))).alias("_rest"),
        F.sum(F.when(measured, F.col("value") * F.col("_step"))).alias("_sum"),
        *[F.min(F.when(measured & (F.col("_share") >= p - TOLERANCE), F.col("value"))).alias(f"_{q}") for q, p in QUARTILES.items()],
    )
    return summed.select(
        *series,
        "n",
        "n_below",
        # The last digits depend on the order in which the rows were summed.
        F.round(F.col("_sum") + F.col("_least") * F.col("_rest"), 12).alias("mean"),
        *[F.when(F.col("_rest") < p - TOLERANCE, F.col(f"_{q}")).alias(q) for q, p in QUARTILES.items()],
    )
