"""Guideline lookups and the per-test guideline check.

A test is one parameter of one sample.  It fails when its value lies
strictly outside the guideline limits, after any seasonal override of the
upper limit; a value on a limit passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.functions.parsing import parameter_label
from riverscore.schemas import SAMPLE_KEY


def determinand_labels(determinands: DataFrame) -> DataFrame:
    """Each determinand with its display label, limits and whether it is scored."""
    return determinands.select(
        "parameter",
        "measurement",
        parameter_label("public_name", "units").alias("label"),
        "lower",
        "upper",
        (F.col("lower").isNotNull() | F.col("upper").isNotNull()).alias("scored"),
    )


def measurement_list(determinands: DataFrame) -> DataFrame:
    """Distinct measurement names to request from the readings source."""
    return determinands.where(F.col("request_name").isNotNull()).select("request_name").distinct()


def guideline_table(determinands: DataFrame) -> DataFrame:
    """Parameters with at least one guideline limit."""
    return determinands.where(F.col("lower").isNotNull() | F.col("upper").isNotNull()).select(
        "parameter", "lower", "upper"
    )


def parameter_colours(determinands: DataFrame, index_colour: str = settings.INDEX_COLOUR) -> DataFrame:
    """Display colour of each charted series: the index, then each coloured parameter."""
    coloured = determinands.where(F.col("colour").isNotNull()).select(
        F.col("parameter").alias("series"), "colour"
    )
    index_row = determinands.sparkSession.range(1).select(
        F.lit(settings.INDEX_NAME).alias("series"), F.lit(index_colour).alias("colour")
    )
    return index_row.unionByName(coloured)


def display_guidelines(determinands: DataFrame) -> DataFrame:
    """Limits as drawn beside distributions: tiny lower limits and some upper limits hidden.

    No seasonal change applies here.
    """
    return determinands.select(
        "parameter",
        F.when(F.col("lower") >= F.lit(settings.DISPLAY_LOWER_MIN), F.col("lower")).alias("guide_lower"),
        F.when(~F.col("parameter").isin(*settings.DISPLAY_HIDE_UPPER), F.col("upper")).alias("guide_upper"),
    )


GUIDELINE_TEST_COLUMNS = SAMPLE_KEY + (
    "parameter",
    "value",
    "lower",
    "upper",
    "fail",
    "excursion",
    "infinite",
)


def guideline_tests(
    long: DataFrame,
    determinands: DataFrame,
    seasonal_limits: DataFrame | None = None,
) -> DataFrame:
    """Test each value against its guideline, giving failure and excursion.

    ``seasonal_limits`` rows replace a parameter's upper limit in months
    ``month_from``..``month_to`` inclusive; pass None for fixed limits only.
    ``fail`` is three-valued (NULL for a NULL value).  ``excursion`` is 0 on
    a pass, ``value/upper - 1`` above both limits, otherwise
    ``lower/value - 1``; it is NULL when a needed limit is missing.  A zero
    reading under a positive lower limit has an infinite excursion: it is
    stored as NULL with ``infinite`` true, so sums skip it while the flag
    still voids the scores that depend on it.
    """
    limits = determinands.select("parameter", "lower", "upper")
    tests = long.join(limits, "parameter", "left")
    if seasonal_limits is not None:
        rules = seasonal_limits.select(
            "parameter",
            F.col("month_from").alias("_from"),
            F.col("month_to").alias("_to"),
            F.col("upper").alias("_seasonal_upper"),
        )
        in_season = F.month("time").between(F.col("_from"), F.col("_to"))
        tests = tests.join(rules, "parameter", "left").withColumn(
            "upper", F.when(in_season, F.col("_seasonal_upper")).otherwise(F.col("upper"))
        )
    value, lower, upper = F.col("value"), F.col("lower"), F.col("upper")
    fail = (value < lower) | (value > upper)
    above = (value > lower) & (value > upper)
    excursion = (
        F.when(~fail, F.lit(0.0))
        .when(above, F.try_divide(value, upper) - 1)
        .when(~above, F.try_divide(lower, value) - 1)
    )
    infinite = F.coalesce(fail & ~above & (value == 0) & (lower != 0), F.lit(False))
    return tests.select(
        *SAMPLE_KEY,
        "parameter",
        "value",
        "lower",
        "upper",
        fail.alias("fail"),
        excursion.alias("excursion"),
        infinite.alias("infinite"),
    )
