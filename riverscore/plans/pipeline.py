"""The scoring pipeline as one composable plan.

``build`` wires the operators from the raw delivery log to the published
index.  Every stage is a lazy DataFrame, so callers pick the outputs they
need and Catalyst prunes the rest; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riverscore import settings
from riverscore.operators.deliveries import current_readings
from riverscore.operators.guidelines import guideline_tests
from riverscore.operators.publish import index_long
from riverscore.operators.readings import programme_readings, time_range, typed_readings
from riverscore.operators.samples import exclude_samples, gather_site_years, samples_long, samples_of_log, samples_wide
from riverscore.operators.scoring import score_sites
from riverscore.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """The five raw tables the index is built from."""

    observations: DataFrame
    sites: DataFrame
    determinands: DataFrame
    seasonal_limits: DataFrame
    exclusions: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the raw tables of ``data_dir`` with their declared schemas."""
    return Inputs(
        observations=read_table(spark, data_dir, "observations"),
        sites=read_table(spark, data_dir, "monitoring_sites"),
        determinands=read_table(spark, data_dir, "determinands"),
        seasonal_limits=read_table(spark, data_dir, "seasonal_limits"),
        exclusions=read_table(spark, data_dir, "sample_exclusions"),
    )


@dataclass(frozen=True)
class Stages:
    """Every intermediate table of one pipeline run (all lazy).

    ``gathered`` has the same rows as ``tests``, arranged for totals per site and year.
    """

    current: DataFrame
    typed: DataFrame
    wide: DataFrame
    kept: DataFrame
    long: DataFrame
    tests: DataFrame
    gathered: DataFrame
    scores: DataFrame
    index: DataFrame


def build(
    inputs: Inputs,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    window_years: int = settings.WINDOW_YEARS,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    seasonal: bool = True,
) -> Stages:
    """Wire the pipeline: deliveries -> readings -> samples -> tests -> scores -> index.

    The period bounds apply to the sample time before the merge, so they
    are pushed to the observations scan.
    """
    log = time_range(inputs.observations, start, end)
    return score_from_current(
        current_readings(log),
        inputs,
        programme,
        min_quality,
        window_years,
        parameters,
        seasonal,
        wide=samples_of_log(log, inputs.sites, inputs.determinands, programme, min_quality, parameters),
    )


def score_from_current(
    current: DataFrame,
    inputs: Inputs,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
    window_years: int = settings.WINDOW_YEARS,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    seasonal: bool = True,
    wide: DataFrame | None = None,
) -> Stages:
    """The pipeline from an already merged current-readings table.

    ``typed`` is the published typed-readings table; the samples are pivoted
    from the same readings before the site lookup (see
    :func:`riverscore.operators.samples.samples_wide`), unless ``wide`` has them.
    """
    typed = typed_readings(current, inputs.sites, inputs.determinands, programme, min_quality)
    if wide is None:
        readings = programme_readings(current, inputs.determinands, programme, min_quality)
        wide = samples_wide(readings, parameters, sites=inputs.sites)
    kept = exclude_samples(wide, inputs.exclusions)
    long = samples_long(wide, inputs.exclusions, inputs.determinands, parameters)
    limits = inputs.seasonal_limits if seasonal else None
    tests = guideline_tests(long, inputs.determinands, limits)
    by_year = samples_long(gather_site_years(wide), inputs.exclusions, inputs.determinands, parameters)
    gathered = guideline_tests(by_year, inputs.determinands, limits)
    scores = score_sites(gathered, len(parameters), window_years)
    index = index_long(scores, inputs.determinands, parameters)
    return Stages(current, typed, wide, kept, long, tests, gathered, scores, index)
