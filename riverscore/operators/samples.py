"""Readings pivoted into samples, and samples unpivoted into tests.

A sample is the set of readings of one site visit under one programme and
sample number: the sample key (site_name, region, site, time, project,
sample_id), NULL equal to NULL.  Readings at one time under a different
project or sample number are different samples and never combine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.functions.parsing import in_programme, parameter_label, parse_censored, parse_quality_code, passes_quality
from riverscore.schemas import SAMPLE_KEY

# The sample key before the site's names are attached.
_VISIT = ("site", "time", "project", "sample_id")


def _measured(parameters: Sequence[str], derived: str, derived_from: Sequence[str]) -> list[str]:
    """Parameters read from the pivot: the scored ones that are measured,
    plus the inputs of the derived one."""
    out = [p for p in parameters if p != derived]
    out += [p for p in derived_from if p not in out]
    return out


def _sample_name() -> Column:
    """The sample key as text, for error messages."""
    return F.concat_ws(
        ", ",
        F.concat(F.lit("site="), F.coalesce(F.col("site"), F.lit("NULL"))),
        F.concat(F.lit("time="), F.coalesce(F.col("time").cast("string"), F.lit("NULL"))),
        F.concat(F.lit("project="), F.coalesce(F.col("project"), F.lit("NULL"))),
        F.concat(F.lit("sample_id="), F.coalesce(F.col("sample_id"), F.lit("NULL"))),
    )


def _pivot_cell(parameter: str, sample_name: Column, hit: Column | None = None, value: Column | None = None) -> Column:
    """Value of the sample's reading of one parameter; fails on a repeated reading.

    The check sits inside the value expression so it cannot be pruned away.
    """
    hit = F.col("parameter") == F.lit(parameter) if hit is None else hit
    message = F.concat(F.lit(f"repeated {parameter} reading in sample: "), sample_name)
    return F.when(F.count_if(hit) > 1, F.raise_error(message)).otherwise(
        F.max(F.when(hit, F.col("value") if value is None else value))
    )


def samples_wide(
    typed: DataFrame,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    derived: str = settings.DERIVED_PARAMETER,
    derived_from: Sequence[str] = settings.DERIVED_FROM,
    sites: DataFrame | None = None,
) -> DataFrame:
    """One row per sample with one column per scored parameter.

    The pivot is written as one conditional aggregate per parameter over a
    single ``groupBy`` of the sample key, which Spark plans as one hash
    aggregate (a ``pivot`` with listed values plans two).  A sample exists
    when it has any typed reading, even one with no parameter or value.  The
    derived parameter is the sum of its inputs, NULL when either is NULL;
    its inputs that are not scored are not output.

    With ``sites``, ``typed`` holds readings without site names (see
    :func:`riverscore.operators.readings.programme_readings`): the pivot
    groups on (site, time, project, sample_id) and the listed sites' names
    are attached to the much smaller sample rows afterwards.  Whatever join
    strategy the site list gets, readings are then never re-partitioned by
    site, so a site holding a large share of the readings never lands its
    pivot in one task.
    """
    measured = _measured(parameters, derived, derived_from)
    name = _sample_name()
    pivot = typed.groupBy(*(SAMPLE_KEY if sites is None else _VISIT)).agg(
        *[_pivot_cell(p, name).alias(settings.wide_column(p)) for p in measured]
    )
    return _finished(pivot, parameters, derived, derived_from, sites)


def _finished(
    pivot: DataFrame, parameters: Sequence[str], derived: str, derived_from: Sequence[str], sites: DataFrame | None
) -> DataFrame:
    """Pivoted samples with the sites' names and the derived parameter."""
    if sites is not None:
        pivot = pivot.join(sites.select("site", "site_name", "region"), "site", "inner")
    left, right = (settings.wide_column(p) for p in derived_from)
    pivot = pivot.withColumn(settings.wide_column(derived), F.col(left) + F.col(right))
    return pivot.select(*SAMPLE_KEY, *[settings.wide_column(p) for p in parameters])


def samples_of_log(
    log: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    derived: str = settings.DERIVED_PARAMETER,
    derived_from: Sequence[str] = settings.DERIVED_FROM,
) -> DataFrame:
    """:func:`samples_wide` straight from the delivery log.

    Merging the log into current readings first would sort and shuffle every reading.
    Here each task combines its deliveries into one row per sample, which holds
    the latest delivery of each parameter, and only these rows are sorted or shuffled.
    """
    measured = _measured(parameters, derived, derived_from)
    latest = _latest_cells(log, determinands, programme, min_quality, measured, {"": None})
    return _finished(_joined_cells(latest, measured), parameters, derived, derived_from, sites)


def samples_then_and_now(
    log: DataFrame,
    sites: DataFrame,
    determinands: DataFrame,
    known_at: dt.datetime,
    programme: str = settings.PROGRAMME,
    min_quality: int = settings.MIN_QUALITY,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
    derived: str = settings.DERIVED_PARAMETER,
    derived_from: Sequence[str] = settings.DERIVED_FROM,
) -> tuple[DataFrame, DataFrame]:
    """The samples as known before a moment, and as they are now.

    One aggregate over the log finds both.  Each side takes its own from the same
    rows, so Spark reads, combines and shuffles the log once for both.
    """
    measured = _measured(parameters, derived, derived_from)
    early = F.col("received_at") < F.lit(known_at).cast("timestamp_ntz")
    both = _latest_cells(log, determinands, programme, min_quality, measured, {"then ": early, "now ": None})
    cells = [*measured, _OTHER]
    states = F.array(
        *[F.struct(F.lit(state).alias("state"), *[F.col(f"`{state}{c}`").alias(c) for c in cells]) for state in ("then ", "now ")]
    )
    rows = both.select(*_VISIT, F.inline(states))
    then, now = (
        _finished(_joined_cells(rows.where(F.col("state") == state), measured), parameters, derived, derived_from, sites)
        for state in ("then ", "now ")
    )
    return then, now


# The cell of a reading that isn't one of the pivoted parameters.
_OTHER = "other"


def _latest_cells(
    log: DataFrame,
    determinands: DataFrame,
    programme: str,
    min_quality: int,
    measured: Sequence[str],
    states: dict[str, Column | None],
) -> DataFrame:
    """The latest delivery of each parameter, for each state of the log: a prefix and the deliveries it counts.

    A cell is a plain number, so that Spark combines deliveries by hashing, without
    a sort: NaN if the latest delivery's quality fails, infinity if it passes but has
    no number (no parsed value is either), and NULL if nothing was delivered.

    A sample is one row, but readings of any other measurement, and of second names of
    a parameter, have rows of their own, as a cell holds one reading only.
    """
    # The lookup has a few rows; in one partition it needs no shuffle.
    names = determinands.where(F.col("measurement").isNotNull()).select("measurement", "parameter").coalesce(1)
    order = F.row_number().over(Window.partitionBy("parameter").orderBy("measurement"))
    passes = passes_quality(parse_quality_code("raw_quality"), min_quality)
    number = F.coalesce(parse_censored("raw_value"), F.lit(float("inf")))
    # A product and no condition around the number: Spark then parses each text once instead of three times.
    reading = number * F.when(passes, F.lit(1.0)).otherwise(F.lit(float("nan")))
    pivoted = F.coalesce(F.col("parameter").isin(*measured), F.lit(False))
    rows = (
        log.where(in_programme("project", programme))
        .join(names.withColumn("_order", order), "measurement", "left")
        .select(
            *_VISIT,
            "received_at",
            F.when(pivoted, F.col("parameter")).otherwise(F.lit(_OTHER)).alias("_cell"),
            F.when(~pivoted | (F.col("_order") > 1), F.struct("measurement", "_order")).alias("_apart"),
            reading.alias("_reading"),
        )
    )

    # A delivery without a date counts as the oldest.
    received = F.coalesce("received_at", F.lit(dt.datetime(1, 1, 2)).cast("timestamp_ntz"))

    def latest(cell: str, counted: Column | None) -> Column:
        hit = F.col("_cell") == F.lit(cell)
        return F.max_by("_reading", F.when(hit if counted is None else hit & counted, received))

    return rows.groupBy(*_VISIT, "_apart").agg(
        *[latest(c, counted).alias(f"{state}{c}") for state, counted in states.items() for c in (*measured, _OTHER)]
    )


def _joined_cells(latest: DataFrame, measured: Sequence[str]) -> DataFrame:
    """One row per sample with any passing reading, from the rows of :func:`_latest_cells`."""
    passing = {c: F.col(c).isNotNull() & ~F.isnan(c) for c in (*measured, _OTHER)}
    name = _sample_name()
    return latest.where(reduce(or_, passing.values())).groupBy(*_VISIT).agg(
        *[
            _pivot_cell(p, name, passing[p], F.nullif(F.col(p), F.lit(float("inf")))).alias(settings.wide_column(p))
            for p in measured
        ]
    )


def repeated_sample_readings(typed: DataFrame) -> DataFrame:
    """Sample keys with more than one reading of a parameter, which the pivot rejects."""
    return (
        typed.where(F.col("parameter").isNotNull())
        .groupBy(*SAMPLE_KEY, "parameter")
        .count()
        .where(F.col("count") > 1)
    )


def listed_sample(rows: DataFrame, listed: str) -> Column:
    """Join condition: the row's sample_id is the text in column ``listed``.

    Many rows have no sample_id.  They match nothing, but a join that isn't a broadcast
    would send them all to one task.  A second key, different for each of
    them, deals them to all tasks.
    """
    spread = F.coalesce(F.col("sample_id"), F.xxhash64("site", "time").cast("string"))
    return (F.col("sample_id") == F.col(listed)) & (spread == F.col(listed))


def exclude_samples(samples: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop samples (or readings) whose sample_id is on the exclusion list, as exact text.

    A sample with no sample_id stays; repeated or unmatched list rows
    change nothing.  The anti join needs no distinct ids, so the list is
    not shuffled; it is broadcast when Spark's size estimate allows.
    """
    ids = exclusions.where(F.col("sample_id").isNotNull()).select(F.col("sample_id").alias("_listed_id"))
    return samples.join(ids, listed_sample(samples, "_listed_id"), "left_anti")


def label_lookup(determinands: DataFrame) -> DataFrame:
    """Parameter to display label."""
    return determinands.select("parameter", parameter_label("public_name", "units").alias("label"))


def unpivot_samples(
    wide: DataFrame, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """Wide samples to one row per sample and parameter, keeping NULL values."""
    return wide.unpivot(
        list(SAMPLE_KEY),
        [F.col(settings.wide_column(p)).alias(p) for p in parameters],
        "parameter",
        "value",
    )


def samples_long(
    wide: DataFrame,
    exclusions: DataFrame,
    determinands: DataFrame,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
) -> DataFrame:
    """Excluded samples dropped, then nine labelled rows per kept sample."""
    kept = exclude_samples(wide, exclusions)
    return (
        unpivot_samples(kept, parameters)
        .join(label_lookup(determinands), "parameter", "left")
        .select(*SAMPLE_KEY, "parameter", "value", "label")
    )


def gather_site_years(samples: DataFrame) -> DataFrame:
    """The same samples, with those of a site and calendar year in one task.

    Yearly totals of their tests then need memory for the site years of a task only.  Otherwise
    every task would hold nearly all site years, and spill as sites are added.  Adaptive
    execution divides a site year that is far larger than others.
    """
    return samples.withColumn("_year", F.year("time")).hint("rebalance", "site", "_year").drop("_year")


def exclusion_matches(exclusions: DataFrame, wide: DataFrame) -> DataFrame:
    """How often each excluded id is listed and how many samples it removes.

    The samples are first narrowed to listed ids by a semi join, so only
    matching samples reach the count.
    """
    listed = exclusions.groupBy("sample_id").agg(
        F.count("*").alias("n_listed"),
        F.max("flagged_at").alias("last_flagged_at"),
    )
    ids = exclusions.select("sample_id")
    matched = (
        wide.join(ids, "sample_id", "left_semi")
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_samples"))
    )
    return listed.join(matched, "sample_id", "left").select(
        "sample_id",
        F.col("n_listed").cast("bigint"),
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce(F.col("n_samples") > 0, F.lit(False)).alias("matched"),
        "last_flagged_at",
    )
