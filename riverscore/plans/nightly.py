"""Batch entry points: the nightly index rebuild and the reporting run.

The nightly run rebuilds everything from the raw tables and replaces both
snapshots; the reporting run reloads them and writes the dated report
tables.  Written snapshots double as lineage cuts: later stages read the
committed files back instead of recomputing their inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverscore import schemas, settings
from riverscore.operators.guidelines import guideline_tests
from riverscore.operators.publish import index_long
from riverscore.operators.reports import (
    report_index_breakdown,
    report_index_facets,
    report_index_trend,
    report_region_distribution,
)
from riverscore.operators.samples import samples_long
from riverscore.operators.scoring import score_sites
from riverscore.plans.pipeline import build, load_inputs
from riverscore.sources.snapshots import (
    INDEX_SNAPSHOT,
    WIDE_SNAPSHOT,
    read_dated_report,
    read_snapshot,
    read_years,
    write_dated_report,
    write_snapshot,
    write_yearly_snapshot,
)


def wqi_nightly_run(
    spark: SparkSession,
    data_dir: str,
    snapshot_root: str,
    start: dt.datetime | None = settings.HISTORY_START,
    tag: str = "",
) -> DataFrame:
    """Rebuild the published index from the raw tables and replace both snapshots.

    The wide samples (before exclusions) are committed first and the index
    is scored from the committed files, so the expensive merge and pivot
    run once.  Each snapshot is replaced as a whole; a run stopped midway
    leaves the previous snapshots in force, and running again commits the
    same rows.  ``tag`` is kept with both, to tell what they were made from.
    Returns the committed index snapshot.
    """
    inputs = load_inputs(spark, data_dir)
    stages = build(inputs, start=start)
    write_yearly_snapshot(spark, snapshot_root, WIDE_SNAPSHOT, stages.wide, tag)
    wide = read_snapshot(spark, snapshot_root, WIDE_SNAPSHOT, schemas.SAMPLES_WIDE)
    long = samples_long(wide, inputs.exclusions, inputs.determinands)
    tests = guideline_tests(long, inputs.determinands, inputs.seasonal_limits)
    index = index_long(score_sites(tests), inputs.determinands)
    write_snapshot(spark, snapshot_root, INDEX_SNAPSHOT, index, tag)
    return read_snapshot(spark, snapshot_root, INDEX_SNAPSHOT, schemas.INDEX_LONG)


REPORTS = ("index_breakdown", "index_facets", "region_distribution", "index_trend")


def report_run_from_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_root: str,
    report_root: str,
    run_date: dt.date,
    report_year: int = settings.REPORT_YEAR,
    region: str = "South Basin",
) -> DataFrame:
    """Reload the snapshots, rebuild long samples and write the four dated reports.

    Long samples are rebuilt from the wide snapshot with the current
    exclusion list, since the snapshot is saved before exclusions.  Returns
    one row per report: its name, the stamped path and its row count.
    """
    inputs = load_inputs(spark, data_dir)
    years = range(report_year - settings.WINDOW_YEARS, report_year)
    wide = read_years(spark, snapshot_root, WIDE_SNAPSHOT, schemas.SAMPLES_WIDE, years)
    index = read_snapshot(spark, snapshot_root, INDEX_SNAPSHOT, schemas.INDEX_LONG)
    long = samples_long(wide, inputs.exclusions, inputs.determinands)
    tables = {
        "index_breakdown": report_index_breakdown(index, report_year),
        "index_facets": report_index_facets(index, report_year),
        "region_distribution": report_region_distribution(long, inputs.determinands, region, report_year),
        "index_trend": report_index_trend(index),
    }
    summaries = []
    for name in REPORTS:
        path = write_dated_report(spark, report_root, name, run_date, tables[name])
        written = read_dated_report(spark, report_root, name, run_date, tables[name].schema)
        summaries.append(
            written.agg(F.count("*").cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "n_rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
