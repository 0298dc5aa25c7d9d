"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads whole tables from ``data_dir`` and returns a lazy
DataFrame (jobs that must write state, such as the nightly run, write it
under the session's shared checkpoint folder and return what they
committed).  Report parameters default to the programme's settings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverscore import __version__, schemas, settings
from riverscore.operators import collections as coll
from riverscore.operators import (
    accounts,
    censored,
    deliveries,
    failures,
    guidelines,
    history,
    levels,
    matching,
    network,
    overviews,
    publish,
    readings,
    reports,
    samples,
    scoring,
    uncertainty,
    validity,
)
from riverscore.plans import nightly
from riverscore.plans.pipeline import build, load_inputs
from riverscore.sources.workspace import job_root
from riverscore.sources import snapshots, versioned
from riverscore.sources.inputs import Progress, input_files, input_version, progress, remember
from riverscore.sources.tables import read_table
from riverscore.streaming.overdue import run_overdue_stream
from riverscore.streaming.quarantine import run_quarantine_stream
from riverscore.streaming.rescore import run_rescore_stream
from riverscore.streaming.upsert import (
    read_current_readings,
    rebuild_current_readings,
    run_upsert_stream,
    upsert_batch,
)
from riverscore.streaming.warnings import run_warnings_stream
from riverscore.functions.parsing import (
    is_below_limit,
    is_censored,
    parse_censored,
    parse_quality_code,
    passes_quality,
)

# The tables that the index is built from: the delivery log, then the lookups.
SCORED_TABLES = ("observations", "monitoring_sites", "determinands", "seasonal_limits", "sample_exclusions")

# In the table of valid readings, the year that stands for those that are current.
VALID_YET = 9999

# Defaults of the parameterised reports and collection jobs.
DEFAULT_REGION = "South Basin"
DEFAULT_KNOWN_AT = dt.datetime(2020, 1, 1)
DEFAULT_COLLECTION = "Upper Kōwhai round 00-000"


def _stages(spark: SparkSession, data_dir: str):
    """Every stage of the pipeline over the tables of ``data_dir``, with default settings."""
    return build(load_inputs(spark, data_dir))


def _window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site window with its index (from the per-parameter scores)."""
    return _per_window(_stages(spark, data_dir).scores)


def _per_window(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("parameter") == F.lit(settings.PARAMETER_ORDER[0])).drop(
        "parameter", "contribution"
    )


def _tag(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = SCORED_TABLES) -> str:
    """What a stored table was made from: the state of its input files and the library's release."""
    return f"{__version__}-{input_version(spark, data_dir, tables)}"


def _current_snapshots(spark: SparkSession, data_dir: str) -> str:
    """Where both snapshots lie, replaced first if the inputs have changed since they were written."""
    root, tag = job_root(spark, data_dir, "snapshots"), _tag(spark, data_dir)
    names = (snapshots.WIDE_SNAPSHOT, snapshots.INDEX_SNAPSHOT)
    if any(versioned.latest_tag(spark, snapshots.snapshot_path(root, n)) != tag for n in names):
        nightly.wqi_nightly_run(spark, data_dir, root, tag=tag)
    return root


def _wide_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _current_snapshots(spark, data_dir)
    return snapshots.read_snapshot(spark, root, snapshots.WIDE_SNAPSHOT, schemas.SAMPLES_WIDE)


def _index_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _current_snapshots(spark, data_dir)
    return snapshots.read_snapshot(spark, root, snapshots.INDEX_SNAPSHOT, schemas.INDEX_LONG)


def _progress(spark: SparkSession, data_dir: str, job: str, lookups: tuple[str, ...] = ()) -> Progress:
    """The stored table of a job that follows the delivery log, kept per release of the library."""
    base = f"{job_root(spark, data_dir, job)}/{__version__}"
    version = input_version(spark, data_dir, lookups) if lookups else ""
    return progress(spark, base, input_files(spark, data_dir, ("observations",)), version)


def _stream_root(spark: SparkSession, data_dir: str, job: str, lookups: tuple[str, ...] = ()) -> str:
    """Where a stream goes on.  Its checkpoint knows what it has read, so the files are noted before it runs."""
    seen = _progress(spark, data_dir, job, lookups)
    remember(spark, seen)
    return seen.root


def _dated_report(
    spark: SparkSession, data_dir: str, name: str, df: DataFrame, run_date: dt.date | None
) -> DataFrame:
    """Write a report table under its name stamped with the run date; return it."""
    root = job_root(spark, data_dir, "reports")
    return snapshots.publish_dated_report(spark, root, name, run_date or dt.date.today(), df)


# Delivery log -------------------------------------------------------------


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every reading: the latest delivery per reading key.

    Keeps a stored table, partitioned by month.  The first call builds it from
    the whole log; later ones upsert the deliveries of new files only.
    """
    stored = _progress(spark, data_dir, "current_readings")
    if not stored.started:
        rebuild_current_readings(spark, stored.root, read_table(spark, data_dir, "observations"))
    elif stored.unread:
        new = spark.read.schema(schemas.OBSERVATIONS).parquet(*stored.unread)
        upsert_batch(spark, stored.root, new, versioned.next_seq(spark, stored.root))
    # Only now: a run stopped earlier reads the same files again, which changes nothing.
    remember(spark, stored)
    return read_current_readings(spark, stored.root)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings delivered more than once: how often, and whether the values disagree."""
    return deliveries.duplicate_readings(read_table(spark, data_dir, "observations"))


# Readings -----------------------------------------------------------------


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings of listed sites, typed, mapped and filtered to the programme."""
    return _stages(spark, data_dir).typed


def observations_scan(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = settings.HISTORY_START,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Current readings of listed sites and requested measurements since 2007."""
    inputs = load_inputs(spark, data_dir)
    current = deliveries.current_readings(readings.time_range(inputs.observations, start, end))
    return readings.observations_scan(current, inputs.sites, inputs.determinands, start, end)


def empty_sites(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = settings.HISTORY_START,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Listed sites with no reading of a requested measurement since 2007.

    Any delivery shows that a site has readings, so the log isn't merged.
    """
    inputs = load_inputs(spark, data_dir)
    scanned = readings.observations_scan(inputs.observations, inputs.sites, inputs.determinands, start, end)
    return readings.empty_sites(inputs.sites, scanned)


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current readings that cannot feed the index, with the first reason each fails."""
    inputs = load_inputs(spark, data_dir)
    current = deliveries.current_readings(inputs.observations)
    quarantined = readings.quarantine_readings(current, inputs.sites, inputs.determinands)
    return versioned.replace_and_read(spark, job_root(spark, data_dir, "quarantine"), quarantined)


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site visits whose readings carry several sample keys and so stay separate samples."""
    return readings.split_samples(_stages(spark, data_dir).typed)


def parse_censored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw reading text with its number and censoring flag."""
    texts = read_table(spark, data_dir, "observations").select("raw_value").distinct()
    return texts.select(
        "raw_value", parse_censored("raw_value").alias("value"), is_censored("raw_value").alias("censored")
    )


def parse_quality_codes(
    spark: SparkSession, data_dir: str, min_quality: int = settings.MIN_QUALITY
) -> DataFrame:
    """Each distinct raw quality text with its integer code and pass flag."""
    texts = read_table(spark, data_dir, "observations").select("raw_quality").distinct()
    quality = parse_quality_code("raw_quality")
    return texts.select(
        "raw_quality", quality.alias("quality"), passes_quality(quality, min_quality).alias("passes")
    )


# Samples and tests ----------------------------------------------------------


def samples_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sample with the nine scored parameters (before exclusions).

    Returns the wide-sample snapshot, written anew if the inputs have changed.
    """
    return _wide_snapshot(spark, data_dir)


def samples_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine labelled rows per sample after the manual exclusions, NULL values kept."""
    return _stages(spark, data_dir).long


def repeated_sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample keys with more than one reading of a parameter (the pivot's precondition)."""
    return samples.repeated_sample_readings(_stages(spark, data_dir).typed)


def exclusion_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each excluded sample id: how often it is listed and how many samples it removes."""
    inputs = load_inputs(spark, data_dir)
    return samples.exclusion_matches(inputs.exclusions, build(inputs).wide)


def guideline_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test against its guideline (seasonal Ammonia limit), with failure and excursion."""
    return _stages(spark, data_dir).tests


# Lookups ------------------------------------------------------------------


def determinand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each determinand with its display label, limits and whether it is scored."""
    return guidelines.determinand_labels(read_table(spark, data_dir, "determinands"))


def measurement_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement names to request from the readings source."""
    return guidelines.measurement_list(read_table(spark, data_dir, "determinands"))


def guideline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters that have a guideline, with their limits."""
    return guidelines.guideline_table(read_table(spark, data_dir, "determinands"))


def parameter_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display colour of the index and of each coloured parameter."""
    return guidelines.parameter_colours(read_table(spark, data_dir, "determinands"))


def site_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sites with their catalogue grid coordinates parsed."""
    return coll.site_enrich(
        read_table(spark, data_dir, "monitoring_sites"), read_table(spark, data_dir, "site_catalog")
    )


# Scoring ------------------------------------------------------------------


def site_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sample year of each site, after exclusions."""
    return scoring.site_year_span(_stages(spark, data_dir).kept)


def rolling_year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's three-year windows holding samples, with years and sample counts."""
    return scoring.rolling_year_windows(_stages(spark, data_dir).kept)


def yearly_parameter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive test statistics per site, calendar year and parameter."""
    return scoring.yearly_parameter_totals(_stages(spark, data_dir).gathered)


def parameter_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test statistics per site window and parameter."""
    yearly = scoring.yearly_parameter_totals(_stages(spark, data_dir).gathered)
    return scoring.parameter_window_stats(yearly)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, tests, failures, failed parameters and excursion per site window."""
    return scoring.window_totals(parameter_window_stats(spark, data_dir))


def water_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scope, frequency and amplitude factors and the index per site window."""
    return scoring.water_quality_index(window_totals(spark, data_dir))


def window_stats_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site window with its nine parameter statistics as one ordered list."""
    return scoring.window_stats_nested(parameter_window_stats(spark, data_dir))


def score_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and per-parameter contributions for every site window (nine rows each)."""
    return _stages(spark, data_dir).scores


def three_factor_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older attribution, on tests with fixed (non-seasonal) limits."""
    return scoring.three_factor_contribution(build(load_inputs(spark, data_dir), seasonal=False).gathered)


def index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published index table: ten rows per site window.

    Returns the index snapshot, written anew if the inputs have changed.
    """
    return _index_snapshot(spark, data_dir)


# Reports ------------------------------------------------------------------


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site windows ranked within each end year by lost points, worst first."""
    return reports.site_rank(_window_scores(spark, data_dir))


def index_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating band of each site window's index."""
    return reports.index_band(_window_scores(spark, data_dir), read_table(spark, data_dir, "index_bands"))


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site windows per window end year and rating band, with the complete ones."""
    return reports.band_counts(_window_scores(spark, data_dir), read_table(spark, data_dir, "index_bands"))


def dataset_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each site window holds enough samples to be complete."""
    return reports.dataset_completeness(_window_scores(spark, data_dir))


def report_index_breakdown(
    spark: SparkSession,
    data_dir: str,
    report_year: int = settings.REPORT_YEAR,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Ranked sites for the window ending the year before the report year, stacked.

    Reads the index snapshot and writes the dated report table.
    """
    df = reports.report_index_breakdown(_index_snapshot(spark, data_dir), report_year)
    return _dated_report(spark, data_dir, "index_breakdown", df, run_date)


def report_index_facets(
    spark: SparkSession,
    data_dir: str,
    report_year: int = settings.REPORT_YEAR,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Ranked sites for the report-year window, signed values stacked by row kind.

    Reads the index snapshot and writes the dated report table.
    """
    df = reports.report_index_facets(_index_snapshot(spark, data_dir), report_year)
    return _dated_report(spark, data_dir, "index_facets", df, run_date)


def report_index_trend(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The index by region, site and window end year.

    Reads the index snapshot and writes the dated report table.
    """
    df = reports.report_index_trend(_index_snapshot(spark, data_dir))
    return _dated_report(spark, data_dir, "index_trend", df, run_date)


def report_region_distribution(
    spark: SparkSession,
    data_dir: str,
    region: str = DEFAULT_REGION,
    report_year: int = settings.REPORT_YEAR,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Exact box statistics per site and parameter of one region and period.

    Reads the years it needs of the wide-sample snapshot and writes the dated
    report table.
    """
    inputs = load_inputs(spark, data_dir)
    root = _current_snapshots(spark, data_dir)
    years = range(report_year - settings.WINDOW_YEARS, report_year)
    wide = snapshots.read_years(spark, root, snapshots.WIDE_SNAPSHOT, schemas.SAMPLES_WIDE, years)
    long = samples.samples_long(wide, inputs.exclusions, inputs.determinands)
    df = reports.report_region_distribution(long, inputs.determinands, region, report_year)
    return _dated_report(spark, data_dir, "region_distribution", df, run_date)


def region_distribution_approx(
    spark: SparkSession,
    data_dir: str,
    region: str = DEFAULT_REGION,
    report_year: int = settings.REPORT_YEAR,
) -> DataFrame:
    """Approximate quartiles with exact counts and ranges, for dense data."""
    inputs = load_inputs(spark, data_dir)
    sites = inputs.sites.where(F.col("region") == F.lit(region))
    chosen = replace(inputs, sites=sites, observations=inputs.observations.join(sites.select("site"), "site", "left_semi"))
    return reports.region_distribution_approx(build(chosen).long, region, report_year)


def contributions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site window with its index and one contribution column per parameter."""
    return publish.contributions_wide(_stages(spark, data_dir).scores)


def region_lost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index points lost to each parameter, per region and window end year."""
    return overviews.region_lost_points(contributions_wide(spark, data_dir))


def band_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index values at which a better rating band begins."""
    return reports.band_thresholds(read_table(spark, data_dir, "index_bands"))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of months in which a site was not sampled."""
    return overviews.sampling_gaps(_stages(spark, data_dir).kept)


def site_map_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed site with its place, captions and latest rating.

    Replaces the stored table behind the public map and returns it.
    """
    scores = _window_scores(spark, data_dir)
    rated = reports.index_band(scores, read_table(spark, data_dir, "index_bands"), keep=("n_group",))
    complete = F.col("n_group") >= F.lit(settings.MIN_COMPLETE_SAMPLES)
    feed = overviews.site_map_feed(
        read_table(spark, data_dir, "monitoring_sites"), site_enrich(spark, data_dir), rated.withColumn("complete", complete)
    )
    return versioned.replace_and_read(spark, job_root(spark, data_dir, "site_map_feed"), feed)


# History of sites -----------------------------------------------------------


def index_revisions(
    spark: SparkSession, data_dir: str, known_at: dt.datetime = DEFAULT_KNOWN_AT
) -> DataFrame:
    """Each site window's index as known on a past date and as it is now.

    Leaves out deliveries received and exclusions made since then; the other
    tables have no history.
    """
    inputs = load_inputs(spark, data_dir)
    flagged = inputs.exclusions.where(F.col("flagged_at") < F.lit(known_at).cast("timestamp_ntz"))
    then, now = samples.samples_then_and_now(inputs.observations, inputs.sites, inputs.determinands, known_at)

    def scores(wide: DataFrame, exclusions: DataFrame) -> DataFrame:
        long = samples.samples_long(wide, exclusions, inputs.determinands)
        return _per_window(scoring.score_sites(guidelines.guideline_tests(long, inputs.determinands, inputs.seasonal_limits)))

    return history.index_revisions(scores(then, flagged), scores(now, inputs.exclusions))


def parameter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each parameter rises or falls over the years at each site, like months compared."""
    return history.parameter_trends(_stages(spark, data_dir).long)


def suspect_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples to consider for the exclusion list: several values far outside their site's history."""
    exclusions = read_table(spark, data_dir, "sample_exclusions")
    return history.suspect_samples(samples.exclude_samples(_wide_snapshot(spark, data_dir), exclusions))


# Collections and archived series -----------------------------------------


def collection_members(
    spark: SparkSession, data_dir: str, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Distinct member sites and measurements of a named collection."""
    return coll.collection_members(read_table(spark, data_dir, "collections"), collection)


def _collection_deliveries(
    spark: SparkSession,
    data_dir: str,
    collection: str,
    start: dt.datetime | None,
    end: dt.datetime | None,
    project: str | None,
) -> DataFrame:
    """All deliveries for a collection: the choice looks at key columns only, so it comes before the merge."""
    log = read_table(spark, data_dir, "observations")
    return coll.collection_scan(log, read_table(spark, data_dir, "collections"), collection, start, end, project)


def collection_scan(
    spark: SparkSession,
    data_dir: str,
    collection: str = DEFAULT_COLLECTION,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    project: str | None = None,
) -> DataFrame:
    """Current readings of every member site with every member measurement."""
    return deliveries.current_readings(_collection_deliveries(spark, data_dir, collection, start, end, project))


def collection_wide(
    spark: SparkSession,
    data_dir: str,
    collection: str = DEFAULT_COLLECTION,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    project: str | None = None,
) -> DataFrame:
    """A collection as one row per site and time, one column per parameter.

    Also writes the member sites without readings to the side table
    ``collection_empty_sites``.
    """
    empty = collection_empty_sites(spark, data_dir, collection, start, end, project)
    versioned.replace_table(spark, job_root(spark, data_dir, "collection_empty_sites"), empty)
    scanned = collection_scan(spark, data_dir, collection, start, end, project)
    return coll.collection_wide(
        scanned, read_table(spark, data_dir, "determinands"), read_table(spark, data_dir, "site_catalog")
    )


def collection_empty_sites(
    spark: SparkSession,
    data_dir: str,
    collection: str = DEFAULT_COLLECTION,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    project: str | None = None,
) -> DataFrame:
    """Member sites of a collection with no reading of its measurements."""
    delivered = _collection_deliveries(spark, data_dir, collection, start, end, project)
    return coll.collection_empty_sites(delivered, read_table(spark, data_dir, "collections"), collection)


def display_guidelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guideline limits as drawn beside distribution charts."""
    return guidelines.display_guidelines(read_table(spark, data_dir, "determinands"))


def series_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived series unpacked into one numeric row per list position."""
    return coll.series_to_rows(read_table(spark, data_dir, "series"))


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined reading history: current readings, and archived ones never delivered.

    Returns the stored history, written anew if the inputs have changed.
    """
    root, tag = job_root(spark, data_dir, "reading_history"), _tag(spark, data_dir, ("observations", "series"))
    log = read_table(spark, data_dir, "observations")
    combined = coll.archive_backfill(deliveries.current_readings(log), log, read_table(spark, data_dir, "series"))
    if versioned.latest_tag(spark, root) != tag:
        versioned.replace_table(spark, root, combined, tag)
    return versioned.read_current(spark, root, combined.schema)


def strip_all_censors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct archived value text with its number, every mark removed."""
    return coll.series_value_texts(read_table(spark, data_dir, "series"))


# Entry points with state ----------------------------------------------------


def wqi_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from the raw tables, overwrite both snapshots, return the index."""
    root = job_root(spark, data_dir, "snapshots")
    return nightly.wqi_nightly_run(spark, data_dir, root, tag=_tag(spark, data_dir))


def report_run_from_snapshot(
    spark: SparkSession, data_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    """Run the reports from the newest snapshots, rebuilding them first if any is missing."""
    root = _current_snapshots(spark, data_dir)
    return nightly.report_run_from_snapshot(
        spark,
        data_dir,
        root,
        job_root(spark, data_dir, "reports"),
        run_date or dt.date.today(),
    )


def observations_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations into a stored current-readings table; return the table.

    A later call resumes from the checkpoint and reads new files only.
    """
    return run_upsert_stream(spark, data_dir, _stream_root(spark, data_dir, "stream_upsert"))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations, keeping the quarantined readings current; return them."""
    lookups = ("monitoring_sites", "determinands")
    return run_quarantine_stream(spark, data_dir, _stream_root(spark, data_dir, "stream_quarantine", lookups))


def stream_incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations, rescoring each affected site; return the maintained index."""
    return run_rescore_stream(spark, data_dir, _stream_root(spark, data_dir, "stream_rescore", SCORED_TABLES[1:]))


# Beyond the index ------------------------------------------------------------


def censored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and quartiles per site and parameter, with values below detection limits placed by estimate."""
    inputs = load_inputs(spark, data_dir)
    current = deliveries.current_readings(inputs.observations.drop("qa_comment"))
    scored = readings.programme_readings(current, inputs.determinands).where("parameter IS NOT NULL AND value IS NOT NULL")
    named = samples.exclude_samples(scored, inputs.exclusions).join(inputs.sites.select("site", "site_name", "region"), "site")
    return censored.censored_summaries(named.withColumn("below", is_below_limit("raw_value")))


def index_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95 % range for each site window's index, from redrawn samples."""
    inputs = load_inputs(spark, data_dir)
    long = samples.samples_long(_wide_snapshot(spark, data_dir), inputs.exclusions, inputs.determinands)
    tests = guidelines.guideline_tests(long, inputs.determinands, inputs.seasonal_limits)
    return uncertainty.index_uncertainty(tests, _per_window(scoring.score_sites(tests)))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady level in the history of each parameter at each site."""
    return levels.level_shifts(_stages(spark, data_dir).long)


def reading_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each delivered value was the current one.

    Returns the stored table, written anew if the inputs have changed.  Its rows are
    stored by the year in which they ceased to be valid.
    """
    return _validity(spark, data_dir)


def readings_valid_at(spark: SparkSession, data_dir: str, moment: dt.datetime) -> DataFrame:
    """The readings as they were known at a moment; rows replaced in earlier years aren't read."""
    return validity.valid_at(_validity(spark, data_dir, moment.year), moment)


def _validity(spark: SparkSession, data_dir: str, since: int = 0) -> DataFrame:
    root, tag = job_root(spark, data_dir, "reading_validity"), _tag(spark, data_dir, ("observations",))
    table = validity.reading_validity(read_table(spark, data_dir, "observations"))
    if versioned.latest_tag(spark, root) != tag:
        until = F.coalesce(F.year("valid_to"), F.lit(VALID_YET))
        stored = table.withColumn("until", until).hint("rebalance", "until")
        versioned.commit(spark, root, versioned.next_seq(spark, root), stored, "until", tag=tag)
    entries = versioned.manifest_entries(spark, root)
    return versioned.read_paths(spark, table.schema, [path for until, path in entries.items() if int(until) >= since])


def delivery_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of the delivered rows of each year: used for the index, or dropped at which step."""
    inputs = load_inputs(spark, data_dir)
    return accounts.delivery_accounts(inputs.observations, inputs.sites, inputs.determinands, inputs.exclusions)


def failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of parameters that often fail in the same sample, per region."""
    return failures.failing_together(_stages(spark, data_dir).tests)


def measurement_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely parameters for measurement names that the lookup doesn't know."""
    return matching.measurement_matches(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "determinands")
    )


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest monitored neighbours of each site."""
    return network.nearest_sites(site_enrich(spark, data_dir))


def core_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small core network per region that covers every month and parameter on record."""
    return network.core_sites(_stages(spark, data_dir).long)


def overdue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations; return the sites that are silent for more than twice their usual interval."""
    return run_overdue_stream(spark, data_dir, _stream_root(spark, data_dir, "stream_overdue", ("monitoring_sites",)))


def guideline_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations; return the spells during which a parameter stayed outside its guideline."""
    return run_warnings_stream(spark, data_dir, _stream_root(spark, data_dir, "stream_warnings", SCORED_TABLES[1:]))
