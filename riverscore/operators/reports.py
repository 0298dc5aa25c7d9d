"""Report tables: rankings, stacked segments, distributions, trends and ratings.

Each report takes the published tables as DataFrames, so it runs on a live
plan or on a reloaded snapshot alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.operators.guidelines import display_guidelines
from riverscore.operators.ordered import quantiles_from_counts, running_total
from riverscore.operators.samples import label_lookup
from riverscore.operators.scoring import WINDOW_KEY
from riverscore.schemas import SITE_KEY


def _rank_order() -> list[Column]:
    """Worst first: larger deficit first, NULL last, then site_name and site (byte order)."""
    return [F.desc_nulls_last("deficit"), F.asc("site_name"), F.asc("site")]


def site_rank(scores_by_window: DataFrame) -> DataFrame:
    """Rank the site windows of each end year by lost points, worst first.

    Input: one row per site window with ``wqi``.  See :func:`rank_by_year`.
    """
    windows = scores_by_window.select(*SITE_KEY, "year_end", (F.lit(100.0) - F.col("wqi")).alias("deficit"))
    return rank_by_year(windows)


def rank_by_year(windows: DataFrame) -> DataFrame:
    """Consecutive ranks 1..n within each end year, without gathering a year in one task.

    Ranks come from :func:`riverscore.operators.ordered.running_total` over
    a global sort, so one large year spreads over many tasks.  Ties are
    broken by site_name, then site (byte order): no ties or gaps.
    """
    ranked = running_total(windows, ["year_end"], _rank_order())
    return ranked.select(
        "year_end",
        (F.col("_before") + 1).cast("int").alias("site_rank"),
        "site_name",
        "region",
        "site",
        "deficit",
        F.col("_total").cast("bigint").alias("n_sites"),
    )


def _windows_of(index: DataFrame) -> DataFrame:
    """One row per site window from the long index (its index row)."""
    return index.where(F.col("parameter") == F.lit(settings.INDEX_NAME))


def _stack_order(parameters: Sequence[str]) -> Column:
    order = F.array(*[F.lit(p) for p in (settings.INDEX_NAME, *parameters)])
    return F.array_position(order, F.col("parameter"))


def _ranked_year(index: DataFrame, year_end: int) -> DataFrame:
    """Rows of one end year with each site's rank among the sites of that year."""
    rows = index.where(F.col("year_end") == F.lit(year_end))
    ranks = rank_by_year(_windows_of(rows).select(*SITE_KEY, "year_end", "deficit")).select(
        "site", "site_rank"
    )
    return rows.join(ranks, "site", "inner")


def _running(value: Column, partition: Sequence[str | Column], parameters: Sequence[str]) -> Column:
    frame = (
        Window.partitionBy(*partition)
        .orderBy(_stack_order(parameters))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(frame), F.lit(0.0))


def report_index_breakdown(
    index: DataFrame,
    report_year: int = settings.REPORT_YEAR,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
) -> DataFrame:
    """Ranked sites for the window ending the year before the report year.

    Values are absolute (the index and the magnitude of each contribution)
    and stack within a site in the order index, then parameters; a NULL
    value gets NULL offsets and adds nothing.
    """
    rows = _ranked_year(index, report_year - 1).withColumn("value", F.abs("value"))
    start = _running(F.col("value"), ["site"], parameters)
    return rows.select(
        "site_name",
        "region",
        "site",
        "year_end",
        "parameter",
        "value",
        "deficit",
        F.col("site_rank").cast("int"),
        F.when(F.col("value").isNotNull(), start).alias("stack_start"),
        (F.when(F.col("value").isNotNull(), start) + F.col("value")).alias("stack_end"),
    )


def report_index_facets(
    index: DataFrame,
    report_year: int = settings.REPORT_YEAR,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
) -> DataFrame:
    """Ranked sites for the report-year window, signed values split by row kind.

    Within a site and row kind, non-negative and negative values stack
    apart, each from 0.
    """
    rows = _ranked_year(index, report_year).withColumn(
        "_sign", F.when(F.col("value") >= 0, F.lit(1)).when(F.col("value") < 0, F.lit(-1))
    )
    start = _running(F.col("value"), ["site", "row_kind", "_sign"], parameters)
    start = F.when(F.col("value").isNotNull(), start)
    return rows.select(
        "site_name",
        "region",
        "site",
        "year_end",
        "parameter",
        "row_kind",
        "value",
        "deficit",
        F.col("site_rank").cast("int"),
        start.alias("stack_start"),
        (start + F.col("value")).alias("stack_end"),
    )


def report_index_trend(index: DataFrame) -> DataFrame:
    """The index by region, site and window end year, for trend lines.

    Sorted by region, site name and end year for display; the sort runs on
    one row per site window, after every aggregation.
    """
    return (
        _windows_of(index)
        .select(
            "region",
            "site_name",
            "site",
            "year_end",
            (F.lit(100.0) - F.col("deficit")).alias("wqi"),
        )
        .orderBy("region", "site_name", "year_end", "site")
    )


def band_thresholds(bands: DataFrame) -> DataFrame:
    """The inner band edges drawn as reference lines (every band's low but the lowest)."""
    lowest = bands.select(F.min("low")).scalar()
    return bands.where(F.col("low") > lowest).select("band", F.col("low").alias("threshold"))


def index_band(scores_by_window: DataFrame, bands: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rate each window's index into its band (low <= wqi < high).

    The lowest band also takes scores below its low and the highest band
    every score at or above its low; a NULL index gets no band.  Bands are
    listed under each whole number that they reach, which makes this an
    equality join with the range as a further condition; the outer edges
    come from two scalar subqueries over the band table.  ``keep`` names
    further window columns to carry through.
    """
    lowest = bands.select(F.min("low")).scalar()
    highest = bands.select(F.max("low")).scalar()
    lo = F.when(F.col("low") == lowest, F.lit(None).cast("double")).otherwise(F.col("low"))
    hi = F.when(F.col("low") == highest, F.lit(None).cast("double")).otherwise(F.col("high"))
    reach = F.sequence(F.floor("low"), F.floor(F.coalesce(hi, F.col("low"))))
    table = bands.select("band", lo.alias("_lo"), hi.alias("_hi"), F.explode(reach).alias("_unit"))
    w = F.col("wqi")
    windows = scores_by_window.select(*WINDOW_KEY, "wqi", *keep).withColumn(
        "_unit", F.when(w.isNotNull(), F.floor(F.least(F.greatest(w, lowest), highest)))
    )
    cond = (
        (windows["_unit"] == table["_unit"])
        & (F.col("_lo").isNull() | (w >= F.col("_lo")))
        & (F.col("_hi").isNull() | (w < F.col("_hi")))
    )
    return windows.join(table, cond, "left").select(*WINDOW_KEY, "wqi", "band", *keep)


def band_counts(
    scores_by_window: DataFrame, bands: DataFrame, min_complete_samples: int = settings.MIN_COMPLETE_SAMPLES
) -> DataFrame:
    """Site windows per window end year and rating band, and how many are complete.

    The summary behind the band lines of the index charts: how the sites of
    each year spread over the bands.  Windows without an index count under
    a NULL band, so every window is counted once.  The grouping has one
    row per year and band, so the aggregate is combined map-side and the
    shuffle carries only those partial counts.
    """
    rated = index_band(scores_by_window, bands, keep=("n_group",))
    return rated.groupBy("year_end", "band").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("n_group") >= F.lit(min_complete_samples)).alias("n_complete"),
    )


def dataset_completeness(
    scores_by_window: DataFrame, min_complete_samples: int = settings.MIN_COMPLETE_SAMPLES
) -> DataFrame:
    """Mark each window complete when it holds at least the minimum number of samples."""
    return scores_by_window.select(
        *WINDOW_KEY,
        "n_group",
        (F.col("n_group") >= F.lit(min_complete_samples)).alias("complete"),
    )


def _region_values(
    long: DataFrame, region: str, report_year: int, years_back: int = settings.WINDOW_YEARS
) -> DataFrame:
    """Absolute values of one region over the years before the report year.

    The period is a pair of timestamp bounds, so it prunes row groups at the
    scan; ``year(time) >= y`` would not be pushed down.
    """
    start = F.make_timestamp_ntz(F.lit(report_year - years_back), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(report_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        long.where((F.col("region") == F.lit(region)) & (F.col("time") >= start) & (F.col("time") < end))
        .where(F.col("value").isNotNull())
        .select("site_name", "parameter", F.abs("value").alias("v"))
    )


def report_region_distribution(
    long: DataFrame,
    determinands: DataFrame,
    region: str,
    report_year: int = settings.REPORT_YEAR,
) -> DataFrame:
    """Per site name and parameter in one region: exact box statistics of |value|.

    Quartiles interpolate between order statistics at (n-1)p; whiskers are
    the furthest values within 1.5 IQR of the box; display guidelines sit
    beside them.  Values are first reduced to (group, distinct value,
    count) with partial aggregation, so a dense group's many repeated
    readings never travel or sort one by one.
    """
    group = ["site_name", "parameter"]
    values = _region_values(long, region, report_year)
    counts = values.groupBy(*group, "v").agg(F.count("*").alias("_cnt"))
    q = quantiles_from_counts(counts, group, (0.25, 0.5, 0.75)).select(
        *group, "n", F.col("_q0").alias("q1"), F.col("_q1").alias("median"), F.col("_q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    whiskers = (
        counts.join(q, group, "inner")
        .groupBy(*group)
        .agg(
            F.min("v").alias("v_min"),
            F.max("v").alias("v_max"),
            F.min(F.when(F.col("v") >= F.col("q1") - iqr * 1.5, F.col("v"))).alias("whisker_low"),
            F.max(F.when(F.col("v") <= F.col("q3") + iqr * 1.5, F.col("v"))).alias("whisker_high"),
        )
    )
    guides = display_guidelines(determinands)
    return (
        q.join(whiskers, group, "inner")
        .join(label_lookup(determinands), "parameter", "left")
        .join(guides, "parameter", "left")
        .select(
            "site_name",
            "parameter",
            "label",
            F.col("n").cast("bigint"),
            "v_min",
            "q1",
            "median",
            "q3",
            "v_max",
            "whisker_low",
            "whisker_high",
            "guide_lower",
            "guide_upper",
        )
    )


def region_distribution_approx(
    long: DataFrame,
    region: str,
    report_year: int = settings.REPORT_YEAR,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles for dense data, with exact counts and ranges.

    ``percentile_approx`` keeps a fixed-size sketch per group that merges
    across partitions, so a hot group costs no more memory than a small
    one.  With the default accuracy the rank error is at most n/10000.
    """
    values = _region_values(long, region, report_year)
    return values.groupBy("site_name", "parameter").agg(
        F.count("*").cast("bigint").alias("n"),
        F.min("v").alias("v_min"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("v").alias("v_max"),
    ).select(
        "site_name",
        "parameter",
        "n",
        "v_min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "v_max",
    )
