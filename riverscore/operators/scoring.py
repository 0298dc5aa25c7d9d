"""The water quality index over rolling calendar-year windows.

For one site and one window of ``window_years`` calendar years (default
three, ending in each year of the site's span):

* per parameter: tests, tests with a value, failures, total excursion;
* ``f1`` (scope) = percentage of scored parameters that failed at least once;
* ``f2`` (frequency) = percentage of tests with a value that failed;
* ``f3`` (amplitude) = ``nse / (0.01 nse + 0.01)``, ``nse`` the mean excursion;
* ``wqi = 100 - sqrt(f1² + f2² + f3²) / 1.732`` (the literal divisor, no clamp);
* each parameter's contribution splits the lost points half by its share of
  failures and half by its share of excursion.

Plan shape, chosen for scale: the four per-parameter statistics are
additive, so tests are first aggregated to (site, calendar year,
parameter) with partial aggregation before the shuffle; only those few
rows are expanded into the (at most ``window_years``) windows containing
each year.  No history is copied per window and no range join is used.
Everything after the yearly aggregate is hash-partitioned on the site key
once; the window sums and totals reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.schemas import SITE_KEY

WINDOW_KEY = SITE_KEY + ("year_start", "year_end")

STAT_COLUMNS = ("n_sample", "n_not_na", "fail_sum", "excursion_sum")


def yearly_parameter_totals(tests: DataFrame) -> DataFrame:
    """Additive test statistics per site, calendar year and parameter."""
    return tests.groupBy(*SITE_KEY, F.year("time").alias("year"), "parameter").agg(
        F.count("*").alias("n_sample"),
        F.count("value").alias("n_not_na"),
        F.count_if(F.col("fail")).alias("fail_sum"),
        F.coalesce(F.sum("excursion"), F.lit(0.0)).alias("excursion_sum"),
        F.coalesce(F.bool_or("infinite"), F.lit(False)).alias("infinite"),
    )


def expand_windows(per_year: DataFrame, window_years: int = settings.WINDOW_YEARS) -> DataFrame:
    """Copy each (site, year) row into every window of its site that contains the year.

    Windows end in each year from the site's first to its last year, so a
    year ``y`` belongs to the windows ending ``y .. min(y + window_years - 1,
    last year)``.  Only windows holding data are produced, which is exactly
    the rule that a window without samples is omitted.  The site's last
    year is a window aggregate over already aggregated rows (at most a few
    hundred per site), never over raw readings.
    """
    last_year = F.max("year").over(Window.partitionBy(*SITE_KEY))
    span = window_years - 1
    return (
        per_year.withColumn("_last_year", last_year)
        .withColumn("year_end", F.explode(F.sequence(F.col("year"), F.least(F.col("year") + span, F.col("_last_year")))))
        .withColumn("year_start", F.col("year_end") - span)
        .drop("_last_year")
    )


def parameter_window_stats(
    yearly: DataFrame, window_years: int = settings.WINDOW_YEARS
) -> DataFrame:
    """Test statistics per site window and parameter, summed from yearly totals."""
    return (
        expand_windows(yearly, window_years)
        .groupBy(*WINDOW_KEY, "parameter")
        .agg(
            F.sum("n_sample").cast("bigint").alias("n_sample"),
            F.sum("n_not_na").cast("bigint").alias("n_not_na"),
            F.sum("fail_sum").cast("bigint").alias("fail_sum"),
            F.sum("excursion_sum").alias("excursion_sum"),
            F.bool_or("infinite").alias("infinite"),
        )
    )


def index_factors(
    n_failed: Column,
    fail_total: Column,
    excursion_total: Column,
    n_all: Column,
    infinite: Column,
    n_parameters: int,
) -> tuple[Column, Column, Column, Column]:
    """f1, f2, f3 and wqi from window totals.

    Every quotient is a ``try_divide``: a zero divisor gives NULL instead of
    an error or an infinity, and an infinite excursion voids f3 and wqi.
    """
    f1 = n_failed / F.lit(float(n_parameters)) * 100
    f2 = F.try_divide(fail_total, n_all) * 100
    nse = F.try_divide(excursion_total, n_all)
    f3 = F.when(~infinite, F.try_divide(nse, nse * 0.01 + 0.01))
    wqi = F.lit(100.0) - F.sqrt(f1 * f1 + f2 * f2 + f3 * f3) / F.lit(settings.INDEX_DIVISOR)
    return f1, f2, f3, wqi


def window_totals(stats: DataFrame) -> DataFrame:
    """Per site window: samples, tests with values, failures, failed parameters, excursion."""
    return stats.groupBy(*WINDOW_KEY).agg(
        F.max("n_sample").cast("bigint").alias("n_group"),
        F.sum("n_not_na").cast("bigint").alias("n_all_samples"),
        F.sum("fail_sum").cast("bigint").alias("fail_total"),
        F.sum("excursion_sum").alias("excursion_total"),
        F.count_if(F.col("fail_sum") > 0).cast("int").alias("n_failed_parameters"),
        F.bool_or("infinite").alias("infinite"),
    )


def water_quality_index(totals: DataFrame, n_parameters: int = len(settings.PARAMETER_ORDER)) -> DataFrame:
    """Scope, frequency and amplitude factors and the combined index per site window."""
    f1, f2, f3, wqi = index_factors(
        F.col("n_failed_parameters"),
        F.col("fail_total"),
        F.col("excursion_total"),
        F.col("n_all_samples"),
        F.col("infinite"),
        n_parameters,
    )
    return totals.select(
        *WINDOW_KEY,
        "n_group",
        "n_all_samples",
        f1.alias("f1"),
        f2.alias("f2"),
        f3.alias("f3"),
        wqi.alias("wqi"),
    )


def _with_window_scores(stats: DataFrame, n_parameters: int) -> DataFrame:
    """Window totals and factors attached to each parameter row, as window
    aggregates over the site window (nine rows), so no join is needed."""
    w = Window.partitionBy(*SITE_KEY, "year_end")
    df = stats.select(
        "*",
        F.max("n_sample").over(w).alias("n_group"),
        F.sum("n_not_na").over(w).alias("n_all_samples"),
        F.sum("fail_sum").over(w).alias("_fail_total"),
        F.sum("excursion_sum").over(w).alias("_excursion_total"),
        F.count(F.when(F.col("fail_sum") > 0, 1)).over(w).alias("_n_failed"),
        F.max(F.col("infinite").cast("int")).over(w).alias("_infinite"),
    )
    f1, f2, f3, wqi = index_factors(
        F.col("_n_failed"),
        F.col("_fail_total"),
        F.col("_excursion_total"),
        F.col("n_all_samples"),
        F.col("_infinite") == 1,
        n_parameters,
    )
    return df.withColumns({"f1": f1, "f2": f2, "f3": f3, "wqi": wqi})


def score_sites(
    tests: DataFrame,
    n_parameters: int = len(settings.PARAMETER_ORDER),
    window_years: int = settings.WINDOW_YEARS,
) -> DataFrame:
    """Index and per-parameter contributions for every site window (nine rows each).

    ``contribution = -0.5 (100 - wqi) (fail_p / Σfail + exc_p / Σexc)``; the
    defined contributions of a window sum to ``wqi - 100``.  They are NULL
    when the window has no failure or no excursion (0/0) or its index is NULL.
    """
    return score_yearly(yearly_parameter_totals(tests), n_parameters, window_years)


def score_yearly(
    yearly: DataFrame,
    n_parameters: int = len(settings.PARAMETER_ORDER),
    window_years: int = settings.WINDOW_YEARS,
) -> DataFrame:
    """:func:`score_sites` from stored yearly totals, which are additive.

    A site's yearly totals (a few hundred rows) are all its scoring needs,
    so a site can be rescored over its whole history without reading its
    readings again.
    """
    stats = parameter_window_stats(yearly, window_years)
    scored = _with_window_scores(stats, n_parameters)
    share = F.try_divide(F.col("fail_sum"), F.col("_fail_total")) + F.try_divide(
        F.col("excursion_sum"), F.col("_excursion_total")
    )
    contribution = F.lit(-0.5) * (F.lit(100.0) - F.col("wqi")) * share
    return scored.select(
        *WINDOW_KEY,
        F.col("n_group").cast("bigint"),
        F.col("n_all_samples").cast("bigint"),
        "f1",
        "f2",
        "f3",
        "wqi",
        "parameter",
        contribution.alias("contribution"),
    )


def three_factor_contribution(
    tests: DataFrame,
    n_parameters: int = len(settings.PARAMETER_ORDER),
    window_years: int = settings.WINDOW_YEARS,
) -> DataFrame:
    """The older attribution that also counts scope, per window and parameter.

    With ``a = 1/(3 n)`` if the parameter failed (1/27 for nine parameters),
    ``b = fail_p / n_all / 3``, ``q = exc_p / n_all`` and
    ``c = q / (0.01 q + 0.01) / 300``: ``contribution = (a + b + c) / (100 - wqi)``
    and ``ratio = (100 - wqi) / (f1 + f2 + f3)``.  Pass tests built without
    seasonal limits to reproduce the original method.  These contributions
    need not sum to the lost points.
    """
    stats = parameter_window_stats(yearly_parameter_totals(tests), window_years)
    scored = _with_window_scores(stats, n_parameters)
    lost = F.lit(100.0) - F.col("wqi")
    a = F.when(F.col("fail_sum") > 0, F.lit(1.0 / (3 * n_parameters))).otherwise(F.lit(0.0))
    b = F.try_divide(F.col("fail_sum"), F.col("n_all_samples")) / 3
    q = F.try_divide(F.col("excursion_sum"), F.col("n_all_samples"))
    c = F.when(~F.col("infinite"), F.try_divide(q, q * 0.01 + 0.01) / 300)
    return scored.select(
        *WINDOW_KEY,
        F.col("n_group").cast("bigint"),
        F.col("n_all_samples").cast("bigint"),
        "f1",
        "f2",
        "f3",
        "wqi",
        F.try_divide(lost, F.col("f1") + F.col("f2") + F.col("f3")).alias("ratio"),
        "parameter",
        F.try_divide(a + b + c, lost).alias("contribution"),
    )


def window_stats_nested(
    stats: DataFrame, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """Each site window with its parameter statistics as one ordered list.

    The list holds one struct per parameter (nine), so collecting it is
    bounded; totals are reduced from the list with higher-order functions.
    """
    order = F.array(*[F.lit(p) for p in parameters])
    item = F.struct(
        F.array_position(order, F.col("parameter")).alias("_ord"),
        "parameter",
        "n_sample",
        "n_not_na",
        "fail_sum",
        "excursion_sum",
    )
    nested = stats.groupBy(*WINDOW_KEY).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    listed = F.transform(
        F.col("_items"),
        lambda x: F.struct(
            x["parameter"].alias("parameter"),
            x["n_sample"].alias("n_sample"),
            x["n_not_na"].alias("n_not_na"),
            x["fail_sum"].alias("fail_sum"),
            x["excursion_sum"].alias("excursion_sum"),
        ),
    )
    return nested.select(*WINDOW_KEY, listed.alias("stats")).select(
        *WINDOW_KEY,
        "stats",
        F.array_max(F.transform("stats", lambda x: x["n_sample"])).alias("n_group"),
        F.aggregate("stats", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n_not_na"]).alias("n_all_samples"),
        F.aggregate("stats", F.lit(0.0), lambda acc, x: acc + x["excursion_sum"]).alias("excursion_total"),
    )


def site_years(samples: DataFrame) -> DataFrame:
    """Samples per site and calendar year, from a table with one row per sample."""
    return samples.groupBy(*SITE_KEY, F.year("time").alias("year")).agg(F.count("*").alias("n_samples"))


def site_year_span(samples: DataFrame) -> DataFrame:
    """First and last calendar year of each site's samples (wall-clock, no time zone)."""
    return samples.groupBy(*SITE_KEY).agg(
        F.min(F.year("time")).alias("year_min"),
        F.max(F.year("time")).alias("year_max"),
    )


def rolling_year_windows(samples: DataFrame, window_years: int = settings.WINDOW_YEARS) -> DataFrame:
    """Each site's scoring windows, with the years holding samples and the sample count."""
    return (
        expand_windows(site_years(samples), window_years)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.sum("n_samples").cast("bigint").alias("n_samples"),
        )
    )
