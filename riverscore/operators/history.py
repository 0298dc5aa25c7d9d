"""What the history of a site says: trends, outlying samples and revised scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.operators.ordered import quantiles_from_counts
from riverscore.schemas import SAMPLE_KEY, SITE_KEY

# Differences up to this size come from the order of floating-point sums.
TOLERANCE = 1e-6


def index_revisions(then: DataFrame, now: DataFrame) -> DataFrame:
    """Compare two states of the index, window by window.

    Both take one row per site window.  A window is ``added`` or ``removed``
    if only one state has it, ``changed`` if its index differs or only one
    state could compute it, else ``unchanged``.
    """

    def side(scores: DataFrame, name: str) -> DataFrame:
        columns = [F.col(c).alias(f"_{c}_{name}") for c in ("site_name", "region")]
        return scores.select(
            "site", "year_end", *columns, F.col("n_group").alias(f"n_{name}"), F.col("wqi").alias(f"wqi_{name}")
        )

    one_missing = F.col("wqi_then").isNull() != F.col("wqi_now").isNull()
    differs = F.abs(F.col("wqi_now") - F.col("wqi_then")) > TOLERANCE
    status = (
        F.when(F.col("n_then").isNull(), "added")
        .when(F.col("n_now").isNull(), "removed")
        .when(one_missing | F.coalesce(differs, F.lit(False)), "changed")
        .otherwise("unchanged")
    )
    return (
        side(then, "then")
        .join(side(now, "now"), ["site", "year_end"], "full")
        .select(
            F.coalesce("_site_name_now", "_site_name_then").alias("site_name"),
            F.coalesce("_region_now", "_region_then").alias("region"),
            "site",
            "year_end",
            "n_then",
            "n_now",
            "wqi_then",
            "wqi_now",
            status.alias("status"),
        )
    )


def parameter_trends(long: DataFrame) -> DataFrame:
    """Seasonal Kendall test and slope of each parameter at each site.

    Samples are reduced to one median per month.  Only like months are
    compared (January with January), so seasons don't count as a trend.  ``s``
    is the number of rises minus falls over all pairs of years, ``z`` its
    standard score with ties taken into account, and ``slope`` the median
    change per year.  A series travels as one list with a value per month; its
    pairs, which are many more, exist only while its row is computed.
    """
    series = [*SITE_KEY, "parameter"]
    monthly = (
        long.where(F.col("value").isNotNull())
        .groupBy(*series, F.year("time").alias("year"), F.month("time").alias("month"))
        .agg(F.sort_array(F.collect_list("value")).alias("_values"))
        .select(*series, "year", "month", F.round(_middle("_values"), 6).alias("x"))
    )
    months = monthly.groupBy(*series).agg(F.collect_list(F.struct("month", "year", "x")).alias("_months"))

    def slopes(years: Column) -> Column:
        def from_year(earlier: Column) -> Column:
            later = F.filter(years, lambda y: y["year"] > earlier["year"])
            return F.transform(later, lambda y: (y["x"] - earlier["x"]) / (y["year"] - earlier["year"]))

        return F.flatten(F.transform(years, from_year))

    def spread(years: Column) -> Column:
        def tie_term(value: Column) -> Column:
            # Summed over the t members of a tie, this is t(t-1)(2t+5).
            ties = F.size(F.filter(years, lambda y: y["x"] == value["x"])).cast("long")
            return (ties - 1) * (2 * ties + 5)

        n = F.size(years).cast("long")
        return n * (n - 1) * (2 * n + 5) - _total(F.transform(years, tie_term))

    names = F.sequence(F.lit(1), F.lit(12))
    alike = months.withColumn("_alike", F.transform(names, lambda name: F.filter("_months", lambda m: m["month"] == name)))
    tested = alike.select(
        *series,
        F.size("_months").cast("long").alias("n_months"),
        (_total(F.transform("_alike", spread)) / 18).alias("_var"),
        F.sort_array(F.flatten(F.transform("_alike", slopes))).alias("_slopes"),
    ).withColumn("s", _total(F.transform("_slopes", lambda slope: F.signum(slope).cast("long"))))
    z = F.when(F.col("_var") > 0, (F.col("s") - F.signum("s")) / F.sqrt("_var"))
    return tested.select(*series, "n_months", "s", z.alias("z"), _middle("_slopes").alias("slope"))


def _middle(ordered: str) -> Column:
    """The median of a list that is in order; NULL if it is empty."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, number: total + number)


def suspect_samples(
    wide: DataFrame,
    far: float = 3.0,
    least_far: int = 2,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
) -> DataFrame:
    """Samples with several values far outside their own site's history.

    A value is far out if it lies more than ``far`` quartile ranges beyond
    the quartiles of its site and parameter.  The derived parameter is left
    out: it would count the values that it is made of twice.  The limits form
    one row per site, so the samples stay wide and aren't regrouped.
    """
    measured = [p for p in parameters if p != settings.DERIVED_PARAMETER]
    columns = {p: F.col(settings.wide_column(p)) for p in measured}
    values = wide.unpivot(["site"], [c.alias(p) for p, c in columns.items()], "parameter", "v")
    counts = values.where("v IS NOT NULL").groupBy("site", "parameter", "v").agg(F.count("*").alias("_cnt"))
    quartiles = quantiles_from_counts(counts, ["site", "parameter"], (0.25, 0.75))
    reach = (F.col("_q1") - F.col("_q0")) * far + TOLERANCE
    bounds = F.struct((F.col("_q0") - reach).alias("low"), (F.col("_q1") + reach).alias("high"))
    limits = quartiles.groupBy("site").agg(
        *[F.max(F.when(F.col("parameter") == p, bounds)).alias(f"_{p}") for p in measured]
    )
    outlying = [F.when((c < F.col(f"_{p}.low")) | (c > F.col(f"_{p}.high")), F.lit(p)) for p, c in columns.items()]
    return (
        wide.join(limits, "site")
        .select(
            *SAMPLE_KEY,
            sum(c.isNotNull().cast("long") for c in columns.values()).alias("n_values"),
            F.array_sort(F.array_compact(F.array(*outlying))).alias("parameters"),
        )
        .withColumn("n_far", F.size("parameters").cast("long"))
        .where(F.col("n_far") >= least_far)
        .select(*SAMPLE_KEY, "n_values", "n_far", "parameters")
    )
