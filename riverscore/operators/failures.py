"""Parameters that fail their guidelines in the same samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.schemas import SAMPLE_KEY


def failing_together(
    tests: DataFrame, least_share: float = 0.01, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """Sets of two or more parameters that fail together in ``least_share`` of a region's samples.

    Each sample becomes two bit masks, of its parameters with a value and of those
    that fail.  Samples with equal masks are counted together, and only these few
    counts are spread over the sets that they hold.  ``lift`` compares the
    failures with what independent parameters would give in the same samples.
    """
    names = sorted(parameters)
    place = F.array_position(F.array(*map(F.lit, names)), F.col("parameter")).cast("int") - 1
    bit = F.call_function("shiftleft", F.lit(1), place)

    def mask(condition: Column) -> Column:
        return F.coalesce(F.bit_or(F.when(condition, bit)), F.lit(0))

    counts = (
        tests.groupBy(*SAMPLE_KEY)
        .agg(mask(F.col("value").isNotNull()).alias("_tested"), mask(F.col("fail")).alias("_failed"))
        .groupBy("region", "_tested", "_failed")
        .agg(F.count("*").alias("_n"))
    )
    samples = counts.groupBy("region").agg(F.sum("_n").alias("_samples"))
    several = F.filter(F.sequence(F.lit(1), F.lit(2 ** len(names) - 1)), lambda s: F.bit_count(s) > 1)
    tested = counts.withColumn("_set", F.explode(several)).where("_tested & _set = _set")
    sets = tested.groupBy("region", "_set").agg(
        F.sum(F.when(F.expr("_failed & _set = _set"), F.col("_n")).otherwise(0)).alias("n_failed"),
        F.sum("_n").alias("n_tested"),
        *[F.sum(F.when(F.expr(f"_failed & {1 << i} != 0"), F.col("_n")).otherwise(0)).alias(f"_{i}") for i in range(len(names))],
    )
    held = [F.expr(f"_set & {1 << i} != 0") for i in range(len(names))]
    shares = [F.when(h, F.col(f"_{i}") / F.col("n_tested")).otherwise(1.0) for i, h in enumerate(held)]
    expected = F.col("n_tested") * reduce(lambda a, b: a * b, shares)
    return (
        sets.join(samples, "region")
        .where((F.col("n_failed") > 0) & (F.col("n_failed") >= F.col("_samples") * least_share))
        .select(
            "region",
            F.concat_ws("+", *[F.when(h, F.lit(name)) for h, name in zip(held, names)]).alias("parameters"),
            "n_failed",
            "n_tested",
            (F.col("n_failed") / expected).alias("lift"),
        )
    )
