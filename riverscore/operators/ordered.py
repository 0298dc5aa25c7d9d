"""Running totals within groups, computed without gathering a group in one task.

A window function partitioned by a group sorts the whole group in one
task.  Here rows are sorted globally instead (range partitioning balances
the tasks, so a large group spreads over many of them) and materialised
with a checkpoint, which fixes every row's partition and position.  A
row's running total is then the total of its group in earlier partitions
(from a small table with one row per group and partition) plus the total
of the rows before it within its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverscore.sources.workspace import shared_dir

# Bits of a monotonically increasing id that hold the row's position
# within its partition (the partition index sits above them).
_ROW_BITS = 33


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``_before`` (total weight of the rows of the same group that sort
    before the row) and ``_total`` (the group's total weight).

    Without ``weight`` every row weighs 1, so ``_before + 1`` is the row's
    rank in its group.  The order must be total within a group for ranks to
    be unique.
    """
    shared_dir(df.sparkSession)  # checkpoint() writes under the session's shared folder
    ordered = df.orderBy(*by, *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    located = ordered.withColumn("_part", part).withColumn(
        "_pos", F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    )
    if weight is None:
        located = located.withColumn("_w", F.lit(1).cast("long"))
    else:
        located = located.withColumn("_w", F.col(weight).cast("long"))
    blocks = located.groupBy(*by, "_part").agg(F.sum("_w").alias("_block"), F.min("_pos").alias("_first"))
    earlier_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *by,
        "_part",
        "_first",
        F.coalesce(F.sum("_block").over(earlier_parts), F.lit(0)).alias("_offset"),
        F.sum("_block").over(Window.partitionBy(*by)).alias("_total"),
    )
    joined = located.join(offsets, [*by, "_part"], "inner")
    if weight is None:
        # Rows of a group are consecutive within a partition, so the rows
        # before this one there are counted by positions alone.
        in_part = F.col("_pos") - F.col("_first")
    else:
        # Weighted rows need a running sum, over one group's rows within one
        # partition: bounded by the partition size.
        earlier_here = (
            Window.partitionBy(*by, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        )
        in_part = F.coalesce(F.sum("_w").over(earlier_here), F.lit(0))
    return joined.withColumn("_before", F.col("_offset") + in_part).drop(
        "_id", "_part", "_pos", "_w", "_first", "_offset", "_block"
    )


def quantiles_from_counts(counts: DataFrame, group: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles from (group, distinct value, count) rows.

    Each distinct value covers the 0-based ranks ``[before, before + cnt)``,
    where ``before`` is a running total over the values of its group
    (:func:`running_total`, which never sorts a group in one task).  The
    order statistics at ``floor((n-1)p)`` and ``ceil((n-1)p)`` are the values
    whose rank range covers them, picked with conditional ``min`` aggregates,
    then interpolated.
    """
    ranked = running_total(counts, group, ["v"], weight="_cnt").withColumnRenamed("_total", "n")
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_before") <= lo_rank) & (lo_rank < F.col("_before") + F.col("_cnt"))
        covers_hi = (F.col("_before") <= hi_rank) & (hi_rank < F.col("_before") + F.col("_cnt"))
        aggs += [
            F.min(F.when(covers_lo, F.col("v"))).alias(f"_lo{i}"),
            F.min(F.when(covers_hi, F.col("v"))).alias(f"_hi{i}"),
        ]
    agg = ranked.groupBy(*group, "n").agg(*aggs)
    out = [F.col(c) for c in (*group, "n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), pos - F.floor(pos)
        out.append((lo + (hi - lo) * frac).alias(f"_q{i}"))
    return agg.select(*out)
