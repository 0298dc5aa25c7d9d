"""Compare the rows of a group with each other in pieces of bounded size.

A group of any size is dealt to blocks, and every pair of its blocks becomes a
piece of work of its own. All rows of the group still meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def pair_blocks(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Rows of groups with two or more rows, dealt to pairs of blocks.

    Adds ``work``, which names the pair, ``block`` and ``alone``: whether the
    pair is one block with itself. Rows of one ``work`` are next to each other.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("_count")).where("_count > 1")
    dealt = (
        rows.join(counts, group)
        .withColumn("_blocks", F.ceil(F.col("_count") / size).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(key, F.lit(7)), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    pair = (F.least("block", "_other"), F.greatest("block", "_other"))
    return (
        dealt.withColumn("work", F.xxhash64(group, *pair))
        .withColumn("alone", F.col("block") == F.col("_other"))
        .drop("_count", "_blocks", "_other")
        .repartition("work")
        .sortWithinPartitions("work", "block", key)
    )


def runs(batches: Iterable[pa.RecordBatch], column: str = "work") -> Iterator[pa.Table]:
    """The runs of rows that are equal in ``column``, across batches."""
    open_: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), batch.num_rows]
        if open_ and open_[0].column(column)[0].as_py() != values[0]:
            yield pa.Table.from_batches(open_)
            open_ = []
        for start, end in zip(cuts, cuts[1:]):
            open_.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(open_)
                open_ = []
    if open_:
        yield pa.Table.from_batches(open_)
