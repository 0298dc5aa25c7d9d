"""The delivery log and the current state of every reading.

Readings are delivered, re-delivered and corrected over time.  A reading
is identified by its reading key (site, time, measurement, project,
sample_id), NULL equal to NULL; its current state is the delivery with the
greatest ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore.schemas import READING_KEY

DELIVERY_COLUMNS = (
    "site",
    "time",
    "measurement",
    "raw_value",
    "raw_quality",
    "qa_comment",
    "project",
    "sample_id",
    "received_at",
)


# Range partitioning for stored tables partitioned by month of sample time:
# each task then holds a contiguous stretch of time, so it writes files for
# one or two months only (instead of one file per task and month), and the
# ranges are balanced by sampling whatever the skew between sites.
STORE_PARTITION_KEYS = ("time", "site", "project", "sample_id")


def latest_per_key(deliveries: DataFrame, partitioning: str = "key") -> DataFrame:
    """One row per reading key: the delivery with the greatest received_at.

    Implemented as a single aggregate of ``max(struct(received_at, ...))``:
    the struct orders by received_at first, and deliveries with equal key
    and received_at are equal in every column, so the result is exact and
    independent of row order.

    The aggregate is left to Spark's two-phase plan: each task first keeps
    the latest delivery per key among its own rows, and only those partial
    rows are shuffled on the reading key.  A reading delivered very many
    times (repeats or corrections, even a large share of the whole log)
    therefore reaches the shuffle as one row per input task, never as one
    task holding all of its deliveries.  Columns that a caller drops
    beforehand (the comment, for scores) don't travel.

    With ``partitioning="key"`` the merged rows stay hash-partitioned on
    the reading key, as the aggregate leaves them; ``"time_range"``
    range-partitions them on :data:`STORE_PARTITION_KEYS` afterwards, for
    writing a table partitioned by month.
    """
    if partitioning not in ("key", "time_range"):
        raise ValueError(f"unknown partitioning: {partitioning}")
    columns = [c for c in DELIVERY_COLUMNS if c in deliveries.columns]
    payload = [c for c in columns if c not in READING_KEY and c != "received_at"]
    latest = (
        deliveries.select(*columns)
        .groupBy(*READING_KEY)
        .agg(F.max(F.struct("received_at", *payload)).alias("_latest"))
        .select(*[F.col(c) if c in READING_KEY else F.col(f"_latest.{c}").alias(c) for c in columns])
    )
    if partitioning == "time_range":
        latest = latest.repartitionByRange(*STORE_PARTITION_KEYS)
    return latest


def current_readings(observations: DataFrame) -> DataFrame:
    """Merge the delivery log into the current state of every reading."""
    return latest_per_key(observations)


def merge_new_deliveries(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of deliveries into a current-readings table.

    A delivery replaces the stored row of its key only when it was received
    later; keys not yet stored are inserted; merging the same batch again
    changes nothing.  The result equals :func:`current_readings` over the
    whole log, whatever the split.
    """
    return latest_per_key(current.select(*DELIVERY_COLUMNS).unionByName(batch.select(*DELIVERY_COLUMNS)))


def duplicate_readings(observations: DataFrame) -> DataFrame:
    """Audit readings delivered more than once.

    One row per reading key with several deliveries: how many, how many
    distinct rows (1 for exact repeats, 2+ for corrections), how many
    distinct value texts (NULL counts as one) and the delivery time range.
    Each level (row, value, key) is aggregated partially before its shuffle,
    so exact copies collapse inside the task that read them: a reading
    repeated across a large share of the log is shuffled as one row per task.
    Only what belongs to repeated keys goes on to the later levels.
    """
    # A hash stands for the key, NULLs included; one shared by chance only lets a few more rows through.
    keyed = observations.select(*DELIVERY_COLUMNS, F.xxhash64(*READING_KEY).alias("_key"))
    repeated = keyed.groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1").select("_key")
    copies = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("_copies"))
    per_row = copies.join(repeated, "_key", "left_semi")
    per_value = per_row.groupBy(*READING_KEY, "raw_value").agg(
        F.sum("_copies").alias("_copies"),
        F.count("*").alias("_rows"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    return (
        per_value.groupBy(*READING_KEY)
        .agg(
            F.sum("_copies").alias("n_deliveries"),
            F.sum("_rows").alias("n_distinct_rows"),
            F.count("*").alias("n_values"),
            F.min("_first").alias("first_received"),
            F.max("_last").alias("last_received"),
        )
        .where(F.col("n_deliveries") > 1)
        .select(
            *READING_KEY,
            F.col("n_deliveries").cast("bigint"),
            F.col("n_distinct_rows").cast("bigint"),
            F.col("n_values").cast("bigint"),
            "first_received",
            "last_received",
        )
    )
