"""Alert when a site hasn't been sampled for much longer than usual.

What counts is the last sampling day anywhere, not the clock.  So a delivery from one site
can make others fall due, and every batch replaces the table of alerts.  That takes one
stored row per site; the sampling days themselves are read again only for the
sites that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.functions.parsing import in_programme
from riverscore.schemas import columns
from riverscore.sources import versioned
from riverscore.sources.tables import read_table
from riverscore.streaming.buckets import SiteBuckets
from riverscore.streaming.upsert import observations_stream

DAYS = columns(site="string", day="date")
RHYTHM = columns(site="string", last_sampled="date", usual_days="double")
ALERTS = columns(
    site_name="string", region="string", site="string", last_sampled="date", usual_days="double", silent_days="integer"
)


def sampling_days(observations: DataFrame, sites: DataFrame, programme: str = settings.PROGRAMME) -> DataFrame:
    """The days on which each listed site was sampled for the programme (or for none)."""
    counted = observations.where(in_programme("project", programme)).select("site", F.to_date("time").alias("day")).distinct()
    return counted.join(sites.select("site"), "site", "left_semi")


def sampling_rhythm(days: DataFrame) -> DataFrame:
    """Each site's last sampling day, and the median number of days between two.

    A site has at most one row per calendar day here.
    """
    since = F.date_diff("day", F.lag("day").over(Window.partitionBy("site").orderBy("day")))
    gaps = days.withColumn("_gap", since)
    return gaps.groupBy("site").agg(F.max("day").alias("last_sampled"), F.median("_gap").alias("usual_days"))


def overdue_sites(rhythm: DataFrame, sites: DataFrame, times: float = 2.0) -> DataFrame:
    """Sites that have been silent for more than ``times`` their usual number of days."""
    today = rhythm.select(F.max("last_sampled")).scalar()
    silent = rhythm.withColumn("silent_days", F.date_diff(today, "last_sampled"))
    due = silent.where(F.col("silent_days") > F.col("usual_days") * times)
    return due.join(sites.select("site", "site_name", "region"), "site").select(*ALERTS.fieldNames())


def overdue_batch(spark: SparkSession, data_dir: str, root: str, batch: DataFrame, seq: int) -> None:
    """Take the sampling days of one batch and replace the alerts (commit ``seq``)."""
    sites = read_table(spark, data_dir, "monitoring_sites")
    new = sampling_days(batch, sites).persist()
    try:
        buckets = SiteBuckets(spark, new, seq)
        if not buckets.touched:
            return
        days = buckets.replace(f"{root}/days", buckets.read(f"{root}/days", DAYS).unionByName(new).distinct())
        buckets.replace(f"{root}/rhythm", sampling_rhythm(days))
        entries = versioned.manifest_entries(spark, f"{root}/rhythm", before=seq + 1)
        rhythm = versioned.read_paths(spark, RHYTHM, sorted(entries.values()))
        versioned.commit(spark, f"{root}/alerts", seq, overdue_sites(rhythm, sites))
    finally:
        new.unpersist()


def run_overdue_stream(
    spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consume everything available and return the alerts as they stand then.

    Progress is checkpointed under ``root``; calling again resumes from the
    checkpoint and processes only new files.
    """
    query = (
        observations_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: overdue_batch(spark, data_dir, root, df, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return versioned.read_current(spark, f"{root}/alerts", ALERTS)
