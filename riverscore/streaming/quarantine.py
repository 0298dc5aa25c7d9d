"""Keep the quarantined readings current from a stream of deliveries.

A reading's verdict depends only on its current delivery and on the fixed
lookups (the site list and the determinand lookup), so a micro-batch can
only change the verdicts of readings in the months its deliveries touch.
Each batch is first merged into the stored current-readings table (see
:mod:`riverscore.streaming.upsert`); then the touched months of that table
are validated again and replace the same months of a stored quarantine
table, also partitioned by month.  A re-delivery that fixes a reading takes
it out of quarantine; one that breaks it puts it in.  Work per batch
follows the months it touches, not the length of the history.

Both tables commit batch ``n`` as version ``n`` starting from the newest
version before ``n``, so a batch re-run after a restart commits the same content.
A change to the site list or determinand lookup is not a delivery: the table
has to start anew then, as :func:`riverscore.plans.jobs.stream_quarantine` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riverscore import schemas
from riverscore.operators.readings import quarantine_readings
from riverscore.plans.pipeline import load_inputs
from riverscore.sources import versioned
from riverscore.streaming.upsert import PARTITION, month_key, observations_stream, read_months, upsert_batch

QUARANTINE_COLUMNS = ("site", "time", "measurement", "project", "sample_id", "raw_value", "raw_quality")
QUARANTINE = StructType(
    [schemas.OBSERVATIONS[c] for c in QUARANTINE_COLUMNS] + [StructField("reason", StringType(), True)]
)


def quarantine_batch(spark: SparkSession, data_dir: str, root: str, batch: DataFrame, seq: int) -> None:
    """Merge one batch of deliveries and re-validate the months it touches (commit ``seq``)."""
    readings_root, quarantine_root = f"{root}/readings", f"{root}/quarantine"
    months = upsert_batch(spark, readings_root, batch, seq)
    if not months:
        return
    entries = versioned.manifest_entries(spark, readings_root, before=seq + 1)
    current = read_months(spark, entries, months)
    inputs = load_inputs(spark, data_dir)
    fresh = quarantine_readings(current, inputs.sites, inputs.determinands).withColumn(PARTITION, month_key())
    previous = versioned.manifest_entries(spark, quarantine_root, before=seq)
    carried = {m: path for m, path in previous.items() if m not in months}
    # Months left without quarantined rows write no folder and drop out of the manifest.
    versioned.commit(spark, quarantine_root, seq, fresh, PARTITION, carried)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The stored quarantine table as of its newest commit."""
    return versioned.read_current(spark, f"{root.rstrip('/')}/quarantine", QUARANTINE)


def run_quarantine_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume everything available, keeping the quarantine current; return it.

    Progress is checkpointed under ``root``; calling again resumes from the
    checkpoint and processes only new files.
    """
    base = root.rstrip("/")
    query = (
        observations_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: quarantine_batch(spark, data_dir, base, df, batch_id))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_quarantine(spark, base)
