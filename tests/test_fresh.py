"""Stored tables follow their inputs: nothing outdated, nothing read or written twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore import __version__
from riverscore.functions.parsing import parse_decimal
from riverscore.plans import jobs
from riverscore.sources import versioned
from riverscore.sources.inputs import input_files
from riverscore.sources.workspace import job_root

from test_index_cases import assert_same_rows


@pytest.fixture()
def tables(spark, data_root, scratch) -> str:
    """A copy of the smallest tables, with the delivery log as a folder of files."""
    for name in ("monitoring_sites", "determinands", "seasonal_limits", "sample_exclusions", "site_catalog", "collections"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.001/observations.parquet")
    log.where(F.year("time") < 2020).coalesce(2).write.parquet(f"{scratch}/observations.parquet")
    return scratch


def add_later_deliveries(spark, data_root, tables) -> None:
    log = spark.read.parquet(f"{data_root}/sf0.001/observations.parquet")
    log.where(F.year("time") >= 2020).coalesce(1).write.mode("append").parquet(f"{tables}/observations.parquet")


def test_reports_follow_new_observations_and_exclusions(spark, data_root, tables):
    def last_year() -> int:
        return jobs.report_index_trend(spark, tables).agg(F.max("year_end")).first()[0]

    assert last_year() == 2019
    index = f"{job_root(spark, tables, 'snapshots')}/index_long"

    def published() -> int:
        """The last year that a reader sees who knows only where the index lies."""
        return versioned.read_current(spark, index, jobs.schemas.INDEX_LONG).agg(F.max("year_end")).first()[0]

    jobs.index_long(spark, tables)
    assert versioned.latest_seq(spark, index) == 0 and published() == 2019
    add_later_deliveries(spark, data_root, tables)
    assert last_year() == published() == 2025
    before = sorted(map(str, jobs.report_index_facets(spark, tables, 2022).collect()))
    ids = spark.read.parquet(f"{tables}/observations.parquet").select("sample_id").where("sample_id IS NOT NULL").distinct()
    excluded = ids.select("sample_id", F.lit("test").alias("reason"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("flagged_at"))
    excluded.coalesce(1).write.mode("overwrite").parquet(f"{tables}/sample_exclusions.parquet")
    assert sorted(map(str, jobs.report_index_facets(spark, tables, 2022).collect())) != before


def test_current_readings_and_stream_read_only_new_files(spark, data_root, tables):
    jobs.current_readings(spark, tables)
    jobs.observations_stream_upsert(spark, tables)
    add_later_deliveries(spark, data_root, tables)
    files = input_files(spark, tables, ["observations"])
    for job in ("current_readings", "stream_upsert"):
        seen = versioned.read_current(spark, f"{job_root(spark, tables, job)}/{__version__}/files", files.schema)
        assert files.join(seen, ["path"], "left_anti").count() == 1
    expected = sorted(map(str, jobs.deliveries.current_readings(jobs.read_table(spark, tables, "observations")).collect()))
    for job in (jobs.current_readings, jobs.observations_stream_upsert):
        assert sorted(map(str, job(spark, tables).select(*jobs.deliveries.DELIVERY_COLUMNS).collect())) == expected
    streamed = jobs._progress(spark, tables, "stream_upsert")
    assert streamed.started and not streamed.unread
    # One batch for the first files and one for the new file: the second call went on from the first.
    assert versioned.latest_seq(spark, f"{streamed.root}/table") == 1


def test_streams_start_anew_when_a_lookup_gains_a_file(spark, data_root, tables):
    def as_folder(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        rows.write.parquet(f"{tables}/copy-{name}")
        os.remove(f"{tables}/{name}.parquet")
        spark.read.parquet(f"{tables}/copy-{name}").write.parquet(f"{tables}/{name}.parquet")
        return rows

    as_folder("sample_exclusions"), as_folder("monitoring_sites")
    before = sorted(map(str, jobs.stream_incremental_rescore(spark, tables).collect()))
    held = jobs.stream_quarantine(spark, tables).where("reason = 'site_not_listed'").select("site").distinct().collect()
    ids = spark.read.parquet(f"{tables}/observations.parquet").where("sample_id IS NOT NULL AND year(time) > 2010")
    ids.select("sample_id", F.lit("test").alias("reason"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("flagged_at")).distinct().write.mode(
        "append"
    ).parquet(f"{tables}/sample_exclusions.parquet")
    rescored = jobs.stream_incremental_rescore(spark, tables)
    assert sorted(map(str, rescored.collect())) != before
    assert_same_rows(rescored.collect(), jobs.index_long(spark, tables).collect())
    new = spark.createDataFrame([(held[0]["site"], "New", "North", None, None)], jobs.schemas.MONITORING_SITES)
    new.write.mode("append").parquet(f"{tables}/monitoring_sites.parquet")
    streamed = sorted(map(str, jobs.stream_quarantine(spark, tables).collect()))
    assert streamed == sorted(map(str, jobs.quarantine_readings(spark, tables).collect()))


def test_files_of_a_stopped_run_are_read_again(spark, data_root, tables, monkeypatch):
    jobs.current_readings(spark, tables)
    add_later_deliveries(spark, data_root, tables)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "upsert_batch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.current_readings(spark, tables)
    log = jobs.read_table(spark, tables, "observations")
    assert jobs.current_readings(spark, tables).count() == jobs.deliveries.current_readings(log).count()


def test_a_changed_file_starts_the_table_anew(spark, tables):
    first = jobs.current_readings(spark, tables).count()
    log = jobs.read_table(spark, tables, "observations").where(F.year("time") < 2010).collect()
    changed = spark.createDataFrame(log, jobs.schemas.OBSERVATIONS)
    changed.coalesce(1).write.mode("overwrite").parquet(f"{tables}/observations.parquet")
    assert 0 < jobs.current_readings(spark, tables).count() < first


def test_numbers_end_with_their_text_and_fit_a_double(spark):
    texts = [("7.1", 7.1), ("7.1\n", None), ("1e999", None), ("-1e999", None), (" 7 ", 7.0), ("1e-999", 0.0)]
    rows = spark.createDataFrame([(text,) for text, _ in texts], "t string")
    assert [row[0] for row in rows.select(parse_decimal("t")).collect()] == [number for _, number in texts]


def test_collection_reports_its_empty_sites_and_takes_a_period(spark, tables):
    name = jobs.DEFAULT_COLLECTION
    members = spark.read.parquet(f"{tables}/collections.parquet")
    one = members.where(F.col("collection") == name).select("measurement").first()[0]
    lonely = spark.createDataFrame([(name, "Nowhere", one)], "collection string, site string, measurement string")
    members.unionByName(lonely).coalesce(1).write.parquet(f"{tables}/more")
    spark.read.parquet(f"{tables}/more").write.mode("overwrite").parquet(f"{tables}/collections.parquet")
    whole = jobs.collection_wide(spark, tables)
    empty = versioned.read_current(spark, job_root(spark, tables, "collection_empty_sites"), whole.select("site").schema)
    assert "Nowhere" in {row["site"] for row in empty.collect()}
    start, end = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    part = jobs.collection_wide(spark, tables, start=start, end=end)
    expected = whole.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    assert 0 < part.count() == expected.count() < whole.count()


def test_region_report_scans_three_years(spark, tables):
    root = jobs._current_snapshots(spark, tables)
    wide = jobs.snapshots.read_years(spark, root, "samples_wide", jobs.schemas.SAMPLES_WIDE, range(2013, 2016))
    assert {row[0] for row in wide.select(F.year("time")).distinct().collect()} == {2013, 2014, 2015}
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_large_files_are_listed_by_few_tasks(spark, scratch):
    spark.range(0, 40, 1, 40).write.parquet(f"{scratch}/observations.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # As if every file were larger than a task may read.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
        files = input_files(spark, scratch, ["observations"])
        assert files.count() == 40
        assert files.select(F.spark_partition_id()).distinct().count() <= 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "100b"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
