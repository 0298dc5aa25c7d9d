"""Jobs stopped midway and started again give the same result as one run."""

from __future__ import annotations

import datetime as dt

import pytest

from riverscore import schemas
from riverscore.operators.deliveries import current_readings
from riverscore.plans import nightly
from riverscore.plans.pipeline import build, load_inputs
from riverscore.sources import snapshots, versioned
from riverscore.sources.tables import read_table

from test_index_cases import assert_same_rows


class Stop(RuntimeError):
    """Stands in for a lost driver or cluster in the middle of a job."""


def test_nightly_run_stopped_between_snapshots(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    first = nightly.wqi_nightly_run(spark, data_dir, scratch).collect()
    real = snapshots.write_snapshot

    def stop_on_index(spark_, root, name, df, tag):
        if name == snapshots.INDEX_SNAPSHOT:
            raise Stop("stopped before the index snapshot")
        return real(spark_, root, name, df, tag)

    monkeypatch.setattr(nightly, "write_snapshot", stop_on_index)
    with pytest.raises(Stop):
        nightly.wqi_nightly_run(spark, data_dir, scratch)
    # Readers still see the last complete index.
    assert_same_rows(snapshots.read_snapshot(spark, scratch, "index_long", schemas.INDEX_LONG).collect(), first)
    monkeypatch.setattr(nightly, "write_snapshot", real)
    again = nightly.wqi_nightly_run(spark, data_dir, scratch).collect()
    assert_same_rows(again, first)
    assert_same_rows(again, build(load_inputs(spark, data_dir)).index.collect())


def test_reports_from_snapshot_equal_live_reports(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    nightly.wqi_nightly_run(spark, data_dir, f"{scratch}/snap")
    run_date = dt.date(2016, 4, 1)
    summary = {r["report"]: r for r in nightly.report_run_from_snapshot(
        spark, data_dir, f"{scratch}/snap", f"{scratch}/reports", run_date, report_year=2016
    ).collect()}
    assert set(summary) == set(nightly.REPORTS)
    assert all(r["path"].endswith("20160401") for r in summary.values())
    from riverscore.operators import reports

    stages = build(load_inputs(spark, data_dir))
    live = {
        "index_breakdown": reports.report_index_breakdown(stages.index, 2016),
        "index_facets": reports.report_index_facets(stages.index, 2016),
        "index_trend": reports.report_index_trend(stages.index),
    }
    for name, df in live.items():
        saved = snapshots.read_dated_report(spark, f"{scratch}/reports", name, run_date, df.schema)
        assert_same_rows(saved.collect(), df.collect())
        assert summary[name]["n_rows"] == df.count()


def test_quarantine_stream_follows_redeliveries(spark, data_root, scratch, monkeypatch):
    from pyspark.sql import functions as F

    from riverscore.operators.readings import quarantine_readings
    from riverscore.plans.pipeline import load_inputs
    from riverscore.streaming import quarantine

    folder = f"{data_root}/sf0.001"
    src = read_table(spark, folder, "observations")
    data_dir = f"{scratch}/data"
    for name in ("monitoring_sites", "determinands", "seasonal_limits", "sample_exclusions"):
        read_table(spark, folder, name).write.parquet(f"{data_dir}/{name}.parquet")
    table = f"{data_dir}/observations.parquet"
    src.repartition(3).write.parquet(table)
    inputs = load_inputs(spark, data_dir)
    before = quarantine_readings(current_readings(src), inputs.sites, inputs.determinands)
    # A later delivery, made up for the test: it corrects every quarantined reading to a
    # plain number and breaks a few good readings with unparsable text.
    later = F.col("received_at") + F.expr("INTERVAL 1 DAY")
    fixed = before.where(F.col("reason") == "value_unparsed").select("site", "time", "measurement", "project", "sample_id")
    latest = current_readings(src)
    fixes = latest.join(fixed, ["site", "time", "measurement", "project", "sample_id"], "left_semi").withColumn(
        "raw_value", F.lit("1.5")
    )
    breaks = latest.join(before.select("site", "time", "measurement", "project", "sample_id"),
                         ["site", "time", "measurement", "project", "sample_id"], "left_anti").limit(25).withColumn(
        "raw_value", F.lit("see comment")
    )
    redelivered = fixes.unionByName(breaks).withColumn("received_at", later).select(*src.columns)
    assert redelivered.count() >= 25
    redelivered.coalesce(1).write.mode("append").parquet(table)

    target = f"{scratch}/quarantine"
    real = versioned.commit
    calls = {"n": 0}

    def stop_once(spark_, root, seq, df, partition_col=None, carried=None, *args, **kwargs):
        if root.endswith("/quarantine") and seq == 2 and calls["n"] == 0:
            calls["n"] += 1
            raise Stop("stopped between the readings and the quarantine commit")
        return real(spark_, root, seq, df, partition_col, carried, *args, **kwargs)

    monkeypatch.setattr(quarantine.versioned, "commit", stop_once)
    with pytest.raises(Exception, match="stopped between"):
        quarantine.run_quarantine_stream(spark, data_dir, target, max_files_per_trigger=1)
    got = quarantine.run_quarantine_stream(spark, data_dir, target, max_files_per_trigger=1)
    all_rows = read_table(spark, data_dir, "observations")
    expected = quarantine_readings(current_readings(all_rows), inputs.sites, inputs.determinands)
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    reasons = {r["reason"] for r in got.collect()}
    assert "value_unparsed" in reasons


def test_readings_as_they_were_known(spark, data_root):
    from riverscore.plans import jobs

    folder = f"{data_root}/sf0.001"
    log = read_table(spark, folder, "observations")
    for moment in (dt.datetime(2012, 5, 1), dt.datetime(2019, 1, 1), dt.datetime(2030, 1, 1)):
        known = log.where(log.received_at <= moment)
        found = jobs.readings_valid_at(spark, folder, moment)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, current_readings(known).collect()), key=repr)
