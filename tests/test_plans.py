"""Physical plan checks: the scoring plan stays JVM-side and shuffles little."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from riverscore.operators.deliveries import duplicate_readings
from riverscore.operators.samples import exclude_samples
from riverscore.plans import jobs
from riverscore.plans.pipeline import build, load_inputs
from riverscore.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_index_plan_has_no_python_or_cartesian(spark, data_root):
    stages = build(load_inputs(spark, f"{data_root}/sf0.001"))
    text = plan_text(stages.index)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def plan_nodes(text: str) -> list[tuple[str, str]]:
    """(name, details) of each node of a formatted plan, numbered from the scans up."""
    import re

    heads = list(re.finditer(r"^\(\d+\) (\w+)", text, re.MULTILINE))
    ends = [m.start() for m in heads[1:]] + [len(text)]
    return [(m.group(1), text[m.end():end]) for m, end in zip(heads, ends)]


def assert_combined_before_each_exchange(text: str) -> None:
    """Every hash exchange is fed by a partial aggregate, not by raw rows.

    Single-partition exchanges (the row-count guard of a broadcast lookup)
    are not hash exchanges and are not checked.
    """
    nodes = plan_nodes(text)
    hashed = [i for i, (name, details) in enumerate(nodes)
              if name == "Exchange" and "Arguments: hashpartitioning(" in details]
    assert hashed, text
    for i in hashed:
        below = [n for n, _ in nodes[:i] if n not in ("Sort", "Project", "Filter", "ColumnarToRow")]
        assert below and below[-1].endswith("Aggregate"), text


def test_merge_combines_deliveries_before_the_shuffle(spark, data_root):
    from riverscore.operators.deliveries import current_readings, duplicate_readings
    from riverscore.sources.tables import read_table

    obs = read_table(spark, f"{data_root}/sf0.001", "observations")
    assert_combined_before_each_exchange(plan_text(current_readings(obs)))
    assert_combined_before_each_exchange(plan_text(duplicate_readings(obs)))


def test_empty_sites_shuffle_distinct_sites_only(spark, data_root):
    from riverscore.plans import jobs

    for job in (jobs.empty_sites, jobs.collection_empty_sites):
        text = plan_text(job(spark, f"{data_root}/sf0.001"))
        assert_combined_before_each_exchange(text)
        assert any("Arguments: hashpartitioning(site#" in details and "measurement#" not in details
                   for name, details in plan_nodes(text) if name == "Exchange")


def test_wide_samples_shuffle_fact_rows_twice(spark, data_root):
    stages = build(load_inputs(spark, f"{data_root}/sf0.001"))
    text = plan_text(stages.wide)
    # Hash exchanges move fact rows: the merge (on the reading key) and the pivot
    # (on the sample key), each after a partial aggregate.  Lookups travel by
    # broadcast; their row-count checks use single-partition exchanges.
    hashed = [line for line in text.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(hashed) == 2, text
    assert all("site#" in line and "sample_id#" in line for line in hashed)


def test_scores_sort_no_readings(spark, data_root):
    """A sort of each task's deliveries would need memory for all of them, or spill."""
    for job in (jobs.water_quality_index, jobs.index_revisions):
        text = plan_text(job(spark, f"{data_root}/sf0.001"))
        assert "HashAggregate" in text and "SortAggregate" not in text


def test_scores_gather_site_years_before_their_totals(spark, data_root):
    """Tasks that each held totals of nearly all site years would need more memory as sites are added."""
    for job in (jobs.water_quality_index, jobs.score_sites, jobs.three_factor_contribution):
        nodes = plan_nodes(plan_text(job(spark, f"{data_root}/sf0.001")))
        gathered = [i for i, (name, details) in enumerate(nodes) if name == "Exchange" and "REBALANCE" in details]
        assert len(gathered) == 1 and "hashpartitioning(site#" in nodes[gathered[0]][1] and "_year#" in nodes[gathered[0]][1]
        assert gathered[0] < next(i for i, (name, _) in enumerate(nodes) if name == "Expand")


def test_both_states_of_the_index_come_from_one_merge(spark, data_root):
    revisions = jobs.index_revisions(spark, f"{data_root}/sf0.001")
    revisions.collect()
    final = revisions._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("observations.parquet") == 1 and "ReusedExchange" in final


def test_period_filter_reaches_the_scan(spark, data_root):
    import datetime as dt

    stages = build(load_inputs(spark, f"{data_root}/sf0.001"), start=dt.datetime(2007, 1, 1))
    text = plan_text(stages.wide)
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text or "GreaterThanOrEqual(time" in text


def test_samples_without_an_id_are_dealt_to_all_tasks(spark, data_root):
    """Also where the exclusion list is too large to broadcast."""
    schema = "site string, time timestamp_ntz, sample_id string"
    many = spark.range(4000).selectExpr("'s' AS site", "timestamp_ntz'2010-01-01' + make_interval(0,0,0,0,id) AS time", "if(id < 10, string(id), NULL) AS sample_id")
    listed = spark.createDataFrame([("s", None, "3"), ("s", None, None), ("s", None, "x")], schema)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = exclude_samples(many, listed)
        sizes = [row["count"] for row in kept.groupBy(F.spark_partition_id()).count().collect()]
        copies = duplicate_readings(read_table(spark, f"{data_root}/sf0.001", "observations"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 3999 and max(sizes) < 1000
    # Whatever of the log is shuffled to find repeated readings was aggregated before.
    lines = copies.splitlines()
    below = [lines[at + 1] + lines[at + 2] for at, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert below and all("HashAggregate" in x or "SortAggregate" in x for x in below)
