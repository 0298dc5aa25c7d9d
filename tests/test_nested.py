"""The nested window statistics agree with the flat ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.operators.scoring import (
    parameter_window_stats,
    window_stats_nested,
    window_totals,
    yearly_parameter_totals,
)

from test_index_cases import case_a_rows, run


def test_nested_stats_unpack_to_flat_stats(spark):
    stages = run(spark, case_a_rows())
    stats = parameter_window_stats(yearly_parameter_totals(stages.tests))
    nested = window_stats_nested(stats)
    rows = nested.collect()
    assert len(rows) == 4
    for r in rows:
        assert [s["parameter"] for s in r["stats"]] == list(settings.PARAMETER_ORDER)
    unpacked = nested.select("site", "year_end", F.inline("stats"))
    flat = stats.select("site", "year_end", "parameter", "n_sample", "n_not_na", "fail_sum", "excursion_sum")
    assert sorted(map(tuple, unpacked.collect())) == sorted(map(tuple, flat.collect()))
    totals = {r["year_end"]: r for r in window_totals(stats).collect()}
    for r in rows:
        t = totals[r["year_end"]]
        assert (r["n_group"], r["n_all_samples"]) == (t["n_group"], t["n_all_samples"])
        assert r["excursion_total"] == pytest.approx(t["excursion_total"], abs=1e-12)
