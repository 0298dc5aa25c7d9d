"""Independent DuckDB statements of what the jobs return.

Each ``.sql`` file in ``riverscore/plans/sql``, beside the jobs it
states, defines one relation in terms of the input tables and of other
relations by name; a statement for a job is the chain of ``WITH`` clauses
it depends on.  They serve as tests: the same
results written once more, in another engine and another dialect.
"""

from __future__ import annotations

from importlib import resources

# Each derived relation and the derived relations it reads (input tables
# are views of the same names and need no entry).
RELATIONS: dict[str, tuple[str, ...]] = {
    "current_readings": (),
    "parsed_current": ("current_readings",),
    "typed_readings": ("parsed_current",),
    "samples_wide": ("typed_readings",),
    "kept_samples": ("samples_wide",),
    "samples_long": ("kept_samples",),
    "guideline_tests": ("samples_long",),
    "yearly_parameter_totals": ("guideline_tests",),
    "site_windows": ("kept_samples",),
    "parameter_window_stats": ("site_windows", "guideline_tests"),
    "window_totals": ("parameter_window_stats",),
    "water_quality_index": ("window_totals",),
    "score_sites": ("parameter_window_stats", "window_totals", "water_quality_index"),
    "index_long": ("score_sites", "water_quality_index"),
    "window_scores": ("water_quality_index",),
    "site_rank": ("window_scores",),
    "index_band": ("window_scores",),
    "dataset_completeness": ("window_scores",),
    "band_counts": ("window_scores", "index_band"),
    "report_index_trend": ("index_long",),
    "index_year_ranked": ("index_long", "site_rank"),
    "report_index_breakdown": ("index_year_ranked",),
    "report_index_facets": ("index_year_ranked",),
    "region_values": ("samples_long",),
    "report_region_distribution": ("region_values",),
    "site_year_span": ("kept_samples",),
    "rolling_year_windows": ("site_windows", "kept_samples"),
    "split_samples": ("typed_readings",),
    "exclusion_matches": ("samples_wide",),
    "determinand_labels": (),
    "measurement_list": (),
    "guideline_table": (),
    "parameter_colours": (),
    "site_enrich": (),
    "observations_scan": ("current_readings",),
    "empty_sites": ("observations_scan",),
    "duplicate_readings": (),
    "quarantine_readings": ("parsed_current",),
    "parse_censored": (),
    "parse_quality_code": (),
    "strip_all_censors": (),
    "series_to_rows": (),
    "collection_members": (),
    "collection_scan": ("current_readings",),
    "collection_wide": ("collection_scan",),
    "three_factor_tests": ("samples_long",),
    "tf_stats": ("site_windows", "three_factor_tests"),
    "tf_index": ("tf_stats",),
    "three_factor_contribution": ("tf_stats", "tf_index"),
    "wqi_nightly_run": ("index_long",),
    "repeated_sample_readings": ("typed_readings",),
    "collection_empty_sites": ("collection_scan",),
    "display_guidelines": (),
    "archive_backfill": ("current_readings",),
    "monthly_medians": ("samples_long",),
    "parameter_trends": ("monthly_medians",),
    "suspect_samples": ("samples_long",),
    "censored_summaries": ("typed_readings", "parsed_current"),
    "reading_validity": (),
    "delivery_accounts": ("quarantine_readings",),
    "failing_together": ("guideline_tests",),
    "nearest_sites": ("site_enrich",),
    "measurement_matches": ("current_readings",),
    "overdue_sites": (),
    "guideline_warnings": ("guideline_tests",),
}

# Jobs whose result is, by definition, another job's result.
SAME_AS = {
    "observations_stream_upsert": "current_readings",
    "stream_incremental_rescore": "index_long",
    "stream_quarantine": "quarantine_readings",
}

# Jobs stated by the relation of the same name.
JOBS = (
    "wqi_nightly_run",
    "current_readings",
    "typed_readings",
    "samples_wide",
    "samples_long",
    "guideline_tests",
    "score_sites",
    "index_long",
    "report_index_breakdown",
    "report_index_facets",
    "report_region_distribution",
    "report_index_trend",
    "index_band",
    "band_counts",
    "dataset_completeness",
    "site_rank",
    "parameter_colours",
    "site_year_span",
    "rolling_year_windows",
    "yearly_parameter_totals",
    "parameter_window_stats",
    "window_totals",
    "water_quality_index",
    "three_factor_contribution",
    "split_samples",
    "exclusion_matches",
    "determinand_labels",
    "measurement_list",
    "guideline_table",
    "site_enrich",
    "observations_scan",
    "collection_members",
    "collection_scan",
    "collection_wide",
    "series_to_rows",
    "empty_sites",
    "duplicate_readings",
    "quarantine_readings",
    "parse_censored",
    "strip_all_censors",
    "parse_quality_code",
    "repeated_sample_readings",
    "collection_empty_sites",
    "display_guidelines",
    "archive_backfill",
    "parameter_trends",
    "suspect_samples",
    "censored_summaries",
    "reading_validity",
    "delivery_accounts",
    "failing_together",
    "nearest_sites",
    "measurement_matches",
    "overdue_sites",
    "guideline_warnings",
)


def _load(name: str) -> str:
    return resources.files("riverscore.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in RELATIONS.get(n, ()):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = ",\n".join(f"{n} AS (\n{_load(n).strip().rstrip(';')}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def oracle_statements() -> dict[str, str]:
    """Statement per job name, for every job that has one."""
    out = {name: statement(name) for name in JOBS}
    out.update({name: statement(target) for name, target in SAME_AS.items()})
    return out
