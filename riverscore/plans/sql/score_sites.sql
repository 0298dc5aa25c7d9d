-- Nine rows per window: the index and each parameter's share of the lost points.
SELECT s.site_name, s.region, s.site, s.year_start, s.year_end, q.n_group, q.n_all_samples,
    q.f1, q.f2, q.f3, q.wqi, s.parameter,
    -0.5 * (100 - q.wqi) * (
        (CASE WHEN t.fail_total <> 0 THEN s.fail_sum / t.fail_total END)
      + (CASE WHEN t.excursion_total <> 0 THEN s.excursion_sum / t.excursion_total END)
    ) AS contribution
FROM parameter_window_stats s
JOIN window_totals t USING (site, year_end)
JOIN water_quality_index q USING (site, year_end)
