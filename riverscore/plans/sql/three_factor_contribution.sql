-- The older three-factor attribution per window and parameter.
SELECT site_name, region, site, year_start, year_end, n_group, n_all_samples, f1, f2, f3, wqi,
    CASE WHEN f1 + f2 + f3 <> 0 THEN (100 - wqi) / (f1 + f2 + f3) END AS ratio,
    parameter,
    CASE WHEN 100 - wqi <> 0 THEN (a + b + c) / (100 - wqi) END AS contribution
FROM (
    SELECT *,
        CASE WHEN fail_sum > 0 THEN 1.0 / 27 ELSE 0.0 END AS a,
        CASE WHEN n_all_samples <> 0 THEN fail_sum / n_all_samples END / 3 AS b,
        CASE WHEN NOT p_infinite AND 0.01 * q + 0.01 <> 0 THEN q / (0.01 * q + 0.01) END / 300 AS c
    FROM (
        SELECT s.site_name, s.region, s.site, s.year_start, s.year_end, s.parameter, s.fail_sum,
            s.infinite AS p_infinite,
            CASE WHEN t.n_all_samples <> 0 THEN s.excursion_sum / t.n_all_samples END AS q,
            t.n_group, t.n_all_samples, t.f1, t.f2, t.f3, t.wqi
        FROM tf_stats s
        JOIN tf_index t USING (site, year_end)
    )
)
