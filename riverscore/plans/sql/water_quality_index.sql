-- f1, f2, f3 and the combined index per window (NULL where a divisor is 0 or a test is infinite).
SELECT site_name, region, site, year_start, year_end, n_group, n_all_samples, f1, f2, f3,
    100 - sqrt(f1 * f1 + f2 * f2 + f3 * f3) / 1.732 AS wqi
FROM (
    SELECT *,
        CASE WHEN NOT infinite AND 0.01 * nse + 0.01 <> 0 THEN nse / (0.01 * nse + 0.01) END AS f3
    FROM (
        SELECT *,
            n_failed_parameters / 9.0 * 100 AS f1,
            CASE WHEN n_all_samples <> 0 THEN fail_total / n_all_samples * 100 END AS f2,
            CASE WHEN n_all_samples <> 0 THEN excursion_total / n_all_samples END AS nse
        FROM window_totals
    )
)
