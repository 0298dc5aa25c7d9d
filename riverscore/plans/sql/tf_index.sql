-- Index factors of the fixed-limit tests.
SELECT site, year_end, n_group, n_all_samples, f1, f2, f3,
    100 - sqrt(f1 * f1 + f2 * f2 + f3 * f3) / 1.732 AS wqi
FROM (
    SELECT *, CASE WHEN NOT infinite AND 0.01 * nse + 0.01 <> 0 THEN nse / (0.01 * nse + 0.01) END AS f3
    FROM (
        SELECT site, year_end, CAST(max(n_sample) AS BIGINT) AS n_group,
            CAST(sum(n_not_na) AS BIGINT) AS n_all_samples,
            count(*) FILTER (WHERE fail_sum > 0) / 9.0 * 100 AS f1,
            CASE WHEN sum(n_not_na) <> 0 THEN sum(fail_sum) / sum(n_not_na) * 100 END AS f2,
            CASE WHEN sum(n_not_na) <> 0 THEN sum(excursion_sum) / sum(n_not_na) END AS nse,
            bool_or(infinite) AS infinite
        FROM tf_stats
        GROUP BY site, year_end
    )
)
