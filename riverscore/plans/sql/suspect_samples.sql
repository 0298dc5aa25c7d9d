-- Samples with two or more values beyond three quartile ranges of their site's history.
SELECT s.site_name, s.region, s.site, s.time, s.project, s.sample_id, count(*) AS n_values,
    count(*) FILTER (s.value < q.q1 - 3 * (q.q3 - q.q1) - 1e-6 OR s.value > q.q3 + 3 * (q.q3 - q.q1) + 1e-6) AS n_far,
    list(s.parameter ORDER BY s.parameter)
        FILTER (s.value < q.q1 - 3 * (q.q3 - q.q1) - 1e-6 OR s.value > q.q3 + 3 * (q.q3 - q.q1) + 1e-6) AS parameters
FROM samples_long s
JOIN (
    SELECT site, parameter, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM samples_long GROUP BY ALL
) q USING (site, parameter)
WHERE s.value IS NOT NULL AND s.parameter <> 'SINitrogen'
GROUP BY s.site_name, s.region, s.site, s.time, s.project, s.sample_id
HAVING n_far >= 2
