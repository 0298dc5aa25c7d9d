-- Box statistics per site name and parameter, beside the display guidelines.
SELECT q.site_name, q.parameter, q.label, q.n, q.v_min, q.q1, q.median, q.q3, q.v_max,
    (SELECT min(v) FROM region_values r WHERE r.site_name = q.site_name AND r.parameter = q.parameter
        AND r.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    (SELECT max(v) FROM region_values r WHERE r.site_name = q.site_name AND r.parameter = q.parameter
        AND r.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
    CASE WHEN d.lower >= 0.01 THEN d.lower END AS guide_lower,
    CASE WHEN d.parameter <> 'Oxygen' THEN d.upper END AS guide_upper
FROM (
    SELECT site_name, parameter, any_value(label) AS label, CAST(count(*) AS BIGINT) AS n,
        min(v) AS v_min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, max(v) AS v_max
    FROM region_values
    GROUP BY site_name, parameter
) q
LEFT JOIN determinands d ON q.parameter = d.parameter
